import pytest

from promptmill.llm.blocks import BLOCK_BYTES_SETTING


@pytest.fixture
def many_blocks(setting):
    """Lower the block size so that a small corpus is partitioned into many blocks and shards."""
    setting(BLOCK_BYTES_SETTING, 4096)


@pytest.fixture
def results_of(monkeypatch):
    """Return a spy helper that records a function's return values, to inspect row distribution."""

    def spy(target, name):
        results, original = [], getattr(target, name)

        def wrapper(*args):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(target, name, wrapper)
        return results

    return spy
