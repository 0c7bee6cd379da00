"""Fault injection helpers that fail a job just before or just after a table commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from promptmill.sources.folder import Folder


def stopped_before_commit(table):
    """Inject a failure just before a commit to ``table`` and assert that the job raises."""
    return _simulate_commit_failure(table, commits=False)


def stopped_after_commit(table):
    """Inject a failure just after a commit to ``table`` and assert that the job raises."""
    return _simulate_commit_failure(table, commits=True)


@contextmanager
def _simulate_commit_failure(table, commits):
    original_write_text = Folder.write_text

    def failing_write_text(folder, name, text):
        if commits or folder.path != table.path:
            original_write_text(folder, name, text)
        if folder.path == table.path:
            raise InterruptedError("made-up power cut")

    with patch.object(Folder, "write_text", failing_write_text), pytest.raises(
        Exception, match="power cut"
    ):
        yield
