"""Token ids from a ``tokenizers`` file, by a faster route wherever that gives the same ids."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = "<u4"

# The split pattern of byte-level BPE. Its lookahead is slow, and matters only in runs of spaces.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SINGLE_SPACE_PRETOKENIZE_PATTERN = _PRETOKENIZE_PATTERN.replace(r"\s+(?!\S)|", "")
_REPEATED_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}]{2}"
# Latin, Cyrillic, punctuation, currency signs and emoji split alike in every Unicode version.
_UNUSUAL_CHARACTER_PATTERN = r"[^\x00-\x{2AF}\x{400}-\x{481}\x{2010}-\x{2027}\x{20A0}-\x{20CF}\x{1F300}-\x{1FAFF}]"
_LONG_RUN_PATTERN = r"[^ ]{500}|\s{500}"
_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


class TokenEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    For a plain byte-level BPE, ``tiktoken`` computes the same ids from the same vocabulary in a
    third of the time. ``tokenizers`` itself gets every other tokenizer, and every text on which
    the two might differ: those with an added token, an unusual character or a very long run.
    """

    def __init__(self, definition: str):
        self._definition = definition
        settings = json.loads(definition)
        self._ranks = _extract_merge_ranks(settings)
        self._added_tokens = [token["content"] for token in settings["added_tokens"]]
        self._tokenizer = None
        self._encodings = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        is_unusual = pc.or_(
            pc.match_substring_regex(texts, _UNUSUAL_CHARACTER_PATTERN),
            pc.match_substring_regex(texts.cast(pa.binary()), _LONG_RUN_PATTERN),
        )
        columns = (
            texts,
            is_unusual,
            pc.match_substring_regex(texts, _REPEATED_WHITESPACE_PATTERN),
        )
        return [
            self._encode(*row)
            for row in zip(*(column.to_pylist() for column in columns))
        ]

    def _encode(self, text: str, is_unusual: bool, has_spaces: bool) -> np.ndarray:
        if (
            is_unusual
            or not self._ranks
            or any(token in text for token in self._added_tokens)
        ):
            return self._encode_as_defined(text)
        pattern = (
            _PRETOKENIZE_PATTERN if has_spaces else _SINGLE_SPACE_PRETOKENIZE_PATTERN
        )
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "corpus",
                pat_str=pattern,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._encodings[pattern].encode_to_numpy(text, disallowed_special=())

    def _encode_as_defined(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            # A task has one core. More threads only compete for it, and each keeps its own memory.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _extract_merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """The id of each token's bytes, if this is a plain byte-level BPE with ids in merge order."""
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    is_plain = (
        (model.get("type"), splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not (settings["normalizer"] or splitter["add_prefix_space"])
        and not any(map(model.get, _UNSUPPORTED_BPE_OPTIONS))
    )
    if not is_plain:
        return None
    # A vocabulary spells visible bytes as themselves, and the others from U+0100 on.
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    to_bytes = dict(enumerate(invisible, 256))
    letters = [
        chr(256 + invisible.index(b)) if b in invisible else chr(b) for b in range(256)
    ]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in letters + merged]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        t.translate(to_bytes).encode("latin-1"): i
        for t, i in zip(letters + merged, ids)
    }
