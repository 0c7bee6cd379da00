"""Secret detection using regex patterns and a compression-based entropy estimate.

Passwords and keys have high entropy: neither the surrounding code nor common identifier words
help to compress them. Each candidate string found in a sensitive location is appended to its
context and compressed with Zstandard, using a dictionary of such words. The candidate is reported
if it adds about as many bytes as a random string would.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
BASE_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL_KIND = "novel"

# Sensitive locations: after a credential keyword, in a URL's userinfo, in a private key block, or
# after a service-specific token prefix.
CANDIDATE_PATTERNS = (
    r"(?i:pass|pwd|secret|token|key|auth|bearer|credential|signature|session|salt|cookie)"
    r"""[\w.-]{0,24}?["'\]]{0,2}[ \t:=>(,]{1,8}(?i:(?:is|bearer|basic):? )?["'`]?"""
    r"([\w+/!#$%*@^~-][\w+/!#$%*@^~.?-]{10,}[\w+/!#$%*@^~-]={0,2})",
    r"://[^\s/:@]{1,64}:([^\s/@]{12,})@",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{10,}[A-Za-z0-9+/=])",
    r"\b((?:gh[opsu]_|glpat-|xox[abps]-|[sr]k[_-]|AIza|eyJ)[\w.-]{15,}\w)",
)
# Words common in the names of settings, variables and placeholders.
IDENTIFIER_WORDS = """
access account address admin algorithm api app application auth authentication authorization base
bearer bucket buffer cache callback certificate change client code config configuration connection
content context cookie create credential credentials current data database default description
development directory dummy enabled encryption endpoint env environ environment error example expiry
factory field file format from generate get global handler hash header here host identifier index
input insert instance internal item key length list load local location login manager message method
missing name none null number object options output parameter password path payload placeholder
prefix primary private process production project properties property provider public random read
redacted refresh replace request required resource response result sample secret secure security
server service session set settings shared signature signing source storage store string system
target test this timeout token type undefined update user username valid value variable version with
your
""".split()

# Incompressibility thresholds in bytes per character, set close to the entropy of each alphabet.
MIN_NOVELTY = 0.72
MIN_HEX_NOVELTY = 0.5

_CONTEXT_CHARS = 1024
# Zstandard never starts a match in the last eight bytes, so pad to keep the candidate out of them.
_TEXT_PADDING = "\n" * 8
_UNQUOTED_IDENTIFIER_PATTERN = re.compile(r"""(?<!["'`])[A-Za-z_.]+""")
_PLAIN_WORDS_PATTERN = re.compile(r"\W*(?:[A-Z]?[a-z]+|[A-Z]+)\W*")
_HEX_PATTERN = re.compile(r"[0-9a-fA-F-]+")
_COMPOUND_IDENTIFIER_PATTERN = (
    r"\b[A-Za-z][a-z]++(?:(?:_[A-Za-z]|[A-Z])[a-z]{2,24}+){1,8}+\b"
)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "novelty": pa.float64(),
}
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


class SecretScanner:
    """Scans single texts for secrets. ``identifiers`` extends the compression dictionary."""

    def __init__(self, identifiers: Sequence[str] = ()):
        words = [*identifiers, *IDENTIFIER_WORDS]
        case_variants = (
            "_".join(words).upper(),
            "".join(map(str.title, words)),
            "_".join(words),
        )
        dictionary = zstandard.ZstdCompressionDict(
            "_".join(["", *case_variants, ""]).encode(),
            dict_type=zstandard.DICT_TYPE_RAWCONTENT,
        )
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTULTRA,
            min_match=3,
            search_log=5,
            target_length=64,
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def scan(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int, float]]:
        """Return (kind, start, end, novelty) for each secret, sorted by start, then pattern order.

        An assignment's span covers only its value, unless ``whole_matches`` extends it to the name.
        """
        spans = []
        reported_mask = np.zeros(len(text), bool)
        for kind, (pattern, min_length) in BASE_SECRET_PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(1)
                if end - start >= min_length:
                    novelty = self.novelty(text, start, end)
                    spans.append(
                        (kind, match.start() if whole_matches else start, end, novelty)
                    )
                    reported_mask[start:end] = True
        for pattern in CANDIDATE_PATTERNS:
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(1)
                if reported_mask[start:end].all() or _PLAIN_WORDS_PATTERN.fullmatch(
                    match[1].replace("-", "")
                ):
                    continue
                novelty = self.novelty(text, start, end)
                if novelty >= (
                    MIN_HEX_NOVELTY if _HEX_PATTERN.fullmatch(match[1]) else MIN_NOVELTY
                ):
                    spans.append((NOVEL_KIND, start, end, novelty))
                    reported_mask[start:end] = True
        return sorted(spans, key=lambda span: span[1])

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context.

        Other occurrences of the span are removed from the context so that repeated secrets are
        still detected. They are kept for unquoted identifiers without digits, which may be variables.
        """
        candidate = text[start:end]
        to_remove = (
            ""
            if _UNQUOTED_IDENTIFIER_PATTERN.fullmatch(text, start, end)
            else candidate
        )
        margin = _CONTEXT_CHARS + len(candidate)
        before = text[max(0, start - margin) : start].replace(to_remove, "")[
            -_CONTEXT_CHARS:
        ]
        after = text[end : end + margin].replace(to_remove, "")[:_CONTEXT_CHARS]
        size_with_candidate, baseline_size = (
            len(
                self._compressor.compress(
                    f"{after}{before}{suffix}{_TEXT_PADDING}".encode()
                )
            )
            for suffix in (candidate, "")
        )
        return (size_with_candidate - baseline_size) / len(candidate)


def learn_identifiers(docs: DataFrame, max_words: int = 2048) -> list[str]:
    """Return the top words in snake_case and camelCase names by document frequency, rarest first.

    Only alphabetic words are included, so a widely duplicated key cannot enter the dictionary and
    evade detection.
    """
    identifiers = F.array_join(
        F.regexp_extract_all("text", F.lit(_COMPOUND_IDENTIFIER_PATTERN), 0), "_"
    )
    words = F.split(F.lower(F.regexp_replace(identifiers, "([A-Z])", "_$1")), "_")
    doc_frequencies = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .where(F.length("word").between(3, 24))
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
    )
    return [row.word for row in reversed(doc_frequencies.take(max_words))]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (kind, start, end, novelty) for each row.

    Offsets are in code points, with an exclusive end. All matches of :data:`BASE_SECRET_PATTERNS`
    are reported and may overlap across kinds. The ``novel`` kind adds incompressible strings that
    those patterns don't cover. ``identifiers`` are learned from ``docs`` if not provided. Null and
    empty texts have no spans. An ``assign`` span covers only the value; with ``whole_matches`` it
    covers the whole assignment, starting at the name.
    """
    identifiers = learn_identifiers(docs) if identifiers is None else identifiers

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(identifiers)
        for texts in batches:
            spans_by_row = [[]] * len(texts)
            for row in np.flatnonzero(_matches_any_pattern(texts)):
                spans_by_row[row] = scanner.scan(texts[row].as_py(), whole_matches)
            yield pa.array(spans_by_row, _SPAN_LIST_TYPE)

    scan_udf = F.arrow_udf(scan_batches, from_arrow_type(_SPAN_LIST_TYPE))
    return docs.select(F.col("doc_id").cast("long"), scan_udf("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, identifiers: Sequence[str] | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every span that :func:`find_secrets` reports with ``mask``.

    No rows are dropped, and texts without secrets, including nulls, are unchanged. The ``n_chars``
    column, if present, is updated to the redacted length.
    """
    identifiers = learn_identifiers(docs) if identifiers is None else identifiers

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(identifiers)
        for texts in batches:
            redacted_texts = [None] * len(texts)
            for row in np.flatnonzero(_matches_any_pattern(texts)):
                text = texts[row].as_py()
                if spans := scanner.scan(text):
                    redacted_texts[row] = _mask_spans(text, spans, mask)
            yield pa.array(redacted_texts, pa.string())

    redacted_col = F.arrow_udf(redact_batches, "string")("text")
    columns = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(columns)


def _matches_any_pattern(texts: pa.Array) -> np.ndarray:
    """Flag texts that match any pattern. One combined Arrow regex is far faster than ``re``."""
    patterns = [
        *(pattern for pattern, _ in BASE_SECRET_PATTERNS.values()),
        *CANDIDATE_PATTERNS,
    ]
    matches = pc.match_substring_regex(texts, "|".join(patterns))
    return matches.fill_null(False).to_numpy(zero_copy_only=False)


def _mask_spans(text: str, spans: list[tuple[str, int, int, float]], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
