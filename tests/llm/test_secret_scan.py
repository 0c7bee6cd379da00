"""All keys and passwords in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptmill.llm.queries import secret_spans
from promptmill.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    learn_identifiers,
    redact_secrets,
)
from promptmill.sources.tables import read_table
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

HEX_SECRET = "3f9a0c47be215d68a1c09e7f"
RANDOM_SECRET = "q7ZxK2mVd9RfT4wLp8Yb"
CODE_TEMPLATE = "import os\n\ndef connect(settings):\n    zebraQuokkaMongoose = settings.load()\n    {}\n"
FRAGMENTS = [
    *"=:\"' \n😀",
    "token",
    "API_KEY",
    "toKen",
    "AKIA",
    "ABCDEFGH",
    HEX_SECRET[:12],
    "xyz",
]


def base_spans(text, whole_matches=False):
    key_names = "password|passwd|secret|token|api_?key"
    assign_regex = rf"""({key_names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assign_regex, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def novel(scanner, text):
    return [
        text[start:end] for kind, start, end, _ in scanner.scan(text) if kind == "novel"
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(text=st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_regex_reference(scanner, text):
    assert [
        span[:3] for span in scanner.scan(text) if span[0] != "novel"
    ] == base_spans(text)


@pytest.mark.parametrize(
    "line",
    [
        'signing_key = "{}"',
        "Authorization: Bearer {}",
        "the password is {}.",
        "postgres://admin:{}@db.example.org/",
        'headers["X-Auth"] = "{0}"  # was {0}',
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
    ],
)
def test_detects_random_strings_in_sensitive_contexts(scanner, line):
    rng = random.Random(line)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"]
    secrets = ["".join(rng.choices(a, k=rng.randint(20, 44))) for a in alphabets * 50]
    detected = [
        secret in novel(scanner, CODE_TEMPLATE.format(line.format(secret)))
        for secret in secrets
    ]
    assert sum(detected) >= 98


@pytest.mark.parametrize(
    "line",
    [
        'signing_key = "YOUR_PRIVATE_ENCRYPTION_KEY_PLACEHOLDER"',
        "auth = defaultAuthenticationProvider",
        "auth = zebraQuokkaMongoose",
        'session_id = "a1a1a1a1a1a1a1a1a1a1a1"',
        "These are the key responsibilities of the role.",
        f'image = "{RANDOM_SECRET}"',
    ],
)
def test_ignores_predictable_strings_and_non_sensitive_contexts(scanner, line):
    assert novel(scanner, CODE_TEMPLATE.format(line)) == []


def test_learned_identifiers_suppress_false_positives_but_not_secrets(spark, scanner):
    identifier = "xylophoneBarracudaKumquat"
    texts = [
        "barracuda_kumquat = XylophoneMaker()",
        *[f"key {RANDOM_SECRET}"] * 5,
        None,
    ]
    trained_scanner = SecretScanner(learn_identifiers(documents(spark, texts)))
    assert novel(scanner, f"auth = {identifier}") == [identifier]
    assert novel(trained_scanner, f"auth = {identifier}\nkey {RANDOM_SECRET}") == [
        RANDOM_SECRET
    ]


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [(1, None), (2, ""), (None, f'😀 token = "x{HEX_SECRET}"!')]
    rows += [(3, f"{long_text} auth {RANDOM_SECRET}")] * 2
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "bigint(length(text)) n_chars"
    )
    docs_df = with_conflicting_columns(docs_df, "spans", "word")
    assert [
        [span[:3] for span in row.spans] for row in find_secrets(docs_df).collect()
    ] == [
        [],
        [],
        [("assign", 11, 36), ("hex", 12, 36)],
        *[[("novel", len(long_text) + 6, len(long_text) + 26)]] * 2,
    ]
    redacted_df = redact_secrets(docs_df)
    expected_texts = ["", '😀 token = "[SECRET]"!', *[f"{long_text} auth [SECRET]"] * 2]
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row[1:3] for row in redacted_df.collect()] == [
        (None, None),
        *zip(expected_texts, map(len, expected_texts)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []


def test_secret_spans_query_hashes_pattern_matches(spark, tables):
    docs_df = read_table(spark, tables, "documents")
    rows = secret_spans(spark, tables).join(docs_df, "doc_id").collect()
    for row in rows:
        matches = base_spans(row.text, whole_matches=True)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
    assert any(row.n_hex for row in rows) and any(row.n_assign for row in rows)


def test_secret_spans_query_starts_assignment_span_at_key_name(spark, tmp_path):
    texts = [
        f'😀 token = "{HEX_SECRET}"',
        f"API_KEY:AKIA{'Z' * 16}",
        "password = short",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected_spans = ["assign:2:35,hex:11:35", "assign:0:28,access:8:28", "", ""]
    expected_digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert [row.spans for row in rows] == expected_spans
    assert [row.base_sha256 for row in rows] == expected_digests
    assert [row[1:4] for row in rows] == [(1, 0, 1), (1, 1, 0), (0, 0, 0), (0, 0, 0)]
