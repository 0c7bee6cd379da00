import base64
import gzip
import hashlib
import heapq
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from promptmill.llm import capture_index
from promptmill.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from promptmill.llm.queries import archived_pages
from promptmill.llm.warc import read_archives, write_archives
from tests.llm.texts import collect_by_key, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_payloads_round_trip_and_are_readable_by_offset(spark, tmp_path):
    edge_case_html = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (1, "http://a.example/x y\r\nz", edge_case_html),
        (2, None, "x" * 17_000_000),
        (3, "u", None),
    ]
    rows += [(4, "v", "small"), (5, "w", "small"), (0, "t", edge_case_html)]
    captured_at = F.lit("2024-03-10 02:30:05.000009").cast("timestamp_ntz")
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1)
    write_archives(
        pages_df, f"{tmp_path}/w", captured_at, min_revisit_bytes=6, records_per_file=4
    )

    records = collect_by_key(read_archives(spark, f"{tmp_path}/w"), "page_id")
    assert all(records[n].payload == (html or "").encode() for n, _, html in rows[:5])
    assert records[0].payload == b""
    assert (records[0].record_type, records[0].original_id) == (
        "revisit",
        records[1].record_id,
    )
    assert (records[1].url, records[2].url) == (
        "http://a.example/x%20y%0D%0Az",
        "about:blank",
    )
    assert records[1].captured_at == "2024-03-10T02:30:05Z"
    assert len({record.archive for record in records.values()}) == 2
    archive_bytes = Path(urlparse(records[4].archive).path).read_bytes()
    last_record = gzip.decompress(archive_bytes[records[4].offset :])
    assert last_record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert last_record.endswith(b"\r\n\r\nsmall\r\n\r\n")


def test_rolls_over_file_at_byte_limit_before_record_limit(spark, tmp_path):
    rows = [(n, "u", random.Random(n).randbytes(50_000).hex()) for n in range(40)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/w", bytes_per_file=200_000)
    records = read_archives(spark, f"{tmp_path}/w").collect()
    assert sorted((r.page_id, r.url, r.payload.decode()) for r in records) == rows
    assert max(record.offset for record in records) < 200_000


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately corrupt the archive by truncating the gzip stream.
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(spark, str(tmp_path)).collect()


def test_duplicates_become_revisits_of_max_page_id_with_edge_case_rows(
    spark, tmp_path, split_hot_groups
):
    rows = [(n, f"http://example.org/{n % 3}", "<p>hot") for n in range(10, 60)]
    rows += [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>hot"),
        *[(3, "v", "twice")] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "key", "payload", "capture"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    original_id_by_html = {"<p>hot": 59, "": 2, "twice": 3}
    expected = Counter()
    for page_id, _, html in rows:
        original_id = original_id_by_html[html or ""]
        type_and_original = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected[page_id, len(html or ""), sha1(html), *type_and_original] += 1
    assert (
        Counter(row[:5] for row in archived_pages(spark, str(tmp_path)).collect())
        == expected
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("ab", max_size=3), max_size=6).map(sorted), max_size=9)
)
def test_loser_tree_merge_matches_heapq_merge(runs):
    indexed_runs = [
        [(key, run, index) for index, key in enumerate(keys)]
        for run, keys in enumerate(runs)
    ]
    assert list(merge_sorted_runs(runs)) == [
        entry[1:] for entry in heapq.merge(*indexed_runs)
    ]


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://user@example.org/a?a=1&b=2": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_captures_are_numbered_in_global_order_across_range_partitions(spark):
    rng = random.Random(0)
    hosts = ["hot"] * 12 + ["é", "😀", *"abcdefgxyz"]
    years = [None, *map(str, range(2000, 2025))]
    rows = [
        (f"http://{rng.choice(hosts)}.example/", rng.choice(years)) for _ in range(400)
    ]
    captures_df = spark.createDataFrame(rows, "url string, captured_at string")
    captures_df = with_conflicting_columns(captures_df, "range", "key", "position")
    index = sorted(
        build_capture_index(captures_df, 20).collect(), key=lambda row: row.position
    )
    assert [row.position for row in index] == list(range(1, 401))
    assert Counter(row[:2] for row in index) == Counter(rows)
    sort_keys = [(row.url_key, row.captured_at or "") for row in index]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]


def test_duplicate_captures_are_distributed_across_range_partitions(spark, results_of):
    range_starts = results_of(capture_index, "_range_starts")
    captures_df = spark.range(400).selectExpr(
        "'http://hot.example/' AS url", "'2020' AS captured_at"
    )
    index = (
        build_capture_index(captures_df, 20)
        .select("position", "capture_number")
        .collect()
    )
    assert sorted(index) == [(n, n) for n in range(1, 401)]
    assert range_starts[0].count() == 20
