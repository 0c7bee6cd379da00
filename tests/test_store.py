"""Tests that writes to stored tables are atomic and idempotent."""

from unittest.mock import patch

import pytest

from promptmill.sources.folder import Folder
from promptmill.sources.store import TOMBSTONE_COLUMN, KeyedTable, VersionedTable
from tests.comparing import assert_same_rows
from tests.stops import stopped_before_commit


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()


def test_interrupted_write_preserves_previous_snapshot(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(make_key_value_df(spark, ("old", 1)))
    old_snapshot_df = table.read()
    with stopped_before_commit(table):
        table.replace(make_key_value_df(spark, ("lost", 2)))
    assert table.read().collect() == [("old", 1)]

    table.replace(make_key_value_df(spark, ("new", 3)))
    assert (old_snapshot_df.collect(), table.read().collect()) == (
        [("old", 1)],
        [("new", 3)],
    )


def test_only_superseded_folders_are_listed_as_unused(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(make_key_value_df(spark, ("a", 1)))
    first_version_path = table.latest().path
    table.append(make_key_value_df(spark, ("b", 2)))
    assert table.unused_folders() == []
    table.replace(make_key_value_df(spark, ("c", 3)))
    assert table.unused_folders()[0] == first_version_path
    assert len(table.unused_folders()) == 2


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, partition_by=["key"])
    for batch_id in (0, 0, 1, 0, 1):
        table.append(make_key_value_df(spark, ("a", batch_id)), batch_id)
    assert_same_rows(table.read().collect(), [("a", 0), ("a", 1)])


@pytest.mark.parametrize("many_writes", [1, 2, 24])
def test_upsert_updates_inserts_and_deletes(spark, tmp_path, many_writes, either_way):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.many_writes = many_writes
    table.replace(
        make_key_value_df(
            spark, ("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1), (None, 1)
        )
    )
    table.upsert(
        make_key_value_df(spark, ("a", 3), (None, 3), ("d", 3), ("e", 3)), progress=1
    )
    changes_df = make_key_value_df(spark, ("c", 0), ("d", 0), ("e", 4))
    table.upsert(
        changes_df.withColumn(TOMBSTONE_COLUMN, changes_df.value == 0), progress=2
    )
    table.upsert(make_key_value_df(spark, ("repeated", 5)), progress=2)
    assert_same_rows(
        table.read().collect(), [("a", 3), ("b", 1), ("b", 1), ("e", 4), (None, 3)]
    )
    assert table.read(as_of=1).count() == 6


def test_lookup_finds_bucketed_and_hot_keys(
    spark, tmp_path, split_hot_groups, monkeypatch
):
    monkeypatch.setattr("promptmill.sources.buckets.ROWS_PER_BUCKET", 20)
    table = KeyedTable(spark, tmp_path / "it's [50%]", ["key"])
    table.replace(
        make_key_value_df(spark, *[("hot", 0)] * 30, *((str(n), n) for n in range(40)))
    )
    assert (table.latest().buckets.count, len(table.latest().buckets.hot_hashes)) == (
        4,
        1,
    )
    table.upsert(make_key_value_df(spark, ("1", -1), ("new", -1), ("unwanted", -1)))
    matched_df = table.lookup(
        make_key_value_df(
            spark, *((key, 0) for key in ["hot", "1", "2", "2", "new", "no"])
        )
    )
    assert_same_rows(
        matched_df.collect(), [*[("hot", 0)] * 30, ("1", -1), ("2", 2), ("new", -1)]
    )

    large_batch = [("hot", 5), *((str(n), 5) for n in range(1, 100))]
    table.upsert(make_key_value_df(spark, *large_batch))
    assert_same_rows(
        table.read().collect(), [("0", 0), ("new", -1), ("unwanted", -1), *large_batch]
    )


def test_upsert_into_empty_snapshot(spark, tmp_path, either_way):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.replace(make_key_value_df(spark))
    assert table.read().collect() == []
    table.upsert(make_key_value_df(spark, ("a", 1)))
    assert table.read().collect() == [("a", 1)]


def test_latest_version_is_found_without_listing_commits(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(make_key_value_df(spark, ("a", 1)))
    (first_commit,) = (tmp_path / "_commits").glob("0*.json")
    for version in range(2, 5001):
        first_commit.with_stem(f"{version:010d}").write_text(first_commit.read_text())
    table = VersionedTable(spark, tmp_path)
    read_text_patch = patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    )
    with patch.object(
        Folder, "names", side_effect=AssertionError
    ), read_text_patch as read_text_spy:
        assert (table.latest().number, table.latest().number) == (5000, 5000)
    assert read_text_spy.call_count < 30
