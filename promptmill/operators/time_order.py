"""Global sorting and ranking by ``timestamp``, with nulls last."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.clock import ntz_to_utc
from promptmill.scaling.ordered import OrderedGroups, RunningAggregate
from promptmill.scaling.scratch import materialize
from promptmill.scaling.skew import HotGroups, join_lookup

_SLOT_MICROSECONDS = (3600 * 10**6, 10**6, 1000)
_NULL_TIME_SLOT = 2**62


def sort_by_time(table: DataFrame, parts: int) -> DataFrame:
    """Sort by timestamp into ``parts`` partitions of roughly equal size.

    Rows with the same timestamp can be split by source partition, so a heavily skewed timestamp
    does not end up in a single task.
    """
    sort_key = F.asc_nulls_last("timestamp")
    return (
        table.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(parts, sort_key, "_source")
        .drop("_source")
        .sortWithinPartitions(sort_key)
    )


def rank_by_time(table: DataFrame, parts: int) -> DataFrame:
    """Sort like :func:`sort_by_time` and prepend ``time_rank``: one plus the count of earlier rows.

    The rank is the row count of all earlier time slots plus the rank within the slot. The offset
    comes from a table of per-slot counts, and the within-slot rank reuses the sort.
    """
    slot, is_single_timestamp = _assign_time_slots(table)
    slotted_df = table.withColumn("_slot", F.coalesce(slot, F.lit(_NULL_TIME_SLOT)))
    slot_counts = materialize(slotted_df.groupBy("_slot").count()).withColumn(
        "everything", F.lit(True)
    )
    slot_offsets = (
        OrderedGroups.of(slot_counts, ["everything"], ["_slot"])
        .with_columns(so_far=RunningAggregate(F.sum, "count"))
        .rows()
        .selectExpr("_slot", "so_far - count AS _earlier")
    )
    # Rows with the same timestamp share a rank, so a single-timestamp slot is safe to salt.
    salt = F.when(F.isnull("timestamp") | is_single_timestamp, F.spark_partition_id())
    rank_in_slot = F.rank().over(
        Window.partitionBy("_slot", "_cut").orderBy("timestamp")
    )
    return (
        join_lookup(slotted_df, slot_offsets, ["_slot"])
        .withColumn("_cut", salt)
        .repartitionByRange(parts, "_slot", "_cut")
        .withColumn("time_rank", F.col("_earlier") + rank_in_slot)
        .sortWithinPartitions("_slot", "_cut", "timestamp")
        .select("time_rank", *table.columns)
    )


def _assign_time_slots(table: DataFrame) -> tuple[Column, Column]:
    """Return the start of each row's slot, and whether that slot covers a single timestamp.

    Slots are one hour wide by default. A slot too large for one task is split into seconds, then
    milliseconds, then individual timestamps, as needed.
    """
    epoch_micros = F.unix_micros(ntz_to_utc(F.col("timestamp")))
    slot = epoch_micros
    is_hot = F.isnotnull("timestamp")
    for width in _SLOT_MICROSECONDS:
        slot_start = epoch_micros - F.pmod(epoch_micros, F.lit(width))
        slot = F.when(is_hot, slot_start).otherwise(slot)
        hot_groups = HotGroups.of(table.filter(is_hot), [slot_start])
        if not hot_groups.total_pieces:
            return slot, F.lit(False)
        is_hot &= hot_groups.pieces() > 1
    return F.when(is_hot, epoch_micros).otherwise(slot), is_hot
