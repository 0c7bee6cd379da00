"""Skew-resistant window functions for ordered groups that may be too large for one task.

A window sends each group to a single task, and adaptive query execution (AQE) can't split it.
Here, non-skewed groups use a regular window, while hot groups are range-partitioned into
consecutive chunks. The window then runs per chunk, and a summary table with one row per chunk
carries values across chunk boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from promptmill.scaling.scratch import materialize
from promptmill.scaling.skew import HotGroups, shuffle_partition_count

_CHUNK_KEY = ["_group", "_chunk"]


class WindowFunction(Protocol):
    """A window function that can be computed chunk by chunk."""

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function over an unchunked group."""

    def chunk_summary(self) -> Column:
        """Return the aggregate expression that summarizes a chunk for the rest of its group."""

    def carry(self, summary_col: str, chunk_window: WindowSpec) -> Column:
        """Compute a chunk's carry-over value from the summaries of the other chunks."""

    def over_chunk(self, window: WindowSpec, carry_value: Column) -> Column:
        """Compute the same result as :meth:`over` from one chunk and its carry-over value."""


@dataclass(frozen=True)
class Lag:
    """``value`` from the previous row, or null for the first row of a group."""

    value: Column | str

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)

    def chunk_summary(self) -> Column:
        return F.max_by(self.value, "_position")

    def carry(self, summary_col: str, chunk_window: WindowSpec) -> Column:
        return F.lag(summary_col).over(chunk_window)

    def over_chunk(self, window: WindowSpec, carry_value: Column) -> Column:
        is_chunk_start = F.lag("_position").over(window).isNull()
        return F.when(is_chunk_start, carry_value).otherwise(self.over(window))


@dataclass(frozen=True)
class Lead:
    """``value`` from the next row, or null for the last row of a group."""

    value: Column | str

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def chunk_summary(self) -> Column:
        return F.min_by(self.value, "_position")

    def carry(self, summary_col: str, chunk_window: WindowSpec) -> Column:
        return F.lead(summary_col).over(chunk_window)

    def over_chunk(self, window: WindowSpec, carry_value: Column) -> Column:
        is_chunk_end = F.lead("_position").over(window).isNull()
        return F.when(is_chunk_end, carry_value).otherwise(self.over(window))


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}


@dataclass(frozen=True)
class RunningAggregate:
    """Cumulative ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within a group."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    with_current_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        end = Window.currentRow if self.with_current_row else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    def chunk_summary(self) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary_col: str, chunk_window: WindowSpec) -> Column:
        return RunningAggregate(
            self.aggregate, summary_col, with_current_row=False
        ).over(chunk_window)

    def over_chunk(self, window: WindowSpec, carry_value: Column) -> Column:
        return _COMBINERS[self.aggregate](self.over(window), carry_value)


def row_position() -> RunningAggregate:
    """Return a window function for the 1-based row number within a group, as a 64-bit integer."""
    return RunningAggregate(F.sum, F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order`` for evaluating window functions.

    >>> visits = OrderedGroups.of(log, ["user_id"], ["timestamp"])
    >>> visits.with_columns(n=row_position(), before=Lag("timestamp")).rows()
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    chunked: DataFrame | None = None

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Skip skew detection for groups known to fit in a task, e.g. one row per user and slot."""
        return cls(keys, order, df)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect hot groups and split them into chunks.

        ``sized_by`` is an optional DataFrame with the same keys from which group sizes are cheaper
        to compute.
        """
        hot_groups = HotGroups.of(df if sized_by is None else sized_by, keys)
        if not hot_groups.total_pieces:
            return cls(keys, order, df)
        # The source partition ID is the last range key so that runs of identical rows can be split.
        # Checkpointing pins the chunk boundaries, since range partitioning is nondeterministic.
        chunked = materialize(
            df.filter(hot_groups.pieces() > 1)
            .withColumn("_source", F.spark_partition_id())
            .repartitionByRange(hot_groups.total_pieces, *keys, *order, "_source")
            .sortWithinPartitions(*keys, *order)
            .select(
                *df.columns,
                F.struct(*keys).alias("_group"),
                F.spark_partition_id().alias("_chunk"),
                F.monotonically_increasing_id().alias("_position"),
            )
        )
        return cls(keys, order, df.filter(hot_groups.pieces() == 1), chunked)

    def with_columns(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add one column per window function. Later calls can reference the added columns."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unchunked = self.whole.withColumns(
            {name: f.over(window) for name, f in functions.items()}
        )
        if self.chunked is None:
            return replace(self, whole=unchunked)
        return replace(
            self, whole=unchunked, chunked=_apply_across_chunks(self.chunked, functions)
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame, including any added columns."""
        if self.chunked is None:
            return self.whole
        return self.whole.unionByName(self.chunked.drop(*_CHUNK_KEY, "_position"))


def _apply_across_chunks(
    chunked: DataFrame, functions: dict[str, WindowFunction]
) -> DataFrame:
    carry_funcs = {f"_carry_{name}": func for name, func in functions.items()}
    chunk_window = Window.partitionBy("_group").orderBy("_chunk")
    carry_values = (
        chunked.groupBy(*_CHUNK_KEY)
        .agg(*(func.chunk_summary().alias(name) for name, func in carry_funcs.items()))
        .withColumns(
            {name: func.carry(name, chunk_window) for name, func in carry_funcs.items()}
        )
    )
    row_window = Window.partitionBy(*_CHUNK_KEY).orderBy("_position")
    results = {
        name: func.over_chunk(row_window, F.col(f"_carry_{name}"))
        for name, func in functions.items()
    }
    # Use an explicit partition count. Otherwise AQE could coalesce the chunks again, since a
    # group's similar rows compress well.
    shuffled = chunked.repartition(
        shuffle_partition_count(chunked.sparkSession), *_CHUNK_KEY
    )
    return (
        shuffled.join(carry_values, _CHUNK_KEY, "left")
        .withColumns(results)
        .drop(*carry_funcs)
    )
