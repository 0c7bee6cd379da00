"""Model sessions as an absorbing Markov chain over (prompt type, success) states."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptmill.functions.numeric import flag
from promptmill.functions.outcomes import is_success
from promptmill.operators.sessions import session_steps
from promptmill.reports.journeys import prompt_type_label
from promptmill.rules import DEFAULT_RULES, Rules
from promptmill.scaling.scratch import materialize, materialize_as_parquet

_CELL_KEY_COLUMNS = ("row_block", "row", "column_block", "column")


def predict_session_outcomes(
    log: DataFrame, rules: Rules = DEFAULT_RULES, states_per_block: int = 512
) -> DataFrame:
    """Compute each state's probability of ending on a failure and its expected remaining prompts.

    The log is aggregated into state transition counts. Both quantities come from a linear system
    solved by block Gauss-Jordan elimination, so the number of iterations depends only on the
    number of states, not on session length.
    """
    state = F.struct(
        prompt_type_label().alias("prompt_type"),
        flag(is_success(rules)).alias("is_successful"),
    )
    transitions = materialize(
        session_steps(log, state, rules).groupBy("state", "next_state").count()
    )
    is_terminal_failure = F.isnull("next_state") & (F.col("state.is_successful") == 0)
    states = transitions.groupBy("state").agg(
        F.sum("count").alias("prompts"),
        (F.sum(flag(is_terminal_failure) * F.col("count")) / F.sum("count")).alias(
            "fails_now"
        ),
        F.expr("sum(if(next_state IS NULL, 0, count)) / sum(count) AS goes_on"),
    )
    num_blocks = math.ceil(states.count() / states_per_block) or 1
    states = states.withColumn("block", F.pmod(F.hash("state"), F.lit(num_blocks)))
    index_in_block = (
        F.row_number().over(Window.partitionBy("block").orderBy("state")) - 1
    )
    states = materialize_as_parquet(
        states.withColumn("place", index_in_block), "states"
    )
    block_size = max(2, (states.agg(F.max("place")).first()[0] or 0) + 1)

    cells = _build_linear_system(states, transitions, num_blocks)
    for block in range(num_blocks):
        cells = _eliminate_block(
            materialize_as_parquet(cells, "equations"), block, num_blocks, block_size
        )
    solution = cells.groupBy(
        F.col("row_block").alias("block"), F.col("row").alias("place")
    ).agg(
        F.expr("sum(if(column = 0, value, 0)) AS fails"),
        F.expr("sum(if(column = 1, value, 0)) AS further"),
    )
    return states.join(solution, ["block", "place"], "left").selectExpr(
        "state.*",
        "prompts",
        "least(greatest(fails, 0D), 1D) AS fail_end_probability",
        "greatest(further, 0D) AS expected_further_prompts",
    )


def _build_linear_system(
    states: DataFrame, transitions: DataFrame, num_blocks: int
) -> DataFrame:
    """Build the sparse system ``x = Q x + r``. An extra column block holds both ``r`` vectors."""
    sources = states.selectExpr(
        "state", "prompts", "block AS row_block", "place AS row"
    )
    targets = states.selectExpr(
        "state AS next_state", "block AS column_block", "place AS column"
    )
    indexed_transitions = transitions.join(sources, "state").join(targets, "next_state")
    rewards = states.selectExpr(
        "block", "place", str(num_blocks), "posexplode(array(fails_now, goes_on))"
    )
    return indexed_transitions.selectExpr(
        *_CELL_KEY_COLUMNS, "count / prompts AS value"
    ).union(rewards)


def _eliminate_block(
    cells: DataFrame, block: int, num_blocks: int, block_size: int
) -> DataFrame:
    """Replace transitions into the pivot ``block`` with its downstream transitions and rewards."""

    def to_dense(tile: pa.Table) -> np.ndarray:
        matrix = np.zeros((block_size, block_size))
        matrix[tile["row"].to_numpy(), tile["column"].to_numpy()] = tile[
            "value"
        ].to_numpy()
        return matrix

    pivot_tile = cells.filter(
        f"row_block = {block} AND column_block = {block}"
    ).toArrow()
    fundamental_matrix = np.linalg.inv(np.eye(block_size) - to_dense(pivot_tile))

    def update_tile(tile: pa.Table) -> pa.Table:
        current, incoming, outgoing = (
            to_dense(tile.filter(pc.field("role") == role)) for role in range(3)
        )
        values = current + incoming @ fundamental_matrix @ outgoing
        row, column = (indices.astype(np.int32) for indices in np.nonzero(values))
        tile_key = {
            name: pa.repeat(tile[name][0], len(row))
            for name in ("row_block", "column_block")
        }
        return pa.table(
            {**tile_key, "row": row, "column": column, "value": values[row, column]}
        )

    def explode_range(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    current = cells.filter(f"column_block > {block}")
    incoming = cells.filter(f"column_block = {block}")
    incoming = incoming.withColumn("column_block", explode_range(block + 1, num_blocks))
    outgoing = current.filter(f"row_block = {block}").withColumn(
        "row_block", explode_range(0, num_blocks - 1)
    )
    operands = [
        df.withColumn("role", F.lit(role))
        for role, df in enumerate([current, incoming, outgoing])
    ]
    tiles = reduce(DataFrame.union, operands).groupBy("row_block", "column_block")
    return tiles.applyInArrow(update_tile, cells.schema)
