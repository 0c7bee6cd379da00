from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promptmill.llm.blocks import (
    MAX_RECEIVERS_SETTING,
    Blocks,
    _build_requests,
    _plan_shuffle_hops,
)

TOTALS_SCHEMA = pa.schema({"key": pa.int64(), "rows": pa.int64(), "blocks": pa.int64()})


@pytest.mark.parametrize(
    "max_receivers", [100, 5, 3], ids=["direct", "one relay", "two relays"]
)
def test_blocks_receive_global_key_totals_for_any_hop_count(
    spark, setting, many_blocks, max_receivers
):
    setting(MAX_RECEIVERS_SETTING, max_receivers)
    df = spark.range(3000).selectExpr(
        "id", "xxhash64(if(id % 3 = 0, -1, id % 700)) AS key"
    )
    blocks = Blocks.deal(df, F.col("id"), text_bytes=22 * 4096)

    def count_keys(block):
        keys, counts = np.unique(
            block["key"].to_numpy().view(np.uint64), return_counts=True
        )
        return keys, np.column_stack([counts, np.ones_like(counts)])

    def emit_totals(block, totals):
        keys, _ = count_keys(block)
        return dict(
            zip(TOTALS_SCHEMA.names, [keys.view(np.int64), *totals.reshape(-1, 2).T])
        )

    actual = blocks.map(emit_totals, TOTALS_SCHEMA, blocks.totals(count_keys)).collect()
    row_counts, block_counts = (
        Counter(row.key for row in rows) for rows in (df.collect(), actual)
    )
    assert set(actual) == {
        (key, row_counts[key], block_counts[key]) for key in row_counts
    }


def test_requests_stay_batched_with_millions_of_blocks():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 700_000, np.uint64))
    hops = _plan_shuffle_hops(25_000_000, 32_768)
    requests = _build_requests(
        24_999_999, keys, np.ones((len(keys), 1), np.int64), hops
    )
    assert hops == [5000, 25_000_000]
    assert requests["shard"].tolist() == list(range(24_995_000, 25_000_000))
