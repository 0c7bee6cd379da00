"""Detect benchmark contamination in documents, including items with reordered passages.

A seed is an n-gram of ``min_match`` words. A single scan reduces each document to an excerpt: the
words covered by seeds that pass a Bloom filter built from the benchmark. Every tile (matching span)
must lie within the excerpt, so there are no false negatives, and the text itself is never
shuffled. Distinct excerpts are then joined to benchmark items on their seeds, and candidate pairs
with enough shared seeds are verified with greedy string tiling.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import Columns, to_list_array, map_batches
from promptmill.llm.corpus import drop_documents, select_texts
from promptmill.llm.tiling import greedy_string_tiling
from promptmill.llm.words import split_words
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import salted_join

# Cap the Bloom filter at 32 MiB. Overfilling it only sends more false positives to the join.
_MAX_BLOOM_CELLS = 1 << 22
_BLOOM_CELLS_PER_SEED = 4
_BLOOM_PROBE_SHIFTS = (46, 52, 58)

_HASH_LIST_TYPE = pa.list_(pa.int64())
_POSITION_LIST_TYPE = pa.list_(pa.int32())
_TILE_TYPE = pa.struct(
    {"in_item": pa.int32(), "in_excerpt": pa.int32(), "words": pa.int32()}
)
_ITEM_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "item_id": pa.int64(),
        "words": _HASH_LIST_TYPE,
        "seeds": _HASH_LIST_TYPE,
    }
)
_SEED_INDEX_SCHEMA = pa.schema(
    {"item": pa.int64(), "seeds": _HASH_LIST_TYPE, "words_needed": pa.int32()}
)
_EXCERPT_TYPE = pa.struct(
    {
        "excerpt": pa.binary(),
        "tokens": _HASH_LIST_TYPE,
        "seeds": _HASH_LIST_TYPE,
        "starts": _POSITION_LIST_TYPE,
        "ends": _POSITION_LIST_TYPE,
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "digest": pa.binary(), "found": _EXCERPT_TYPE}
)
_TILING_SCHEMA = pa.schema(
    {
        "excerpt": pa.binary(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def detect_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 5
) -> DataFrame:
    """Flag documents that contain an item (``item_id``, ``text``) from ``benchmark``.

    A document is contaminated if tiles of at least ``min_match`` words, in any order, cover at
    least ``min_coverage`` of an item's words. Case and punctuation are ignored.

    Returns one row per input row with ``doc_id``, ``contaminated``, ``n_items`` and ``digest``,
    plus the ``item_id``, ``coverage`` and tile ``spans`` (in code points) of the item with the
    highest coverage, breaking ties by smallest ID. For clean documents these three are null, 0 and
    an empty array. Documents and items whose text is null or shorter than ``min_match`` words never
    match. Duplicate items are counted once.
    """
    items_df = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"),
        F.col("item_id").cast("long"),
        "text",
    )
    items_df = items_df.dropna(subset="text").distinct()
    items_df = map_batches(
        items_df, partial(_tokenize_items, min_match=min_match), _ITEM_SCHEMA
    )
    items_df = materialize_as_parquet(items_df, "benchmark-items")

    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items_df)
    )
    scanned_df = map_batches(
        select_texts(docs),
        lambda batch: _extract_excerpts(batch, bloom_filter.value, min_match),
        _SCAN_SCHEMA,
    )
    scanned_df = materialize_as_parquet(
        scanned_df.select("doc_id", "digest", "found.*"), "excerpts"
    )
    candidates_df = scanned_df.filter(F.col("excerpt").isNotNull())
    matches_df = materialize_as_parquet(
        _find_best_matches(candidates_df, items_df, min_coverage, min_match), "matches"
    )

    scored_df = salted_join(candidates_df, matches_df, ["excerpt"]).unionByName(
        scanned_df.filter(F.col("excerpt").isNull()), allowMissingColumns=True
    )
    spans = F.transform(
        "tiles",
        lambda tile: F.struct(
            F.get("starts", tile["in_excerpt"]).alias("start"),
            F.get("ends", tile["in_excerpt"] + tile["words"] - 1).alias("end"),
        ),
    )
    return scored_df.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce(F.sort_array(spans), F.array()).alias("spans"),
        "digest",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents that :func:`detect_benchmark_overlap` flags as contaminated."""
    return drop_documents(
        docs,
        detect_benchmark_overlap(docs, benchmark, **options).filter("contaminated"),
    )


def _tokenize_items(batch: pa.RecordBatch, min_match: int) -> Columns:
    words = split_words(batch["text"].to_pylist())
    seed_starts, seeds = words.runs(min_match)
    return {
        "item": batch["item"],
        "item_id": batch["item_id"],
        "words": to_list_array(words.hashes.view(np.int64), words.bounds),
        "seeds": to_list_array(
            seeds.view(np.int64), np.searchsorted(seed_starts, words.bounds)
        ),
    }


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of 64-bit cells from the benchmark seeds.

    Each seed sets three bits in the cell indexed by its low bits.
    """
    seeds_df = items_df.select(F.explode("seeds").alias("seed"))
    num_cells = min(
        _MAX_BLOOM_CELLS, 1 << (_BLOOM_CELLS_PER_SEED * seeds_df.count()).bit_length()
    )
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    ]
    cell_index = F.col("seed").bitwiseAND(num_cells - 1).alias("cell")
    nonzero_cells = (
        seeds_df.groupBy(cell_index)
        .agg(F.bit_or(F.expr(" | ".join(bit_exprs))).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _extract_excerpts(
    batch: pa.RecordBatch, bloom_filter: np.ndarray, min_match: int
) -> Columns:
    """Extract each document's words covered by Bloom filter hits, with a zero token at each gap."""
    words = split_words(batch["text"].to_pylist())
    seed_starts, seeds = words.runs(min_match)
    seeds = seeds.view(np.int64)
    for shift in _BLOOM_PROBE_SHIFTS:
        hits = np.flatnonzero(
            bloom_filter[seeds & (len(bloom_filter) - 1)] >> (seeds >> shift & 63) & 1
        )
        seed_starts = seed_starts[hits]
        seeds = seeds[hits]
    offsets = np.searchsorted(seed_starts, words.bounds)
    excerpts = [None] * batch.num_rows
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        covered = np.unique(seed_starts[row_slice, None] + np.arange(min_match))
        gaps = np.flatnonzero(np.diff(covered) > 1) + 1
        tokens, starts, ends = (
            np.insert(values[covered], gaps, 0)
            for values in (words.hashes.view(np.int64), words.starts, words.ends)
        )
        excerpt_hash = xxhash.xxh3_128_digest(tokens.tobytes())
        excerpts[row] = excerpt_hash, tokens, np.unique(seeds[row_slice]), starts, ends
    return {"doc_id": batch["doc_id"], "digest": batch["digest"], "found": excerpts}


def _find_best_matches(
    candidates_df: DataFrame, items_df: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Return the match count and highest-coverage item for each distinct excerpt with a match."""
    excerpts_df = candidates_df.select("excerpt", "tokens", "seeds").dropDuplicates(
        ["excerpt"]
    )
    excerpts_df = materialize_as_parquet(excerpts_df, "distinct-excerpts")
    seeds_df = excerpts_df.select("excerpt", F.explode("seeds").alias("seed"))
    pairs_df = (
        salted_join(
            seeds_df,
            _build_seed_index(items_df, min_coverage, min_match),
            ["seed"],
            "inner",
        )
        .groupBy("excerpt", "item", "words_needed")
        .count()
        .filter(F.col("count") * min_match >= F.col("words_needed"))
    )
    pairs_df = materialize_as_parquet(
        pairs_df.select("excerpt", "item"), "seeded-pairs"
    )
    enriched_df = salted_join(pairs_df, items_df.drop("seeds"), ["item"], "inner")
    enriched_df = salted_join(
        enriched_df, excerpts_df.drop("seeds"), ["excerpt"], "inner", sized_by=pairs_df
    )
    sort_key = F.struct(
        -F.col("coverage"), F.isnull("item_id"), "item_id", "coverage", "tiles"
    )
    return (
        map_batches(
            enriched_df, partial(_compute_tilings, min_match=min_match), _TILING_SCHEMA
        )
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("excerpt")
        .agg(F.count("*").alias("n_items"), F.min(sort_key).alias("best"))
        .select("excerpt", "n_items", "best.item_id", "best.coverage", "best.tiles")
    )


def _build_seed_index(
    items_df: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Build an inverted index from seed to item, with the number of words the seeds must cover.

    An item's most frequent seeds, such as those from a question template, are pruned as long as
    they can't reach ``min_coverage`` on their own. Otherwise every document containing the
    template would be paired with every item.
    """
    postings_df = items_df.select(
        "item", F.size("words").alias("length"), F.posexplode("seeds")
    )
    postings_df = postings_df.withColumnRenamed("col", "seed")
    ranked_df = (
        salted_join(postings_df, postings_df.groupBy("seed").count(), ["seed"], "inner")
        .groupBy("item", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "pos", "seed")), False).alias(
                "seeds"
            )
        )
    )

    def prune_frequent_seeds(batch: pa.RecordBatch) -> Columns:
        indexed_seeds, words_needed = [], []
        for length, seeds in zip(
            batch["length"].to_pylist(), batch["seeds"].to_pylist()
        ):
            covered, num_pruned = set(), 0
            for seed in seeds:
                newly_covered = (
                    set(range(seed["pos"], seed["pos"] + min_match)) - covered
                )
                if (
                    seed["count"] == 1
                    or (len(covered) + len(newly_covered)) / length >= min_coverage
                ):
                    break
                covered |= newly_covered
                num_pruned += 1
            indexed_seeds.append([seed["seed"] for seed in seeds[num_pruned:]])
            words_needed.append(math.floor(min_coverage * length) - len(covered))
        return {
            "item": batch["item"],
            "seeds": indexed_seeds,
            "words_needed": words_needed,
        }

    index_df = map_batches(ranked_df, prune_frequent_seeds, _SEED_INDEX_SCHEMA)
    index_df = index_df.select(F.explode("seeds").alias("seed"), "item", "words_needed")
    return materialize_as_parquet(index_df, "seed-index")


def _compute_tilings(batch: pa.RecordBatch, min_match: int) -> Columns:
    tilings, coverages = [], []
    for row in zip(batch["words"], batch["tokens"]):
        item_tokens, excerpt_tokens = (
            scalar.values.to_numpy().view(np.uint64) for scalar in row
        )
        tilings.append(greedy_string_tiling(item_tokens, excerpt_tokens, min_match))
        coverages.append(sum(length for _, _, length in tilings[-1]) / len(item_tokens))
    key_columns = {name: batch[name] for name in ("excerpt", "item_id")}
    return {**key_columns, "coverage": coverages, "tiles": tilings}
