"""Main-text extraction from web pages using shallow text features (Kohlschütter et al., 2010)."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.llm.batches import Columns, lengths_to_offsets, map_batches
from promptmill.llm.html_blocks import extract_blocks
from promptmill.llm.html_examples import generate_example_pages
from promptmill.scaling.scratch import materialize_as_parquet

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")

_BLOCK_SCHEMA = pa.schema({"features": pa.list_(pa.float64()), "label": pa.float64()})
_MAIN_TEXT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_blocks": pa.int64(),
        "n_main_blocks": pa.int64(),
    }
)


@dataclass(frozen=True)
class BlockTree:
    """A decision tree applied in the same task that parses the HTML, to avoid shuffling blocks.

    A leaf uses only ``is_main``. An internal node routes a row to ``low`` if its value for
    ``feature`` is at most ``limit``, and to ``high`` otherwise.
    """

    is_main: bool = True
    feature: int = 0
    limit: float = 0.0
    low: "BlockTree | None" = None
    high: "BlockTree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict whether each block is main text, given one row of features per block."""
        predictions = np.full(len(features), self.is_main)
        if self.low:
            is_low = features[:, self.feature] <= self.limit
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def train_block_tree(labelled_pages: DataFrame, max_depth: int = 8) -> BlockTree:
    """Train a block classifier on pages with ``html`` and ``main_text`` (one line per main block).

    Nulls are treated as empty strings. If there are no training blocks, the returned tree
    classifies every block as main text.
    """

    def label_blocks(batch: pa.RecordBatch) -> Columns:
        features, labels = [], []
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            page = extract_blocks(html or "")
            main_lines = {
                " ".join(line.split()) for line in (main_text or "").split("\n")
            }
            features += list(page.features)
            labels += [float(text in main_lines) for text in page.texts]
        return {"features": features, "label": labels}

    blocks = map_batches(
        labelled_pages.select("html", "main_text"), label_blocks, _BLOCK_SCHEMA
    )
    blocks = materialize_as_parquet(blocks.hint("rebalance"), "labelled-blocks")
    if blocks.isEmpty():
        return BlockTree()
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, minInstancesPerNode=2, seed=0
    )
    model = classifier.fit(blocks.withColumn("features", array_to_vector("features")))
    return _parse_tree(map(str.strip, model.toDebugString.splitlines()[1:]))


def default_block_tree(spark: SparkSession) -> BlockTree:
    """Train the default block classifier on the built-in example pages."""
    html, main_text = zip(*generate_example_pages())
    return train_block_tree(
        spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))
    )


def extract_main_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Extract the main text of each page.

    Returns one row per input row with ``page_id``, ``url``, ``text``, ``n_chars`` and block counts.
    Blocks that ``tree`` classifies as main text are joined with newlines in page order. Character
    references are decoded, and whitespace within a block is collapsed to single spaces. The text
    is empty if ``html`` is null, is empty or has no main text. Malformed markup is parsed on a
    best-effort basis.
    """
    tree = tree or default_block_tree(pages.sparkSession)

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        parsed_pages = [
            extract_blocks(html or "") for html in batch["html"].to_pylist()
        ]
        block_counts = [len(page.texts) for page in parsed_pages]
        is_main = tree.predict(
            np.concatenate([page.features for page in parsed_pages])
        ).tolist()
        main_blocks = [
            list(compress(page.texts, is_main[start:end]))
            for page, (start, end) in zip(
                parsed_pages, pairwise(lengths_to_offsets(block_counts))
            )
        ]
        texts = ["\n".join(blocks) for blocks in main_blocks]
        counts = [list(map(len, texts)), block_counts, list(map(len, main_blocks))]
        return dict(
            zip(
                _MAIN_TEXT_SCHEMA.names,
                [batch["page_id"], batch["url"], texts, *counts],
            )
        )

    types = {"page_id": "long", "url": "string", "html": "string"}
    return map_batches(
        pages.select(*(F.col(c).cast(t) for c, t in types.items())),
        extract_batch,
        _MAIN_TEXT_SCHEMA,
    )


def _parse_tree(lines: Iterator[str]) -> BlockTree:
    """Parse a tree from ``toDebugString`` lines, PySpark's only public view of a model's nodes."""
    line = next(lines)
    if line.startswith("Predict:"):
        return BlockTree(is_main=line.endswith("1.0"))
    feature, threshold = _TREE_SPLIT_PATTERN.fullmatch(line).groups()
    low = _parse_tree(lines)
    _ = next(lines)
    high = _parse_tree(lines)
    return BlockTree(feature=int(feature), limit=float(threshold), low=low, high=high)
