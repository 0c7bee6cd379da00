"""Document schema conventions and filtering helpers shared by all corpus operators.

A document is a row with ``doc_id`` and ``text``. Null text is treated as empty. IDs may be null or
duplicated, so operators identify a document by the composite key of its ID and the ``digest`` of
its text. Other columns are not read unless an operator documents otherwise, so they can't collide
with the operator's own columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.scaling.scratch import materialize_as_parquet

# Broadcast up to this many 16-byte join keys to avoid shuffling the document text.
MAX_BROADCAST_KEYS = 1_000_000


def digest(text: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of ``text``."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def document_key(doc_id: Column, text_digest: Column) -> Column:
    """Return a 128-bit key that identifies a document, even if its ID is null."""
    return digest(F.concat_ws(":", F.hex(text_digest), doc_id.cast("long")))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null), ``digest`` and any ``extra_columns``."""
    text = F.coalesce("text", F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id, text.alias("text"), digest(text).alias("digest"), *extra_columns
    )


def sample_labelled(
    rows: DataFrame, labels: DataFrame, column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows, one per ``doc_id``, and join ``labels[column]`` as ``label``.

    IDs are sampled by hash, so the result is deterministic. Labels other than 0 and 1 are ignored,
    as are IDs with conflicting labels.
    """
    label = F.col(column).cast("int")
    sampled_labels_df = (
        labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    value_columns = [name for name in rows.columns if name != "doc_id"]
    return (
        rows.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct(*value_columns)).alias("row"))
        .select("doc_id", "label", "row.*")
    )


def drop_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose (``doc_id``, ``digest``) appears in ``rejected_df``."""
    keys = _build_join_keys(rejected_df)
    return docs if keys is None else _join_on_document_key(docs, keys, "left_anti")


def deduplicate_documents(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row for each (``doc_id``, ``digest``) in ``duplicates_df``."""
    keys = _build_join_keys(duplicates_df)
    if keys is None:
        return docs
    deduplicated_df = (
        _join_on_document_key(docs, keys, "left_semi")
        .select(_row_key(docs).alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
        .select("row.*")
    )
    return _join_on_document_key(docs, keys, "left_anti").union(deduplicated_df)


def _row_key(docs: DataFrame) -> Column:
    return document_key(docs["doc_id"], digest(F.coalesce(docs["text"], F.lit(""))))


def _build_join_keys(df: DataFrame) -> DataFrame | None:
    """Return the distinct document keys in ``df`` (broadcast if small enough), or None if empty."""
    key = document_key(F.col("doc_id"), F.col("digest")).alias("key")
    keys = materialize_as_parquet(df.select(key).distinct(), "document-keys")
    num_keys = keys.count()
    if not num_keys:
        return None
    return F.broadcast(keys) if num_keys <= MAX_BROADCAST_KEYS else keys


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return docs.join(keys, _row_key(docs) == keys["key"], how)
