"""Turn raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from promptmill.llm.decontamination import drop_contaminated
from promptmill.llm.near_duplicates import drop_near_duplicates
from promptmill.llm.packing import pack_documents
from promptmill.llm.quality import drop_low_quality
from promptmill.llm.secret_scan import redact_secrets
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.session import get_spark_session
from promptmill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, leaving the rest of each document intact."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the placed pieces")
    arguments = parser.parse_args()
    run(get_spark_session(), arguments.tables).write.parquet(arguments.output)
