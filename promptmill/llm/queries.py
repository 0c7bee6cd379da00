"""Named queries that run the corpus operators over a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.llm.capture_index import build_capture_index
from promptmill.llm.decontamination import detect_benchmark_overlap
from promptmill.llm.lm_scoring import cross_entropy_difference
from promptmill.llm.main_text import extract_main_text
from promptmill.llm.near_duplicates import cluster_near_duplicates
from promptmill.llm.packing import assign_sequences, chunk_documents
from promptmill.llm.quality import score_quality
from promptmill.llm.secret_scan import BASE_SECRET_PATTERNS, find_secrets
from promptmill.llm.toxicity import score_toxicity, train_toxicity_model
from promptmill.llm.vector_search import quantize, top_inner_products
from promptmill.llm.warc import read_archives, resolve_revisits, write_archives
from promptmill.scaling.scratch import create_scratch_dir
from promptmill.sources.tables import read_table

# Brute-force DuckDB reference implementation of nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, tables_dir, "documents")).drop(
        "digest"
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(
        read_table(spark, tables_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk the documents and assign each chunk a position in a 2048-token sequence."""
    chunks = chunk_documents(read_table(spark, tables_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five inner products for each embedding whose id is divisible by 50."""
    vector = quantize(F.col("embedding")).alias("vector")
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, with high-quality documents as target."""
    positive_labels = read_table(spark, tables_dir, "labels").filter(
        F.col("quality") == 1
    )
    return cross_entropy_difference(
        read_table(spark, tables_dir, "documents"), positive_labels
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, tables_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(
        docs, read_table(spark, tables_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether, and by how much, each document overlaps a benchmark item."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return detect_benchmark_overlap(docs, benchmark).drop("spans", "digest")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of good quality and its ``keep`` flag."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).drop("digest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the web pages to WARC archives, read them back and index their records."""
    warc_dir = f"{create_scratch_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, tables_dir, "pages"), warc_dir)
    records = resolve_revisits(read_archives(spark, warc_dir, payloads=False))
    metadata_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    index = build_capture_index(records.select(*metadata_cols, "url", "captured_at"))
    return index.drop("url", "captured_at")
