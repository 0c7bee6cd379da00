"""Read CSV files as *documents*: bounded-size blocks of text with a header and complete records.

A small file is a single document. Spark's CSV reader would read a large file in one task because
of multiline fields, so large files are read line by line in parallel and regrouped into documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.sources.csv_chunks import chunk_lines, chunk_texts, chunks_to_documents
from promptmill.sources.folder import (
    UNLIMITED_FILE_AGE_OPTIONS,
    Folder,
    few_listing_tasks,
    escape_glob,
)

# Uncompressed files up to this many bytes are read as a single document.
WHOLE_FILE_SETTING = "spark.promptmill.maxWholeCsvBytes"
DEFAULT_MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
_CHUNKS_PER_WHOLE_FILE = 64
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_BYTES_PER_TASK = 64 * 1024 * 1024


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory recursively, as rows of ``source_file`` and ``csv_text``."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"No CSV file or folder at {path}")
    paths = [escape_glob(folder.path)]
    with few_listing_tasks(spark):
        listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        scanned_files = _select_file_metadata(listing, folder).coalesce(
            spark.sparkContext.defaultParallelism
        )
        documents = _read_files(folder, paths, scanned_files)
    # Spark's scans skip zero-byte files, but they still need to be reported.
    listed_files = _listed_uris(listing).select(_source_file("value", folder))
    empty_files = listed_files.join(
        scanned_files, "source_file", "left_anti"
    ).withColumn("csv_text", F.lit(""))
    return documents.union(empty_files.hint("rebalance"))


def split_large_texts(files: DataFrame) -> DataFrame:
    """Convert rows holding a whole file in ``csv_text`` to documents, splitting large files."""
    max_bytes = _whole_file_limit(files.sparkSession)
    is_large = F.octet_length("csv_text") > max_bytes
    if files.filter(is_large).isEmpty():
        return files
    file_key = F.struct(*files.drop("csv_text").columns).alias("file")
    chunks = chunk_texts(
        files.filter(is_large).select(file_key, "csv_text"), _chunk_size(max_bytes)
    )
    return files.filter(~is_large).unionByName(
        chunks_to_documents(chunks).select("file.*", "csv_text")
    )


def watch_folder(spark: SparkSession, path: str, max_files_per_batch: int) -> DataFrame:
    """Return a stream with the ``source_file`` and ``length`` of each new non-empty file."""
    with few_listing_tasks(spark):
        listing = (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .load(
                path, maxFilesPerTrigger=max_files_per_batch, recursiveFileLookup=True
            )
        )
    return _select_file_metadata(listing, Folder(spark, path))


def read_new_files(batch_df: DataFrame, path: str) -> DataFrame:
    """Like :func:`read_documents`, but for the files in a :func:`watch_folder` micro-batch."""
    folder = Folder(batch_df.sparkSession, path)
    # Deduplicate, because Spark lists a batch's other files twice if one name contains "[" or "*".
    paths = {
        escape_glob(f"{folder.path}/{row.source_file}") for row in batch_df.collect()
    }
    return _read_files(folder, sorted(paths), batch_df)


def _read_files(folder: Folder, paths: list[str], files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    max_bytes = _whole_file_limit(spark)

    def may_be_large(name_col: str, size_col: str) -> Column:
        return (F.col(size_col) > max_bytes) | F.col(name_col).rlike(
            _COMPRESSED_FILE_PATTERN
        )

    any_large = F.bool_or(may_be_large("source_file", "length"))
    has_large, total_bytes = files.agg(any_large, F.sum("length")).first()
    is_large = may_be_large("_metadata.file_name", "_metadata.file_size")
    # By default Spark packs only a few dozen files per task, which yields many small output files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // _BYTES_PER_TASK
    )
    documents = (
        spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        .filter(~is_large)
        .select(
            _source_file("_metadata.file_path", folder),
            F.col("value").alias("csv_text"),
        )
        .coalesce(num_partitions)
    )
    if not has_large:
        return documents
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    chunks = chunk_lines(lines, _chunk_size(max_bytes))
    # A compressed file may contain no lines, so prepend an empty sentinel chunk to every file.
    sentinel_chunks = files.filter(may_be_large("source_file", "length")).selectExpr(
        "source_file", "struct(-1L AS block, 0L AS number)", "''"
    )
    chunks = chunks.withColumn("file", _source_file("file", folder)).union(
        sentinel_chunks.distinct()
    )
    return documents.union(chunks_to_documents(chunks))


def _whole_file_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_MAX_WHOLE_FILE_BYTES)))


def _chunk_size(whole_file_limit: int) -> int:
    return max(1, whole_file_limit // _CHUNKS_PER_WHOLE_FILE)


def _listed_uris(listing: DataFrame) -> DataFrame:
    """Return a scan's input file URIs as a ``value`` column, without copying them to Python."""
    spark = listing.sparkSession
    jvm = listing.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark)


def _select_file_metadata(listing: DataFrame, folder: Folder) -> DataFrame:
    return listing.select(_source_file("_metadata.file_path", folder), "length")


def _source_file(uri: Column | str, folder: Folder) -> Column:
    """Return the decoded path of ``uri`` relative to ``folder``."""
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{folder.depth()}}}/"
    encoded_path = F.regexp_replace(uri, prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "source_file"
    )
