"""Read and write WARC 1.1 web archives, deduplicating payloads with revisit records."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmill.llm.batches import BATCH_BYTES, Columns, map_partitions
from promptmill.scaling.scratch import materialize_as_parquet
from promptmill.scaling.skew import salted_join
from promptmill.sources.folder import escape_glob

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_DOUBLE_CRLF = b"\r\n\r\n"
_DECOMPRESS_CHUNK_BYTES = 16 * 1024
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_GZIP_MEMBER_SCHEMA = pa.schema({"volume": pa.int32(), "value": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "original_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    records_per_file: int = 5000,
    bytes_per_file: int = 32 * 1024 * 1024,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records. Rows that tie for that id are all responses, and null
    ids sort lowest. A missing URL or capture time (interpreted as UTC) is written as
    :data:`UNKNOWN_URL` or :data:`UNKNOWN_DATE`.

    Every part file is a ``.warc.gz`` with one gzip member per record, although Spark names it
    ``.txt``. Using Spark's writer supports any file system and makes retries safe. Files roll over
    at the latest after the record that reaches ``records_per_file`` or ``bytes_per_file``, so each
    fits in a reader's memory. The output is partitioned into ``volume=N`` subdirectories.
    """
    timestamp = (F.lit(None) if captured_at is None else captured_at).cast(
        "timestamp_ntz"
    )
    date = F.translate(F.substring(timestamp.cast("string"), 1, 19), " ", "T")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce(F.concat(date, F.lit("Z")), F.lit(UNKNOWN_DATE)).alias("date"),
    )
    dedup_key = F.unhex(F.sha2(payload, 256)).alias("key")
    records = pages.select(
        capture.alias("capture"), payload.alias("payload"), dedup_key
    )
    digests = records.select("key", "capture", F.length("payload").alias("size"))
    digests = materialize_as_parquet(digests, "payload-digests")
    originals = (
        digests.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    originals = materialize_as_parquet(originals.drop("copies"), "originals")
    records = salted_join(records, originals, ["key"], sized_by=digests).drop("key")
    # The text writer appends a separator to every row, which supplies each member's last byte.
    members = map_partitions(
        records,
        partial(_assign_volumes, bytes_per_volume=bytes_per_file),
        _GZIP_MEMBER_SCHEMA,
    )
    writer = members.select("volume", F.col("value").cast("string")).write.partitionBy(
        "volume"
    )
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the gzipped WARC files under ``input_dir``, returning one row per record.

    Each file is read by a single task. ``archive`` and ``offset`` locate the record's gzip member.
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the record's own
    payload, and ``original_id`` is the record that a revisit refers to. A corrupt archive raises
    an error.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, member in _iter_gzip_members(
                    memoryview(content.as_buffer())
                ):
                    records += [
                        {"archive": path, "offset": offset, **r}
                        for r in _parse_records(member)
                    ]
                    buffered_bytes += len(member)
                    if buffered_bytes >= BATCH_BYTES:
                        yield {
                            name: [record[name] for record in records]
                            for name in schema.names
                        }
                        records, buffered_bytes = [], 0
        yield {name: [record[name] for record in records] for name in schema.names}

    files = spark.read.load(
        escape_glob(input_dir), "binaryFile", recursiveFileLookup=True
    )
    return map_partitions(files.select("path", "content"), read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and give each revisit the payload size and digest of its original response.

    ``refers_to`` is the ``page_id`` of that response, and null for other record types. All three
    columns are null for a revisit whose response is missing from ``records``.
    """
    records = materialize_as_parquet(records.drop("payload"), "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_join(revisits, responses.distinct(), ["original_id"])
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _assign_volumes(
    batches: Iterator[pa.RecordBatch], bytes_per_volume: int
) -> Iterator[Columns]:
    """Yield a partition's gzip members without their last byte, with volumes by start offset."""
    bytes_written = 0
    for batch in batches:
        members = [_build_gzip_member(row) for row in batch.to_pylist()]
        *offsets, bytes_written = accumulate(map(len, members), initial=bytes_written)
        volumes = [offset // bytes_per_volume for offset in offsets]
        yield {"volume": volumes, "value": [member[:-1] for member in members]}


def _build_gzip_member(row: dict) -> bytes:
    """Serialize and gzip a record, ensuring that the result ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size. If that byte is nonzero, an
    empty member is appended.
    """
    member = gzip.compress(_serialize_record(**row), compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _serialize_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    digest = _payload_digest(payload)
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_headers.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def _record_id(capture: dict, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    name = f"{capture['page_id']} {capture['date']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_HEADER_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member."""
    position = 0
    while position < len(archive):
        offset = position
        parts = []
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof:
            chunk = archive[position : position + _DECOMPRESS_CHUNK_BYTES]
            if not chunk:
                raise ValueError(
                    f"The archive ends inside the gzip member at byte {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield offset, b"".join(parts)


def _parse_records(member: bytes) -> Iterator[dict]:
    """Parse the records in ``member``, splitting by Content-Length so any payload is safe."""
    position = 0
    while position < len(member):
        header_end = member.index(_DOUBLE_CRLF, position)
        version, *lines = (
            member[position:header_end].decode(errors="replace").split("\r\n")
        )
        parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
        start = header_end + len(_DOUBLE_CRLF)
        end = start + int(fields.get("content-length", -1))
        is_complete = end >= start and member.startswith(_DOUBLE_CRLF, end)
        if not (version.startswith("WARC/") and is_complete):
            raise ValueError(f"Not a whole WARC record: {version[:40]!r}")
        payload = member[start:end]
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_DOUBLE_CRLF)[2]
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "captured_at": fields.get("warc-date"),
            "original_id": fields.get("warc-refers-to"),
            "payload_bytes": len(payload),
            "payload_digest": _payload_digest(payload),
            "payload": payload,
        }
        position = end + len(_DOUBLE_CRLF)
