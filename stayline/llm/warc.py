"""Read and write WARC archives with deduplicated payloads, and resolve their revisit records."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    sha1,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stayline.llm.frames import salted_left_join, stored, with_group_aggregates
from stayline.llm.warc_records import format_record, parse_records
from stayline.sources import filesystem
from stayline.sources.scratch import scratch_scope

_RECORD_SCHEMA = pa.schema(
    {
        "capture_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.binary(),
        "original_record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_MAX_MEMBER_BYTES = (1 << 24) - 1
_BYTES_PER_BATCH = 8 << 20
_HEADER_BYTES = 512


def as_captures(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    date: datetime | None = None,
) -> DataFrame:
    """Convert pages to the input schema of `write_archives`, with `date` (default: now) as the fetch time.

    Ids must be integers. Payloads may be bytes or text, which is stored as UTF-8. A null payload is
    treated as empty. Other columns are ignored.
    """
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    header_prefix = lit(
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: "
    )
    return pages.select(
        col(id_column).cast("long").alias("capture_id"),
        make_valid_utf8(url_column).alias("url"),
        lit(timestamp).alias("date"),
        concat(header_prefix, length(payload).cast("string"))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )


@scratch_scope()
def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = 5_000,
    compression_level: int = 3,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one individually gzipped record per capture to `*.warc.gz` files in a new folder.

    Among captures sharing a payload of at least `min_revisit_bytes`, the one with the largest id becomes
    the response and the others become revisits of it. Only headers are shuffled by payload digest.
    Payloads are shuffled once, by record, so heavily duplicated pages do not cause skew.

    Each file holds at most `records_per_file` records, or fewer if average-sized records would exceed
    `file_bytes` before compression. This keeps archives of large payloads small enough for a task to read.

    Null ids sort lowest, and ties are broken by latest date and then by hash. A null URL is written as
    `about:blank`, and duplicate rows are archived once. Empty input produces archives with no records.
    """
    record_key = to_json(struct("capture_id", "url", "date", "http_headers", "digest"))
    keyed_captures = (
        captures.select("capture_id", "url", "date", "http_headers", "payload")
        .withColumns({"digest": unhex(sha1("payload")), "size": length("payload")})
        .withColumn("record", unhex(sha1(record_key)))
    )
    headers = stored(
        keyed_captures.drop("http_headers", "payload").distinct(), "warc-headers"
    )
    max_records_by_size = int(
        file_bytes / ((headers.agg(avg("size")).first()[0] or 0) + _HEADER_BYTES)
    )

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = map(format_record, batch.to_pylist())
            members = [
                _gzip_without_trailing_zero(record, compression_level)
                for record in records
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    (
        keyed_captures.dropDuplicates(["record"])
        .join(_find_revisits(headers, min_revisit_bytes), "record", "left")
        .mapInArrow(compress_records, "member binary")
        .select(col("member").cast("string"))
        .write.option(
            "maxRecordsPerFile", max(1, min(records_per_file, max_records_by_size))
        )
        .text(folder, compression="none", lineSep="\0")
    )
    filesystem.change_suffix(captures.sparkSession, folder, ".txt", ".warc.gz")


def _find_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the records to write as revisits, each with the header of its `original` response."""
    original = F.max(struct("capture_id", "date", "record", "url")).alias("original")
    duplicates = with_group_aggregates(
        headers.where(col("size") >= min_bytes),
        ["digest"],
        ["record"],
        original,
        count("*").alias("copies"),
        having=col("copies") > 1,
    )
    return duplicates.where(col("record") != col("original.record")).select(
        "record", "original"
    )


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record for Spark's text writer, omitting the trailing zero byte.

    The text writer commits files safely to any store, but appends a separator to every row. A gzip member
    ends with the high byte of its uncompressed size, which is zero below 16 MB. Using a zero byte as the
    separator restores the omitted byte, so the files are valid gzip.
    """
    chunks = (
        record[start : start + _MAX_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, level, mtime=0) for chunk in chunks)[:-1]


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read `*.warc` and `*.warc.gz` files recursively, returning one row per response or revisit record.

    Responses include the payload's computed size and base32 SHA-1, plus the `payload` itself if
    `payloads` is true. For revisits, these are null until `resolve_revisits` fills them in. Each task
    loads one file at a time, which must be under 2 GB. A corrupt archive fails the job.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _RECORD_SCHEMA
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive in (content for batch in batches for content in batch["content"]):
            for record in parse_records(archive.as_py()):
                buffer.append(record)
                buffered_bytes += record.get("payload_bytes", 0) + _HEADER_BYTES
                if buffered_bytes > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("content").mapInArrow(parse_archives, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's capture id as `refers_to`.

    `records` is the output of `read_archives`. Revisits with no matching response keep their nulls.
    """
    records = stored(records, "warc-records")
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = records.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("original_record_id"),
        col("capture_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["original_record_id"])
    revisits = records.where(col("record_type") == "revisit").drop(*payload_columns)
    resolved_revisits = salted_left_join(
        revisits, originals, ["original_record_id"], spread_by=["record_id"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


@scratch_scope()
def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 0
) -> None:
    """Rewrite the archives in `source` to `target`, deduplicating payloads with `write_archives`.

    Captures keep their dates and HTTP headers but get new WARC headers. Only responses and revisits are
    copied. A revisit whose response is missing from `source` fails the job, as its payload would be lost.
    """
    records = resolve_revisits(read_archives(spark, source))
    missing_response_error = raise_error(
        format_string("the response that %s revisits is missing", "record_id")
    )
    write_archives(
        records.withColumn("payload", coalesce("payload", missing_response_error)),
        target,
        min_revisit_bytes,
    )
