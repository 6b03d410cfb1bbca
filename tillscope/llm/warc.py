"""Write pages to WARC archives with revisit deduplication, and read possibly corrupt archives."""

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from io import BufferedReader
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillscope.filesystem import Location
from tillscope.llm.warc_records import (
    TolerantWarcReader,
    FileSegment,
    base32_sha1,
    serialize_record,
)
from tillscope.llm.words import rebatch_by_bytes
from tillscope.operators.arrays import register_pickle_by_value
from tillscope.operators.partitioning import MEGABYTE, allow_skew_split
from tillscope.scratch import materialize
from tillscope.sources.listing import files_to_dataframe, list_files
from tillscope.task_files import new_file, open_file

PAGE_ID_FIELD = "X-Page-ID"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BYTES_PER_BATCH = 8 * MEGABYTE

_SEGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    file_bytes: int = 128 * MEGABYTE,
) -> int:
    """Write one record per ``page_id, url, html`` row to an empty folder and return the count.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest ID becomes a ``response`` record, and the others become
    ``revisit`` records that refer to it. Each record is a separate gzip member, or uncompressed if
    ``gzip_level`` is ``None``. ``date`` is the capture timestamp, e.g. ``2025-04-08T00:00:00Z``.
    A ``_SUCCESS`` marker is written on completion.

    Other columns are ignored, and empty input produces a folder with no archives. Ties on the
    largest ID are broken by the greatest URL. Null HTML is treated as empty, and HTML is never
    truncated. A null or empty URL becomes ``about:blank``; spaces and control characters in URLs
    are percent-encoded. A null ID sorts lowest and is omitted from the header. Exact duplicate
    rows produce duplicate records.
    """
    output_dir = Location(pages.sparkSession, folder)
    if output_dir.children():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.make_folder()

    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    record_counts = (
        hashed_pages.join(
            allow_skew_split(originals.drop("n_pages")), "content", "left"
        )
        # Sort deterministically so that a retried task writes identical files.
        .sortWithinPartitions("content", "page_id", "url").mapInArrow(
            partial(_write_warc_files, output_dir.uri(), date, gzip_level, file_bytes),
            "n long",
        )
    )
    n_records = record_counts.agg(F.sum("n")).first()[0] or 0
    (output_dir / "_SUCCESS").write_text("")
    return n_records


def read_warc(
    spark: SparkSession,
    folder: str,
    split_bytes: int = 256 * MEGABYTE,
    max_record_bytes: int = 1024 * MEGABYTE,
) -> DataFrame:
    """Read all files under a folder as ``file, offset, length, damage, fields, payload`` rows.

    Every input byte is accounted for. A record that passes gzip, header, length and block digest
    validation has its ``fields`` keyed by lowercase name and a null ``damage``. After a failure,
    the reader resumes at the next valid gzip member or version line and emits the skipped bytes as
    one row with the reason in ``damage``. Records larger than ``max_record_bytes`` are reported the
    same way, since they would not fit in a Spark row.

    Files larger than ``split_bytes`` are split across tasks. Empty files and folders yield no rows.
    """
    files = files_to_dataframe(spark, list_files(spark, folder))
    files = files.where("size > 0").select(col("uri").alias("file"), "size")
    split_offset = col("cut")
    splits = files.withColumn(
        "cut", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    ).withColumn("next_cut", split_offset + split_bytes)
    n_tasks = max(splits.count(), 1)

    # Align each split to the end of the last record that begins before its offset. Simply scanning
    # forward from the offset could match a record embedded in another record's payload.
    def find_split_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            stop = split["next_cut"] if split["next_cut"] < split["size"] else 0
            segments = _read_segments(
                split["file"], split["cut"], stop, max_record_bytes
            )
            end = max(
                (segment.end for segment in segments if segment.records), default=0
            )
            yield pa.RecordBatch.from_pylist([split | {"reach": end}])

    file_window = Window.partitionBy("file").orderBy(split_offset)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        splits.repartition(n_tasks)
        .mapInArrow(
            find_split_ends,
            "file string, size long, cut long, next_cut long, reach long",
        )
        .withColumn("start", coalesce(F.max("reach").over(preceding_window), lit(0)))
        .select(
            "file",
            "start",
            coalesce(lead("start").over(file_window), "size").alias("stop"),
        )
        .repartition(n_tasks)
        .mapInArrow(
            partial(_read_splits, max_record_bytes), from_arrow_schema(_SEGMENT_SCHEMA)
        )
    )


def quarantine_corrupt_segments(segments: DataFrame, log_folder: str) -> DataFrame:
    """Log the corrupt rows from ``read_warc`` to a new Parquet table and return the valid rows."""
    segments = materialize(segments)
    corrupt_segments = segments.where(col("damage").isNotNull())
    corrupt_segments.select("file", "offset", "length", "damage").write.parquet(
        log_folder
    )
    return segments.where(col("damage").isNull()).drop("damage")


def _write_warc_files(
    folder: str,
    date: str,
    gzip_level: int | None,
    file_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in rebatch_by_bytes(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (_serialize_page_record(page, date) for page in pages)
    suffix = ".warc"
    if gzip_level is not None:
        records = map(
            partial(gzip.compress, compresslevel=gzip_level, mtime=0), records
        )
        suffix += ".gz"

    partition_id = TaskContext.get().partitionId()
    for file_index, first_record in zip(count(), records):
        with new_file(
            f"{folder}/pages-{partition_id:05d}-{file_index:03d}{suffix}"
        ) as file:
            n_records, n_bytes = 1, file.write(first_record)
            while n_bytes < file_bytes and (record := next(records, None)):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(record)
        yield pa.record_batch({"n": [n_records]})


def _serialize_page_record(page: dict, date: str) -> bytes:
    def build_record_id(row: dict) -> str:
        name = repr((row["page_id"], row["url"], page["content"].hex()))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    record_id = build_record_id(page)
    original_id = build_record_id(page["original"]) if page["original"] else record_id
    fields = {
        "WARC-Type": "response" if original_id == record_id else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if original_id == record_id:
        return serialize_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _encode_target_uri(url: bytes | None) -> str:
    text = (url or b"about:blank").decode(errors="replace")
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), text)


def _read_segments(
    uri: str, start: int, stop: int, max_record_bytes: int
) -> Iterator[FileSegment]:
    if start < stop:
        with open_file(uri) as file:
            reader = TolerantWarcReader(
                BufferedReader(file, MEGABYTE), file.size(), max_record_bytes
            )
            yield from reader.stretches(start, stop)


def _read_splits(
    max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        segments = _read_segments(
            split["file"], split["start"], split["stop"], max_record_bytes
        )
        for start, end, records, error in segments:
            metadata = {
                "file": split["file"],
                "offset": start,
                "length": end - start,
                "damage": error,
            }
            contents = [
                {"fields": record.fields, "payload": record.payload()}
                for record in records
            ]
            rows += [metadata | content for content in contents or [{}]]
            n_bytes += end - start + sum(len(record.block) for record in records)
            if n_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)


register_pickle_by_value(__name__)
