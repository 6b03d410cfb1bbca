"""The warehouse's working copy of the files under a lake prefix."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tillscope.filesystem import Location
from tillscope.schemas import INT, LONG, STRING, build_schema
from tillscope.sinks.files import replace_parquet, require_disjoint_paths
from tillscope.sources.listing import FileSet, files_to_dataframe
from tillscope.sources.tables import read_parquet
from tillscope.sources.text_files import read_lines

# Sort a file's rows by ``split_start, position`` to reconstruct its content.
COPIED_LINE_SCHEMA = build_schema(
    relative_path=STRING,
    split_start=LONG,
    position=LONG,
    content=STRING,
    line_feeds=INT,
)

_BYTE_ORDER_MARK = "\ufeff"
_PARQUET_SIGNATURE = b"PAR1"


def refresh_working_copy(
    spark: SparkSession, lake_root: str, prefix: str, destination: str
) -> DataFrame:
    """Overwrite ``destination`` with a Parquet table of all files under ``prefix`` and return it.

    Parquet files are copied as typed rows and other files as text lines, each with its source
    ``relative_path``. No file is skipped based on its name, and an unreadable file fails the
    refresh. As in an object store, a prefix with no files is treated as empty, not as an error.
    """
    lake = Location(spark, lake_root)
    if not lake.exists():
        raise FileNotFoundError(f"there is no lake at {lake_root}")
    source = lake / prefix
    require_disjoint_paths(source, Location(spark, destination))
    if not source.exists():
        return replace_parquet(read_parquet(spark, COPIED_LINE_SCHEMA), destination)

    files = FileSet(spark, source.path)
    if not _is_parquet(files):
        return replace_parquet(_read_as_lines(files), destination)
    for file in files.files:
        if not file.size:
            raise ValueError(f"{file.relative_path} is empty, so it is no Parquet file")
    reader = spark.read.format("parquet").option("mergeSchema", True)
    return replace_parquet(files.scan(reader, "*"), destination)


def list_working_copy(spark: SparkSession, destination: str) -> DataFrame:
    """List the copied files with stored row counts (Parquet) or line feed and byte counts (text)."""
    stored = spark.read.parquet(destination)
    by_file = stored.groupBy("relative_path")
    if stored.columns != COPIED_LINE_SCHEMA.names:
        return by_file.agg(count("*").alias("n_rows"))
    return by_file.agg(
        F.sum("line_feeds").alias("n_lines"),
        F.sum(octet_length("content") + col("line_feeds")).alias("n_bytes"),
    )


def _is_parquet(files: FileSet) -> bool:
    return any(file.relative_path.endswith(".parquet") for file in files.files) or any(
        Location(files.spark, unquote(file.uri)).starts_with(_PARQUET_SIGNATURE)
        for file in files.files[:1]
    )


def _read_as_lines(files: FileSet) -> DataFrame:
    """Return one row per line, counted with one line feed, plus a leading adjustment row per file.

    The reader strips the byte order mark and does not report whether the last line was terminated.
    Both are inferred from the difference between the bytes read and the file size, and recorded in
    the adjustment row. That row also preserves empty files in the copy.
    """
    lines = read_lines(files)
    bytes_read = lines.groupBy("relative_path").agg(
        F.sum(octet_length("content") + 1).alias("read")
    )
    size_diff = col("read") - col("size")
    bom_size = len(_BYTE_ORDER_MARK.encode())
    adjustment_rows = files_to_dataframe(files.spark, files.files).join(
        bytes_read, "relative_path", "left"
    )
    adjustment_rows = adjustment_rows.select(
        "relative_path",
        lit(-1),
        lit(0),
        when(size_diff.isin(-bom_size, 1 - bom_size), _BYTE_ORDER_MARK).otherwise(""),
        when(size_diff.isin(1, 1 - bom_size), -1).otherwise(0),
    )
    position = monotonically_increasing_id()
    line_rows = lines.select(
        "relative_path", "split_start", position, "content", lit(1)
    )
    return line_rows.union(adjustment_rows).toDF(*COPIED_LINE_SCHEMA.names)
