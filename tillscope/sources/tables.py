"""Batch and streaming readers for the retail Parquet tables, using explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope import schemas

TABLE_SCHEMAS = {
    "user_purchase": schemas.PURCHASE_SCHEMA,
    "landed_purchase": schemas.PURCHASE_SCHEMA,
    "purchase_staging": schemas.STAGED_PURCHASE_SCHEMA,
    "purchase_csv_lines": schemas.CSV_LINE_SCHEMA,
    "movie_review": schemas.REVIEW_SCHEMA,
    "review_csv_records": schemas.CSV_RECORD_SCHEMA,
    "review_feed": schemas.REVIEW_MESSAGE_SCHEMA,
    "labelled_review": schemas.LABELLED_REVIEW_SCHEMA,
    "warehouse_metrics": schemas.METRICS_SCHEMA,
    "stop_words": schemas.STOP_WORD_SCHEMA,
    "term_weights": schemas.TERM_WEIGHT_SCHEMA,
}

# Fail the job on corrupt or missing files, regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files, directories or globs. Return an empty DataFrame if given no paths."""
    if not paths:
        return spark.range(0).limit(0).to(schema.toNullable())
    return spark.read.schema(schema).options(**STRICT_READ_OPTIONS).parquet(*paths)


def create_local_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame of known size from driver-side rows, such as per-file metadata."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored in the file or directory ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, TABLE_SCHEMAS[name], f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, schema: StructType, path: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including its subdirectories.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    reader = spark.readStream.schema(schema).options(**STRICT_READ_OPTIONS, **options)
    return reader.parquet(path, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read the directory ``<data_dir>/<name>.parquet`` as a stream."""
    return read_stream(
        spark, TABLE_SCHEMAS[name], f"{data_dir}/{name}.parquet", **options
    )
