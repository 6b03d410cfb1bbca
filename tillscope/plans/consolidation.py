"""Consolidate CSV exports with different headers into one table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.filesystem import Location
from tillscope.sinks.files import replace_parquet, require_disjoint_paths
from tillscope.sources.csv_files import HeaderedFiles
from tillscope.sources.tables import create_local_dataframe


def consolidate_exports(
    spark: SparkSession, input_path: str, output_path: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``output_path`` with ``file_name`` and the string ``columns`` of every record.

    Columns are resolved from each file's header, ignoring case, order and extra columns. Files
    missing a requested column are skipped and returned with their ``missing_columns``.
    """
    require_disjoint_paths(Location(spark, input_path), Location(spark, output_path))
    records, rejected_files = HeaderedFiles(spark, input_path).select(columns)
    replace_parquet(records, output_path)
    return create_local_dataframe(
        spark, "file_name string, missing_columns array<string>", rejected_files.items()
    )
