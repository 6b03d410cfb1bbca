"""Writers for CSV and Parquet directories.

A directory is *complete* once it contains Spark's ``_SUCCESS`` marker, which is written only after
every task has committed.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter

from tillscope.filesystem import Location
from tillscope.sources.csv_files import CSV_DIALECT
from tillscope.sources.tables import read_parquet

# Cap the file size because Spark's reader cannot split multiline CSV files.
CSV_ROWS_PER_FILE = 1_000_000

# Entries that Spark creates in an output directory, including those from incomplete writes.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-.+|_SUCCESS|_temporary|__magic.*|\..+\.crc"
)


def write_parquet(
    rows: DataFrame, folder: Location, partition_by: str | None = None
) -> None:
    """Write ``rows`` as Parquet to a directory that must not already exist."""
    _writer_with_success_marker(rows).parquet(folder.path, partitionBy=partition_by)


def replace_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with ``rows`` and return a DataFrame that reads from it."""
    _overwrite_writer(rows, path).parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, path)


def replace_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with ``rows`` as CSV files with headers.

    All values round-trip exactly, except that empty strings are read back as null.
    """
    _overwrite_writer(rows, path).options(
        **CSV_DIALECT,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    ).csv(path)


def is_complete(folder: Location) -> bool:
    return (folder / "_SUCCESS").exists()


def require_disjoint_paths(source: Location, output: Location) -> None:
    """Raise if the paths overlap, as the job could overwrite its input or read its own output."""
    if source.overlaps(output):
        raise ValueError(f"the output {output.path} overlaps the input {source.path}")


def require_replaceable(folder: Location) -> None:
    """Raise if ``folder`` has anything but Spark output, so a mistyped path can't destroy data."""
    for name in folder.children():
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder.path} holds {name}, which no earlier run wrote there"
            )


def _writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    require_replaceable(Location(rows.sparkSession, path))
    return _writer_with_success_marker(rows).mode("overwrite")
