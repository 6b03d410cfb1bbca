"""Recursive file listing that includes the hidden files Spark skips.

Spark silently ignores all names that start with ``_`` or ``.``. This module excludes only the
metadata and temporary files that writers create alongside their data.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode

from tillscope.filesystem import DirectoryEntry, Location
from tillscope.scratch import new_scratch_folder
from tillscope.sources.tables import STRICT_READ_OPTIONS
from tillscope.task_files import UNFINISHED_SUFFIX, copy_file

# Markers, checksums and temp files from Spark, Hadoop and Parquet, plus ``task_files`` temp files.
_NON_DATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_metadata|_common_metadata|__magic.*|\.spark-staging-.+"
    rf"|\..+\.crc|.+\._COPYING_|\..+{re.escape(UNFINISHED_SUFFIX)}"
)
_GLOB_CHARACTER = r"[*?\[\]{}\\]"
_FILE_LISTING_SCHEMA = pa.schema(
    {"relative_path": pa.string(), "uri": pa.string(), "size": pa.int64()}
)


class FileInfo(NamedTuple):
    relative_path: str
    uri: str
    size: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark would skip the file because of its name or a parent directory's name."""
        return any(name[0] in "_." for name in self.relative_path.split("/"))


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list the files under a directory, sorted by relative path.

    ``path`` may also be a file or a glob; paths are then relative to the last non-glob directory.
    """
    location = Location(spark, path)
    if location.is_folder():
        base, entries = location, location.entries()
    elif entries := location.entries() if location.exists() else location.matches():
        base = Location(spark, re.split(_GLOB_CHARACTER, path)[0] + "x").parent()
    else:
        raise FileNotFoundError(f"there is nothing at {path}")
    prefix_len = len(_uri_to_path(base.uri())) + 1
    return sorted(
        FileInfo(_uri_to_path(entry.uri)[prefix_len:], entry.uri, entry.size)
        for entry in _walk(entries)
    )


def files_to_dataframe(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files], _FILE_LISTING_SCHEMA)
    )


class FileSet:
    """The files that ``list_files`` finds at a path, prepared for Spark's built-in readers.

    Spark has no option to read hidden files, so executors first copy them to scratch storage under
    non-hidden names.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = list_files(spark, path)
        hidden_files = {
            file for file in self.files if file.uri.rpartition("/")[2][0] in "_."
        }
        if not self.files:
            self._parts = [([], 0)]
        elif Location(spark, path).is_folder() and not any(
            file.is_hidden for file in self.files
        ):
            self._parts = [([path], _base_path_length(self.files[0]))]
        else:
            groups = (
                [file for file in self.files if file not in hidden_files],
                self._copied(hidden_files),
            )
            self._parts = [
                (
                    [unquote(file.uri) for file in files],
                    _base_path_length(files[0]) if files else 0,
                )
                for files in groups
            ]

    def scan(self, reader: DataFrameReader, *columns: Column | str) -> DataFrame:
        """Read all files and select ``relative_path`` and ``columns``, which may use ``_metadata``."""
        reader = reader.options(**STRICT_READ_OPTIONS, recursiveFileLookup=True)
        encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
        decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        path_cols = (decoded_path, regexp_replace(decoded_path, r"/[^/]+\z", ""))
        scans = (
            reader.load(
                [re.sub(_GLOB_CHARACTER, r"\\\g<0>", path) for path in paths]
            ).select(
                substr(path_col, lit(prefix_len + 1)).alias("relative_path"), *columns
            )
            for (paths, prefix_len), path_col in zip(self._parts, path_cols)
            if paths or not self.files
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans
        )

    def _copied(self, hidden_files: set[FileInfo]) -> list[FileInfo]:
        """Copy each file to a staging directory named after its path; return those directories."""
        staging_uri = new_scratch_folder(self.spark, "unhidden").uri()
        folders = [
            file._replace(uri=f"{staging_uri}/{quote(file.relative_path)}")
            for file in hidden_files
        ]
        uri_pairs = [
            (file.uri, f"{folder.uri}/copy{folder.uri.rpartition('/')[2]}")
            for file, folder in zip(hidden_files, folders, strict=True)
        ]

        def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    copy_file(*uri_pairs[index])
                yield batch

        self.spark.range(len(uri_pairs)).mapInArrow(copy_files, "id long").count()
        return folders


def _walk(entries: list[DirectoryEntry]) -> Iterator[DirectoryEntry]:
    for entry in entries:
        if not _NON_DATA_FILE_PATTERN.fullmatch(entry.name):
            yield from _walk(entry.folder.entries()) if entry.folder else [entry]


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _base_path_length(file: FileInfo) -> int:
    return len(_uri_to_path(file.uri)) - len(file.relative_path)
