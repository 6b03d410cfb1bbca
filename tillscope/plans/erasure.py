"""Erase customers past the retention period, whom the insert-only daily job never deletes.

Their purchase lines are anonymized so that revenue is unchanged, and their reviews and metrics are
deleted. Each dataset is a Parquet folder or a tree of them, such as a table's monthly partitions
or versions. Only folders that contain an expired customer are rewritten.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, when
from pyspark.sql.types import StructType

from tillscope.analytics.lines import filter_dated_customer_lines
from tillscope.filesystem import Location
from tillscope.functions.dates import to_day
from tillscope.functions.parsing import parse_customer_id
from tillscope.scratch import materialize, make_unique_name
from tillscope.sinks.files import replace_parquet, require_replaceable, write_parquet
from tillscope.sources.listing import list_files
from tillscope.sources.tables import STRICT_READ_OPTIONS

RETENTION_DAYS = 365

_log = logging.getLogger(__name__)


def erase_inactive_customers(
    spark: SparkSession,
    purchases: str,
    reviews: str,
    metrics: str,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Erase customers whose last dated line is over ``retention_days`` old and return their count.

    All new folder contents are first written to a write-ahead journal next to ``purchases``, then
    copied over the originals. If a run is interrupted, the next one replays the journal. No other
    job may access the datasets in the meantime.
    """
    journal = Location(spark, f"{purchases.rstrip('/')}_erasure")
    for attempt in (journal / name for name in journal.children()):
        if (attempt / "plan").exists() and not (attempt / "done").exists():
            _apply_journal(attempt, known_schemas={})
            _log.warning(
                "finished an earlier erasure; %s is no longer needed", attempt.path
            )

    customer_id = col("customer_id")
    lines = _ErasureTarget(spark, purchases, customer_id, _anonymize_expired_rows)
    other_targets = [
        _ErasureTarget(
            spark, reviews, parse_customer_id(col("cid")), _delete_expired_rows
        ),
        _ErasureTarget(spark, metrics, customer_id, _delete_expired_rows),
    ]
    observation = Observation()
    expired = materialize(
        filter_dated_customer_lines(lines.rows)
        .groupBy(col("customer_id").alias("expired_id"))
        .agg(F.max(to_day("invoice_date")).alias("last_day"))
        .where(col("last_day") < run_date - timedelta(days=retention_days))
        .drop("last_day")
        .observe(observation, count("*").alias("n_expired"))
    )
    if n_expired := observation.get["n_expired"]:
        rewrites = list(_plan_rewrites(lines, other_targets, expired))
        with journal.temporary_child(
            make_unique_name("attempt"), keep_on_failure=True
        ) as attempt:
            for index, (_, rows) in enumerate(rewrites):
                write_parquet(rows, attempt / str(index))
            (attempt / "draft").write_text(
                json.dumps([folder for folder, _ in rewrites])
            )
            (attempt / "draft").move_to(attempt / "plan")
            _apply_journal(attempt, {folder: rows.schema for folder, rows in rewrites})
    return n_expired


class _ErasureTarget:
    """A dataset with its customer ID expression and the function that erases customers from it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customer: Column,
        erase: Callable[[DataFrame, DataFrame, Column], DataFrame],
    ):
        for file in list_files(spark, path):
            if file.is_hidden:
                raise ValueError(
                    f"{file.uri} is hidden from Spark, so it would escape the erasure"
                )
        self.root = Location(spark, path)
        self.rows = _read(spark, path)
        self.customer = customer
        self.erase = erase
        self.folders = {
            unquote(file.rpartition("/")[0]) for file in self.rows.inputFiles()
        }

    def rows_in(self, folder: str) -> DataFrame:
        """Return all rows in ``folder``, using that folder's own schema."""
        is_whole_dataset = len(self.folders) == 1 and self.root.is_folder()
        return self.rows if is_whole_dataset else _read(self.root.spark, folder)


def _plan_rewrites(
    lines: _ErasureTarget, other_targets: Sequence[_ErasureTarget], expired: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each folder to rewrite with its new rows. ``expired`` must not be empty."""
    if len(lines.folders) == 1:
        # Every expired customer has purchase lines, so a single purchase folder needs no scan.
        affected = [
            *_find_affected_folders(other_targets, expired),
            (lines, *lines.folders),
        ]
    else:
        affected = _find_affected_folders([*other_targets, lines], expired)
    for target, folder in affected:
        require_replaceable(Location(expired.sparkSession, folder))
        is_expired = target.customer == col("expired_id")
        yield folder, target.erase(target.rows_in(folder), expired, is_expired)


def _find_affected_folders(
    targets: Sequence[_ErasureTarget], expired: DataFrame
) -> list[tuple[_ErasureTarget, str]]:
    """Find the folders that contain an expired customer in a single pass over all ``targets``."""
    parent_folder = regexp_replace("_metadata.file_path", r"/[^/]+\z", "")
    customer_locations = (
        target.rows.select(lit(index), parent_folder, target.customer)
        for index, target in enumerate(targets)
    )
    affected = (
        reduce(DataFrame.union, customer_locations)
        .toDF("number", "folder", "expired_id")
        .join(expired, "expired_id", "semi")
        .select("number", "folder")
        .distinct()
    )
    return [
        (targets[index], unquote(folder))
        for index, folder in sorted(affected.collect())
    ]


def _delete_expired_rows(
    rows: DataFrame, expired: DataFrame, is_expired: Column
) -> DataFrame:
    return rows.join(expired, is_expired, "anti")


def _anonymize_expired_rows(
    lines: DataFrame, expired: DataFrame, is_expired: Column
) -> DataFrame:
    retained_id = when(col("expired_id").isNull(), col("customer_id"))
    anonymized = lines.join(expired, is_expired, "left").withColumn(
        "customer_id", retained_id
    )
    return anonymized.drop("expired_id")


def _apply_journal(attempt: Location, known_schemas: Mapping[str, StructType]) -> None:
    for index, folder in enumerate(json.loads((attempt / "plan").read_text())):
        rows = _read(
            attempt.spark, (attempt / str(index)).path, known_schemas.get(folder)
        )
        replace_parquet(rows, folder)
    (attempt / "done").write_text("")


def _read(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files under ``path``. Without ``schema``, inference first reads every footer."""
    reader = spark.read.options(**STRICT_READ_OPTIONS)
    return reader.load(
        path, "parquet", schema, recursiveFileLookup=True, mergeSchema=True
    )
