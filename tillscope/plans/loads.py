"""Daily purchase loads, and the month-partitioned purchase table that they are appended to."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillscope.filesystem import Location
from tillscope.functions.dates import to_day, truncate_to_month
from tillscope.functions.money import line_mills, sum_as_money
from tillscope.plans.bulk_load import with_invoice_date
from tillscope.schemas import DATE, PURCHASE_SCHEMA, STRING, build_schema
from tillscope.session import settings
from tillscope.sources.tables import read_parquet

_HISTORY_LOAD_LABEL = "history"
_STORED_PURCHASE_SCHEMA = build_schema(
    *PURCHASE_SCHEMA, invoice_month=DATE, load=STRING
)

# With one open writer per month, a task can stream rows out without buffering and sorting them.
# A task that sees more months than this limit falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}


def iter_daily_loads(staging: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``load_date`` in ascending order with its lines. Only the dates are collected."""
    for (load_date,) in sorted(staging.select("load_date").distinct().collect()):
        yield load_date, staging.where(col("load_date") == load_date)


class PurchaseHistory:
    """All purchase lines, partitioned as ``invoice_month=<month>/load=<load>`` under ``root``.

    Each load writes only to its own partitions. Late-arriving lines therefore land in their invoice
    month without rewriting existing files, and rerunning a load overwrites its previous attempt.
    """

    def __init__(self, root: Location):
        self.root = root

    def import_history(self, purchases: DataFrame) -> None:
        """Backfill the lines that predate the first daily load, without a shuffle."""
        self._write(_with_month(purchases), _HISTORY_LOAD_LABEL)

    def append_load(self, load_date: date, lines: DataFrame) -> None:
        """Parse the string invoice dates of one load and write its lines."""
        # Rebalance to get one file per month of late-arriving lines and split the current month.
        by_month = _with_month(with_invoice_date(lines)).hint(
            "rebalance", "invoice_month"
        )
        self._write(by_month, load_date.isoformat())

    def read(self) -> DataFrame:
        """Read all lines. Filtering on ``invoice_month`` enables partition pruning."""
        return read_parquet(self.root.spark, _STORED_PURCHASE_SCHEMA, self.root.path)

    def daily_summary(self) -> DataFrame:
        """Return each invoice day's line count, count added by daily loads and total amount."""
        return (
            self.read()
            .groupBy(to_day("invoice_date").alias("invoice_day"))
            .agg(
                count("*").alias("n_lines"),
                count_if(col("load") != _HISTORY_LOAD_LABEL).alias("n_added"),
                sum_as_money(line_mills()).alias("amount"),
            )
        )

    def _write(self, lines: DataFrame, load_label: str) -> None:
        with settings(lines.sparkSession, _CONCURRENT_WRITERS_CONF):
            (
                lines.withColumn("load", lit(load_label))
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(
                    self.root.path,
                    mode="overwrite",
                    partitionBy=["invoice_month", "load"],
                )
            )


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.select(
        *PURCHASE_SCHEMA.names, truncate_to_month("invoice_date").alias("invoice_month")
    )
