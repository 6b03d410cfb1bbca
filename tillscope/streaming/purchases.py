"""Streaming jobs that consume purchase lines and purchase files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tillscope.analytics.purchase_files import (
    REJECTED_LINE,
    judge_lines,
    rejected_lines,
)
from tillscope.filesystem import Location
from tillscope.functions.dates import truncate_to_hour
from tillscope.functions.money import line_mills, sum_as_money
from tillscope.schemas import (
    LOADED_PURCHASE_SCHEMA,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillscope.sinks.batches import BatchTable, KeyedTable
from tillscope.streaming.job import StreamJob, cached, build_upsert_writer


class HourlyRevenue(StreamJob):
    """Maintains revenue per hour and country, updating past hours when late data arrives."""

    SOURCES = ("user_purchase",)
    SCHEMA = build_schema(
        hour_start=TIMESTAMP, country=STRING, n_lines=LONG, amount=MONEY
    )

    def __init__(self, root: Location):
        super().__init__(root)
        self.hours = KeyedTable(root / "hours", self.SCHEMA, ["hour_start", "country"])

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        hourly_revenue = (
            purchases.where(col("invoice_date").isNotNull())
            .groupBy(truncate_to_hour("invoice_date").alias("hour_start"), "country")
            .agg(
                count("*").alias("n_lines"), sum_as_money(line_mills()).alias("amount")
            )
        )
        return build_upsert_writer(hourly_revenue, self.hours)

    def result(self) -> DataFrame:
        return self.hours.read()


class PurchaseFileIngest(StreamJob):
    """Ingests CSV lines, loading valid ones into a typed table and quarantining the rest."""

    SOURCES = ("purchase_csv_lines",)

    def __init__(self, root: Location):
        super().__init__(root)
        self.loaded = BatchTable(
            root / "purchases", build_schema(*LOADED_PURCHASE_SCHEMA, file_name=STRING)
        )
        self.quarantine = BatchTable(root / "quarantine", REJECTED_LINE)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return judge_lines(lines).writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.loaded.add(batch_id, batch_df.where(col("reason").isNull()))
            self.quarantine.add(batch_id, rejected_lines(batch_df))

    def result(self) -> DataFrame:
        """Return the loaded and rejected line counts and the total loaded amount per file."""
        loaded = self.loaded.read().select("file_name", line_mills().alias("mills"))
        rejected = self.quarantine.read().select("file_name", "reason")
        return (
            loaded.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                count_if(col("reason").isNull()).alias("n_loaded"),
                count("reason").alias("n_rejected"),
                sum_as_money("mills").alias("amount"),
            )
        )
