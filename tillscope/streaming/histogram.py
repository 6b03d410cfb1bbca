"""Streaming job that incrementally updates the dashboard's spending histogram."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillscope.analytics.metrics import (
    has_purchases_and_reviews,
    count_reviews_by_customer,
)
from tillscope.filesystem import Location
from tillscope.functions.money import line_mills, spending_bin, sum_or_zero, to_money
from tillscope.schemas import LONG, STRING, build_schema
from tillscope.sinks.batches import BatchTable
from tillscope.sources.tables import read_table
from tillscope.streaming.job import StreamJob, cached

_TOTAL_COLUMNS = ("n_lines", "n_priced", "mills", "n_reviews")


class LiveSpendingHistogram(StreamJob):
    """Publishes the customer count per spending bin after each micro-batch of purchases.

    Per-customer totals are kept in Spark's state store, so a batch reads state only for its own
    customers, then decrements their old bins and increments their new ones. Reviews are a static
    input: they are counted on the first run and loaded into the state with the first batch.
    """

    SOURCES = ("user_purchase",)

    def __init__(self, root: Location, reviews: DataFrame):
        super().__init__(root)
        self.reviews = reviews
        self.writers = BatchTable(
            root / "writers", build_schema(customer_id=LONG, n_reviews=LONG)
        )
        self.histograms = BatchTable(
            root / "histograms",
            build_schema(spending_bin=STRING, count=LONG),
            max_folders=None,
        )

    @classmethod
    def for_tables(cls, root: Location, data_dir: str) -> Self:
        return cls(root, read_table(root.spark, data_dir, "movie_review"))

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        self.writers.add("all", count_reviews_by_customer(self.reviews))
        purchase_deltas = purchases.dropna(subset="customer_id").select(
            "customer_id",
            lit(1).alias("n_lines"),
            line_mills().isNotNull().cast(LONG).alias("n_priced"),
            line_mills().alias("mills"),
        )
        deltas = purchase_deltas.unionByName(
            self.writers.stream_latest(), allowMissingColumns=True
        )
        totals = deltas.groupBy("customer_id").agg(
            *(sum_or_zero(c).alias(c) for c in _TOTAL_COLUMNS)
        )
        totals_and_deltas = totals.withColumn("is_total", lit(True)).unionByName(
            deltas.withColumn("is_total", lit(False))
        )
        return totals_and_deltas.writeStream.outputMode("update").foreachBatch(
            self.store
        )

    def store(self, totals_and_deltas: DataFrame, batch_id: int) -> None:
        amount = to_money(
            when(col("n_priced") > 0, col("mills")), times=col("n_reviews")
        )
        changelog = _build_changelog(totals_and_deltas).where(
            has_purchases_and_reviews()
        )
        bin_deltas = changelog.groupBy(spending_bin(amount)).agg(F.sum("change"))
        with cached(bin_deltas):
            counts = self.histograms.read_latest().union(bin_deltas)
            counts = counts.groupBy("spending_bin").agg(F.sum("count").alias("count"))
            self.histograms.add(batch_id, counts.where(col("count") > 0))

    def result(self) -> DataFrame:
        return self.histograms.read_latest().orderBy("spending_bin")


def _build_changelog(totals_and_deltas: DataFrame) -> DataFrame:
    """Return each customer's totals before (``change`` = -1) and after (+1) the batch.

    The aggregation emits only new totals, so old ones are derived by subtracting the batch deltas.
    """

    def build_change_record(delta_sign: int, change: int) -> Column:
        sign = when(col("is_total"), 1).otherwise(delta_sign)
        sums = (sum_or_zero(sign * col(name)).alias(name) for name in _TOTAL_COLUMNS)
        return struct(*sums, lit(change).alias("change"))

    records = array(
        build_change_record(delta_sign=-1, change=-1),
        build_change_record(delta_sign=0, change=1),
    )
    by_customer = totals_and_deltas.groupBy("customer_id").agg(records.alias("moves"))
    return by_customer.select(inline("moves"))
