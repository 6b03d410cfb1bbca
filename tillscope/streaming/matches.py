"""Streaming job that matches each review to the reviewer's recent purchases."""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tillscope.analytics.lines import filter_sales_lines
from tillscope.filesystem import Location
from tillscope.functions.dates import to_day
from tillscope.functions.money import (
    checked_sum,
    line_mills,
    to_money,
    widen_to_decimal,
)
from tillscope.operators.partitioning import allow_skew_split
from tillscope.operators.timeline import TIMESTAMP_RESOLUTION, aggregate_at_offsets
from tillscope.schemas import DATE, LONG, MONEY, TIMESTAMP, build_schema
from tillscope.scratch import intermediates, materialize
from tillscope.sinks.batches import BatchTable, KeyedTable
from tillscope.streaming.job import StreamJob

# An event is either a review or the aggregate of a customer's sales at one timestamp.
_EVENT_SCHEMA = build_schema(
    customer_id=LONG, day=DATE, at=TIMESTAMP, review_id=LONG, n_lines=LONG, mills=LONG
)
MATCH_SCHEMA = build_schema(
    review_id=LONG,
    customer_id=LONG,
    n_lines=LONG,
    last_purchase=TIMESTAMP,
    amount=MONEY,
)


class ReviewPurchaseMatches(StreamJob):
    """Maintains the reviewer's sales totals over the ``lookback`` window ending at each review.

    A stream-stream join with unbounded lateness would hold both streams in state and emit every
    pair for a high-volume customer. Instead, both sides are appended to an event log, and each
    micro-batch uses running totals to recompute only the reviews on the customer-days it can
    affect. The log is partitioned by day; a batch scans it once, pruned to the relevant days.
    """

    SOURCES = ("user_purchase", "review_feed")

    def __init__(
        self,
        root: Location,
        lookback: timedelta = timedelta(hours=24),
        days_per_folder: int = 1,
    ):
        super().__init__(root)
        self.lookback = lookback
        self.events = BatchTable(root / "events", _EVENT_SCHEMA, days_per_folder)
        self.matches = KeyedTable(root / "matches", MATCH_SCHEMA, ["review_id"])

    def writer(self, purchases: DataFrame, review_feed: DataFrame) -> DataStreamWriter:
        sales = filter_sales_lines(purchases, "customer_id", "invoice_date").select(
            "customer_id", col("invoice_date").alias("at"), line_mills().alias("mills")
        )
        reviews = review_feed.select(
            "customer_id", col("posted_at").alias("at"), "review_id"
        )
        events = sales.unionByName(reviews.dropna(), allowMissingColumns=True)
        return events.writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.add(
            batch_id,
            batch_df.groupBy(
                "customer_id", to_day("at").alias("day"), "at", "review_id"
            ).agg(count("*").alias("n_lines"), checked_sum("mills").alias("mills")),
        )
        with intermediates(self.root.spark):
            self.matches.add(
                batch_id, self._matches(self._events_near(self.events.read_latest()))
            )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _events_near(self, new_events: DataFrame) -> DataFrame:
        """Materialize the reviews ``new_events`` can affect and the sales in their lookback."""
        lookback_days = ceil(self.lookback / timedelta(days=1))
        nearby_days = (
            new_events.withColumn(
                "days_later", explode(sequence(lit(-lookback_days), lit(lookback_days)))
            )
            .groupBy("customer_id", (col("day") + col("days_later")).alias("day"))
            .agg(F.max("days_later").alias("days_later"))
        )
        return materialize(
            self.events.read(days=nearby_days)
            .join(allow_skew_split(nearby_days), ["customer_id", "day"])
            .where(col("review_id").isNull() | (col("days_later") >= 0))
        )

    def _matches(self, events: DataFrame) -> DataFrame:
        is_review = col("review_id").isNotNull()
        reviews = events.where(is_review).select("review_id", "customer_id", "at")
        sales = events.where(~is_review).withColumns(
            {"last": col("at"), "mills": widen_to_decimal(col("mills"))}
        )

        def lookback_total(col_name: str) -> Column:
            return zeroifnull(f"{col_name}_until") - zeroifnull(f"{col_name}_before")

        return (
            aggregate_at_offsets(
                sales,
                reviews,
                ["customer_id"],
                folds={"n_lines": F.sum, "mills": F.sum, "last": F.max},
                offsets={
                    "before": -self.lookback - TIMESTAMP_RESOLUTION,
                    "until": timedelta(0),
                },
            )
            .select(
                "review_id",
                "customer_id",
                lookback_total("n_lines").alias("n_lines"),
                col("last_until").alias("last_purchase"),
                to_money(lookback_total("mills")).alias("amount"),
            )
            .where(col("n_lines") > 0)
        )
