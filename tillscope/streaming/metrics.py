"""Streaming job that incrementally updates the customer metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillscope.analytics.classifier import positive_review
from tillscope.analytics.metrics import (
    aggregate_by_customer,
    metrics_from_totals,
    get_purchase_contributions,
    get_review_contributions,
)
from tillscope.filesystem import Location
from tillscope.schemas import METRICS_SCHEMA
from tillscope.sinks.batches import KeyedTable
from tillscope.streaming.job import StreamJob, build_upsert_writer


class LiveMetrics(StreamJob):
    """Maintains the customer metrics from the purchase stream and the review feed.

    There is no stream-stream join. Both streams are aggregated into one row of totals per
    customer, so no purchase lines are held in state and arrival order does not matter.
    """

    SOURCES = ("user_purchase", "review_feed")

    def __init__(self, root: Location):
        super().__init__(root)
        self.metrics = KeyedTable(root / "metrics", METRICS_SCHEMA, ["customer_id"])

    def writer(self, purchases: DataFrame, review_feed: DataFrame) -> DataStreamWriter:
        reviews = review_feed.select("review_id", "customer_id", positive_review())
        totals = aggregate_by_customer(
            get_purchase_contributions(purchases),
            get_review_contributions(
                reviews.dropDuplicates(["review_id"]), col("customer_id")
            ),
        )
        return build_upsert_writer(metrics_from_totals(totals), self.metrics)

    def result(self) -> DataFrame:
        return self.metrics.read()
