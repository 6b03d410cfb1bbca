"""Streaming jobs that consume the review feed, which has at-least-once delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillscope.analytics.classifier import positive_review
from tillscope.analytics.quality import MAX_REVIEW_DELAY
from tillscope.filesystem import Location
from tillscope.functions.dates import to_day
from tillscope.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    REVIEW_MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from tillscope.sinks.batches import BatchTable
from tillscope.sources.tables import read_parquet
from tillscope.streaming.job import StreamJob, cached


class ReviewClassifier(StreamJob):
    """Classifies reviews as they arrive and appends each to a Parquet directory exactly once."""

    SOURCES = ("review_feed",)
    SCHEMA = build_schema(
        review_id=LONG, customer_id=LONG, positive_review=BOOLEAN, insert_date=STRING
    )

    def __init__(self, root: Location):
        super().__init__(root)
        self.folder = root / "clean"

    def writer(self, review_feed: DataFrame) -> DataStreamWriter:
        # Classify before deduplicating to avoid shuffling review text; the state holds only IDs.
        classified = review_feed.select(
            "review_id",
            "customer_id",
            positive_review(),
            to_day("received_at").cast(STRING).alias("insert_date"),
        )
        deduplicated = classified.dropDuplicates(["review_id"])
        return deduplicated.writeStream.format("parquet").option(
            "path", self.folder.path
        )

    def result(self) -> DataFrame:
        return read_parquet(self.root.spark, self.SCHEMA, self.folder.path)


class SentimentTrend(StreamJob):
    """Tracks the share of positive reviews over sliding whole-day windows starting each midnight.

    A review is quarantined if ``posted_at`` is null or it was received more than ``max_delay``
    after posting. Unlike a watermark, this check depends only on the review itself, so arrival
    order does not matter. Each micro-batch stores daily counts, which are summed per window.
    """

    SOURCES = ("review_feed",)

    def __init__(
        self, root: Location, days: int = 7, max_delay: timedelta = MAX_REVIEW_DELAY
    ):
        super().__init__(root)
        self.days = days
        self.max_delay = max_delay
        self.set_aside = BatchTable(root / "set_aside", REVIEW_MESSAGE_SCHEMA)
        self.daily_counts = BatchTable(
            root / "daily_counts",
            build_schema(day=DATE, n_reviews=LONG, n_positive=LONG),
        )

    def writer(self, review_feed: DataFrame) -> DataStreamWriter:
        is_on_time = col("received_at") <= col("posted_at") + lit(self.max_delay)
        flagged = review_feed.select(
            "*", positive_review(), is_on_time.eqNullSafe(True).alias("counts")
        )
        # Keep the text only for quarantined reviews to reduce shuffle size.
        pruned = flagged.withColumn(
            "review_str", when(~col("counts"), col("review_str"))
        )
        return pruned.dropDuplicates(["review_id"]).writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.set_aside.add(batch_id, batch_df.where("NOT counts"))
            self.daily_counts.add(
                batch_id,
                batch_df.where("counts")
                .groupBy(to_day("posted_at").alias("day"))
                .agg(
                    count("*").alias("n_reviews"),
                    count_if("positive_review").alias("n_positive"),
                ),
            )

    def result(self) -> DataFrame:
        window_starts = sequence(date_sub("day", self.days - 1), "day")
        return (
            self.daily_counts.read()
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start")
            .agg(
                F.sum("n_reviews").alias("n_reviews"),
                F.sum("n_positive").alias("n_positive"),
            )
            .withColumn("positive_share", col("n_positive") / col("n_reviews"))
        )
