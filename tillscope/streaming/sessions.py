"""Streaming job that sessionizes purchase lines."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from tillscope.analytics.lines import filter_dated_customer_lines
from tillscope.filesystem import Location
from tillscope.functions.dates import to_day, truncate_to_day
from tillscope.functions.money import line_mills, sum_or_zero, to_money
from tillscope.schemas import DATE, LONG, TIMESTAMP, build_schema
from tillscope.sinks.batches import KeyedTable
from tillscope.streaming.job import StreamJob, cached

_PARTIAL_SESSION_SCHEMA = build_schema(
    session_start=TIMESTAMP, session_end=TIMESTAMP, n_lines=LONG, mills=LONG
)
_CUSTOMER_DAY_KEYS = ["customer_id", "day"]


class ShoppingSessions(StreamJob):
    """Groups each customer's lines into sessions, split by inactivity longer than ``gap``.

    Spark's session windows need a watermark to emit output, and a watermark would drop a late
    line that merges two old sessions. Instead, the sessions table serves as the state. It is keyed
    by customer and day, so a micro-batch reads and rewrites only the days it contains, regardless
    of lateness or session length. Sessions that span midnight are merged on read.
    """

    SOURCES = ("user_purchase",)

    def __init__(
        self,
        root: Location,
        gap: timedelta = timedelta(minutes=30),
        days_per_folder: int = 1,
    ):
        super().__init__(root)
        self.gap = gap
        self.sessions = KeyedTable(
            root / "sessions",
            build_schema(
                customer_id=LONG, day=DATE, sessions=ArrayType(_PARTIAL_SESSION_SCHEMA)
            ),
            keys=_CUSTOMER_DAY_KEYS,
            days_per_folder=days_per_folder,
        )

    def writer(self, purchases: DataFrame) -> DataStreamWriter:
        return filter_dated_customer_lines(purchases).writeStream.foreachBatch(
            self.store
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = self._fragments(batch_df)
        with cached(partial_sessions):
            existing = self.sessions.lookup(partial_sessions).select(
                *_CUSTOMER_DAY_KEYS, inline("sessions")
            )
            merged = self._joined(
                partial_sessions.unionByName(existing), _CUSTOMER_DAY_KEYS
            )
            daily_sessions = collect_list(struct(*_PARTIAL_SESSION_SCHEMA.names)).alias(
                "sessions"
            )
            self.sessions.add(
                batch_id, merged.groupBy(*_CUSTOMER_DAY_KEYS).agg(daily_sessions)
            )

    def result(self) -> DataFrame:
        partial_sessions = self.sessions.read().select(
            "customer_id", inline("sessions")
        )
        sessions = self._joined(partial_sessions, ["customer_id"])
        return sessions.withColumn("amount", to_money(col("mills"))).drop("mills")

    def _fragments(self, lines: DataFrame) -> DataFrame:
        """Pre-aggregate lines into partial sessions per customer and ``gap``-sized time bucket.

        A session boundary cannot fall within a bucket. Bucketing bounds each customer's row count
        by the time range covered before the rows are sorted in a single window partition.
        """
        time_of_day = col("invoice_date") - truncate_to_day("invoice_date")
        time_bucket = call_function("div", time_of_day, lit(self.gap))
        return (
            lines.groupBy(
                "customer_id", to_day("invoice_date").alias("day"), time_bucket
            )
            .agg(
                F.min("invoice_date").alias("session_start"),
                F.max("invoice_date").alias("session_end"),
                count("*").alias("n_lines"),
                sum_or_zero(line_mills()).alias("mills"),
            )
            .select(*_CUSTOMER_DAY_KEYS, *_PARTIAL_SESSION_SCHEMA.names)
        )

    def _joined(self, partial_sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge each key's partial sessions that overlap or are at most ``gap`` apart."""
        window = Window.partitionBy(*keys).orderBy("session_start")
        max_prior_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = max_prior_end.isNull() | (
            col("session_start") > max_prior_end + lit(self.gap)
        )
        return (
            partial_sessions.withColumn(
                "opening", when(is_new_session, col("session_start"))
            )
            .withColumn("session_start", F.max("opening").over(window))
            .groupBy(*keys, "session_start")
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("n_lines").alias("n_lines"),
                sum_or_zero("mills").alias("mills"),
            )
        )
