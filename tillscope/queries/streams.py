"""Queries that replay stored tables through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.partitioning import repartition_small_input
from tillscope.queries import fragments as sql
from tillscope.scratch import new_scratch_folder
from tillscope.sources.tables import read_table
from tillscope.streaming.histogram import LiveSpendingHistogram
from tillscope.streaming.matches import ReviewPurchaseMatches
from tillscope.streaming.metrics import LiveMetrics
from tillscope.streaming.purchases import HourlyRevenue, PurchaseFileIngest
from tillscope.streaming.replay import replay
from tillscope.streaming.reviews import ReviewClassifier, SentimentTrend
from tillscope.streaming.sessions import ShoppingSessions

# Every replayed micro-batch spans all dates, so daily partitions would only add small files.
_REPLAY_LAYOUT = {"days_per_folder": 64}


def _read_purchase_lines(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read all purchase lines, selecting only ``columns``, quantity and unit price."""
    return read_table(spark, data_dir, "user_purchase").select(
        *columns, "quantity", "unit_price"
    )


def stream_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming reviews and append each to the clean output exactly once."""
    job = ReviewClassifier(new_scratch_folder(spark, "review_classifier"))
    return replay(job, read_table(spark, data_dir, "review_feed"))


STREAM_REVIEW_CLASSIFIER_SQL = f"""
    SELECT review_id, customer_id, positive AS positive_review,
           strftime(received_at, '%Y-%m-%d') AS insert_date
    FROM {sql.REVIEW_FEED}
"""


def stream_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive review share per seven-day sliding window, excluding late reviews."""
    job = SentimentTrend(new_scratch_folder(spark, "sentiment_trend"))
    return replay(job, read_table(spark, data_dir, "review_feed"))


STREAM_SENTIMENT_TREND_SQL = f"""
    SELECT posted_at::DATE - age::INTEGER AS window_start, count(*) AS n_reviews,
           count(*) FILTER (positive) AS n_positive, n_positive / n_reviews AS positive_share
    FROM (SELECT *, unnest(range(7)) AS age FROM {sql.REVIEW_FEED})
    WHERE received_at <= posted_at + INTERVAL 48 HOUR
    GROUP BY window_start
"""


def stream_purchase_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of purchase CSV lines, quarantining invalid lines rather than whole files."""
    job = PurchaseFileIngest(new_scratch_folder(spark, "file_ingest"))
    return replay(
        job, repartition_small_input(read_table(spark, data_dir, "purchase_csv_lines"))
    )


STREAM_PURCHASE_FILE_INGEST_SQL = f"""
    SELECT file_name, count(*) - count(reason) AS n_loaded, count(reason) AS n_rejected,
           {sql.total("if(reason IS NULL, quantity * unit_price, 0)")} AS amount
    FROM {sql.VALIDATED_LINES} GROUP BY file_name
"""


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by hour and country, updating past hours when late data arrives."""
    job = HourlyRevenue(new_scratch_folder(spark, "hourly_revenue"))
    return replay(job, _read_purchase_lines(spark, data_dir, "invoice_date", "country"))


STREAM_HOURLY_REVENUE_SQL = f"""
    SELECT date_trunc('hour', invoice_date) AS hour_start, country, count(*) AS n_lines,
           {sql.total()} AS amount
    FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY ALL
"""


def stream_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update customer metrics from the purchase and review streams."""
    job = LiveMetrics(new_scratch_folder(spark, "live_metrics"))
    purchases = _read_purchase_lines(spark, data_dir, "customer_id")
    return replay(job, purchases, read_table(spark, data_dir, "review_feed"))


STREAM_BEHAVIOUR_METRICS_SQL = f"""
    SELECT customer_id, {sql.PAIR_METRICS}
    FROM user_purchase JOIN {sql.REVIEW_FEED} USING (customer_id)
    GROUP BY customer_id
"""


def stream_spending_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's histogram as purchases and returns move customers between bins."""
    reviews = read_table(spark, data_dir, "movie_review")
    job = LiveSpendingHistogram(new_scratch_folder(spark, "live_histogram"), reviews)
    return replay(job, _read_purchase_lines(spark, data_dir, "customer_id"))


STREAM_SPENDING_HISTOGRAM_SQL = f"""
    SELECT {sql.spending_bin_sql("amount_spent")} AS spending_bin, count(*) AS count
    FROM {sql.METRICS} GROUP BY ALL ORDER BY spending_bin
"""


def stream_shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of purchase lines by customer."""
    job = ShoppingSessions(
        new_scratch_folder(spark, "shopping_sessions"), **_REPLAY_LAYOUT
    )
    return replay(
        job, _read_purchase_lines(spark, data_dir, "customer_id", "invoice_date")
    )


STREAM_SHOPPING_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, invoice_date - lag(invoice_date) OVER in_order > INTERVAL 30 MINUTE AS opens
        FROM user_purchase WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
        WINDOW in_order AS (PARTITION BY customer_id ORDER BY invoice_date)
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                      AS session_no
        FROM marked
    )
    SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
           count(*) AS n_lines, {sql.total()} AS amount
    FROM numbered GROUP BY customer_id, session_no
"""


def stream_review_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming review to the customer's purchases in the preceding 24 hours."""
    job = ReviewPurchaseMatches(
        new_scratch_folder(spark, "review_matches"), **_REPLAY_LAYOUT
    )
    purchases = _read_purchase_lines(spark, data_dir, "customer_id", "invoice_date")
    return replay(
        job, purchases, read_table(spark, data_dir, "review_feed").drop("review_str")
    )


STREAM_REVIEW_PURCHASE_MATCH_SQL = f"""
    SELECT review_id, customer_id, count(*) AS n_lines, max(invoice_date) AS last_purchase,
           {sql.total()} AS amount
    FROM {sql.REVIEW_FEED} JOIN user_purchase USING (customer_id)
    WHERE quantity > 0 AND invoice_date BETWEEN posted_at - INTERVAL 24 HOUR AND posted_at
    GROUP BY review_id, customer_id
"""
