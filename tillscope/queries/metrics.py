"""Queries for the behaviour metrics and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics import dashboard, metrics
from tillscope.analytics.classifier import classify_reviews
from tillscope.queries import fragments as sql
from tillscope.sources.tables import read_table, read_tables

METRICS_VIEW = "behaviour_metrics"


def user_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and review counts per customer over the many-to-many purchase-review join."""
    purchases, reviews = read_tables(spark, data_dir, "user_purchase", "movie_review")
    return metrics.behaviour_metrics(purchases, classify_reviews(reviews))


USER_BEHAVIOUR_METRICS_SQL = f"SELECT * FROM {sql.METRICS}"


def behaviour_metrics_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full metrics for a deterministic 10% sample of customers, as a cheap preview."""
    purchases, reviews = read_tables(spark, data_dir, "user_purchase", "movie_review")
    return metrics.sampled_metrics(purchases, classify_reviews(reviews))


def customer_true_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual spend and review counts, without the metrics' join fan-out."""
    return metrics.true_totals(
        *read_tables(spark, data_dir, "user_purchase", "movie_review")
    )


CUSTOMER_TRUE_TOTALS_SQL = f"""
    SELECT customer_id, coalesce(n_lines, 0) AS n_lines,
           coalesce(amount, 0)::DECIMAL(20, 4) AS amount,
           coalesce(n_reviews, 0) AS n_reviews, coalesce(n_positive, 0) AS n_positive
    FROM (
        SELECT customer_id, count(*) AS n_lines, {sql.total()} AS amount
        FROM user_purchase GROUP BY customer_id
    ) FULL JOIN (
        SELECT customer_id, count(*) AS n_reviews, count(*) FILTER (positive) AS n_positive
        FROM {sql.REVIEWS} GROUP BY customer_id
    ) USING (customer_id)
    WHERE customer_id IS NOT NULL
"""


def country_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the metrics by purchase country and month for the dashboard filters."""
    tables = read_tables(spark, data_dir, "user_purchase", "movie_review")
    return metrics.metrics_by_country_and_month(*tables)


COUNTRY_BEHAVIOUR_METRICS_SQL = f"""
    SELECT country, date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(DISTINCT customer_id) AS n_customers, {sql.PAIR_METRICS}
    FROM user_purchase JOIN {sql.REVIEWS} USING (customer_id)
    GROUP BY ALL
"""


def _load_warehouse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse metrics as a temp view for SQL access and return the view."""
    read_table(spark, data_dir, "warehouse_metrics").createOrReplaceTempView(
        METRICS_VIEW
    )
    return spark.table(METRICS_VIEW)


def average_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's average spend per customer from the warehouse table."""
    return dashboard.average_spent(_load_warehouse_metrics(spark, data_dir))


AVERAGE_SPENT_SQL = "SELECT avg(amount_spent) AS average_spent FROM warehouse_metrics"


def spending_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse table's customers per spending bin for the dashboard."""
    return dashboard.spending_histogram(_load_warehouse_metrics(spark, data_dir))


SPENDING_HISTOGRAM_SQL = f"""
    SELECT {sql.spending_bin_sql("amount_spent")} AS spending_bin, count(*) AS count
    FROM warehouse_metrics GROUP BY ALL ORDER BY spending_bin
"""


def sentiment_by_spending_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean share of positive reviews for each spending bin."""
    return dashboard.sentiment_by_spending_bin(user_behaviour_metrics(spark, data_dir))


SENTIMENT_BY_SPENDING_BIN_SQL = f"""
    SELECT {sql.spending_bin_sql("amount_spent")} AS spending_bin, count(*) AS n_customers,
           avg(num_positive_reviews / num_reviews) AS mean_positive_share
    FROM {sql.METRICS} GROUP BY ALL
"""


def spending_bin_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by stored and recomputed spending bin to measure dashboard staleness."""
    stored_metrics = read_table(spark, data_dir, "warehouse_metrics")
    return dashboard.bin_migration(
        stored_metrics, user_behaviour_metrics(spark, data_dir)
    )


SPENDING_BIN_MIGRATION_SQL = f"""
    SELECT coalesce(s.bin, 'absent') AS stored_bin, coalesce(f.bin, 'absent') AS fresh_bin,
           count(*) AS n_customers
    FROM (SELECT customer_id, {sql.spending_bin_sql("amount_spent")} AS bin FROM warehouse_metrics) s
    FULL JOIN (SELECT customer_id, {sql.spending_bin_sql("amount_spent")} AS bin FROM {sql.METRICS}) f
    USING (customer_id)
    GROUP BY ALL
"""
