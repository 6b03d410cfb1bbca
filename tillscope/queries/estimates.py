"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics import estimates
from tillscope.queries.metrics import user_behaviour_metrics
from tillscope.scratch import new_scratch_folder
from tillscope.sources.tables import read_table, read_tables


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct customers per country from stored monthly sketches."""
    path = new_scratch_folder(spark, "customer_summaries").path
    estimates.store_customer_summaries(
        read_table(spark, data_dir, "user_purchase"), path
    )
    return estimates.active_customers(spark, path)


def approx_reviewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly number of buyers, reviewers and customers who are both."""
    tables = read_tables(spark, data_dir, "user_purchase", "review_feed")
    return estimates.buyer_writer_overlap(*tables)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of customer spend, for choosing the dashboard's buckets."""
    return estimates.spend_quantiles(user_behaviour_metrics(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent review terms, as candidate keywords or additional stop words."""
    return estimates.frequent_terms(
        *read_tables(spark, data_dir, "movie_review", "stop_words")
    )
