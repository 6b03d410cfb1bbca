"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    posexplode,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)
from pyspark.sql.types import BinaryType

from tillscope.analytics.lines import having
from tillscope.analytics.reviews import with_tokens
from tillscope.functions.dates import truncate_to_month
from tillscope.schemas import DATE, LONG, STRING, build_schema
from tillscope.session import settings
from tillscope.sinks.files import replace_parquet
from tillscope.sources.tables import read_parquet

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
# 2^15 theta-sketch entries give a standard error of 0.55% of the union in 256 KB.
THETA_PRECISION = 15
# The rank error of a percentile is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a term's count is at most 0.011% of all occurrences.
TERMS_TRACKED = 20_000

CUSTOMER_SUMMARY_SCHEMA = build_schema(
    country=STRING, month=DATE, n_lines=LONG, customers=BinaryType()
)

# Number of input partitions whose sketches are merged in one task before the final merge.
_MERGE_FAN_IN = 256


def _merge_group() -> Column:
    return floor(spark_partition_id() / _MERGE_FAN_IN).alias("merge_group")


def store_customer_summaries(purchases: DataFrame, path: str) -> None:
    """Write a line count and a HyperLogLog sketch of customer IDs per country and month."""
    summaries = (
        having(purchases, "customer_id", "invoice_date", "country")
        .groupBy("country", truncate_to_month("invoice_date").alias("month"))
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )
    # By default, a task falls back to sort-based aggregation at 128 sketches; 4096 take 64 MB.
    hash_agg_conf = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096}
    with settings(purchases.sparkSession, hash_agg_conf):
        replace_parquet(summaries, path)


def active_customers(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct customers per country, monthly and for 'all' time, from stored sketches."""
    month_label = format_string("%04d-%02d", year("month"), month("month"))
    return (
        read_parquet(spark, CUSTOMER_SUMMARY_SCHEMA, path)
        .withColumn("period", explode(array(month_label, lit("all"))))
        .groupBy("country", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def buyer_writer_overlap(purchases: DataFrame, review_feed: DataFrame) -> DataFrame:
    """Estimate the monthly number of distinct buyers, reviewers and customers who are both."""

    def select_activity(df: DataFrame, timestamp_col: str, role: str) -> DataFrame:
        return having(df, "customer_id", timestamp_col).select(
            truncate_to_month(timestamp_col).alias("activity_month"),
            col("customer_id").alias(role),
        )

    roles = ("buyers", "writers")
    return (
        select_activity(purchases, "invoice_date", "buyers")
        .unionByName(
            select_activity(review_feed, "posted_at", "writers"),
            allowMissingColumns=True,
        )
        .groupBy("activity_month", _merge_group())
        .agg(*(theta_sketch_agg(role, THETA_PRECISION).alias(role) for role in roles))
        .groupBy("activity_month")
        .agg(*(theta_union_agg(role, THETA_PRECISION).alias(role) for role in roles))
        .select(
            "activity_month",
            theta_sketch_estimate("buyers").alias("approx_buyers"),
            theta_sketch_estimate("writers").alias("approx_reviewers"),
            theta_sketch_estimate(theta_intersection(*roles)).alias("approx_both"),
        )
    )


def spend_quantiles(
    metrics: DataFrame, percentiles: Sequence[int] = range(1, 100)
) -> DataFrame:
    """Estimate percentiles of non-null ``amount_spent``. Each result is an actual input value."""
    amounts = metrics.select(col("amount_spent").alias("amount")).dropna()
    fractions = [percentile / 100 for percentile in percentiles]
    amount_as_double = col("amount").cast("double")
    estimates = (
        amounts.agg(
            approx_percentile(amount_as_double, fractions, QUANTILE_ACCURACY).alias(
                "all"
            )
        )
        .select(posexplode("all").alias("place", "estimate"))
        .select(lit(list(percentiles))[col("place")].alias("pct"), "estimate")
    )
    # The sketch's doubles lose precision beyond 15 digits, so join back to get the exact amounts.
    return (
        amounts.join(broadcast(estimates), amount_as_double == col("estimate"))
        .groupBy("pct")
        .agg(F.min("amount").alias("approx_amount"))
    )


def frequent_terms(
    reviews: DataFrame, stop_words: DataFrame, min_share: float = 0.00075
) -> DataFrame:
    """Return terms with an estimated frequency of at least ``min_share``, ignoring stop words."""
    terms = (
        with_tokens(reviews)
        .select(explode("tokens").alias("term"))
        .join(stop_words, col("term") == col("word"), "left_anti")
    )
    max_items_tracked = lit(TERMS_TRACKED)
    max_candidates = lit(int(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", "term", max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_terms = call_function("approx_top_k_estimate", "sketch", max_candidates)
    # Spark fails when merging zero sketches, so group by a constant: empty input yields no groups.
    return (
        terms.groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("n_terms"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_terms").alias("n_terms"))
        .select("n_terms", inline(top_terms))
        .where(col("count") >= col("n_terms") * min_share)
        .select(col("item").alias("term"), col("count").alias("approx_count"))
    )
