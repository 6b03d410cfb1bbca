"""Per-customer behaviour metrics: amount spent, positive review count and total review count.

The metrics are defined over the many-to-many join of purchase lines and reviews on customer. With
n lines totalling s, and r reviews of which p are positive, they are s*r, n*p and n*r. The join is
therefore never computed: both sides are aggregated to these four *totals* and then multiplied.
Totals are additive, so partial aggregation reduces a skewed key (such as a customer with a third
of all rows) to one row per task before the shuffle, and daily loads and streams reuse the code.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from tillscope.analytics.classifier import classify_reviews
from tillscope.functions.dates import truncate_to_month
from tillscope.functions.money import checked_sum, line_mills, to_money
from tillscope.functions.parsing import parse_customer_id
from tillscope.schemas import DATE, LONG, METRICS_SCHEMA, MONEY, build_schema

TOTALS_SCHEMA = build_schema(
    customer_id=LONG, n_lines=LONG, mills=LONG, n_reviews=LONG, n_positive=LONG
)


def get_purchase_contributions(
    purchases: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each purchase line's contribution to its customer's totals."""
    return purchases.select(
        "customer_id",
        *passthrough_columns,
        lit(1).alias("n_lines"),
        line_mills().alias("mills"),
        lit(0).alias("n_reviews"),
        lit(0).alias("n_positive"),
    )


def get_review_contributions(
    classified_reviews: DataFrame, customer_id: Column | None = None
) -> DataFrame:
    """Return each review's contribution to its customer's totals, keyed on ``cid`` by default."""
    if customer_id is None:
        customer_id = parse_customer_id(col("cid"))
    return classified_reviews.select(
        customer_id.alias("customer_id"),
        lit(0).alias("n_lines"),
        lit(None).cast(LONG).alias("mills"),
        lit(1).alias("n_reviews"),
        when(col("positive_review"), 1).otherwise(0).alias("n_positive"),
    )


def aggregate_by_customer(
    *contributions: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Sum contributions or partial totals per customer. ``mills`` is null if all its inputs are."""
    return (
        reduce(DataFrame.unionByName, contributions)
        .where(col("customer_id").isNotNull())
        .groupBy("customer_id", *also_by)
        .agg(*(checked_sum(name).alias(name) for name in TOTALS_SCHEMA.names[1:]))
    )


def customer_totals(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute totals for every buyer or reviewer, classifying raw reviews by the keyword rule."""
    return aggregate_by_customer(
        get_purchase_contributions(purchases),
        get_review_contributions(classify_reviews(reviews)),
    )


def count_reviews_by_customer(reviews: DataFrame) -> DataFrame:
    """Aggregate raw reviews to ``customer_id, n_reviews, n_positive``."""
    return aggregate_by_customer(
        get_review_contributions(classify_reviews(reviews))
    ).drop("n_lines", "mills")


def has_purchases_and_reviews() -> Column:
    """Return a predicate matching totals rows with both purchase lines and reviews."""
    return (col("n_lines") > 0) & (col("n_reviews") > 0)


def metric_columns() -> list[Column]:
    """Return the expressions that derive the three metrics from a totals row."""
    return [
        to_money(col("mills"), times=col("n_reviews")).alias("amount_spent"),
        (col("n_lines") * col("n_positive")).alias("num_positive_reviews"),
        (col("n_lines") * col("n_reviews")).alias("num_reviews"),
    ]


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    return totals.where(has_purchases_and_reviews()).select(
        "customer_id", *metric_columns()
    )


def behaviour_metrics(purchases: DataFrame, classified_reviews: DataFrame) -> DataFrame:
    """Compute metrics for customers with both purchases and reviews, using a single shuffle."""
    return metrics_from_totals(
        aggregate_by_customer(
            get_purchase_contributions(purchases),
            get_review_contributions(classified_reviews),
        )
    )


def sampled_metrics(
    purchases: DataFrame,
    classified_reviews: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Compute complete metrics for a random ``fraction`` of customers.

    Sampling is based on a hash of the customer ID, so both inputs are filtered to the same
    customers before the shuffle and the sample is deterministic across runs.
    """
    normalized_hash = xxhash64("customer_id", lit(seed)) / 2.0**64 + 0.5
    return behaviour_metrics(purchases, classified_reviews).where(
        normalized_hash < fraction
    )


def true_totals(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute actual spend and review counts per customer, counting each line and review once."""
    return customer_totals(purchases, reviews).select(
        "customer_id",
        "n_lines",
        to_money(coalesce("mills", lit(0))).alias("amount"),
        "n_reviews",
        "n_positive",
    )


def metrics_by_country_and_month(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the metrics grouped by the purchase line's country and invoice month."""
    purchase_totals = purchases.groupBy(
        "customer_id",
        "country",
        truncate_to_month("invoice_date").alias("invoice_month"),
    ).agg(count("*").alias("n_lines"), checked_sum(line_mills()).alias("mills"))
    return (
        purchase_totals.join(count_reviews_by_customer(reviews), "customer_id")
        .select("country", "invoice_month", *metric_columns())
        .groupBy("country", "invoice_month")
        .agg(
            count("*").alias("n_customers"),
            F.sum("amount_spent").cast(MONEY).alias("amount_spent"),
            F.sum("num_positive_reviews").alias("num_positive_reviews"),
            F.sum("num_reviews").alias("num_reviews"),
        )
    )


def metrics_history(
    purchases: DataFrame, staging: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's metrics across daily loads.

    Each version is valid from load date ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``valid_from`` is null for the state before any load; ``valid_to`` is null for the current one.
    """
    null_load_date = lit(None).cast(DATE)
    deltas = aggregate_by_customer(
        get_purchase_contributions(purchases).withColumn("load_date", null_load_date),
        get_review_contributions(classify_reviews(reviews)).withColumn(
            "load_date", null_load_date
        ),
        get_purchase_contributions(staging, "load_date"),
        also_by=["load_date"],
    )
    load_window = Window.partitionBy("customer_id").orderBy("load_date")
    return (
        deltas.select(
            "customer_id",
            col("load_date").alias("valid_from"),
            lead("load_date").over(load_window).alias("valid_to"),
            *(
                F.sum(name).over(load_window).alias(name)
                for name in TOTALS_SCHEMA.names[1:]
            ),
        )
        .where(has_purchases_and_reviews())
        .select("customer_id", "valid_from", "valid_to", *metric_columns())
    )


def merge_metrics(stored_metrics: DataFrame, fresh_metrics: DataFrame) -> DataFrame:
    """Upsert fresh metrics into stored metrics and label each row with its ``merge_action``."""
    metrics_struct = struct(*METRICS_SCHEMA.names[1:])
    merge_action = (
        when(col("fresh").isNull(), "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        stored_metrics.select("customer_id", metrics_struct.alias("stored"))
        .join(
            fresh_metrics.select("customer_id", metrics_struct.alias("fresh")),
            "customer_id",
            "full",
        )
        .withColumn("winner", coalesce("fresh", "stored"))
        .select("customer_id", "winner.*", merge_action.alias("merge_action"))
    )
