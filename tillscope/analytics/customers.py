"""Reports on customer value and purchasing behaviour.

Windows partitioned by customer only run over distinct days or months, so partition size is
bounded by the date range regardless of how many purchase lines a customer has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    lit,
    max_by,
    median,
    month,
    posexplode,
    try_divide,
    unix_date,
    when,
    year,
)

from tillscope.analytics.classifier import positive_review
from tillscope.analytics.lines import (
    filter_dated_customer_lines,
    having,
    filter_sales_lines,
)
from tillscope.functions.dates import to_day, truncate_to_month
from tillscope.functions.money import (
    checked_sum,
    line_mills,
    sum_or_zero,
    to_money,
    widen_to_decimal,
)
from tillscope.operators.ranking import compute_running_totals
from tillscope.operators.timeline import TIMESTAMP_RESOLUTION, aggregate_at_offsets
from tillscope.scratch import materialize

RFM_LEVELS = 5


def rfm_scores(purchases: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    With N customers, of whom w rank strictly lower, the score is ``1 + floor(5 * w / N)``, so
    ties get the same score.
    """
    customers = materialize(
        filter_dated_customer_lines(purchases)
        .groupBy("customer_id")
        .agg(
            unix_date(F.max(to_day("invoice_date"))).alias("last_day"),
            count_distinct("invoice_number").alias("n_invoices"),
            sum_or_zero(line_mills()).alias("mills"),
        )
    )
    scores = _build_quantile_scores(
        customers, ["last_day", "n_invoices", "mills"], RFM_LEVELS
    )
    return customers.select(
        "customer_id",
        (customers.select(F.max("last_day")).scalar() - col("last_day")).alias(
            "recency_days"
        ),
        "n_invoices",
        to_money(col("mills")).alias("amount"),
        scores["last_day"].alias("r_score"),
        scores["n_invoices"].alias("f_score"),
        scores["mills"].alias("m_score"),
    )


def _build_quantile_scores(
    df: DataFrame, measures: list[str], n_buckets: int
) -> dict[str, Column]:
    """Build an expression for the exact 1-based quantile bucket of each integer measure.

    The distinct values of all measures are ranked in one distributed pass. Only the lower bound
    of each bucket is collected to the driver.
    """
    histogram = (
        df.select(posexplode(array(*measures)).alias("measure_no", "value"))
        .groupBy("measure_no", "value")
        .agg(count("*").alias("n_equal"))
    )
    ranked, totals = compute_running_totals(
        histogram, ["measure_no", "value"], n_so_far=col("n_equal")
    )
    n_rows = lit(totals["n_so_far"] // len(measures)).cast("long")
    n_lower = col("n_so_far") - col("n_equal") - col("measure_no") * n_rows
    bucket = call_function("div", n_lower * n_buckets, n_rows) + 1
    lower_bounds = ranked.groupBy("measure_no", bucket).agg(F.min("value")).collect()

    scores = dict.fromkeys(measures, lit(1))
    for measure_index, score, lower_bound in sorted(lower_bounds):
        name = measures[measure_index]
        scores[name] = when(col(name) >= lower_bound, score).otherwise(scores[name])
    return scores


def spend_concentration(purchases: DataFrame) -> DataFrame:
    """Rank customers with positive spend and compute their cumulative share of revenue."""
    customer_spend = (
        purchases.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(checked_sum(line_mills()).alias("mills"))
        .where(col("mills") > 0)
    )
    ranked, totals = compute_running_totals(
        customer_spend,
        [desc("mills"), "customer_id"],
        spend_rank=lit(1),
        so_far=col("mills"),
    )
    return ranked.select(
        "customer_id",
        to_money(col("mills")).alias("amount"),
        "spend_rank",
        to_money(col("so_far")).alias("cumulative_amount"),
        try_divide("so_far", lit(totals["so_far"])).alias("cumulative_share"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of customers, grouped by first purchase month."""
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return (
        filter_sales_lines(purchases, "customer_id", "invoice_date")
        .select("customer_id", truncate_to_month("invoice_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (_month_index("month") - _month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def _month_index(column: str) -> Column:
    return year(column) * 12 + month(column)


def repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute each repeat customer's median, maximum and latest gap between purchase days."""
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        filter_sales_lines(purchases, "customer_id", "invoice_date")
        .select("customer_id", to_day("invoice_date").alias("day"))
        .distinct()
        .withColumn("gap", datediff("day", previous_day))
        .where(col("gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("n_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            max_by("gap", "day").alias("last_gap"),
        )
    )


def spend_around_reviews(
    purchases: DataFrame,
    review_feed: DataFrame,
    window_duration: timedelta = timedelta(days=30),
) -> DataFrame:
    """Compute the reviewer's spend in the ``window_duration`` before and after each review.

    A purchase at the exact posting time counts as after. Both amounts are differences of the
    customer's running total, so the cost scales with lines plus reviews, not with their product.
    """
    lines = filter_dated_customer_lines(purchases).select(
        "customer_id",
        col("invoice_date").alias("at"),
        widen_to_decimal(line_mills()).alias("mills"),
    )
    reviews = having(review_feed, "customer_id", "posted_at").select(
        "review_id", "customer_id", positive_review(), col("posted_at").alias("at")
    )
    offsets = {
        "start": -window_duration - TIMESTAMP_RESOLUTION,
        "posting": -TIMESTAMP_RESOLUTION,
        "end": window_duration - TIMESTAMP_RESOLUTION,
    }
    start_total, posting_total, end_total = (
        coalesce(f"mills_{boundary}", lit(0)) for boundary in offsets
    )
    return aggregate_at_offsets(
        lines, reviews, ["customer_id"], {"mills": F.sum}, offsets
    ).select(
        "review_id",
        "customer_id",
        "positive_review",
        to_money(posting_total - start_total).alias("amount_before"),
        to_money(end_total - posting_total).alias("amount_after"),
    )
