"""Data quality checks on the behaviour metrics inputs and on the join between them."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillscope.analytics.lines import having
from tillscope.analytics.metrics import customer_totals, has_purchases_and_reviews
from tillscope.functions.dates import to_day, truncate_to_month
from tillscope.functions.money import checked_sum, line_mills, sum_as_money
from tillscope.functions.parsing import parse_customer_id, parse_invoice_date
from tillscope.schemas import INT, LONG, MONEY, PURCHASE_SCHEMA, STRING
from tillscope.scratch import materialize

INT32_MAX = 2**31 - 1

# A review counts as late if the delay between posting and receipt exceeds this threshold.
MAX_REVIEW_DELAY = timedelta(hours=48)


def join_coverage(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize rows, customers and amount for each side of the customer join, by match status.

    The status is 'no_key' for a null join key, 'bad_key' for a ``cid`` that does not parse as a
    64-bit integer, and otherwise 'matched' or 'unmatched'.
    """
    purchase_rows = purchases.select(
        "customer_id",
        col("customer_id").isNotNull().alias("has_key"),
        lit(True).alias("is_purchase"),
        line_mills().alias("mills"),
    )
    review_rows = reviews.select(
        parse_customer_id(col("cid")).alias("customer_id"),
        col("cid").isNotNull().alias("has_key"),
        lit(False).alias("is_purchase"),
        lit(None).cast(LONG).alias("mills"),
    )
    totals_by_key = (
        purchase_rows.unionByName(review_rows)
        .groupBy("customer_id", "has_key")
        .agg(
            count_if("is_purchase").alias("n_lines"),
            count_if(~col("is_purchase")).alias("n_reviews"),
            checked_sum("mills").alias("mills"),
        )
    )
    status = (
        when(~col("has_key"), "no_key")
        .when(col("customer_id").isNull(), "bad_key")
        .when(has_purchases_and_reviews(), "matched")
        .otherwise("unmatched")
    )
    return (
        totals_by_key.withColumn("status", status)
        .withColumnsRenamed({"n_lines": "purchase", "n_reviews": "review"})
        .unpivot(
            ["customer_id", "status", "mills"], ["purchase", "review"], "side", "n_rows"
        )
        .where(col("n_rows") > 0)
        .groupBy("side", "status")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("customer_id").alias("n_customers"),
            sum_as_money(when(col("side") == "purchase", col("mills"))).alias("amount"),
        )
    )


def join_fanout(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each customer's purchase-review join fan-out and flag counts that overflow int32."""
    fanout = (
        customer_totals(purchases, reviews)
        .where(has_purchases_and_reviews())
        .select("customer_id", "n_lines", "n_reviews")
        .withColumn("n_pairs", col("n_lines") * col("n_reviews"))
    )
    total_pairs = fanout.select(F.sum(col("n_pairs").cast("double"))).scalar()
    return fanout.withColumns(
        {
            "pair_share": col("n_pairs") / total_pairs,
            "exceeds_int32": col("n_pairs") > INT32_MAX,
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, distinct count, top value frequency and max string length.

    Each column is aggregated separately in its own type. Columnar files are still read only once.
    """
    profiles = []
    for field in df.schema:
        value = col("value")
        length = F.length(value) if field.dataType == STRING else lit(None).cast(INT)
        profiles.append(
            df.groupBy(col(field.name).alias("value"))
            .count()
            .agg(
                lit(field.name).alias("column_name"),
                zeroifnull(F.max(when(value.isNull(), col("count")))).alias("n_null"),
                count(value).alias("n_distinct"),
                zeroifnull(F.max(when(value.isNotNull(), col("count")))).alias(
                    "top_count"
                ),
                F.max(length).alias("max_length"),
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def check_daily_loads(staging: DataFrame) -> DataFrame:
    """Count missing customers and amounts, invalid dates, late lines and duplicates per load."""

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_amount_missing = col("quantity").isNull() | col("unit_price").isNull()
    return (
        staging.groupBy(*staging.columns)
        .count()
        .withColumn("invoice_date", parse_invoice_date(col("invoice_date_str")))
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("n_lines"),
            count_lines_where(col("customer_id").isNull()).alias("n_no_customer"),
            count_lines_where(is_amount_missing).alias("n_no_amount"),
            count_lines_where(col("invoice_date").isNull()).alias("n_bad_date"),
            count_lines_where(datediff("load_date", to_day("invoice_date")) > 1).alias(
                "n_late"
            ),
            F.sum(col("count") - 1).alias("n_repeats"),
        )
    )


def check_review_feed(
    review_feed: DataFrame, max_delay: timedelta = MAX_REVIEW_DELAY
) -> DataFrame:
    """Count reviews, duplicate deliveries and undated, early or late reviews per day of receipt.

    An early review was received before it was posted, which indicates client clock skew.
    """
    delay = col("received_at") - col("posted_at")
    return (
        review_feed.groupBy("review_id", "posted_at", "received_at")
        .count()
        .groupBy(to_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("n_reviews"),
            F.sum(col("count") - 1).alias("n_repeats"),
            count_if(delay.isNull()).alias("n_undated"),
            count_if(delay < lit(timedelta(0))).alias("n_early"),
            count_if(delay > lit(max_delay)).alias("n_late"),
        )
    )


def reconcile_purchases(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare row counts, amounts and checksums between source and target per invoice month.

    The checksum is a sum of row hashes, so neither side is joined or sorted. Empty strings are
    treated as null, because that is how they are read back from CSV.
    """
    values = [
        nullif(field.name, lit("")) if field.dataType == STRING else col(field.name)
        for field in PURCHASE_SCHEMA
    ]
    # xxhash64 skips nulls, so add null indicators to capture their positions.
    row_hash = xxhash64(*values, *(value.isNull() for value in values)).cast(
        "decimal(20,0)"
    )
    in_source = col("in_source")
    checksum_diff = F.sum(when(in_source, row_hash).otherwise(-row_hash))
    return (
        source.withColumn("in_source", lit(True))
        .unionByName(target.withColumn("in_source", lit(False)))
        .groupBy(truncate_to_month("invoice_date").alias("invoice_month"))
        .agg(
            count_if(in_source).alias("n_source"),
            count_if(~in_source).alias("n_copy"),
            sum_as_money(when(in_source, line_mills())).alias("source_amount"),
            sum_as_money(when(~in_source, line_mills())).alias("copy_amount"),
            (checksum_diff == 0).alias("is_identical"),
        )
    )


def price_outliers(
    purchases: DataFrame, factor: int = 3, min_lines: int = 10
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below the product's usual price.

    The usual price is the mode of the positive prices and must occur on at least ``min_lines``
    lines. ``excess`` is the line amount minus what it would have been at that price.
    """
    price = col("unit_price")
    usual_price = col("usual_price")
    usual_prices = (
        having(purchases.where(price > 0), "stock_code")
        .groupBy("stock_code", "unit_price")
        .count()
        .where(col("count") >= min_lines)
        .groupBy("stock_code")
        .agg(max_by(price, struct("count", price)).alias("usual_price"))
    )
    excess = (col("quantity") * (price - usual_price)).cast(MONEY).alias("excess")
    # Materialize the usual prices so Spark knows their size and can broadcast them if small.
    return (
        purchases.join(materialize(usual_prices), "stock_code")
        .where((price > usual_price * factor) | (price * factor < usual_price))
        .select(
            "invoice_number", "customer_id", "stock_code", price, usual_price, excess
        )
    )


def purchase_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return rows whose counts differ between source (``n_source``) and target (``n_copy``).

    A modified row appears twice, as removed and as added. Only mismatched months present in the
    target are compared row by row; ``reconcile_purchases`` reports months that are missing entirely.
    """
    month = truncate_to_month("invoice_date")
    mismatches = reconcile_purchases(source, target).where(
        "n_copy > 0 AND NOT is_identical"
    )
    mismatched_months = materialize(mismatches.select("invoice_month"))
    combined = source.withColumn("in_source", lit(True)).unionByName(
        target.withColumn("in_source", lit(False))
    )
    string_columns = [
        field.name for field in PURCHASE_SCHEMA if field.dataType == STRING
    ]
    return (
        combined.join(
            mismatched_months, month.eqNullSafe(col("invoice_month")), "left_semi"
        )
        .withColumns({name: nullif(name, lit("")) for name in string_columns})
        .groupBy(*PURCHASE_SCHEMA.names)
        .agg(count_if("in_source").alias("n_source"), count("*").alias("n_copy"))
        .withColumn("n_copy", col("n_copy") - col("n_source"))
        .where("n_source != n_copy")
    )


def summarize_stores_by_customer(
    purchases: DataFrame, reviews: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Summarize the three data stores per customer, grouping null customer IDs into one row."""
    lines = purchases.select("customer_id", lit("line"), line_mills())
    return (
        lines.union(
            reviews.select(parse_customer_id(col("cid")), lit("review"), lit(0))
        )
        .union(metrics.select("customer_id", lit("metrics"), lit(0)))
        .toDF("customer_id", "kind", "mills")
        .groupBy("customer_id")
        .agg(
            count_if(col("kind") == "line").alias("n_lines"),
            sum_as_money("mills").alias("amount"),
            count_if(col("kind") == "review").alias("n_reviews"),
            bool_or(col("kind") == "metrics").alias("in_warehouse"),
        )
    )
