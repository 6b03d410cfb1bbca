"""Reports on invoices, revenue and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tillscope.analytics.lines import (
    get_customer_product_pairs,
    having,
    filter_sales_lines,
)
from tillscope.analytics.metrics import count_reviews_by_customer
from tillscope.functions.dates import to_day, truncate_to_month
from tillscope.functions.money import (
    checked_sum,
    line_mills,
    spending_bin,
    sum_or_zero,
    to_money,
    sum_as_money,
)
from tillscope.operators.partitioning import allow_skew_split
from tillscope.operators.timeline import aggregate_as_of
from tillscope.scratch import materialize


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """Return one row per invoice with its line and product counts, amount and spending bin."""
    return (
        having(purchases, "invoice_number")
        .groupBy("invoice_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_date").alias("invoice_date"),
            count("*").alias("n_lines"),
            count_distinct("stock_code").alias("n_products"),
            to_money(checked_sum(line_mills())).alias("amount"),
        )
        .withColumn("spending_bin", spending_bin(col("amount")))
    )


def revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate lines, customers, revenue and returns by country and month, with all subtotals.

    Lines are pre-aggregated by country, month and customer before the cube expands them into its
    four grouping sets.
    """
    dimensions = ["country", "invoice_month"]
    per_customer = (
        purchases.withColumns(
            {"invoice_month": truncate_to_month("invoice_date"), "mills": line_mills()}
        )
        .groupBy(*dimensions, "customer_id")
        .agg(
            count("*").alias("n_lines"),
            checked_sum("mills").alias("mills"),
            checked_sum(when(col("quantity") < 0, col("mills"))).alias(
                "returned_mills"
            ),
        )
    )
    grain = lit(["country_month", "country", "month", "total"])[
        grouping_id().cast("int")
    ]
    return (
        per_customer.cube(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("n_lines").alias("n_lines"),
            count_distinct("customer_id").alias("n_customers"),
            sum_as_money("mills").alias("amount"),
            sum_as_money("returned_mills").alias("returned_amount"),
        )
        .select(
            "grain", *dimensions, "n_lines", "n_customers", "amount", "returned_amount"
        )
    )


def top_products_per_country(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by net revenue for each country.

    Spark applies the rank limit inside each task before it shuffles by country.
    """
    rank_window = Window.partitionBy("country").orderBy(desc("mills"), "stock_code")
    return (
        having(purchases, "country", "stock_code")
        .groupBy("country", "stock_code")
        .agg(
            sum_or_zero(line_mills()).alias("mills"),
            sum_or_zero("quantity").alias("units"),
        )
        .select(
            "country",
            row_number().over(rank_window).alias("product_rank"),
            "stock_code",
            to_money(col("mills")).alias("amount"),
            "units",
        )
        .where(col("product_rank") <= top_n)
    )


def product_buyer_sentiment(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each product's buyer and reviewer counts and its buyers' share of positive reviews."""
    return (
        get_customer_product_pairs(purchases)
        .join(
            allow_skew_split(count_reviews_by_customer(reviews)), "customer_id", "left"
        )
        .groupBy("stock_code")
        .agg(
            count("*").alias("n_buyers"),
            count("n_reviews").alias("n_reviewers"),
            sum_or_zero("n_reviews").alias("n_reviews"),
            sum_or_zero("n_positive").alias("n_positive"),
        )
        .withColumn("positive_share", try_divide("n_positive", "n_reviews"))
    )


def rolling_activity(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Compute exact distinct customers and revenue per trading day and trailing ``days`` window.

    A visit is valid only until the customer's next visit, so each customer is counted once per
    window. Visits are pre-aggregated by day and validity period, so at most ``days`` rows per
    calendar day are exploded across the window.
    """
    next_visit = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    visits = (
        having(purchases, "invoice_date")
        .groupBy("customer_id", to_day("invoice_date").alias("day"))
        .agg(checked_sum(line_mills()).alias("mills"))
        .withColumn("stands_for", least(datediff(next_visit, "day"), lit(days)))
        .groupBy("day", "stands_for")
        .agg(
            count("customer_id").alias("n_visits"), checked_sum("mills").alias("mills")
        )
    )
    is_same_day = col("age") == 0
    is_latest_visit = col("age") < col("stands_for")
    return (
        visits.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "age").alias("invoice_day"))
        .agg(
            F.sum(when(is_same_day, col("n_visits"))).alias("n_customers"),
            sum_as_money(when(is_same_day, col("mills"))).alias("amount"),
            F.sum(when(is_latest_visit, col("n_visits"))).alias(f"n_customers_{days}d"),
            sum_as_money("mills").alias(f"amount_{days}d"),
        )
        .where(col("n_customers").isNotNull())
    )


def match_returns(purchases: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest sale of that product at or before it.

    Timestamp ties are broken by the highest invoice number. Matching does not consume quantities,
    so one sale can match many returns.
    """
    join_keys = ["customer_id", "stock_code"]
    lines = purchases.withColumnRenamed("invoice_date", "at")
    # Most sales are never returned. Materializing the returns gives Spark their size, so it can
    # filter out those sales without a shuffle when the return keys are small enough to broadcast.
    returns = materialize(
        lines.where(col("quantity") < 0).select(
            "invoice_number", *join_keys, "at", "quantity"
        )
    )
    matchable_returns = having(returns, *join_keys, "at")
    sales = (
        filter_sales_lines(lines, *join_keys, "at")
        .join(
            allow_skew_split(matchable_returns.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .withColumn("sale", struct("at", "invoice_number"))
    )
    latest_sales = aggregate_as_of(sales, matchable_returns, join_keys, {"sale": F.max})
    return returns.join(latest_sales, [*join_keys, "at"], "left").select(
        "invoice_number",
        *join_keys,
        col("at").alias("invoice_date"),
        "quantity",
        col("sale.invoice_number").alias("sale_invoice_number"),
        col("sale.at").alias("sale_date"),
    )
