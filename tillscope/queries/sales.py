"""Queries on invoices, revenue and returns."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics import sales
from tillscope.queries import fragments as sql
from tillscope.sources.tables import read_table, read_tables


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase lines by invoice and assign each invoice a spending bin."""
    return sales.invoice_totals(read_table(spark, data_dir, "user_purchase"))


INVOICE_TOTALS_SQL = f"""
    SELECT invoice_number, min(customer_id) AS customer_id, min(invoice_date) AS invoice_date,
           count(*) AS n_lines, count(DISTINCT stock_code) AS n_products,
           sum(quantity * unit_price)::DECIMAL(20, 4) AS amount,
           {sql.spending_bin_sql("amount")} AS spending_bin
    FROM user_purchase WHERE invoice_number IS NOT NULL GROUP BY invoice_number
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, returns and customers by country and month, with subtotals and a total."""
    return sales.revenue_rollup(read_table(spark, data_dir, "user_purchase"))


REVENUE_ROLLUP_SQL = f"""
    SELECT ['country_month', 'country', 'month', 'total'][grouping(country, invoice_month) + 1]
               AS grain,
           country, invoice_month, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
           {sql.total()} AS amount,
           {sql.total("least(quantity, 0) * unit_price")} AS returned_amount
    FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS invoice_month FROM user_purchase)
    GROUP BY CUBE (country, invoice_month)
    HAVING count(*) > 0
"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue for each country."""
    return sales.top_products_per_country(read_table(spark, data_dir, "user_purchase"))


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
    SELECT country,
           (row_number() OVER (PARTITION BY country ORDER BY amount DESC, stock_code))::INTEGER
               AS product_rank,
           stock_code, amount, units
    FROM (
        SELECT country, stock_code, {sql.total()} AS amount,
               coalesce(sum(quantity), 0)::BIGINT AS units
        FROM user_purchase WHERE country IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL
    )
    QUALIFY product_rank <= 10
"""


def product_buyer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the review sentiment of each product's buyers."""
    tables = read_tables(spark, data_dir, "user_purchase", "movie_review")
    return sales.product_buyer_sentiment(*tables)


PRODUCT_BUYER_SENTIMENT_SQL = f"""
    SELECT stock_code, count(DISTINCT buyer.customer_id) AS n_buyers,
           count(DISTINCT review.customer_id) AS n_reviewers, count(positive) AS n_reviews,
           count(*) FILTER (positive) AS n_positive, avg(positive::INTEGER) AS positive_share
    FROM (
        SELECT DISTINCT stock_code, customer_id FROM user_purchase
        WHERE quantity > 0 AND stock_code IS NOT NULL AND customer_id IS NOT NULL
    ) buyer LEFT JOIN {sql.REVIEWS} review ON buyer.customer_id = review.customer_id
    GROUP BY stock_code
"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and revenue per day and over a trailing 30-day window."""
    return sales.rolling_activity(read_table(spark, data_dir, "user_purchase"))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
    WITH visits AS (
        SELECT invoice_date::DATE AS day, customer_id, sum(quantity * unit_price) AS spent
        FROM user_purchase GROUP BY ALL
    )
    SELECT invoice_day, count(DISTINCT customer_id) FILTER (day = invoice_day) AS n_customers,
           {sql.total("CASE WHEN day = invoice_day THEN spent END")} AS amount,
           count(DISTINCT customer_id) AS n_customers_30d, {sql.total("spent")} AS amount_30d
    FROM (SELECT DISTINCT day AS invoice_day FROM visits)
    JOIN visits ON day BETWEEN invoice_day - 29 AND invoice_day
    GROUP BY invoice_day
"""


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each return to the latest sale of the same product to the same customer."""
    return sales.match_returns(read_table(spark, data_dir, "user_purchase"))


RETURN_MATCHING_SQL = """
    SELECT r.invoice_number, r.customer_id, r.stock_code, r.invoice_date, r.quantity,
           s.invoice_number AS sale_invoice_number, s.invoice_date AS sale_date
    FROM (SELECT *, row_number() OVER () AS return_no FROM user_purchase WHERE quantity < 0) r
    LEFT JOIN user_purchase s
        ON s.quantity > 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
        AND s.invoice_date <= r.invoice_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY return_no ORDER BY s.invoice_date DESC, s.invoice_number DESC NULLS LAST
    )
"""
