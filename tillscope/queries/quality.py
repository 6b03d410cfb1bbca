"""Queries that run data quality checks upstream of the metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics import quality
from tillscope.plans.lake import Lake
from tillscope.queries import fragments as sql
from tillscope.scratch import new_scratch_folder
from tillscope.sources.tables import read_table, read_tables


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts and amounts that the customer join keeps or drops, by match status."""
    return quality.join_coverage(
        *read_tables(spark, data_dir, "user_purchase", "movie_review")
    )


JOIN_COVERAGE_REPORT_SQL = f"""
    WITH sides AS (
        SELECT 'purchase' AS side, customer_id::VARCHAR AS cid, customer_id AS id,
               quantity * unit_price AS amount
        FROM user_purchase
        UNION ALL
        SELECT 'review', cid, {sql.parse_integer_sql(sql.trim_sql("cid"))}, NULL FROM movie_review
    ), judged AS (
        SELECT *, CASE WHEN cid IS NULL THEN 'no_key'
                       WHEN id IS NULL THEN 'bad_key'
                       WHEN count(DISTINCT side) OVER (PARTITION BY id) = 2 THEN 'matched'
                       ELSE 'unmatched' END AS status
        FROM sides
    )
    SELECT side, status, count(*) AS n_rows, count(DISTINCT id) AS n_customers,
           {sql.total("amount")} AS amount
    FROM judged GROUP BY ALL
"""


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchase-review join fan-out per customer, flagging counts that overflow int32."""
    return quality.join_fanout(
        *read_tables(spark, data_dir, "user_purchase", "movie_review")
    )


JOIN_FANOUT_REPORT_SQL = f"""
    SELECT *, n_lines * n_reviews AS n_pairs, n_pairs / sum(n_pairs) OVER () AS pair_share,
           n_pairs > 2147483647 AS exceeds_int32
    FROM (SELECT customer_id, count(*) AS n_lines FROM user_purchase GROUP BY ALL)
    JOIN (SELECT customer_id, count(*) AS n_reviews FROM {sql.REVIEWS} GROUP BY ALL)
    USING (customer_id)
"""


def purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each purchase column's null count, cardinality, skew and maximum string length."""
    return quality.profile_columns(read_table(spark, data_dir, "user_purchase"))


PURCHASE_COLUMN_PROFILE_SQL = """
    WITH counts AS (
        SELECT column_name, v, count(*) AS n
        FROM (SELECT COLUMNS(*)::VARCHAR FROM user_purchase)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
        GROUP BY ALL
    )
    SELECT column_name, coalesce(max(n) FILTER (v IS NULL), 0) AS n_null, count(v) AS n_distinct,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
           (max(length(v)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
    FROM (DESCRIBE user_purchase) LEFT JOIN counts USING (column_name)
    GROUP BY column_name
"""


def daily_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys and amounts, unparseable dates, late rows and duplicates per daily load."""
    return quality.check_daily_loads(read_table(spark, data_dir, "purchase_staging"))


DAILY_LOAD_CHECKS_SQL = f"""
    SELECT load_date, count(*) AS n_lines,
           count(*) FILTER (customer_id IS NULL) AS n_no_customer,
           count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS n_no_amount,
           count(*) FILTER (invoice_date IS NULL) AS n_bad_date,
           count(*) FILTER (invoice_date::DATE < load_date - 1) AS n_late,
           count(*) - count(DISTINCT line) AS n_repeats
    FROM (SELECT *, {sql.INVOICE_DATE} AS invoice_date FROM purchase_staging) line
    GROUP BY load_date
"""


def review_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, undated, future-dated and late-arriving reviews per day of the feed."""
    return quality.check_review_feed(read_table(spark, data_dir, "review_feed"))


REVIEW_FEED_CHECKS_SQL = """
    SELECT received_at::DATE AS received_day, count(DISTINCT review_id) AS n_reviews,
           count(*) - n_reviews AS n_repeats,
           count(DISTINCT review_id) FILTER (posted_at IS NULL) AS n_undated,
           count(DISTINCT review_id) FILTER (received_at < posted_at) AS n_early,
           count(DISTINCT review_id) FILTER (received_at > posted_at + INTERVAL 48 HOUR) AS n_late
    FROM review_feed GROUP BY received_day
"""


def purchase_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the purchases to the data lake and reconcile them against the source by month."""
    purchases = read_table(spark, data_dir, "user_purchase")
    lake = Lake(spark, new_scratch_folder(spark, "lake").path)
    lake.extract_purchases(purchases)
    return quality.reconcile_purchases(purchases, lake.read_purchases())


PURCHASE_EXTRACT_AUDIT_SQL = f"""
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(*) AS n_source, count(*) AS n_copy,
           {sql.total()} AS source_amount, {sql.total()} AS copy_amount, true AS is_identical
    FROM user_purchase GROUP BY invoice_month
"""


def landed_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed purchases against the source to find missing or mismatched months."""
    tables = read_tables(spark, data_dir, "user_purchase", "landed_purchase")
    return quality.reconcile_purchases(*tables)


_LINES_ON_BOTH_SIDES = """(
    SELECT nullif(invoice_number, '') AS invoice_number, nullif(stock_code, '') AS stock_code,
           nullif(detail, '') AS detail, quantity, invoice_date, unit_price, customer_id,
           nullif(country, '') AS country, date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(*) FILTER (in_source) AS n_source, count(*) FILTER (NOT in_source) AS n_copy
    FROM (SELECT *, true AS in_source FROM user_purchase
          UNION ALL SELECT *, false FROM landed_purchase)
    GROUP BY ALL
)"""

LANDED_PURCHASE_AUDIT_SQL = f"""
    SELECT invoice_month, sum(n_source)::BIGINT AS n_source, sum(n_copy)::BIGINT AS n_copy,
           {sql.total("quantity * unit_price * n_source")} AS source_amount,
           {sql.total("quantity * unit_price * n_copy")} AS copy_amount,
           bool_and(n_source = n_copy) AS is_identical
    FROM {_LINES_ON_BOTH_SIDES} GROUP BY invoice_month
"""


def landed_purchase_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, duplicated and modified rows for months that landed with mismatches."""
    tables = read_tables(spark, data_dir, "user_purchase", "landed_purchase")
    return quality.purchase_differences(*tables)


LANDED_PURCHASE_DIFFERENCES_SQL = f"""
    SELECT * EXCLUDE (invoice_month) FROM {_LINES_ON_BOTH_SIDES}
    QUALIFY n_source <> n_copy AND sum(n_copy) OVER (PARTITION BY invoice_month) > 0
"""


def purchase_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price outliers relative to each product's modal price, with their impact on spend."""
    return quality.price_outliers(read_table(spark, data_dir, "user_purchase"))


PURCHASE_PRICE_OUTLIERS_SQL = """
    SELECT invoice_number, customer_id, stock_code, unit_price, usual_price,
           (quantity * unit_price - quantity * usual_price)::DECIMAL(20, 4) AS excess
    FROM user_purchase JOIN (
        SELECT DISTINCT ON (stock_code) stock_code, unit_price AS usual_price
        FROM user_purchase WHERE unit_price > 0
        GROUP BY stock_code, unit_price HAVING count(*) >= 10
        ORDER BY stock_code, count(*) DESC, unit_price DESC
    ) USING (stock_code)
    WHERE unit_price > 3 * usual_price OR 3 * unit_price < usual_price
"""
