"""Queries on customer value and purchasing behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics import customers
from tillscope.queries import fragments as sql
from tillscope.sources.tables import read_table, read_tables


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_table(spark, data_dir, "user_purchase"))


CUSTOMER_RFM_SCORES_SQL = f"""
    SELECT customer_id, (max(last_day) OVER () - last_day)::INTEGER AS recency_days,
           n_invoices, amount,
           (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // n)::INTEGER AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY n_invoices) - 1) // n)::INTEGER AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INTEGER AS m_score
    FROM (
        SELECT customer_id, max(invoice_date)::DATE AS last_day, count(*) OVER () AS n,
               count(DISTINCT invoice_number) AS n_invoices, {sql.total()} AS amount
        FROM user_purchase WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
        GROUP BY customer_id
    )
"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net spend and compute their cumulative share of revenue."""
    return customers.spend_concentration(read_table(spark, data_dir, "user_purchase"))


SPEND_CONCENTRATION_SQL = f"""
    SELECT customer_id, amount, row_number() OVER ranking AS spend_rank,
           (sum(amount) OVER ranking)::DECIMAL(20, 4) AS cumulative_amount,
           cumulative_amount::DOUBLE / (sum(amount) OVER ())::DOUBLE AS cumulative_share
    FROM (SELECT customer_id, {sql.total()} AS amount FROM user_purchase GROUP BY customer_id)
    WHERE customer_id IS NOT NULL AND amount > 0
    WINDOW ranking AS (ORDER BY amount DESC, customer_id)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of customers by first purchase month."""
    return customers.cohort_retention(read_table(spark, data_dir, "user_purchase"))


_DATED_SALES = """(
    SELECT * FROM user_purchase
    WHERE quantity > 0 AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
)"""

COHORT_RETENTION_SQL = f"""
    WITH members AS (
        SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM {_DATED_SALES} GROUP BY customer_id
    )
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS n_active, cohort_size, n_active / cohort_size AS retention
    FROM members JOIN {_DATED_SALES} USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size
"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's median, maximum and latest interval between purchases, in days."""
    return customers.repurchase_intervals(read_table(spark, data_dir, "user_purchase"))


REPURCHASE_INTERVALS_SQL = f"""
    SELECT customer_id, count(*) AS n_days, median(gap) AS median_gap, max(gap) AS max_gap,
           last(gap ORDER BY day) AS last_gap
    FROM (
        SELECT *, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS gap
        FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM {_DATED_SALES})
    )
    GROUP BY customer_id HAVING count(*) >= 2
"""


def spend_around_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reviewer's spend in the 30 days before and after each review."""
    tables = read_tables(spark, data_dir, "user_purchase", "review_feed")
    return customers.spend_around_reviews(*tables)


SPEND_AROUND_REVIEW_SQL = f"""
    SELECT review_id, review.customer_id, positive AS positive_review,
           {sql.total("if(invoice_date < posted_at, quantity * unit_price, 0)")} AS amount_before,
           {sql.total("if(invoice_date >= posted_at, quantity * unit_price, 0)")} AS amount_after
    FROM {sql.REVIEW_FEED} review
    LEFT JOIN user_purchase line ON line.customer_id = review.customer_id
        AND invoice_date >= posted_at - INTERVAL 30 DAY
        AND invoice_date < posted_at + INTERVAL 30 DAY
    WHERE review.customer_id IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
"""
