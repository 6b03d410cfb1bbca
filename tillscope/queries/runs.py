"""Queries that run the daily job and its variants against a scratch data lake and warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics.metrics import customer_totals, metrics_history
from tillscope.plans.daily_run import DailyRun
from tillscope.plans.loads import iter_daily_loads
from tillscope.plans.metrics_refresh import (
    DATED_METRICS_SCHEMA,
    IncrementalMetrics,
    insert_new_customers,
    upsert_metrics,
)
from tillscope.queries import fragments as sql
from tillscope.queries.metrics import user_behaviour_metrics
from tillscope.schemas import METRICS_SCHEMA
from tillscope.scratch import materialize, new_scratch_folder
from tillscope.sinks.warehouse import WarehouseTable
from tillscope.sources.tables import read_table, read_tables


def _copy_warehouse_table(spark: SparkSession, data_dir: str) -> WarehouseTable:
    target = WarehouseTable.scratch(spark, "behaviour_metrics", METRICS_SCHEMA)
    target.insert(read_table(spark, data_dir, "warehouse_metrics"))
    return target


def behaviour_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end and return the warehouse table with new customers inserted."""
    purchases, reviews = read_tables(spark, data_dir, "user_purchase", "movie_review")
    run = DailyRun(purchases, reviews, new_scratch_folder(spark, "lake").path)
    return run.load_warehouse(_copy_warehouse_table(spark, data_dir))


BEHAVIOUR_WAREHOUSE_RUN_SQL = f"""
    SELECT * FROM warehouse_metrics
    UNION ALL
    SELECT * FROM {sql.METRICS} ANTI JOIN warehouse_metrics USING (customer_id)
"""


def behaviour_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with a CSV export and return the dashboard computed from the export."""
    purchases, reviews = read_tables(spark, data_dir, "user_purchase", "movie_review")
    run = DailyRun(purchases, reviews, new_scratch_folder(spark, "lake").path)
    return run.export_dashboard(new_scratch_folder(spark, "export").path)


BEHAVIOUR_DASHBOARD_RUN_SQL = f"""
    WITH metrics AS {sql.METRICS}
    SELECT {sql.spending_bin_sql("amount_spent")} AS spending_bin, count(*) AS count,
           (SELECT avg(amount_spent) FROM metrics) AS average_spent
    FROM metrics GROUP BY spending_bin ORDER BY spending_bin
"""


def behaviour_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only job for each daily load; existing customers are never updated."""
    purchases, reviews, staging = read_tables(
        spark, data_dir, "user_purchase", "movie_review", "purchase_staging"
    )
    base_totals = materialize(customer_totals(purchases, reviews))
    target = WarehouseTable.scratch(spark, "behaviour_metrics", DATED_METRICS_SCHEMA)
    for load_date, _ in iter_daily_loads(staging):
        insert_new_customers(base_totals, staging, target, load_date)
    return target.read()


_ALL_LINES = """(
    SELECT customer_id, quantity, unit_price, NULL::DATE AS load_date FROM user_purchase
    UNION ALL
    SELECT customer_id, quantity, unit_price, load_date FROM purchase_staging
)"""

BEHAVIOUR_DAILY_RUNS_SQL = f"""
    WITH first_seen AS (
        SELECT *, coalesce(load_date, (SELECT min(load_date) FROM purchase_staging)) AS seen_on
        FROM {_ALL_LINES}
        QUALIFY seen_on = min(seen_on) OVER (PARTITION BY customer_id)
    )
    SELECT customer_id, {sql.PAIR_METRICS}, seen_on AS inserted_on
    FROM first_seen JOIN {sql.REVIEWS} USING (customer_id)
    GROUP BY ALL
"""


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed customer metrics into the warehouse table."""
    recomputed_metrics = user_behaviour_metrics(spark, data_dir)
    return upsert_metrics(_copy_warehouse_table(spark, data_dir), recomputed_metrics)


METRICS_UPSERT_SQL = f"""
    WITH fresh AS {sql.METRICS}
    SELECT *, 'updated' AS merge_action FROM fresh SEMI JOIN warehouse_metrics USING (customer_id)
    UNION ALL
    SELECT *, 'inserted' FROM fresh ANTI JOIN warehouse_metrics USING (customer_id)
    UNION ALL
    SELECT *, 'kept' FROM warehouse_metrics ANTI JOIN fresh USING (customer_id)
"""


def metrics_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the metrics incrementally for each daily load, without rescanning the history."""
    incremental_metrics = IncrementalMetrics(new_scratch_folder(spark, "metrics"))
    incremental_metrics.start_from(
        *read_tables(spark, data_dir, "user_purchase", "movie_review")
    )
    for load_date, batch in iter_daily_loads(
        read_table(spark, data_dir, "purchase_staging")
    ):
        incremental_metrics.apply_load(load_date, batch)
    return incremental_metrics.read()


METRICS_INCREMENTAL_UPDATE_SQL = f"""
    SELECT customer_id, {sql.PAIR_METRICS}, max(load_date) AS last_load
    FROM {_ALL_LINES} JOIN {sql.REVIEWS} USING (customer_id)
    GROUP BY customer_id
"""


def customer_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 metrics history, with a new version for each load affecting a customer."""
    tables = read_tables(
        spark, data_dir, "user_purchase", "purchase_staging", "movie_review"
    )
    return metrics_history(*tables)


CUSTOMER_METRICS_HISTORY_SQL = f"""
    WITH versions AS (
        SELECT customer_id, load_date AS valid_from,
               lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
                   AS valid_to
        FROM {_ALL_LINES} GROUP BY customer_id, load_date
    )
    SELECT customer_id, valid_from, valid_to, {sql.PAIR_METRICS}
    FROM versions JOIN {_ALL_LINES} USING (customer_id) JOIN {sql.REVIEWS} USING (customer_id)
    WHERE load_date IS NULL OR load_date <= valid_from
    GROUP BY ALL
"""
