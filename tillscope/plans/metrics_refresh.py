"""Refresh strategies for stored customer metrics: insert-only, upsert and incremental."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillscope.analytics.lines import having
from tillscope.analytics.metrics import (
    TOTALS_SCHEMA,
    aggregate_by_customer,
    customer_totals,
    has_purchases_and_reviews,
    merge_metrics,
    metric_columns,
    metrics_from_totals,
    get_purchase_contributions,
)
from tillscope.filesystem import Location
from tillscope.schemas import DATE, METRICS_SCHEMA, build_schema
from tillscope.sinks.batches import KeyedTable
from tillscope.sinks.warehouse import WarehouseTable

DATED_METRICS_SCHEMA = build_schema(*METRICS_SCHEMA, inserted_on=DATE)


def insert_new_customers(
    base_totals: DataFrame, staging: DataFrame, target: WarehouseTable, run_date: date
) -> None:
    """Insert the customers missing from ``target``, with ``inserted_on`` set to ``run_date``.

    Metrics combine the staged lines loaded up to ``run_date`` with ``base_totals``, the
    ``customer_totals`` of earlier purchases and all reviews, which can be reused across runs.
    """
    loaded = staging.where(col("load_date") <= run_date)
    metrics = metrics_from_totals(
        aggregate_by_customer(base_totals, get_purchase_contributions(loaded))
    )
    target.insert_absent(
        metrics.withColumn("inserted_on", lit(run_date)), ["customer_id"]
    )


def upsert_metrics(target: WarehouseTable, updates: DataFrame) -> DataFrame:
    """Update existing customers and insert new ones in a single operation.

    Returns the stored table, with the ``merge_action`` applied to each row.
    """
    return target.replace(merge_metrics(target.read(), updates))


class IncrementalMetrics:
    """Customer metrics under ``root``, updated from daily loads without rescanning history.

    Each row stores the customer's running totals alongside the metrics. Customers with only
    purchases or only reviews are also stored, since a later load may give them both.
    """

    _START = "start"

    def __init__(self, root: Location):
        schema = build_schema(*TOTALS_SCHEMA, *METRICS_SCHEMA[1:], last_load=DATE)
        self._table = KeyedTable(root, schema, ["customer_id"])

    def start_from(self, purchases: DataFrame, reviews: DataFrame) -> None:
        """Initialize the table with a one-time read of the purchase history and reviews."""
        totals = customer_totals(purchases, reviews).withColumn(
            "last_load", lit(None).cast(DATE)
        )
        self._table.add(self._START, totals.select("*", *metric_columns()))

    def apply_load(self, load_date: date, lines: DataFrame) -> None:
        """Apply one load, rewriting only its customers. Already applied loads are skipped."""
        if not self._table.has(self._START):
            raise ValueError(
                f"{self._table.root.path} holds no metrics to add a load to"
            )
        increments = get_purchase_contributions(
            having(lines, "customer_id")
        ).withColumn("last_load", lit(load_date))
        updated = (
            self._table.lookup(increments.select("customer_id").distinct())
            .select(*increments.columns)
            .unionByName(increments)
            .groupBy("customer_id")
            .agg(
                *(F.sum(name).alias(name) for name in TOTALS_SCHEMA.names[1:]),
                F.max("last_load").alias("last_load"),
            )
        )
        self._table.add(load_date, updated.select("*", *metric_columns()))

    def read(self) -> DataFrame:
        """Return the metrics and last load date of customers with both purchases and reviews."""
        return (
            self._table.read()
            .where(has_purchases_and_reviews())
            .select(*METRICS_SCHEMA.names, "last_load")
        )
