"""CLI subcommands. Each parameter after ``spark`` maps to the option of the same name.

If a command returns a DataFrame, its first rows are printed.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope import schemas
from tillscope.analytics import classifier
from tillscope.analytics.dashboard import dashboard
from tillscope.analytics.metrics import behaviour_metrics, customer_totals
from tillscope.analytics.quality import reconcile_purchases
from tillscope.filesystem import Location
from tillscope.models.sentiment import SentimentModel, train_sentiment_model
from tillscope.models.term_weights import write_scores
from tillscope.plans import (
    bulk_load,
    consolidation,
    erasure,
    metrics_refresh,
    working_copy,
)
from tillscope.plans.classification import classify_review_files
from tillscope.plans.daily_run import DailyRun
from tillscope.plans.lake import Lake, PurchaseSource, read_purchase_source
from tillscope.plans.loads import PurchaseHistory
from tillscope.queries.catalog import QUERIES
from tillscope.scratch import materialize
from tillscope.sinks.files import require_disjoint_paths
from tillscope.sinks.warehouse import WarehouseTable
from tillscope.sources.csv_files import (
    read_metrics_export,
    read_numbered_records,
    read_review_files,
    sniff_csv,
)
from tillscope.sources.jdbc import JdbcTable
from tillscope.sources.tables import read_parquet, read_table, read_tables, stream_table
from tillscope.streaming.catalog import STREAM_JOBS

# Spark configs with this prefix become JDBC options, which keeps passwords out of CLI arguments.
JDBC_SETTINGS_PREFIX = "spark.tillscope.jdbc."

Command = Callable[..., DataFrame | None]

COMMANDS: dict[str, Command] = {}


def command(function: Command) -> Command:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def warehouse_run(
    spark: SparkSession,
    purchases: str,
    purchases_from: str,
    reviews: str,
    lake: str,
    table: str,
    table_root: str,
    run_id: str,
    resume: bool,
    sentiment_model: str | None,
) -> None:
    """Run the daily job: ingest, classify and insert new customers into the warehouse table."""
    source = _get_purchase_source(spark, purchases, purchases_from, lake)
    incoming_reviews = _read_incoming_reviews(spark, reviews, lake)
    run = DailyRun(
        source, incoming_reviews, lake, run_id, resume, _get_classifier(sentiment_model)
    )
    run.load_warehouse(
        WarehouseTable.open(spark, table, table_root, schemas.METRICS_SCHEMA)
    )


@command
def dashboard_run(
    spark: SparkSession,
    purchases: str,
    purchases_from: str,
    reviews: str,
    lake: str,
    export: str,
    run_id: str,
    resume: bool,
    sentiment_model: str | None,
) -> DataFrame:
    """Run the daily job: ingest, classify, export the metrics as CSV and print the dashboard."""
    _require_no_path_overlap(spark, [reviews, purchases], export)
    source = _get_purchase_source(spark, purchases, purchases_from, lake)
    incoming_reviews = _read_incoming_reviews(spark, reviews, lake)
    run = DailyRun(
        source, incoming_reviews, lake, run_id, resume, _get_classifier(sentiment_model)
    )
    return run.export_dashboard(export)


@command
def extract_purchases(
    spark: SparkSession, purchases: str, purchases_from: str, lake: str
) -> None:
    """Extract the full purchase table to the lake's raw zone as CSV."""
    Lake(spark, lake).extract_purchases(
        _get_purchase_source(spark, purchases, purchases_from, lake)
    )


@command
def audit_extract(
    spark: SparkSession, purchases: str, purchases_from: str, lake: str
) -> DataFrame:
    """Reconcile the lake's extract with the purchase table, and fail if any month differs."""
    source = read_purchase_source(
        spark, _get_purchase_source(spark, purchases, purchases_from, lake)
    )
    reconciliation = materialize(
        reconcile_purchases(source, Lake(spark, lake).read_purchases())
    )
    first_mismatch = (
        reconciliation.where("NOT is_identical").orderBy("invoice_month").first()
    )
    if first_mismatch:
        raise ValueError(
            f"the extract differs from its source, first in {first_mismatch}"
        )
    return reconciliation.orderBy("invoice_month")


@command
def land_reviews(spark: SparkSession, reviews: str, lake: str) -> None:
    """Land review files in the lake's raw zone."""
    Lake(spark, lake).land_reviews(_read_incoming_reviews(spark, reviews, lake))


@command
def classify_reviews(
    spark: SparkSession, input_: str, output: str, run_id: str, keyword: str
) -> None:
    """Classify each review in raw CSV files as positive or not, overwriting a Parquet folder."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    classify_review_files(spark, input_, output, run_id, keyword, stop_words)


@command
def score_reviews(
    spark: SparkSession,
    input_: str,
    model: str,
    stop_words: str,
    output: str,
    run_id: str,
) -> None:
    """Score each review in raw CSV files with pre-trained weights, overwriting a Parquet folder."""
    _require_no_path_overlap(spark, [input_, model, stop_words], output)
    write_scores(
        read_review_files(spark, input_),
        read_parquet(spark, schemas.TERM_WEIGHT_SCHEMA, model),
        read_parquet(spark, schemas.STOP_WORD_SCHEMA, stop_words),
        output,
        run_id,
    )


@command
def train_sentiment(spark: SparkSession, data_dir: str, new_model: str) -> None:
    """Train a sentiment model on the labelled reviews, for the daily job to use."""
    train_sentiment_model(read_table(spark, data_dir, "labelled_review"), new_model)


@command
def show_dashboard(spark: SparkSession, table: str, table_root: str) -> DataFrame:
    """Print the spending distribution and average of the warehouse table."""
    return dashboard(
        WarehouseTable.open(spark, table, table_root, schemas.METRICS_SCHEMA).read()
    )


@command
def report_export(spark: SparkSession, input_: str) -> DataFrame:
    """Print the spending distribution and average of a CSV metrics export."""
    return dashboard(read_metrics_export(spark, input_))


@command
def upsert_metrics(
    spark: SparkSession, lake: str, table: str, table_root: str
) -> DataFrame:
    """Compute metrics from the lake and upsert them into the warehouse table."""
    data_lake = Lake(spark, lake)
    updates = behaviour_metrics(
        data_lake.read_purchases(), data_lake.read_clean_reviews()
    )
    target = WarehouseTable.open(spark, table, table_root, schemas.METRICS_SCHEMA)
    return (
        metrics_refresh.upsert_metrics(target, updates).groupBy("merge_action").count()
    )


@command
def run_for_date(
    spark: SparkSession, data_dir: str, load_date: date, table: str, table_root: str
) -> None:
    """Insert the customers who are new as of the given load date into a dated metrics table."""
    metrics_refresh.insert_new_customers(
        customer_totals(*read_tables(spark, data_dir, "user_purchase", "movie_review")),
        read_table(spark, data_dir, "purchase_staging"),
        WarehouseTable.open(
            spark, table, table_root, metrics_refresh.DATED_METRICS_SCHEMA
        ),
        load_date,
    )


@command
def update_metrics(
    spark: SparkSession, data_dir: str, load_date: date, table_root: str
) -> None:
    """Apply one daily load to stored metrics. Only the first run reads the history and reviews."""
    metrics = metrics_refresh.IncrementalMetrics(Location(spark, table_root))
    metrics.start_from(*read_tables(spark, data_dir, "user_purchase", "movie_review"))
    metrics.apply_load(load_date, _read_daily_load(spark, data_dir, load_date))


@command
def import_history(spark: SparkSession, data_dir: str, table_root: str) -> None:
    """Import the purchases that predate the daily loads into a table partitioned by month."""
    history = PurchaseHistory(Location(spark, table_root))
    history.import_history(read_table(spark, data_dir, "user_purchase"))


@command
def append_load(
    spark: SparkSession, data_dir: str, load_date: date, table_root: str
) -> None:
    """Append one daily load to the table partitioned by month."""
    history = PurchaseHistory(Location(spark, table_root))
    history.append_load(load_date, _read_daily_load(spark, data_dir, load_date))


@command
def load_purchases(
    spark: SparkSession, input_: str, table: str, table_root: str, report: str
) -> DataFrame:
    """Load each CSV file in a folder atomically, and print the rejected files."""
    _require_no_path_overlap(spark, [input_, table_root], report)
    target = bulk_load.open_purchase_table(spark, table_root, table)
    return bulk_load.bulk_load(read_numbered_records(spark, input_), target, report)


@command
def restore_dump(
    spark: SparkSession, input_: str, table: str, table_root: str, report: str
) -> None:
    """Restore the purchase table from a CSV dump, leaving it unchanged on failure."""
    _require_no_path_overlap(spark, [input_, table_root], report)
    target = WarehouseTable.open(spark, table, table_root, schemas.PURCHASE_SCHEMA)
    records = read_numbered_records(spark, input_)
    if first_error := bulk_load.restore_dump(records, target, report).first():
        raise ValueError(f"the dump is refused: {first_error}")


@command
def consolidate_exports(
    spark: SparkSession, input_: str, output: str, columns: str
) -> DataFrame:
    """Union CSV files by column name into a Parquet folder, and print the rejected files."""
    return consolidation.consolidate_exports(spark, input_, output, columns.split(","))


@command
def erase_inactive(
    spark: SparkSession,
    purchase_store: str,
    review_store: str,
    metrics_store: str,
    run_date: date,
    retention_days: int,
) -> None:
    """Erase long-inactive customers from the stored purchases, reviews and metrics."""
    store_paths = (purchase_store, review_store, metrics_store)
    erasure.erase_inactive_customers(spark, *store_paths, run_date, retention_days)


@command
def quarantine_rejects(spark: SparkSession, input_: str, output: str) -> DataFrame:
    """Write every CSV line that the load would reject, with the reason, to a Parquet folder."""
    _require_no_path_overlap(spark, [input_], output)
    return bulk_load.quarantine_rejects(read_numbered_records(spark, input_), output)


@command
def backfill_dates(spark: SparkSession, table: str, table_root: str) -> None:
    """Add and backfill the timestamp column of the loaded purchase table."""
    bulk_load.backfill_invoice_dates(
        bulk_load.open_purchase_table(spark, table_root, table)
    )


@command
def refresh_copy(spark: SparkSession, lake: str, prefix: str, output: str) -> DataFrame:
    """Replace a working copy with the files under a lake prefix, and list its contents."""
    working_copy.refresh_working_copy(spark, lake, prefix, output)
    return working_copy.list_working_copy(spark, output)


@command
def preview_csv(spark: SparkSession, input_: str) -> DataFrame:
    """Print the inferred schema and first rows of CSV files."""
    df = sniff_csv(spark, input_)
    df.printSchema()
    return df


@command
def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    job_root: str,
    every: int | None,
    batch_size: str,
) -> DataFrame:
    """Run a streaming job on the files that arrive in the tables' folders, and print its result."""
    stream_job = STREAM_JOBS[job].for_tables(Location(spark, job_root), data_dir)
    streams = [
        stream_table(spark, data_dir, name, maxBytesPerTrigger=batch_size)
        for name in stream_job.SOURCES
    ]
    if every is None:
        stream_job.catch_up(*streams)
    else:
        stream_job.start(*streams, processingTime=f"{every} seconds").awaitTermination()
    return stream_job.result()


@command
def query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None
) -> DataFrame | None:
    """Run a predefined query, and print its first rows or save the full result."""
    result = QUERIES[name].run(spark, data_dir)
    if save_to is None:
        return result
    result.write.parquet(save_to)
    return None


def _get_purchase_source(
    spark: SparkSession, purchases: str, source_type: str, lake: str
) -> PurchaseSource:
    if source_type == "parquet":
        _require_outside_lake(spark, purchases, lake)
        return read_parquet(spark, schemas.PURCHASE_SCHEMA, purchases)
    if source_type == "catalog":
        return purchases
    return JdbcTable.from_settings(spark, JDBC_SETTINGS_PREFIX, purchases)


def _read_incoming_reviews(spark: SparkSession, reviews: str, lake: str) -> DataFrame:
    _require_outside_lake(spark, reviews, lake)
    return read_review_files(spark, reviews)


def _get_classifier(model_path: str | None) -> classifier.Classifier:
    return (
        SentimentModel(model_path).classify
        if model_path
        else classifier.classify_reviews
    )


def _read_daily_load(spark: SparkSession, data_dir: str, load_date: date) -> DataFrame:
    """Read one daily load, failing if empty so a load that has not arrived is not marked done."""
    lines = read_table(spark, data_dir, "purchase_staging").where(
        col("load_date") == load_date
    )
    if lines.isEmpty():
        raise ValueError(f"no lines were loaded on {load_date}")
    return lines


def _require_outside_lake(spark: SparkSession, source_path: str, lake: str) -> None:
    for output_folder in Lake(spark, lake).folders:
        require_disjoint_paths(Location(spark, source_path), output_folder)


def _require_no_path_overlap(
    spark: SparkSession, source_paths: list[str], output: str
) -> None:
    for source_path in source_paths:
        require_disjoint_paths(Location(spark, source_path), Location(spark, output))
