"""Queries that ingest, validate and load purchases and reviews, using scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics.purchase_files import (
    infer_field_types,
    judge_lines,
    refused_files,
)
from tillscope.operators.partitioning import repartition_small_input
from tillscope.plans import bulk_load, side_tables
from tillscope.plans.lake import Lake
from tillscope.plans.loads import PurchaseHistory, iter_daily_loads
from tillscope.queries import fragments as sql
from tillscope.schemas import STAGED_PURCHASE_SCHEMA
from tillscope.scratch import new_scratch_folder, make_unique_name
from tillscope.sinks.warehouse import WarehouseTable
from tillscope.sources.tables import read_table, read_tables


def purchase_extract_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the purchase table to the data lake as CSV and read it back."""
    lake = Lake(spark, new_scratch_folder(spark, "lake").path)
    lake.extract_purchases(read_table(spark, data_dir, "user_purchase"))
    return lake.read_purchases()


PURCHASE_EXTRACT_TO_LAKE_SQL = """
    SELECT nullif(invoice_number, '') AS invoice_number, nullif(stock_code, '') AS stock_code,
           nullif(detail, '') AS detail, quantity, invoice_date, unit_price, customer_id,
           nullif(country, '') AS country
    FROM user_purchase
"""


def review_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw reviews to the data lake as CSV and read them back."""
    lake = Lake(spark, new_scratch_folder(spark, "lake").path)
    lake.land_reviews(read_table(spark, data_dir, "movie_review"))
    return lake.read_reviews()


REVIEW_FILE_LANDING_SQL = """
    SELECT nullif(cid, '') AS cid, nullif(review_str, '') AS review_str FROM movie_review
"""


def purchase_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the purchase CSV files, all-or-nothing per file, and return the typed table."""
    scratch_folder = new_scratch_folder(spark, "bulk_load")
    table = bulk_load.open_purchase_table(
        spark,
        (scratch_folder / "user_purchase").path,
        make_unique_name(bulk_load.PURCHASE_TABLE),
    )
    csv_lines = read_table(spark, data_dir, "purchase_csv_lines")
    bulk_load.bulk_load(csv_lines, table, (scratch_folder / "refused_files").path)
    return table.read()


PURCHASE_BULK_LOAD_SQL = f"""
    SELECT * EXCLUDE (line_id, file_name, line_no, reason)
    FROM {sql.VALIDATED_LINES}
    QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
"""


def purchase_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the bulk load and return each rejected file with its first invalid line."""
    return refused_files(
        judge_lines(
            repartition_small_input(read_table(spark, data_dir, "purchase_csv_lines"))
        )
    )


PURCHASE_REFUSED_FILES_SQL = f"""
    SELECT file_name, min(line_no) AS first_invalid_line,
           first(reason ORDER BY line_no, line_id) AS reason, count(*) AS n_invalid_lines
    FROM {sql.VALIDATED_LINES} WHERE reason IS NOT NULL GROUP BY file_name
"""


def purchase_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that fail validation and return their locations and reject reasons."""
    csv_lines = read_table(spark, data_dir, "purchase_csv_lines")
    rejected_lines = bulk_load.quarantine_rejects(
        csv_lines, new_scratch_folder(spark, "quarantine").path
    )
    return rejected_lines.drop("raw_text")


PURCHASE_LOAD_REJECTS_SQL = f"""
    SELECT line_id, file_name, line_no, reason FROM {sql.VALIDATED_LINES} WHERE reason IS NOT NULL
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to detect schema drift in IDs or amounts."""
    return infer_field_types(read_table(spark, data_dir, "purchase_csv_lines"))


CSV_SCHEMA_INFERENCE_SQL = rf"""
    WITH cells AS (
        SELECT file_name, field_no::INTEGER AS field_no,
               CASE WHEN line_no = 1 THEN nullif(f[field_no], '') END AS header,
               CASE WHEN line_no <> 1 AND len(f) = 8
                    THEN nullif({sql.trim_sql("f[field_no]")}, '') END AS v
        FROM (SELECT *, unnest(range(1, 9)) AS field_no FROM {sql.CSV_FIELDS})
    )
    SELECT file_name, field_no, max(header) AS column_name,
           CASE count(v)
               WHEN 0 THEN 'string'
               WHEN count({sql.parse_integer_sql("v")}) THEN 'bigint'
               WHEN count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
               WHEN count({sql.parse_month_first_timestamp_sql("v")}) THEN 'timestamp'
               ELSE 'string' END AS inferred_type,
           count(v) AS n_values
    FROM cells GROUP BY file_name, field_no
"""


def invoice_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and backfill ``invoice_date`` on a loaded purchase table and return the table."""
    table = WarehouseTable.scratch(spark, "loaded_purchase", STAGED_PURCHASE_SCHEMA)
    table.insert(read_table(spark, data_dir, "purchase_staging"))
    bulk_load.backfill_invoice_dates(table)
    return table.read()


INVOICE_DATE_BACKFILL_SQL = (
    f"SELECT *, {sql.INVOICE_DATE} AS invoice_date FROM purchase_staging"
)


def purchase_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily loads to a table partitioned by month and return its daily totals."""
    history = PurchaseHistory(new_scratch_folder(spark, "purchase_history"))
    history.import_history(read_table(spark, data_dir, "user_purchase"))
    for load_date, batch in iter_daily_loads(
        read_table(spark, data_dir, "purchase_staging")
    ):
        history.append_load(load_date, batch)
    return history.daily_summary()


PURCHASE_DAILY_APPEND_SQL = f"""
    SELECT invoice_date::DATE AS invoice_day, count(*) AS n_lines, count(load_date) AS n_added,
           {sql.total()} AS amount
    FROM (SELECT * FROM user_purchase UNION ALL BY NAME {INVOICE_DATE_BACKFILL_SQL})
    GROUP BY ALL
"""


def invoice_preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed preview table, insert five arbitrary purchase lines and return the table."""
    preview_table = WarehouseTable.scratch(
        spark, "invoice_preview", side_tables.INVOICE_PREVIEW_SCHEMA
    )
    side_tables.insert_preview(
        read_table(spark, data_dir, "user_purchase"), preview_table
    )
    return preview_table.read()


def product_register_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from historical, then staged, purchases and return the product table."""
    product_table = WarehouseTable.scratch(
        spark, "product_register", side_tables.PRODUCT_REGISTER_SCHEMA
    )
    batches = read_tables(spark, data_dir, "user_purchase", "purchase_staging")
    for batch_no, batch in enumerate(batches, start=1):
        side_tables.register_products(batch, product_table, batch_no)
    return product_table.read()


PRODUCT_REGISTER_INSERT_SQL = """
    SELECT DISTINCT ON (stock_code) *
    FROM (
        SELECT stock_code, 1 AS batch_no, detail, unit_price FROM user_purchase
        UNION ALL
        SELECT stock_code, 2, detail, unit_price FROM purchase_staging
    )
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code, batch_no, detail, unit_price
    ORDER BY stock_code, batch_no, count(*) DESC, detail DESC NULLS LAST, unit_price DESC NULLS LAST
"""
