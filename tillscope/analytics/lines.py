"""Purchase line filters shared by reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def having(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def filter_dated_customer_lines(purchases: DataFrame) -> DataFrame:
    """Keep lines with a non-null customer ID and invoice date, including returns."""
    return having(purchases, "customer_id", "invoice_date")


def filter_sales_lines(purchases: DataFrame, *required_columns: str) -> DataFrame:
    """Keep lines with a positive quantity and no nulls in ``required_columns``."""
    return having(purchases.where(col("quantity") > 0), *required_columns)


def get_customer_product_pairs(purchases: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id, stock_code`` pairs across all sales."""
    key_columns = ("customer_id", "stock_code")
    return filter_sales_lines(purchases, *key_columns).select(*key_columns).distinct()
