"""Small jobs that populate auxiliary tables from purchase lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillscope.schemas import INT, PRICE, STRING, TIMESTAMP, build_schema
from tillscope.sinks.warehouse import WarehouseTable

INVOICE_PREVIEW_SCHEMA = build_schema(invoice_number=STRING, invoice_date=TIMESTAMP)
PRODUCT_REGISTER_SCHEMA = build_schema(
    stock_code=STRING, batch_no=INT, detail=STRING, unit_price=PRICE
)


def insert_preview(
    purchases: DataFrame, target: WarehouseTable, n_lines: int = 5
) -> None:
    """Insert up to ``n_lines`` arbitrary lines into a typed table to smoke-test an extract."""
    # Collecting stops once it has enough rows, whereas a limit in a write would open every file.
    lines = purchases.select(*INVOICE_PREVIEW_SCHEMA.names).limit(n_lines).toArrow()
    target.insert(purchases.sparkSession.createDataFrame(lines, INVOICE_PREVIEW_SCHEMA))


def register_products(lines: DataFrame, target: WarehouseTable, batch_no: int) -> None:
    """Insert each new product in a batch with its most frequent detail and price combination."""
    products = (
        lines.groupBy("stock_code", "detail", "unit_price")
        .count()
        .groupBy("stock_code")
        .agg(F.max(struct("count", "detail", "unit_price")).alias("usual"))
        .select(
            "stock_code",
            lit(batch_no).alias("batch_no"),
            "usual.detail",
            "usual.unit_price",
        )
    )
    target.insert_absent(products, ["stock_code"])
