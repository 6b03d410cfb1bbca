"""Data lake layout and the jobs that populate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.filesystem import Location
from tillscope.operators.partitioning import MEGABYTE, repartition_small_input
from tillscope.schemas import CLEAN_REVIEW_SCHEMA, PURCHASE_SCHEMA, REVIEW_SCHEMA
from tillscope.sinks.files import is_complete, replace_csv, replace_parquet
from tillscope.sources.csv_files import read_csv
from tillscope.sources.jdbc import JdbcTable
from tillscope.sources.tables import read_parquet

# A DataFrame, a catalog table name or a JDBC table.
PurchaseSource = DataFrame | str | JdbcTable


def read_purchase_source(spark: SparkSession, source: PurchaseSource) -> DataFrame:
    """Read the purchase columns from ``source`` and cast them to ``PURCHASE_SCHEMA``."""
    if isinstance(source, JdbcTable):
        source = source.read(spark)
    elif isinstance(source, str):
        source = spark.table(source)
    return source.select(
        *(col(c.name).cast(c.dataType).alias(c.name) for c in PURCHASE_SCHEMA)
    )


class Lake:
    """A data lake under ``root``, which can be any URI that the session is configured to access.

    Every write overwrites a whole folder. Reading a folder fails if its last write is incomplete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.raw_purchases = self.root / "raw/user_purchase"
        self.raw_reviews = self.root / "raw/movie_review"
        self.clean_reviews = self.root / "clean/movie_review"
        self.folders = (self.raw_purchases, self.raw_reviews, self.clean_reviews)

    def extract_purchases(self, source: PurchaseSource) -> None:
        """Copy the whole purchase table to the raw zone as CSV."""
        purchases = read_purchase_source(self.spark, source)
        replace_csv(
            repartition_small_input(purchases, max_bytes_per_core=2 * MEGABYTE),
            self.raw_purchases.path,
        )

    def land_reviews(self, reviews: DataFrame) -> None:
        """Copy the reviews unchanged to the raw zone as CSV."""
        replace_csv(
            repartition_small_input(reviews.select(*REVIEW_SCHEMA.names)),
            self.raw_reviews.path,
        )

    def store_clean_reviews(self, classified: DataFrame) -> None:
        """Write the classified reviews to the clean zone as Parquet."""
        replace_parquet(
            classified.select(*CLEAN_REVIEW_SCHEMA.names), self.clean_reviews.path
        )

    def read_purchases(self) -> DataFrame:
        return read_csv(
            self.spark, _require_complete(self.raw_purchases), PURCHASE_SCHEMA
        )

    def read_reviews(self) -> DataFrame:
        return read_csv(self.spark, _require_complete(self.raw_reviews), REVIEW_SCHEMA)

    def read_clean_reviews(self) -> DataFrame:
        return read_parquet(
            self.spark, CLEAN_REVIEW_SCHEMA, _require_complete(self.clean_reviews)
        )


def _require_complete(folder: Location) -> str:
    if not is_complete(folder):
        raise FileNotFoundError(f"{folder.path} is missing or was only partly written")
    return folder.path
