"""Read the Parquet tables of a training corpus with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.tables import STRICT_READ_OPTIONS

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the file or directory ``<data_dir>/<table_name>.parquet``."""
    reader = spark.read.schema(CORPUS_SCHEMAS[table_name]).options(
        **STRICT_READ_OPTIONS
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")
