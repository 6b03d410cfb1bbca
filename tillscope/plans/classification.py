"""Review classification job: reads raw review files and writes Parquet to the clean zone."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics.classifier import (
    DEFAULT_RUN_ID,
    POSITIVE_KEYWORD,
    classify_reviews,
)
from tillscope.filesystem import Location
from tillscope.sinks.files import replace_parquet, require_disjoint_paths
from tillscope.sources.csv_files import read_review_files


def classify_review_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    run_id: str = DEFAULT_RUN_ID,
    keyword: str = POSITIVE_KEYWORD,
    stop_words: Collection[str] = (),
) -> DataFrame:
    """Classify reviews under ``input_path``, overwrite ``output_path`` and return the result."""
    require_disjoint_paths(Location(spark, input_path), Location(spark, output_path))
    reviews = read_review_files(spark, input_path)
    return replace_parquet(
        classify_reviews(reviews, run_id, keyword, stop_words), output_path
    )
