"""Review scoring with a pre-trained linear model, stored as a table of term weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit, monotonically_increasing_id
from pyspark.sql.types import DecimalType

from tillscope.analytics.classifier import DEFAULT_RUN_ID
from tillscope.analytics.reviews import with_tokens
from tillscope.functions.money import sum_or_zero
from tillscope.operators.partitioning import allow_skew_split
from tillscope.scratch import materialize
from tillscope.sinks.files import replace_parquet


def score_reviews(
    reviews: DataFrame,
    term_weights: DataFrame,
    stop_words: DataFrame,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Score each review as the exact sum of its token weights, and flag scores above 0 as positive.

    Stop words are removed from the model rather than from every review. If the model is small
    enough, Spark broadcasts it and shuffles only one narrow row per review.

    Reviews have no primary key, so they are given row IDs and materialized first. This keeps the
    IDs stable across task retries.
    """
    model = term_weights.join(stop_words, col("term") == col("word"), "left_anti")
    reviews_with_id = reviews.select(
        "cid", "review_str", monotonically_increasing_id().alias("row_no")
    )
    return (
        with_tokens(materialize(reviews_with_id))
        .select("row_no", "cid", explode_outer("tokens").alias("term"))
        .join(allow_skew_split(model), "term", "left")
        .groupBy("row_no", "cid")
        .agg(sum_or_zero("weight").cast(DecimalType(18, 3)).alias("score"))
        .select(
            "cid",
            "score",
            (col("score") > 0).alias("positive_review"),
            lit(run_id).alias("insert_date"),
        )
    )


def write_scores(
    reviews: DataFrame,
    term_weights: DataFrame,
    stop_words: DataFrame,
    output_path: str,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Overwrite the Parquet directory ``output_path`` with the scored reviews and return them."""
    return replace_parquet(
        score_reviews(reviews, term_weights, stop_words, run_id), output_path
    )
