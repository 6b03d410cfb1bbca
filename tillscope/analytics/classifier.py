"""Keyword-based sentiment classification of reviews."""

import warnings
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillscope.functions.text import has_token

# Defaults for the token that marks a review as positive and for the run ID.
POSITIVE_KEYWORD = "good"
DEFAULT_RUN_ID = "2025-04-08"

# Takes raw reviews and a run ID and returns ``cid, positive_review, insert_date``.
Classifier = Callable[[DataFrame, str], DataFrame]


def positive_review(
    keyword: str = POSITIVE_KEYWORD, stop_words: Collection[str] = ()
) -> Column:
    """Return whether ``review_str`` contains the keyword as a token after stop word removal.

    'GOOD' and 'not good' are positive; 'good,', 'goodness' and null are not. Stop word removal
    only affects the result if the keyword is a stop word, so this is checked once, not per token.
    """
    if keyword.lower() in stop_words:
        warnings.warn(
            f"{keyword!r} is a stop word, so no review is positive", stacklevel=2
        )
        return lit(False).alias("positive_review")
    return has_token(col("review_str"), keyword).alias("positive_review")


def classify_reviews(
    reviews: DataFrame,
    run_id: str = DEFAULT_RUN_ID,
    keyword: str = POSITIVE_KEYWORD,
    stop_words: Collection[str] = (),
) -> DataFrame:
    """Return ``cid, positive_review, insert_date`` per review, using the run ID as the date."""
    return reviews.select(
        "cid", positive_review(keyword, stop_words), lit(run_id).alias("insert_date")
    )
