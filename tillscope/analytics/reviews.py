"""Review text cleaning, term statistics and keyword classifier evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from tillscope.analytics.classifier import POSITIVE_KEYWORD, positive_review
from tillscope.functions.money import sum_or_zero
from tillscope.functions.text import tokenize, remove_words
from tillscope.operators.partitioning import repartition_small_input
from tillscope.scratch import materialize

CANDIDATE_KEYWORDS = ("good", "great", "excellent", "loved", "bad", "boring", "not")

# Stop word lists up to this length are inlined in the query plan; longer ones are joined.
MAX_INLINE_WORDS = 2_000


def with_tokens(reviews: DataFrame) -> DataFrame:
    """Tokenize the reviews, replacing ``review_str`` with a ``tokens`` column."""
    return (
        repartition_small_input(reviews)
        .withColumn("tokens", tokenize(col("review_str")))
        .drop("review_str")
    )


def with_clean_tokens(
    reviews: DataFrame, stop_words: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Apply ``with_tokens`` and add ``clean_tokens``, with stop words removed and order preserved."""
    words = [row.word for row in stop_words.select("word").head(max_inline_words + 1)]
    if len(words) <= max_inline_words:
        return with_tokens(reviews).withColumn(
            "clean_tokens", remove_words(col("tokens"), words)
        )

    indexed_reviews = materialize(
        with_tokens(reviews).withColumn("review_no", monotonically_increasing_id())
    )
    stop_words_by_review = (
        indexed_reviews.select(
            "review_no", explode(array_distinct("tokens")).alias("word")
        )
        .join(stop_words, "word", "left_semi")
        .groupBy("review_no")
        .agg(collect_list("word").alias("dropped"))
    )
    clean_tokens = F.filter(
        "tokens", lambda token: ~array_contains("dropped", token).eqNullSafe(True)
    )
    return (
        indexed_reviews.join(stop_words_by_review, "review_no", "left")
        .withColumn("clean_tokens", clean_tokens)
        .drop("review_no", "dropped")
    )


def clean_reviews(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each review's token counts and its text with stop words removed."""
    return with_clean_tokens(reviews, stop_words).select(
        "cid",
        size("tokens").cast("long").alias("n_tokens"),
        size("clean_tokens").cast("long").alias("n_clean"),
        array_join("clean_tokens", " ").alias("review_clean"),
    )


def keyword_sensitivity(
    reviews: DataFrame,
    stop_words: DataFrame,
    keywords: Sequence[str] = CANDIDATE_KEYWORDS,
) -> DataFrame:
    """Count the reviews matching each candidate keyword and their overlap with the current one."""
    all_keywords = lit(sorted({*keywords, POSITIVE_KEYWORD}))
    combination_counts = (
        with_tokens(reviews)
        .groupBy(array_intersect("tokens", all_keywords).alias("found"))
        .count()
    )

    def count_reviews_with(*words: str) -> Column:
        has_all = size(array_except(lit(list(words)), "found")) == 0
        return sum_or_zero(when(has_all, col("count")))

    keyword_stats = (
        struct(
            lit(keyword).alias("keyword"),
            count_reviews_with(keyword).alias("n_matched"),
            count_reviews_with(keyword, POSITIVE_KEYWORD).alias("n_also_good"),
            try_divide(count_reviews_with(keyword), F.sum("count")).alias(
                "match_share"
            ),
        )
        for keyword in keywords
    )
    excluded_keywords = stop_words.where(array_contains(all_keywords, col("word"))).agg(
        collect_set("word")
    )
    return (
        combination_counts.withColumn(
            "found", array_except("found", excluded_keywords.scalar())
        )
        .agg(array(*keyword_stats).alias("keywords"))
        .select(inline("keywords"))
    )


def top_terms_by_sentiment(
    reviews: DataFrame, stop_words: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the top terms by document frequency for positive and for non-positive reviews."""
    keyword_is_stop_word = stop_words.where(col("word") == POSITIVE_KEYWORD).exists()
    is_positive = array_contains("tokens", POSITIVE_KEYWORD) & ~keyword_is_stop_word
    rank_window = Window.partitionBy("positive_review").orderBy(
        desc("n_reviews"), "term"
    )
    return (
        with_tokens(reviews)
        .select(is_positive.alias("positive_review"), "tokens")
        .select("positive_review", explode(array_distinct("tokens")).alias("term"))
        .groupBy("positive_review", "term")
        .agg(count("*").alias("n_reviews"))
        .join(stop_words, col("term") == col("word"), "left_anti")
        .select(
            "positive_review",
            row_number().over(rank_window).alias("term_rank"),
            "term",
            "n_reviews",
        )
        .where(col("term_rank") <= top_n)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for ``positive_review`` against non-null ``is_positive`` labels."""
    predicted = col("positive_review")
    actual = col("is_positive")
    true_positives = count_if(predicted & actual)
    return predictions.where(actual.isNotNull()).agg(
        true_positives.alias("true_positives"),
        count_if(predicted & ~actual).alias("false_positives"),
        count_if(~predicted & actual).alias("false_negatives"),
        count_if(~predicted & ~actual).alias("true_negatives"),
        try_divide(count_if(predicted == actual), count("*")).alias("accuracy"),
        try_divide(true_positives, count_if(predicted)).alias("positive_precision"),
        try_divide(true_positives, count_if(actual)).alias("positive_recall"),
    )


def evaluate_keyword_rule(
    labelled_reviews: DataFrame, keyword: str = POSITIVE_KEYWORD
) -> DataFrame:
    """Evaluate the keyword classifier against manually labelled reviews."""
    return evaluate_predictions(
        labelled_reviews.select("is_positive", positive_review(keyword))
    )
