"""Queries for review text processing and sentiment analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics import reviews
from tillscope.analytics.classifier import DEFAULT_RUN_ID, classify_reviews
from tillscope.models.term_weights import write_scores
from tillscope.queries import fragments as sql
from tillscope.scratch import new_scratch_folder
from tillscope.sources.tables import read_table, read_tables

_CLEAN_TOKENS = f"""(
    SELECT cid, tokens, list_filter(tokens, lambda t: NOT list_contains(stopped, t)) AS clean
    FROM (
        SELECT cid, {sql.TOKENS} AS tokens,
               (SELECT coalesce(list(word), []) FROM stop_words) AS stopped
        FROM movie_review
    )
)"""


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review as positive or not using the keyword rule."""
    return classify_reviews(read_table(spark, data_dir, "movie_review"))


REVIEW_SENTIMENT_SQL = f"""
    SELECT cid, {sql.IS_POSITIVE} AS positive_review, '{DEFAULT_RUN_ID}' AS insert_date
    FROM movie_review
"""


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the review text and remove stop words for downstream use."""
    return reviews.clean_reviews(
        *read_tables(spark, data_dir, "movie_review", "stop_words")
    )


REVIEW_TOKENS_SQL = f"""
    SELECT cid, len(tokens) AS n_tokens, len(clean) AS n_clean,
           coalesce(array_to_string(clean, ' '), '') AS review_clean
    FROM {_CLEAN_TOKENS}
"""


def keyword_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate keyword's matching reviews and its overlap with the current keyword."""
    return reviews.keyword_sensitivity(
        *read_tables(spark, data_dir, "movie_review", "stop_words")
    )


KEYWORD_SENSITIVITY_SQL = f"""
    SELECT keyword, count(is_good) AS n_matched, count(*) FILTER (is_good) AS n_also_good,
           count(is_good) / (SELECT nullif(count(*), 0) FROM movie_review) AS match_share
    FROM (SELECT unnest({list(reviews.CANDIDATE_KEYWORDS)}) AS keyword)
    LEFT JOIN (
        SELECT unnest(list_distinct(clean)) AS keyword, list_contains(clean, 'good') AS is_good
        FROM {_CLEAN_TOKENS}
    ) USING (keyword)
    GROUP BY keyword
"""


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 terms by document frequency for each sentiment class."""
    tables = read_tables(spark, data_dir, "movie_review", "stop_words")
    return reviews.top_terms_by_sentiment(*tables)


TOP_TERMS_BY_SENTIMENT_SQL = f"""
    SELECT positive_review,
           (row_number() OVER (PARTITION BY positive_review ORDER BY count(*) DESC, term))::INTEGER
               AS term_rank,
           term, count(*) AS n_reviews
    FROM (
        SELECT list_contains(clean, 'good') AS positive_review, unnest(list_distinct(clean)) AS term
        FROM {_CLEAN_TOKENS}
    )
    GROUP BY positive_review, term
    QUALIFY term_rank <= 50
"""


def keyword_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword rule's accuracy, precision and recall on hand-labelled reviews."""
    return reviews.evaluate_keyword_rule(read_table(spark, data_dir, "labelled_review"))


KEYWORD_RULE_EVALUATION_SQL = f"""
    SELECT count(*) FILTER (predicted AND is_positive) AS true_positives,
           count(*) FILTER (predicted AND NOT is_positive) AS false_positives,
           count(*) FILTER (NOT predicted AND is_positive) AS false_negatives,
           count(*) FILTER (NOT predicted AND NOT is_positive) AS true_negatives,
           avg((predicted = is_positive)::INTEGER) AS accuracy,
           avg(is_positive::INTEGER) FILTER (predicted) AS positive_precision,
           avg(predicted::INTEGER) FILTER (is_positive) AS positive_recall
    FROM (SELECT is_positive, {sql.IS_POSITIVE} AS predicted FROM labelled_review)
    WHERE is_positive IS NOT NULL
"""


def pretrained_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the reviews with pre-trained term weights, then write and return the predictions."""
    tables = read_tables(spark, data_dir, "movie_review", "term_weights", "stop_words")
    return write_scores(*tables, new_scratch_folder(spark, "scores").path)


PRETRAINED_SENTIMENT_SCORING_SQL = f"""
    SELECT cid, coalesce(sum(weight), 0)::DECIMAL(18, 3) AS score, score > 0 AS positive_review,
           '{DEFAULT_RUN_ID}' AS insert_date
    FROM (
        SELECT review_no, cid, unnest(list_append(clean, NULL)) AS term
        FROM (SELECT *, row_number() OVER () AS review_no FROM {_CLEAN_TOKENS})
    ) LEFT JOIN term_weights USING (term)
    GROUP BY review_no, cid
"""
