"""Topic modelling of reviews with latent Dirichlet allocation (LDA) over a filtered vocabulary."""

from typing import NamedTuple

import numpy as np
from numpy.linalg import norm
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    unwrap_udt,
    when,
)

from tillscope.analytics.classifier import positive_review
from tillscope.models.lda import fit_topics, assign_dominant_topics
from tillscope.operators.partitioning import repartition_small_input
from tillscope.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tillscope.scratch import materialize

TOPIC_SCHEMA = build_schema(
    topic_id=INT, top_terms=STRING, n_reviews=LONG, positive_share=DOUBLE
)

# Topic ID for reviews that contain no vocabulary words.
UNASSIGNED_TOPIC_ID = -1

_WORD_PATTERN = r"\p{L}{3,}"
# Fit extra topics: too few tends to conflate distinct topics, while split ones are easy to merge.
_TOPIC_OVERSAMPLING_FACTOR = 3
_MIN_TOPIC_SHARE = 0.01
_MERGE_COSINE_THRESHOLD = 0.6


class VocabularyFilter(NamedTuple):
    """Thresholds for including a word in the vocabulary.

    A word must appear in at least ``min_review_share`` of the reviews, which caps the vocabulary
    size at the mean review length divided by that share. It must also repeat within a review at
    least ``min_repeats`` times overall, and ``min_burstiness`` times as often as expected by chance.
    """

    min_review_share: float = 0.002
    min_repeats: int = 3
    min_burstiness: float = 2.5


DEFAULT_FILTER = VocabularyFilter()


def discover_topics(
    reviews: DataFrame,
    stop_words: DataFrame,
    n_topics: int = 10,
    n_terms: int = 10,
    vocabulary_filter: VocabularyFilter = DEFAULT_FILTER,
    n_passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return each topic's top terms, and the count and positive share of its reviews.

    Finds at most ``n_topics`` topics in ``n_passes`` passes over all reviews, and assigns each
    review to its dominant topic. Reviews with no text or no vocabulary words are counted under
    ``UNASSIGNED_TOPIC_ID``, so the counts sum to the total number of reviews.
    """
    words = regexp_extract_all(
        lower(coalesce("review_str", lit(""))), lit(_WORD_PATTERN), 0
    )
    sorted_words = sort_array(words).alias("words")
    tokenized = materialize(
        repartition_small_input(reviews).select(positive_review(), sorted_words)
    )
    vocabulary = _select_vocabulary(
        tokenized, stop_words, vocabulary_filter, at_least=n_topics * n_terms // 2
    )
    assignments = tokenized.withColumn("topic_id", lit(UNASSIGNED_TOPIC_ID))
    top_terms = []
    if vocabulary:
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "words", "features"
        )
        vectorized = vectorizer.transform(tokenized).withColumn(
            "bag", unwrap_udt("features")
        )
        documents = materialize(
            vectorized.select("positive_review", "bag.indices", "bag.values")
        )
        model = fit_topics(
            documents,
            len(vocabulary),
            _TOPIC_OVERSAMPLING_FACTOR * n_topics,
            n_passes,
            seed,
        )
        merged_ids, merged_topics = _merge_similar_topics(model.word_counts, n_topics)
        top_terms = [
            " ".join(vocabulary[index] for index in np.argsort(-counts)[:n_terms])
            for counts in merged_topics
        ]
        topic_id = coalesce(get(lit(merged_ids), "topic"), lit(UNASSIGNED_TOPIC_ID))
        assignments = assign_dominant_topics(documents, model).withColumn(
            "topic_id", topic_id
        )
    return (
        assignments.groupBy("topic_id")
        .agg(
            count("*").alias("n_reviews"),
            avg(col("positive_review").cast(INT)).alias("positive_share"),
        )
        .withColumn(
            "top_terms", lit(["", *top_terms])[col("topic_id") - UNASSIGNED_TOPIC_ID]
        )
        .select(*TOPIC_SCHEMA.names)
    )


def _merge_similar_topics(
    word_counts: np.ndarray, max_topics: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return the merged topic ID of each fitted topic, and each merged topic's word counts.

    Fitting extra topics leaves some split or nearly empty. These, and any beyond ``max_topics``,
    are merged into the larger topic with the highest cosine similarity. IDs are assigned starting
    from the largest fitted topic.
    """
    sizes = word_counts.sum(axis=1)
    merged_ids, merged_topics = [0] * len(sizes), []
    for topic in np.argsort(-sizes):
        counts = word_counts[topic]
        similarities = [
            counts @ other / (norm(counts) * norm(other)) for other in merged_topics
        ]
        is_too_small = sizes[topic] < _MIN_TOPIC_SHARE * sizes.sum()
        if merged_topics and (
            is_too_small
            or len(merged_topics) == max_topics
            or max(similarities) >= _MERGE_COSINE_THRESHOLD
        ):
            merged_ids[topic] = int(np.argmax(similarities))
            merged_topics[merged_ids[topic]] += counts
        else:
            merged_ids[topic] = len(merged_topics)
            merged_topics.append(counts.copy())
    return merged_ids, merged_topics


def _select_vocabulary(
    tokenized: DataFrame,
    stop_words: DataFrame,
    vocabulary_filter: VocabularyFilter,
    at_least: int,
) -> list[str]:
    """Select topical words, filtering out the generic ones that could appear in any review.

    Topical words are bursty (Church and Gale, 1995): they repeat within a review more often than
    their overall frequency predicts. If fewer than ``at_least`` words qualify, the vocabulary is
    padded with the most frequent remaining words.
    """
    # Each review's words are sorted, so repeats can be detected without shuffling by review.
    is_repeat = col("word").eqNullSafe(get("words", col("place") - 1))
    word_stats = (
        tokenized.select("words", posexplode("words").alias("place", "word"))
        .select("word", is_repeat.alias("is_repeat"), size("words").alias("length"))
        .groupBy("word")
        .agg(
            count("*").alias("n_uses"),
            count_if("is_repeat").alias("n_repeats"),
            F.sum(when(col("is_repeat"), 2 / (col("length") - 1))).alias("recurrences"),
        )
        .withColumn("n_texts", col("n_uses") - col("n_repeats"))
    )
    total_tokens = tokenized.select(F.sum(size("words"))).scalar()
    expected_recurrences = F.pow("n_uses", 2) / total_tokens
    is_bursty = (col("n_repeats") >= vocabulary_filter.min_repeats) & (
        col("recurrences") >= vocabulary_filter.min_burstiness * expected_recurrences
    )
    candidates = (
        word_stats.where(
            col("n_texts") >= vocabulary_filter.min_review_share * tokenized.count()
        )
        .join(stop_words, "word", "left_anti")
        .select("word", "n_texts", is_bursty.alias("is_bursty"))
        .orderBy(desc("is_bursty"), desc("n_texts"), "word")
        .collect()
    )
    return [
        row.word
        for rank, row in enumerate(candidates)
        if row.is_bursty or rank < at_least
    ]
