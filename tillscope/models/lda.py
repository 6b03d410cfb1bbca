"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Each pass is one Spark aggregation over all documents. Tasks run vectorized inference on blocks of
thousands of similar-length documents, and only the per-word, per-topic sums are collected.

A document is a sparse bag-of-words row with the parallel arrays ``indices`` and ``values``: the
vocabulary indices of its distinct words, and their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.arrays import lengths, chunk_by_cost, register_pickle_by_value
from tillscope.schemas import INT, build_schema

_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.51
# A document has converged once the mean absolute change in its per-topic word counts is this small.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_WORDS_PER_CHUNK = 500_000
_CELLS_PER_BLOCK = 1_000_000
# Keeps the product of two weights within the normal float32 range.
_MIN_LOG_WEIGHT = -35.0


class TopicModel(NamedTuple):
    """A topic-by-word count matrix and the Dirichlet prior weight of each topic."""

    word_counts: np.ndarray
    prior: np.ndarray


def fit_topics(
    documents: DataFrame, vocab_size: int, n_topics: int, n_passes: int, seed: int
) -> TopicModel:
    """Fit the topics and their prior. Each pass processes every document exactly once."""
    word_counts = np.random.default_rng(seed).gamma(
        100, 1 / 100, (n_topics, vocab_size)
    )
    model = TopicModel(word_counts, np.full(n_topics, 1 / n_topics))
    for iteration in range(1, n_passes + 1):
        learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        expected_counts, mean_log_theta = _compute_sufficient_stats(documents, model)
        word_counts = (1 - learning_rate) * model.word_counts + learning_rate * (
            expected_counts + 1 / n_topics
        )
        prior = model.prior + learning_rate * _newton_step(model.prior, mean_log_theta)
        model = TopicModel(word_counts, prior if (prior > 0).all() else model.prior)
    return model


def assign_dominant_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Replace the word arrays with each document's dominant ``topic``, or null if it is empty."""
    passthrough_schema = documents.drop("indices", "values").schema
    weights = _compute_word_weights(model)
    prior = model.prior

    def assign_topics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_documents(batches):
            topic_ids = np.full(len(chunk), -1, np.int32)
            for rows, word_ids, counts in _build_padded_blocks(chunk, len(prior)):
                topic_ids[rows] = _infer_document_topics(
                    weights[word_ids], counts, prior
                ).argmax(axis=0)
            topic_column = pa.array(topic_ids, mask=topic_ids < 0)
            yield from chunk.select(passthrough_schema.names).append_column(
                "topic", topic_column
            ).to_batches()

    return documents.mapInArrow(
        assign_topics, build_schema(*passthrough_schema, topic=INT)
    )


def _compute_sufficient_stats(
    documents: DataFrame, model: TopicModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected topic-word counts and the mean log topic proportions (theta)."""
    weights = _compute_word_weights(model)
    prior = model.prior
    vocab_size, n_topics = weights.shape

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((n_topics, vocab_size))
        log_theta_sum = np.zeros(n_topics)
        n_documents = 0
        for chunk in _chunk_documents(batches):
            for rows, word_ids, counts in _build_padded_blocks(chunk, n_topics):
                block_weights = weights[word_ids]
                gamma = _infer_document_topics(block_weights, counts, prior)
                topic_weights = _exp_digamma(gamma)
                scaled_counts = counts / np.einsum(
                    "wdt,td->wd", block_weights, topic_weights
                )
                for topic, topic_weight in enumerate(topic_weights):
                    stats[topic] += np.bincount(
                        word_ids.ravel(),
                        (scaled_counts * topic_weight).ravel(),
                        vocab_size,
                    )
                log_theta_sum += _dirichlet_expectation(gamma.T).sum(
                    axis=0, dtype=float
                )
                n_documents += len(rows)
        sums = np.concatenate(
            [(stats * weights.T).ravel(), log_theta_sum, [n_documents]]
        )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    cell_totals = (
        documents.select("indices", "values")
        .mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sums = np.zeros(weights.size + n_topics + 1)
    sums[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return sums[: weights.size].reshape(n_topics, -1), sums[weights.size : -1] / max(
        sums[-1], 1
    )


def _chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return chunk_by_cost(
        batches, lambda batch: lengths(batch["indices"]) + 1, _MAX_WORDS_PER_CHUNK
    )


def _build_padded_blocks(
    documents: pa.Table, n_topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket documents by length and yield blocks of row indices, word IDs and counts.

    Each document is one column of a block. Shorter documents are padded with zero counts, and
    empty documents are skipped.
    """
    doc_lengths = lengths(documents["indices"])
    offsets = np.cumsum(doc_lengths) - doc_lengths
    word_ids = pc.list_flatten(documents["indices"]).to_numpy().astype(np.int64)
    counts = pc.list_flatten(documents["values"]).to_numpy().astype(np.float32)
    length_buckets = np.ceil(2 * np.log2(doc_lengths + 1))
    for bucket in np.unique(length_buckets[doc_lengths > 0]):
        bucket_rows = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(doc_lengths[bucket_rows].max())[:, None]
        block_size = max(1, _CELLS_PER_BLOCK // (len(positions) * n_topics))
        for rows in np.split(
            bucket_rows, range(block_size, len(bucket_rows), block_size)
        ):
            flat_indices = offsets[rows] + np.minimum(positions, doc_lengths[rows] - 1)
            yield rows, word_ids[flat_indices], counts[flat_indices] * (
                positions < doc_lengths[rows]
            )


def _infer_document_topics(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run the E-step to convergence and return the topic-by-document variational parameter gamma.

    Gamma is the prior plus the expected word count of each topic in each document. The axes of
    ``weights`` are word, document and topic.
    """
    weights = np.ascontiguousarray(weights.transpose(0, 2, 1))
    prior = prior.astype(np.float32)[:, None]
    gamma = np.ones(weights.shape[1:], np.float32)
    final_gamma = np.empty_like(gamma)
    # For very large documents, rounding error alone changes gamma by more than a fixed tolerance.
    tolerance = np.maximum(
        _CONVERGENCE_TOLERANCE * len(prior), 1e-5 * counts.sum(axis=0)
    )
    doc_indices, is_active = np.arange(len(tolerance)), np.ones(len(tolerance), bool)
    while len(doc_indices):
        topic_weights = _exp_digamma(gamma)
        scaled_counts = counts / np.einsum("wtd,td->wd", weights, topic_weights)
        prev_gamma = gamma
        gamma = prior + topic_weights * np.einsum("wtd,wd->td", weights, scaled_counts)
        converged = np.flatnonzero(
            is_active & (np.abs(gamma - prev_gamma).sum(axis=0) <= tolerance)
        )
        final_gamma[:, doc_indices[converged]] = gamma[:, converged]
        is_active[converged] = False
        if np.count_nonzero(is_active) < 0.7 * len(is_active):
            state = weights, counts, gamma, tolerance, doc_indices, is_active
            weights, counts, gamma, tolerance, doc_indices, is_active = [
                array.compress(is_active, axis=-1) for array in state
            ]
    return final_gamma


def _compute_word_weights(model: TopicModel) -> np.ndarray:
    """Return the word-by-topic weight matrix, normalized by each word's maximum weight."""
    log_weights = _dirichlet_expectation(model.word_counts)
    normalized = np.exp(
        np.maximum(log_weights - log_weights.max(axis=0), _MIN_LOG_WEIGHT)
    )
    return np.ascontiguousarray(normalized.T, np.float32)


def _newton_step(prior: np.ndarray, mean_log_theta: np.ndarray) -> np.ndarray:
    """Return a Newton step towards the maximum-likelihood Dirichlet prior (Minka, 2000)."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return ``E[log(theta)]`` for ``theta ~ Dirichlet(alpha)``, for each row of ``alpha``."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 5.5
    return np.log(shifted + 1 / (24 * shifted)) - sum(1 / (x + i) for i in range(6))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to 2e-4 relative error, avoiding a log in the inner loop."""
    shifted = x + 2.5
    exponent = np.maximum(-1 / x - 1 / (x + 1) - 1 / (x + 2), _MIN_LOG_WEIGHT)
    return (shifted + (1 / 24) / shifted) * np.exp(exponent)


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 5.5
    return 1 / (shifted + 1 / (12 * shifted)) + sum((x + i) ** -2 for i in range(6))


register_pickle_by_value(__name__)
