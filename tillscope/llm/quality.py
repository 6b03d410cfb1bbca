"""A weakly supervised quality classifier that needs no manual labels.

Each text gets two scores: whether it is prose rather than junk, such as symbol runs, all caps, word
lists and repetition (see ``labellers``), and whether it is abusive (see ``abuse``). For each score,
heuristic labellers vote on all documents and a label model estimates their accuracies. Its
posteriors are then used to train a linear scorer over hashed features, which generalizes to
documents on which the labellers abstain or disagree.

Only ``doc_id`` and ``text`` are read, and ``doc_id`` is passed through even if null. A null or
blank text scores 0 and is rejected. Texts are never truncated, and duplicate rows get the same
scores. A classifier trained on an empty table gives every non-blank text a quality score of 0.5 and
an abuse score of 0, so the text is kept.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    regexp_count,
    xxhash64,
)

from tillscope.llm.abuse import (
    ABUSE_LABELLERS,
    EXAMPLE_SCHEMA,
    AbuseScorer,
    build_abuse_examples,
    fit_abuse_scorer,
    extract_word_features,
    select_discriminative_features,
    apply_abuse_labellers,
)
from tillscope.llm.labellers import (
    LABELLERS,
    LabelModel,
    fit_label_model,
    lag_within_text,
    sigmoid,
    apply_labellers,
    get_word_lengths,
    get_word_shapes,
)
from tillscope.llm.logistic import fit_logistic
from tillscope.llm.rows import MAX_BROADCAST_ROWS, ROW_KEY, get_keyed_texts
from tillscope.llm.words import (
    WORD_PATTERN,
    EncodedWords,
    mix_hash64,
    rebatch_by_bytes,
    split_words,
)
from tillscope.operators.arrays import (
    to_list_array,
    lengths,
    find_run_starts,
    register_pickle_by_value,
)
from tillscope.operators.partitioning import repartition_small_input

FEATURE_BITS = 18

# Added to the word count when normalizing feature counts, so that short texts give weak evidence.
_SHRINKAGE = 20
_SAMPLE_BUCKETS = 1 << 40
_TRAINING_STEPS = 150


class QualityModel(NamedTuple):
    """Both label models, the ``2 ** FEATURE_BITS`` quality weights, the bias and the abuse scorer."""

    labels: LabelModel
    abuse_labels: LabelModel
    weights: np.ndarray
    bias: float
    abuse: AbuseScorer

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the probabilities that each text is not junk and that it is abusive."""
        words = split_words(texts)
        weight_sums = words.totals(
            sum(self.weights[feature] for feature in _extract_features(words))
        )
        scores = sigmoid(self.bias + weight_sums / (words.per_text + _SHRINKAGE))
        return {
            "quality_score": np.where(words.per_text > 0, scores, 0.0),
            "abuse_score": self.abuse.score(extract_word_features(words)),
        }


def train_quality_model(
    documents: DataFrame,
    training_words: int = 2_000_000,
    flags: DataFrame | None = None,
    max_flags: int = 20_000,
) -> QualityModel:
    """Fit the label models on all documents, and the scorers on a sample of their distinct texts.

    Texts are sampled by hash, at a rate that yields about ``training_words`` words in total. Only
    the sample's features and the counts for each vote pattern are collected to the driver.

    ``flags`` optionally provides moderator labels as ``doc_id, toxic`` (0 or 1). One labeller then
    learns abusive terms, in any language, from a sample of the same size drawn from the documents
    of at most ``max_flags`` labels. Labels containing a null are ignored, and conflicting labels
    resolve to toxic.
    """
    if not 0 <= max_flags <= MAX_BROADCAST_ROWS:
        raise ValueError(f"max_flags must be between 0 and {MAX_BROADCAST_ROWS}")
    texts = get_keyed_texts(documents)
    learned = np.empty(0, np.int64)
    if flags is not None:
        learned = select_discriminative_features(
            _sample_flagged_examples(texts, flags, max_flags, training_words)
        )

    texts = texts.select("text")
    vote_counts = (
        texts.mapInArrow(
            partial(_compute_votes, learned=learned),
            "votes array<tinyint>, n_words long",
        )
        .groupBy("votes")
        .agg(count("*").alias("n_texts"), F.sum("n_words").alias("n_words"))
    )
    vote_counts = sorted(vote_counts.collect())
    patterns = np.array([row.votes for row in vote_counts])
    patterns = patterns.reshape(-1, len(LABELLERS) + len(ABUSE_LABELLERS))
    labels, abuse_labels = (
        fit_label_model(votes, np.array([row.n_texts for row in vote_counts]))
        for votes in np.hsplit(patterns, [len(LABELLERS)])
    )

    examples = _collect_sample(
        texts,
        training_words / max(sum(row.n_words for row in vote_counts), 1),
        partial(
            _build_examples, labels=labels, abuse_labels=abuse_labels, learned=learned
        ),
        f"posterior double, features array<int>, shares array<float>, {EXAMPLE_SCHEMA}",
    )
    weights, bias = fit_logistic(
        targets=examples["posterior"].to_numpy(),
        sizes=lengths(examples["features"]),
        features=pc.list_flatten(examples["features"]).to_numpy().astype(np.int64),
        values=pc.list_flatten(examples["shares"]).to_numpy().astype(np.float64),
        n_features=1 << FEATURE_BITS,
        n_steps=_TRAINING_STEPS,
    )
    return QualityModel(
        labels, abuse_labels, weights, bias, fit_abuse_scorer(examples, learned)
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    max_abuse: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, quality_score, keep, abuse_score, row_key`` for every row.

    ``keep`` is true if the quality score is at least ``threshold`` and the abuse score is at most
    ``max_abuse``. With ``max_abuse=1`` only junk is rejected.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.record_batch(
                {"row_key": batch["row_key"], **model.score(batch["text"])}
            )

    schema = f"{ROW_KEY}, quality_score double, abuse_score double"
    keep = _passes_thresholds(
        col("quality_score"), col("abuse_score"), threshold, max_abuse
    )
    return (
        get_keyed_texts(documents)
        .mapInArrow(score_batches, schema)
        .select(
            "row_key.doc_id",
            "quality_score",
            keep.alias("keep"),
            "abuse_score",
            "row_key",
        )
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    max_abuse: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` would keep, with all of their columns.

    Rows are scored and filtered in the same task, so no join is needed however many are rejected.
    """

    @arrow_udf("boolean")
    def is_kept(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(
            pa.record_batch({"text": text_array}) for text_array in texts
        ):
            scores = model.score(batch["text"])
            yield pa.array(
                _passes_thresholds(**scores, threshold=threshold, max_abuse=max_abuse)
            )

    # Mark the UDF as nondeterministic so that Spark does not push the filter below the repartition.
    return repartition_small_input(documents).where(
        is_kept.asNondeterministic()(documents["text"])
    )


def _passes_thresholds[Scores: (Column, np.ndarray)](
    quality_score: Scores, abuse_score: Scores, threshold: float, max_abuse: float
) -> Scores:
    return (quality_score >= threshold) & (abuse_score <= max_abuse)


def _collect_sample(
    texts: DataFrame,
    rate: float,
    featurize: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> pa.Table:
    """Hash-sample distinct rows, apply ``featurize`` and collect ``lot`` plus ``schema``'s columns."""
    examples_df = (
        texts.withColumn("lot", pmod(xxhash64("text"), lit(_SAMPLE_BUCKETS)))
        .where(col("lot") < rate * _SAMPLE_BUCKETS)
        .distinct()
        .mapInArrow(
            lambda batches: map(featurize, rebatch_by_bytes(batches)),
            f"lot long, {schema}",
        )
    )
    examples = examples_df.toArrow()
    order = pc.sort_indices(examples, [("lot", "ascending"), ("abusive", "descending")])
    # Reorder with zero-copy slices, because sorting the table would copy it twice.
    return pa.concat_tables(
        [examples[:0], *(examples.slice(row_idx, 1) for row_idx in order.to_pylist())]
    )


def _sample_flagged_examples(
    texts: DataFrame, flags: DataFrame, max_flags: int, n_words: int
) -> pa.Table:
    """Sample moderated texts totalling about ``n_words`` words, using their flags as labels."""
    labels_df = (
        flags.select(col("doc_id").alias("judged_id"), col("toxic").cast("double"))
        .dropna()
        .orderBy(xxhash64("judged_id"), desc("toxic"))
        .limit(max_flags)
        .groupBy("judged_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled_df = texts.join(
        broadcast(labels_df), col("row_key.doc_id") == col("judged_id")
    )
    total_words = (
        labelled_df.agg(F.sum(regexp_count("text", lit(WORD_PATTERN)))).first()[0] or 1
    )

    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        examples = build_abuse_examples(
            extract_word_features(split_words(batch["text"])), batch["toxic"].to_numpy()
        )
        return pa.record_batch({"lot": batch["lot"], **examples})

    return _collect_sample(
        labelled_df.select("text", "toxic"),
        n_words / total_words,
        featurize,
        EXAMPLE_SCHEMA,
    )


def _compute_votes(
    batches: Iterable[pa.RecordBatch], learned: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = split_words(batch["text"])
        votes = np.hstack(
            [
                apply_labellers(words),
                apply_abuse_labellers(extract_word_features(words), learned),
            ]
        )
        votes = to_list_array(votes.reshape(-1), np.full(len(batch), votes.shape[1]))
        yield pa.record_batch({"votes": votes, "n_words": words.per_text})


def _extract_features(words: EncodedWords) -> list[np.ndarray]:
    """Return three hashed features per word: the word, its shape and length, and its shape bigram."""
    shapes = get_word_shapes(words).astype(np.int64)
    is_repeat = words.sequence == lag_within_text(words, words.sequence, -1)
    feature_groups = (
        words.hashes(),
        shapes << 8 | np.minimum(get_word_lengths(words), 30) // 3,
        np.where(is_repeat, -1, lag_within_text(words, shapes, 0) << 8 | shapes),
    )
    return [
        (mix_hash64(values, seed) >> 64 - FEATURE_BITS).view(np.int64)
        for seed, values in enumerate(feature_groups)
    ]


def _build_examples(
    batch: pa.RecordBatch,
    labels: LabelModel,
    abuse_labels: LabelModel,
    learned: np.ndarray,
) -> pa.RecordBatch:
    """Return the label posteriors and sparse feature vectors for each non-blank text."""
    words = split_words(batch["text"])
    row_offsets = words.text_numbers() << FEATURE_BITS
    flat_indices = np.sort(
        np.concatenate(
            [row_offsets | feature_idx for feature_idx in _extract_features(words)]
        )
    )
    run_starts = find_run_starts(flat_indices)
    row_idx, feature_idx = np.divmod(flat_indices[run_starts], 1 << FEATURE_BITS)
    frequencies = (
        np.diff(run_starts, append=len(flat_indices))
        / (words.per_text + _SHRINKAGE)[row_idx]
    )
    sizes = np.bincount(row_idx, minlength=len(batch))
    word_features = extract_word_features(words)
    examples = {
        "lot": batch["lot"],
        "posterior": labels.posterior(apply_labellers(words)),
        "features": to_list_array(feature_idx.astype(np.int32), sizes),
        "shares": to_list_array(frequencies.astype(np.float32), sizes),
        **build_abuse_examples(
            word_features,
            1 - abuse_labels.posterior(apply_abuse_labellers(word_features, learned)),
        ),
    }
    return pa.record_batch(examples).filter(sizes > 0)


register_pickle_by_value(__name__)
