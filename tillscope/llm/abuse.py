"""Labelling functions and scorer for abusive language, used by the quality classifier.

A few words can make a text of any length abusive, so abuse is measured by counts, whereas junk is
measured by ratios. Each word is represented by hashed features (``marks``): a hash of the full word
and hashes of its byte prefixes, which match across inflected forms. Case and surrounding
punctuation are ignored.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.labellers import Labeller, lag_within_text, sigmoid
from tillscope.llm.logistic import fit_logistic
from tillscope.llm.words import EncodedWords, mix_hash64, split_words
from tillscope.operators.arrays import (
    to_list_array,
    lengths,
    find_run_starts,
    register_pickle_by_value,
)

# Seed lexicon of common English insults. Other languages' terms are learned from flagged documents.
INSULTS = """
    asshole bastard bitch clown cretin despicable dimwit disgusting dumb dumbass fool fuck fucking
    halfwit idiot idiotic idiots imbecile jerk loser losers lowlife moron moronic morons pathetic
    scum scumbag shit stupid trash vermin worthless
"""

ABUSE_LABELLERS = (
    Labeller("listed_words", good_from=0, junk_from=2),
    Labeller("learned_words", good_from=0, junk_from=2),
    Labeller("words_of_either_kind", good_from=0, junk_from=2),
    Labeller("share_of_text", good_from=0.0002, junk_from=0.005),
)

EXAMPLE_SCHEMA = "abusive double, marks array<long>, sketch array<long>"

_STEM_BYTE_LENGTHS = range(4, 9)
_MINHASH_SIZE = 3
_TRAINING_STEPS = 1000

# A discriminative feature is at least _MIN_LIFT times as frequent in abusive texts as in others,
# and a benign feature would reach its count in abusive texts with probability at most _MAX_CHANCE.
_MIN_LIFT, _MAX_CHANCE = 100, 1e-7


class WordFeatures(NamedTuple):
    """Normalized words and their feature hashes (``marks``).

    ``owners`` maps each feature to the index of its word in ``words.distinct``.
    """

    words: EncodedWords
    marks: np.ndarray
    owners: np.ndarray

    def weigh(self, feature_hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the matching features for each distinct word."""
        idx = (
            pc.index_in(pa.array(self.marks), pa.array(feature_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        matched = idx >= 0
        return np.bincount(
            self.owners[matched], weights[idx[matched]], len(self.words.distinct)
        )

    def having(self, feature_hashes: np.ndarray) -> np.ndarray:
        return self.weigh(feature_hashes, np.ones(len(feature_hashes))) > 0

    def uses(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return unique (text, word) index pairs for the words in ``word_mask``, sorted by text."""
        words = self.words
        pairs = np.sort(
            (words.text_numbers() << 32 | words.sequence)[word_mask[words.sequence]]
        )
        return np.divmod(pairs[find_run_starts(pairs)], 1 << 32)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text, counting repeated words once."""
        text_idx, word_idx = self.uses(values != 0)
        return np.bincount(text_idx, values[word_idx], len(self.words.per_text))


def extract_word_features(words: EncodedWords) -> WordFeatures:
    norm = pc.ascii_trim(
        pc.utf8_lower(words.distinct), string.punctuation
    ).dictionary_encode()
    distinct = norm.dictionary
    sequence = norm.indices.to_numpy().astype(np.int64)[words.sequence]
    words = EncodedWords(distinct, sequence, words.per_text)

    sizes = pc.binary_length(distinct).to_numpy()
    padded = bytes(distinct.buffers()[2] or b"") + bytes(8)
    prefixes = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)[
        np.cumsum(sizes) - sizes
    ]
    word_idx = [np.arange(len(distinct))]
    hashes = [words.distinct_hashes()]
    for stem_len in _STEM_BYTE_LENGTHS:
        word_idx.append(np.flatnonzero(sizes >= stem_len))
        hashes.append(mix_hash64(prefixes[word_idx[-1]] >> 64 - 8 * stem_len, stem_len))
    return WordFeatures(
        words, np.concatenate(hashes).view(np.int64), np.concatenate(word_idx)
    )


def apply_abuse_labellers(
    features: WordFeatures, learned_hashes: np.ndarray
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    listed = features.having(_get_lexicon_features())
    learned = features.having(learned_hashes)
    n_abusive_words = features.totals(listed | learned)
    metrics = {
        "listed_words": features.totals(listed),
        "learned_words": features.totals(learned),
        "words_of_either_kind": n_abusive_words,
        # Discount the first match, since a single matching word is usually benign.
        "share_of_text": (n_abusive_words - 1) / np.maximum(features.words.per_text, 1),
    }
    votes = [labeller.votes(metrics[labeller.trait]) for labeller in ABUSE_LABELLERS]
    return np.column_stack(votes).astype(np.int8)


def build_abuse_examples(
    features: WordFeatures, soft_labels: np.ndarray
) -> dict[str, pa.Array]:
    """Build the ``EXAMPLE_SCHEMA`` columns: soft label, distinct words' features and MinHash."""
    words = features.words
    text_idx, word_idx = features.uses(np.ones(len(words.distinct), bool))
    n_features = np.bincount(features.owners, minlength=len(words.distinct))
    by_word = to_list_array(
        features.marks[np.argsort(features.owners, kind="stable")], n_features
    )
    per_text = np.bincount(text_idx, n_features[word_idx], len(words.per_text)).astype(
        np.int64
    )
    return {
        "abusive": pa.array(soft_labels, pa.float64()),
        "marks": to_list_array(by_word.take(word_idx).flatten().to_numpy(), per_text),
        "sketch": to_list_array(
            _compute_minhashes(words).reshape(-1), np.full(len(per_text), _MINHASH_SIZE)
        ),
    }


def select_discriminative_features(examples: pa.Table) -> np.ndarray:
    """Select the features that are common in abusive examples and almost absent from the rest.

    Near-duplicates count as one example; otherwise every rare word in a widely copied abusive text
    would qualify. Selection is repeated on the abusive examples not yet covered by any selected
    feature, which surfaces terms from less common languages.
    """
    signatures = (
        pc.list_flatten(examples["sketch"]).to_numpy().reshape(-1, _MINHASH_SIZE)
    )
    rows = np.arange(len(examples))
    for minhashes in signatures.T:
        rows = rows[np.unique(minhashes[rows], return_index=True)[1]]
    is_abusive = examples["abusive"].to_numpy()[rows] > 0.5
    positives = rows[is_abusive]
    negatives = rows[~is_abusive]
    sizes = lengths(examples["marks"])
    if not sizes[positives].any() or not sizes[negatives].any():
        return np.empty(0, np.int64)

    def get_features(row: int) -> np.ndarray:
        return examples["marks"][row].values.unique().to_numpy()

    def select_from(subset: list[int]) -> np.ndarray:
        hashes, n_pos = np.unique(
            np.concatenate([*map(get_features, subset)]), return_counts=True
        )
        base_rate = sizes[subset].sum() / (sizes[subset].sum() + sizes[negatives].sum())
        is_significant = base_rate**n_pos <= _MAX_CHANCE
        hashes = hashes[is_significant]
        n_pos = n_pos[is_significant]
        n_neg = np.zeros(len(hashes))
        for row in negatives:
            n_neg[_find_in_sorted(get_features(row), hashes)] += 1
        return hashes[n_pos / len(positives) >= _MIN_LIFT * n_neg / len(negatives)]

    selected, uncovered = np.empty(0, np.int64), positives.tolist()
    while uncovered and len(added := select_from(uncovered)):
        selected = np.union1d(selected, added)
        uncovered = [
            row
            for row in uncovered
            if not len(_find_in_sorted(get_features(row), added))
        ]
    return selected


class AbuseScorer(NamedTuple):
    """A sparse linear model over hashed features. Features not in ``marks`` have zero weight."""

    marks: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: WordFeatures) -> np.ndarray:
        """Return each text's abuse probability, or zero if its total weight is not positive."""
        total_weight = features.totals(features.weigh(self.marks, self.weights))
        return np.where(total_weight > 0, sigmoid(self.bias + total_weight), 0.0)


def fit_abuse_scorer(examples: pa.Table, learned_hashes: np.ndarray) -> AbuseScorer:
    """Fit a logistic regression on the labellers' features and any other discriminative ones."""
    vocab = np.unique(
        np.concatenate(
            [
                _get_lexicon_features(),
                learned_hashes,
                select_discriminative_features(examples),
            ]
        )
    )
    matches = [
        _find_in_sorted(example.values.to_numpy(), vocab)
        for example in examples["marks"]
    ]
    feature_indices = np.concatenate([np.empty(0, np.int64), *matches])
    weights, bias = fit_logistic(
        targets=examples["abusive"].to_numpy(),
        sizes=np.array([len(indices) for indices in matches], np.int64),
        features=feature_indices,
        values=np.ones(len(feature_indices)),
        n_features=len(vocab),
        n_steps=_TRAINING_STEPS,
    )
    return AbuseScorer(vocab, weights, bias)


def _get_lexicon_features() -> np.ndarray:
    return split_words(pa.array([INSULTS])).distinct_hashes().view(np.int64)


def _find_in_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return the indices of ``values`` in ``sorted_array``, skipping values that are absent."""
    indices = np.searchsorted(sorted_array, values)
    return indices[indices < np.searchsorted(sorted_array, values, side="right")]


def _compute_minhashes(words: EncodedWords) -> np.ndarray:
    """Compute each text's MinHash signature over word trigrams."""
    hashes = shingles = words.hashes()
    for _ in range(2):
        shingles = hashes ^ mix_hash64(lag_within_text(words, shingles, 0), 1)
    has_words = words.per_text > 0
    starts = (np.cumsum(words.per_text) - words.per_text)[has_words]
    signatures = np.zeros((len(has_words), _MINHASH_SIZE), np.uint64)
    for seed in range(_MINHASH_SIZE):
        signatures[has_words, seed] = np.minimum.reduceat(
            mix_hash64(shingles, seed), starts
        )
    return signatures.view(np.int64)


register_pickle_by_value(__name__)
