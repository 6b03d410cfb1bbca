"""Heuristic labelling functions for text quality, and a label model that combines their votes.

The labellers can overlap, conflict and abstain. Their accuracies are estimated from the votes
alone, using expectation-maximisation (Dawid and Skene, 1979).
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.words import EncodedWords, mix_hash64
from tillscope.operators.arrays import register_pickle_by_value

GOOD, ABSTAIN, JUNK = 1, 0, -1

# All labellers abstain on texts with fewer words, where the ratios are too noisy.
MIN_WORDS = 15

# A word's shape is a bitmask of the character classes it contains.
LOWER, UPPER, DIGIT, NON_ASCII, FULL_STOP, EXCLAMATION, PUNCTUATION, SYMBOL = (
    1 << bit for bit in range(8)
)
_CHARACTER_CLASSES = {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    FULL_STOP: ".?",
    EXCLAMATION: "!",
    PUNCTUATION: ",;:'\"()-",
}
_LETTER_MASK = LOWER | UPPER | NON_ASCII


class Labeller(NamedTuple):
    """Votes on the fraction of words that have ``trait``, abstaining between the two thresholds."""

    trait: str
    good_from: float
    junk_from: float

    def votes(self, fraction: np.ndarray) -> np.ndarray:
        junk_score = (fraction - self.good_from) / (self.junk_from - self.good_from)
        return np.select([junk_score <= 0, junk_score >= 1], [GOOD, JUNK], ABSTAIN)


LABELLERS = (
    Labeller("plain", good_from=0.75, junk_from=0.6),
    Labeller("short_and_plain", good_from=0.15, junk_from=0.08),
    Labeller("ends_sentence", good_from=0.025, junk_from=0.008),
    Labeller("has_symbol", good_from=0.04, junk_from=0.15),
    Labeller("no_letter", good_from=0.1, junk_from=0.25),
    Labeller("shouted", good_from=0.1, junk_from=0.3),
    Labeller("exclaimed", good_from=0.05, junk_from=0.25),
    Labeller("stuttered", good_from=0.08, junk_from=0.25),
    Labeller("in_repeated_pair", good_from=0.25, junk_from=0.5),
)


def get_word_shapes(words: EncodedWords) -> np.ndarray:
    """Return the character-class bitmask of each word in the sequence."""
    class_lookup = np.repeat(np.array([SYMBOL, NON_ASCII], np.uint8), 128)
    for char_class, characters in _CHARACTER_CLASSES.items():
        class_lookup[list(characters.encode())] = char_class
    if not len(words.distinct):
        return class_lookup[:0]
    _, offsets, data = words.distinct.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words.distinct) + 1)
    byte_classes = class_lookup[np.frombuffer(data, np.uint8, offsets[-1])]
    return np.bitwise_or.reduceat(byte_classes, offsets[:-1])[words.sequence]


def get_word_lengths(words: EncodedWords) -> np.ndarray:
    return pc.utf8_length(words.distinct).to_numpy()[words.sequence]


def lag_within_text(
    words: EncodedWords, values: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one word, using ``fill_value`` for the first word of each text."""
    lagged = np.roll(values, 1)
    lagged[(np.cumsum(words.per_text) - words.per_text)[words.per_text > 0]] = (
        fill_value
    )
    return lagged


def apply_labellers(words: EncodedWords) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    shapes = get_word_shapes(words)
    prev_ids = lag_within_text(words, words.sequence, -1)
    is_repeat = words.sequence == prev_ids
    is_all_caps = shapes & (LOWER | UPPER) == UPPER
    has_no_letter = shapes & _LETTER_MASK == 0
    is_plain = ~(
        is_repeat | is_all_caps | has_no_letter | (shapes & (SYMBOL | DIGIT) > 0)
    )
    trait_masks = {
        "plain": is_plain,
        "short_and_plain": is_plain & (get_word_lengths(words) <= 4),
        "ends_sentence": is_plain & (shapes & (FULL_STOP | EXCLAMATION) > 0),
        "has_symbol": shapes & SYMBOL > 0,
        "no_letter": has_no_letter,
        "shouted": is_all_caps,
        "exclaimed": shapes & EXCLAMATION > 0,
        "stuttered": is_repeat,
    }
    counts = {trait: words.totals(mask) for trait, mask in trait_masks.items()}
    counts["in_repeated_pair"] = _count_duplicates(
        words, prev_ids * len(words.distinct) + words.sequence
    )
    n_words = np.maximum(words.per_text, 1)
    votes = np.column_stack(
        [rule.votes(counts[rule.trait] / n_words) for rule in LABELLERS]
    )
    votes[words.per_text < MIN_WORDS] = ABSTAIN
    return votes.astype(np.int8)


def _count_duplicates(words: EncodedWords, values: np.ndarray) -> np.ndarray:
    """Count the values in each text that repeat an earlier one, comparing 40-bit hashes."""
    keys = np.sort(
        words.text_numbers() << 40 | (mix_hash64(values, 0) >> 24).view(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(words.per_text)
    )


class LabelModel(NamedTuple):
    """The class prior for good texts, and each labeller's accuracy on good and junk texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of ``votes``."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_junk
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == JUNK) @ np.log((1 - sensitivity) / specificity)
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts.

    Estimates are initialised from, and smoothed towards, a weak prior that most texts are good and
    that labellers are better than chance. This prevents label switching, and keeps a corpus with no
    junk from being split into two classes.
    """
    prior, prior_weight = 0.8, 10

    def smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + prior * prior_weight) / (trials + prior_weight)

    model = LabelModel(prior, *np.full((2, patterns.shape[1]), prior))
    has_vote = patterns != ABSTAIN
    for _ in range(max_iter):
        good_counts = counts * model.posterior(patterns)
        junk_counts = counts - good_counts
        prev_model = model
        model = LabelModel(
            smoothed_rate(good_counts.sum(), counts.sum()),
            smoothed_rate(good_counts @ (patterns == GOOD), good_counts @ has_vote),
            smoothed_rate(junk_counts @ (patterns == JUNK), junk_counts @ has_vote),
        )
        if np.allclose(np.hstack(model), np.hstack(prev_model), rtol=0, atol=1e-9):
            break
    return model


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


register_pickle_by_value(__name__)
