"""Tokenize text batches into dictionary-encoded arrays, so each distinct word is processed once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillscope.operators.arrays import chunk_by_cost, register_pickle_by_value

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_TEXT_BYTES_PER_BATCH = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. ``sequence`` indexes into ``distinct``."""

    distinct: pa.Array
    sequence: np.ndarray
    per_text: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the sequence."""
        return self.distinct_hashes()[self.sequence]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word in the sequence."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        sums = np.zeros(len(self.per_text), np.result_type(values, np.int64))
        has_words = self.per_text > 0
        offsets = np.cumsum(self.per_text) - self.per_text
        sums[has_words] = np.add.reduceat(values, offsets[has_words], dtype=sums.dtype)
        return sums


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Null or blank texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), word_counts
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_TEXT_BYTES_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches holding about ``limit`` bytes of a string or binary column."""

    def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )

    for chunk in chunk_by_cost(batches, estimate_row_bytes, limit):
        yield from chunk.combine_chunks().to_batches()
        pa.default_memory_pool().release_unused()


def mix_hash64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded, bijective mixing function to 64-bit values."""
    # The constants are the increment and multipliers of the SplitMix64 generator.
    mixed = values.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


register_pickle_by_value(__name__)
