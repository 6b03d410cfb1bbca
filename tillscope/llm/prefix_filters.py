"""Prefix filtering with multiple global token orderings (Rong et al., TKDE 2013), within one task.

Two sets that meet the similarity threshold share a prefix token under *any* global ordering. Each
ordering is therefore a filter with no false negatives, and a candidate pair is verified only if it
passes all of them.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.words import mix_hash64
from tillscope.operators.arrays import lengths, concat_ranges, register_pickle_by_value

_MAX_BITSET_WORDS = 1 << 19


class SimilarityConfig(NamedTuple):
    """The Jaccard similarity threshold and the number of token orderings used to filter pairs."""

    threshold: Fraction
    n_orders: int

    def min_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap that a set of this size needs to meet the threshold."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        union = size_sum - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


class SimilarPairs(NamedTuple):
    """Pairs of row indices and the intersection size of each pair's sets."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def find_similar_pairs(tile: pa.Table, similarity: SimilarityConfig) -> SimilarPairs:
    """Return the similar row pairs in a tile by verifying candidates against the full sets."""
    left, right = find_candidates(tile, similarity)
    sizes = tile["n_shingles"].to_numpy()
    overlap = _count_overlaps(*_get_postings(tile), left, right)
    is_similar = similarity.reached(overlap, sizes[left] + sizes[right])
    return SimilarPairs(left[is_similar], right[is_similar], overlap[is_similar])


def find_candidates(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass the size filter and the prefix filter for every ordering.

    A tile has one or two ``block`` values; with two, only cross-block pairs are generated.
    Of a set's ``n_shingles`` tokens, ``tokens`` lists only those that also occur in another set,
    rarest first. The omitted tokens sort first in every ordering and count towards the prefix
    length. The first ordering is by ascending frequency, and the rest are pseudo-random.
    """
    sizes = tile["n_shingles"].to_numpy()
    token_counts = lengths(tile["tokens"])
    block = tile["block"].to_numpy()
    side = block if block.min() < block.max() else np.arange(len(tile))
    left, right = np.nonzero(side[:, None] < side)
    size_mask = similarity.reached(
        np.minimum(token_counts[left], token_counts[right]), sizes[left] + sizes[right]
    )
    left, right = left[size_mask], right[size_mask]

    row_idx, tokens = _get_postings(tile)
    in_prefix = (
        concat_ranges(0, token_counts)
        <= (token_counts - similarity.min_overlap(sizes))[row_idx]
    )
    for order in range(similarity.n_orders):
        if order and len(left):
            tokens = tokens[np.lexsort((mix_hash64(tokens, order), row_idx))]
        prefix_mask = (
            _count_overlaps(row_idx[in_prefix], tokens[in_prefix], left, right) > 0
        )
        left = left[prefix_mask]
        right = right[prefix_mask]
    return left, right


def _get_postings(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    row_idx = np.repeat(np.arange(len(tile)), lengths(tile["tokens"]))
    return row_idx, pc.list_flatten(tile["tokens"]).to_numpy()


def _count_overlaps(
    row_idx: np.ndarray, tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each pair of rows, using bitsets."""
    counts = np.zeros(len(left), np.int64)
    if not len(left):
        return counts
    bit_idx = pa.array(tokens).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(bit_idx) > 1
    bitsets = np.zeros((row_idx[-1] + 1, is_shared.sum() // 64 + 1), np.uint64)
    row_idx = row_idx[is_shared[bit_idx]]
    bit_idx = (np.cumsum(is_shared) - 1)[bit_idx[is_shared[bit_idx]]]
    masks = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    np.add.at(bitsets.reshape(-1), row_idx * bitsets.shape[1] + bit_idx // 64, masks)

    batch_size = _MAX_BITSET_WORDS // bitsets.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return counts


register_pickle_by_value(__name__)
