"""Canonical, length-limited Huffman coding of token IDs, with table-based block decoding."""

import numpy as np

from tillscope.operators.arrays import find_run_starts, register_pickle_by_value

# A codeword must fit in four bytes at any bit offset, and an ID plus its code length in a uint32.
MAX_CODE_BITS = 24
MAX_IDS = 1 << 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` bits.

    Uses package-merge (Larmore and Hirschberg, 1990). IDs with a zero count get length 0, meaning
    they have no codeword.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if (
        not 1 <= max_bits <= MAX_CODE_BITS
        or len(used_ids) > 1 << max_bits
        or len(counts) > MAX_IDS
    ):
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with max_bits={max_bits}"
        )

    leaves = counts[used_ids].astype(np.int64)
    items, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        items = items[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codewords are ordered by length, then ID."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.max_bits = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        # Each codeword is the prefix of a contiguous range of ``max_bits``-bit table indices.
        range_sizes = 1 << self.max_bits - lengths[ids].astype(np.int64)
        self._words = np.zeros(len(lengths), np.uint64)
        self._words[ids] = np.cumsum(range_sizes) - range_sizes
        self._words <<= np.uint64(64 - self.max_bits)
        self._table = np.zeros(1 << self.max_bits, np.uint32)
        self._table[: range_sizes.sum()] = np.repeat(
            ids << 8 | lengths[ids], range_sizes
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the MSB-first bitstream and the bit offset of each block of ``block_size`` IDs."""
        code_lengths = self.lengths.take(ids)
        if not code_lengths.all():
            raise ValueError("an id has no code word")
        offsets = np.cumsum(code_lengths, dtype=np.int64) - code_lengths
        shifted = self._words.take(ids) >> (offsets & 31).view(np.uint64)
        # Sum the codewords that start in the same 32-bit word; the last may spill into the next.
        sums = np.add.reduceat(shifted, find_run_starts(offsets >> 5))
        packed = np.zeros(len(sums) + 1, np.uint32)
        packed[:-1] = sums >> np.uint64(32)
        packed[1:] |= sums.astype(np.uint32)
        return packed.astype(">u4").tobytes(), offsets[::block_size]

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ``block_size`` IDs per offset. IDs past the stream's end are padding.

        Blocks are independent, so each table lookup is vectorized across all of them.
        """
        padded = stream + bytes(4)
        uint32_windows = np.ndarray(len(stream) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_pos = block_offsets.astype(np.uint32)
        entries = np.empty((block_size, len(bit_pos)), np.uint32)
        for entry in entries:
            lookahead = uint32_windows.take(bit_pos >> 3, mode="clip") << (bit_pos & 7)
            self._table.take(lookahead >> 32 - self.max_bits, out=entry, mode="clip")
            bit_pos += entry & 255
        return (entries >> 8).T


register_pickle_by_value(__name__)
