"""Build the suffix array and LCP array of one shard with external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with induced longest common prefix (LCP) values
(Fischer, 2011) and disk-backed queues (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it is smaller than the next suffix, and *L-type* otherwise. An S-type suffix
preceded by an L-type suffix is *LMS* (leftmost S-type), called a "seed" in method and attribute
names. Given the sorted LMS suffixes, a forward scan induces the order of all L-type suffixes and a
backward scan that of all S-type suffixes. The LMS suffixes are sorted by naming (ranking) the LMS
substrings and recursing on the reduced text of names, which is at most half as long.

Every array that scales with the shard is allocated through ``SpillConfig``, and only one block is
held in memory at a time. Queue reads and appends are sequential. The text is memory-mapped and read
through the page cache, so a shard much larger than memory needs a disk with fast random access.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillscope.llm.spill import SpillConfig
from tillscope.operators.arrays import (
    concat_ranges,
    find_run_starts,
    register_pickle_by_value,
)

EMPTY = -1


class SuffixArray(NamedTuple):
    """Suffix positions in sorted order; ``common[k]`` is the LCP of suffixes k-1 and k.

    ``common`` has a zero at both ends, so the two arrays stay aligned when reversed.
    """

    positions: np.ndarray
    common: np.ndarray

    def backwards(self) -> "SuffixArray":
        return SuffixArray(self.positions[::-1], self.common[::-1])


def sort_suffixes(
    text: np.ndarray, n_symbols: int, depth: int, spill: SpillConfig
) -> SuffixArray:
    """Sort all suffixes of a non-empty text. LCP values are capped at ``depth``."""
    level = _RecursionLevel(text, n_symbols, depth, spill)
    names, n_names = level.name_seeds()
    if n_names < len(names):
        reduced_sa = sort_suffixes(names, n_names, depth, spill)
    else:
        reduced_sa = level.blank(n_names)
        for block in spill.blocks(n_names):
            reduced_sa.positions[names[block]] = np.arange(block.start, block.stop)
    return level.induce(level.sorted_seeds(reduced_sa), depth)


class SuffixQueue:
    """A disk-backed priority queue of (symbol, position, LCP) tuples, lowest symbol first.

    Tuples with equal symbols are popped in FIFO order. Symbol frequencies are known in advance, so
    each symbol has its own append-only bucket in the backing files, delimited by ``bounds``.
    """

    def __init__(self, slots: SuffixArray, bounds: np.ndarray, spill: SpillConfig):
        self.slots = slots
        self.bounds = bounds
        self.block = spill.block
        self.tails = spill.array(len(bounds), bounds.dtype)
        self.tails[:] = bounds

    def reserve(self, symbols: np.ndarray) -> np.ndarray:
        """Reserve and return the next free slots for ``symbols``, which must be sorted ascending."""
        run_starts = find_run_starts(symbols)
        run_lengths = np.diff(run_starts, append=len(symbols))
        tails = self.tails[symbols[run_starts]]
        self.tails[symbols[run_starts]] = tails + run_lengths
        return concat_ranges(tails, run_lengths)

    def push(
        self, symbols: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        slots = self.reserve(symbols)
        self.slots.positions[slots], self.slots.common[slots] = positions, lcp

    def pop_blocks(self) -> Iterator[tuple[slice, int]]:
        """Yield each block's slots and the lowest symbol whose bucket extends past the block."""
        head = 0
        end = int(self.bounds[-1])
        bound_type = self.bounds.dtype.type
        while head < end:
            stop = min(head + self.block, end)
            symbol = int(self.bounds.searchsorted(bound_type(stop), "right")) - 1
            if self.bounds[symbol] > head:
                stop = int(self.bounds[symbol])
            elif self.tails[symbol] > head:
                stop = min(stop, int(self.tails[symbol]))
            yield slice(head, stop), symbol
            head = stop


class _RecursionLevel:
    """State for one SA-IS recursion level.

    ``rises`` flags the S-type suffixes and ``seeds`` holds the LMS positions.
    """

    def __init__(
        self, text: np.ndarray, n_symbols: int, depth: int, spill: SpillConfig
    ):
        self.text = text
        self.n_symbols = n_symbols
        self.depth = depth
        self.spill = spill
        self.index_type = np.int32 if len(text) < 2**31 - 1 else np.int64
        self.rises = self._rising()
        self.seeds = self._seed_positions()
        self.bounds, self.bounds_from_top = self._symbol_bounds()

    def blank(self, length: int) -> SuffixArray:
        lcp = self.spill.array(length + 1, np.min_scalar_type(self.depth))
        return SuffixArray(self.spill.array(length, self.index_type, EMPTY), lcp)

    def is_seed(self, positions: np.ndarray) -> np.ndarray:
        return self.rises[positions] & ~self.rises[positions - 1] & (positions > 0)

    def matching(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of positions by direct comparison, up to ``limit``."""
        return _count_consecutive_matches(
            lambda rows, offset: self.text[left[rows] + offset]
            == self.text[right[rows] + offset],
            np.minimum(limit, len(self.text) - np.maximum(left, right)),
            self.spill.block,
        )

    def induce(
        self, lms_blocks: Iterator[tuple[np.ndarray, np.ndarray]], depth: int
    ) -> SuffixArray:
        """Induce the suffix array from blocks of LMS positions and LCPs in descending order."""
        sa = self.blank(len(self.text))
        last = np.array([len(self.text) - 1])
        lms_queue = SuffixQueue(sa.backwards(), self.bounds_from_top, self.spill)
        for positions, lcp in lms_blocks:
            slots = last - lms_queue.reserve(
                self.n_symbols - 1 - self.text[positions].astype(int)
            )
            sa.positions[slots], sa.common[slots] = positions, lcp

        forward_queue = SuffixQueue(sa, self.bounds, self.spill)
        forward_queue.push(self.text[last].astype(int), last, 0)
        _InductionScan(self, forward_queue, False, depth).run()
        backward_queue = SuffixQueue(sa.backwards(), self.bounds_from_top, self.spill)
        _InductionScan(self, backward_queue, True, depth).run()
        return sa

    def name_seeds(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        lms, spill = self.seeds, self.spill
        # LMS positions are never adjacent, so position // 2 is a unique key.
        lms_lookup = spill.array(len(self.text) // 2 + 1, self.index_type)

        def iter_lms_by_first_symbol() -> Iterator[tuple[np.ndarray, int]]:
            for block in spill.blocks(len(lms) - 1):
                lms_lookup[lms[block] // 2] = np.arange(block.start, block.stop)
                yield lms[block][_stable_argsort(self.text[lms[block]])[::-1]], 0

        order = self.induce(iter_lms_by_first_symbol(), depth=0).positions
        names = spill.array(len(lms) - 1, self.index_type)
        n_names, prev_start, prev_length = 0, 0, 0
        for block in spill.blocks(len(order)):
            starts = order[block].astype(int)
            starts = starts[self.is_seed(starts)]
            if len(starts):
                lms_indices = lms_lookup[starts // 2]
                lengths = lms[lms_indices + 1] - starts + 1
                limits = np.where(
                    lengths == _shift_right(lengths, prev_length), lengths, 0
                )
                is_new = (
                    self.matching(starts, _shift_right(starts, prev_start), limits)
                    < lengths
                )
                names[lms_indices] = n_names + np.cumsum(is_new) - 1
                n_names += int(is_new.sum())
                prev_start, prev_length = starts[-1], lengths[-1]
        return names, n_names

    def sorted_seeds(
        self, reduced_sa: SuffixArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Map the reduced text's suffix array and LCPs back to this text, in descending order."""
        for block in reversed([*self.spill.blocks(len(reduced_sa.positions))]):
            indices = reduced_sa.positions[block]
            prev_indices = _shift_right(indices, reduced_sa.positions[block.start - 1])
            pos, prev_pos = (
                self.seeds[i + reduced_sa.common[block]]
                for i in (indices, prev_indices)
            )
            known_lcp = np.minimum(pos - self.seeds[indices], self.depth)
            lcp = known_lcp + self.matching(pos, prev_pos, self.depth - known_lcp)
            if block.start == 0:
                lcp[0] = 0
            yield self.seeds[indices][::-1], lcp[::-1]

    def _rising(self) -> np.ndarray:
        is_s_type = self.spill.array(len(self.text), bool)
        for block in reversed([*self.spill.blocks(len(self.text) - 1)]):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
            run_types = np.append(symbols < next_symbols, is_s_type[block.stop])[
                run_ends
            ]
            is_s_type[block] = np.repeat(run_types, np.diff(run_ends, prepend=-1))[:-1]
        return is_s_type

    def _seed_positions(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length as a sentinel."""
        lms = self.spill.array(len(self.text) // 2 + 1, self.index_type)
        n_lms = 0
        for block in self.spill.blocks(len(self.text) - 1):
            offsets = np.flatnonzero(
                self.rises[block] < self.rises[block.start + 1 : block.stop + 1]
            )
            lms[n_lms : n_lms + len(offsets)] = offsets + block.start + 1
            n_lms += len(offsets)
        lms[n_lms] = len(self.text)
        return lms[: n_lms + 1]

    def _symbol_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        bounds, rev_bounds = (
            self.spill.array(self.n_symbols + 1, self.index_type) for _ in range(2)
        )
        for block in self.spill.blocks(len(self.text)):
            np.add.at(bounds[1:], self.text[block], self.index_type(1))
        for block in self.spill.blocks(self.n_symbols):
            bounds[1:][block] = bounds[block.start] + np.cumsum(bounds[1:][block])
        np.subtract(len(self.text), bounds[::-1], out=rev_bounds)
        return bounds, rev_bounds


class _InductionScan:
    """Drain a queue, pushing each suffix's predecessor if it has the requested type (S or L).

    The backward scan reverses both the suffix array and the alphabet, so both scans share one
    implementation.

    The LCP of two suffixes pushed consecutively into a bucket is one plus the minimum LCP popped
    between their inducers. Zero marks an LCP that could not be induced, at the L/S boundary or
    within a single block; it is computed from the text when the suffix is popped.
    """

    def __init__(
        self, level: _RecursionLevel, queue: SuffixQueue, is_s_type: bool, depth: int
    ):
        self.level = level
        self.queue = queue
        self.rises = is_s_type
        self.depth = depth
        self.last_popped = len(level.text)
        self.last_inducer = level.spill.array(level.n_symbols, level.index_type, EMPTY)
        # Monotonic stack of slots whose LCP is less than all later ones (at most ``depth + 1``).
        self.low_slots = np.empty(0, int)
        self.low_values = queue.slots.common[:0]

    def run(self) -> None:
        sa = self.queue.slots
        for block, open_symbol in self.queue.pop_blocks():
            if self.queue.bounds[open_symbol] > block.start:
                self._settle(block, open_symbol)
            slots = block.start + np.flatnonzero(sa.positions[block] != EMPTY)
            if not len(slots):
                continue
            positions = sa.positions[slots].astype(int)
            inducers = np.flatnonzero(self._wanted(positions - 1) & (positions > 0))
            symbols = self._symbols(positions[inducers] - 1)
            symbol_order = _stable_argsort(symbols)[
                np.count_nonzero(symbols < open_symbol) :
            ]
            inducers = inducers[symbol_order]
            symbols = symbols[symbol_order]
            lcp = (
                self._induced(slots, positions, inducers, symbols) if self.depth else 0
            )
            self.queue.push(symbols, positions[inducers] - 1, lcp)
            if not self.rises:
                lms_slots = slots[self.level.rises[positions]]
                sa.positions[lms_slots], sa.common[lms_slots] = EMPTY, 0

    def _wanted(self, positions: np.ndarray) -> np.ndarray:
        return self.level.rises[positions] == self.rises

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.level.text[positions].astype(int)
        return self.level.n_symbols - 1 - symbols if self.rises else symbols

    def _settle(self, block: slice, open_symbol: int) -> None:
        """Place the predecessor chains that belong in the same block as their inducers.

        These suffixes are ordered by first symbol, then by their successor's rank. Ties are broken
        by prefix doubling along the chains, so a run of one symbol takes O(log n) rounds, not O(n).
        """
        positions = self.queue.slots.positions[block]
        filled = np.flatnonzero(positions != EMPTY)
        heads = positions[filled].astype(int)

        def is_induced_in_block(rows: np.ndarray, offset: np.ndarray) -> np.ndarray:
            predecessors = heads[rows] - 1 - offset
            return self._wanted(predecessors) & (
                self._symbols(predecessors) < open_symbol
            )

        lengths = _count_consecutive_matches(
            is_induced_in_block, heads, self.queue.block
        )
        filled, heads, lengths = (
            filled[lengths > 0],
            heads[lengths > 0],
            lengths[lengths > 0] + 1,
        )
        offsets = concat_ranges(0, lengths)
        chain_positions = np.repeat(heads, lengths) - offsets
        rank = (
            self.queue.tails[self._symbols(chain_positions)].astype(int) - block.start
        )
        rank[offsets == 0] = filled
        successor = np.arange(len(offsets)) - (offsets > 0)
        tied = np.flatnonzero(offsets)
        while len(tied):
            keys = rank[tied] * len(positions) + rank[successor[tied]]
            key_order = _stable_argsort(keys)
            tied = tied[key_order]
            group_starts = _find_run_starts(keys[key_order])
            rank[tied] += group_starts - _find_run_starts(rank[tied])
            successor[tied] = successor[successor[tied]]
            tied = tied[np.bincount(group_starts)[group_starts] > 1]
        positions[rank] = chain_positions

    def _induced(
        self,
        slots: np.ndarray,
        positions: np.ndarray,
        inducers: np.ndarray,
        symbols: np.ndarray,
    ) -> np.ndarray:
        """Fill in the missing LCPs of the popped suffixes and return the LCPs of those to push."""
        stored_lcp = self.queue.slots.common
        missing = np.flatnonzero(stored_lcp[slots] == 0)
        previous = _shift_right(positions, self.last_popped)[missing]
        stored_lcp[slots[missing]] = self.level.matching(
            positions[missing], previous, self.depth
        )
        self.last_popped = positions[-1]

        known_slots = np.concatenate([self.low_slots, slots])
        values = np.concatenate([self.low_values, stored_lcp[slots]])
        ends = inducers + len(self.low_slots)
        starts = _shift_right(ends, 0) + 1
        run_starts = find_run_starts(symbols)
        prev_inducers = self.last_inducer[symbols[run_starts]]
        starts[run_starts] = known_slots.searchsorted(prev_inducers, "right")
        lcp = np.minimum(_range_minima(values, starts, ends), self.depth - 1) + 1
        lcp[run_starts[prev_inducers == EMPTY]] = 0
        self.last_inducer[symbols[run_starts - 1]] = slots[inducers[run_starts - 1]]

        is_minimum = np.append(
            values[:-1] < np.minimum.accumulate(values[:0:-1])[::-1], True
        )
        self.low_slots, self.low_values = known_slots[is_minimum], values[is_minimum]
        return lcp


def _count_consecutive_matches(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    limits: np.ndarray,
    block_size: int,
) -> np.ndarray:
    """Count consecutive offsets from 0 that pass ``predicate(row, offset)``, up to each limit."""
    counts = np.zeros(len(limits), int)
    rows, n_checked = np.flatnonzero(limits > 0), 0
    while len(rows):
        width = max(1, min(n_checked // 2, block_size // len(rows)))
        limit = limits[rows]
        offsets = np.minimum(
            np.arange(n_checked, n_checked + width)[:, None], limit - 1
        )
        counts[rows] = match_ends = np.where(
            predicate(rows, offsets), limit, offsets
        ).min(axis=0)
        n_checked += width
        rows = rows[match_ends > n_checked]
    return counts


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range ``[start, end]``, using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << row - 1
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    rows = np.frexp(ends - starts + 1)[1] - 1
    return np.minimum(table[rows, starts], table[rows, ends + 1 - (1 << rows)])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort stably, using NumPy's radix sort for small keys, else its much faster value sort."""
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 16 or key_bits + index_bits > 63:
        return np.argsort(
            keys.astype(np.min_scalar_type((1 << key_bits) - 1)), kind="stable"
        )
    return (
        np.sort(keys.astype(int) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return, for each element of the sorted ``keys``, the index of its first occurrence."""
    run_starts = find_run_starts(keys)
    return np.repeat(run_starts, np.diff(run_starts, append=len(keys)))


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift ``values`` right by one, inserting ``fill_value`` at the front."""
    return np.concatenate([[fill_value], values])[:-1]


register_pickle_by_value(__name__)
