"""Content-defined anchors: a fingerprint for each sliding window, based only on its own bytes.

A window's anchor is its lowest-hashing substring, or *minimizer* (Roberts et al., 2004).
Identical windows have the same anchor, and adjacent windows usually share one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillscope.operators.arrays import find_run_starts, register_pickle_by_value

# Long texts are processed in slices of this many windows.
WINDOWS_PER_SLICE = 1 << 16

_HASH_BASE = 0xD1342543DE82EF95
_POSITION_MASK = np.uint64(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    ``recurs`` is true if the anchor occurs at more than one position in the run.
    """

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


class AnchorFinder:
    """Finds the anchors of ``length``-byte windows. An anchor spans two fifths of a window."""

    def __init__(self, length: int):
        self.length = length
        self.anchor_bytes = max(1, 2 * length // 5)
        self.choices = length - self.anchor_bytes + 1
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(WINDOWS_PER_SLICE + length, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def runs(self, text: bytes) -> Iterator[AnchorRuns]:
        """Yield the anchor runs covering all windows of the text, one slice at a time."""
        for offset, hashes, positions in self._slices(text):
            boundaries = find_run_starts(positions)
            anchors = hashes[positions[boundaries]].view(np.int64)
            run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            sizes = np.diff(boundaries[run_starts], append=len(positions))
            recurs = np.diff(run_starts, append=len(boundaries)) > 1
            yield AnchorRuns(
                offset + boundaries[run_starts], sizes, anchors[run_starts], recurs
            )

    def cores(self, text: bytes, step: int) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, n_windows, core)`` for runs of at most ``step`` windows.

        Windows are bucketed by the anchor's offset within the window, using buckets of width
        ``step``. The core is the substring common to all windows in a bucket. Like the anchor, it
        depends only on the window's content. With a step of 1 the core is the full window, and
        with the maximum step it is the anchor.
        """
        for offset, _, positions in self._slices(text):
            bucket = (positions - np.arange(len(positions))) // step * step
            starts = find_run_starts(positions * self.choices + bucket)
            sizes = np.diff(starts, append=len(positions))
            core_starts = offset + positions[starts] - bucket[starts]
            ends = (
                core_starts
                + self.length
                + 1
                - np.minimum(step, self.choices - bucket[starts])
            )
            for start, size, lo, hi in np.column_stack(
                [starts, sizes, core_starts, ends]
            ).tolist():
                yield offset + start, size, text[lo:hi]

    def _slices(self, text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each slice's offset, candidate anchor hashes and per-window anchor positions."""
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - self.length + 1, WINDOWS_PER_SLICE):
            chunk = data[offset : offset + WINDOWS_PER_SLICE + self.length - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self._powers[1 : len(chunk) + 1], out=prefix_sums[1:])
            hashes = (
                prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
            )
            hashes *= self._inverse_powers[: len(hashes)]

            window_min = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            covered = 1
            while covered < self.choices:
                shift = min(covered, self.choices - covered)
                window_min = np.minimum(window_min[:-shift], window_min[shift:])
                covered += shift
            yield offset, hashes, (window_min & _POSITION_MASK).view(np.int64)


register_pickle_by_value(__name__)
