"""Arrow and NumPy helpers for map-side pre-aggregation."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def chunk_by_cost(
    batches: Iterable[pa.RecordBatch],
    cost_fn: Callable[[pa.RecordBatch], np.ndarray],
    max_cost: int,
) -> Iterator[pa.Table]:
    """Yield all rows in order, as tables that each cost at most ``max_cost`` plus one row."""
    buffer, carried_cost = [], 0
    for batch in filter(len, batches):
        chunk_ids, remainders = np.divmod(
            carried_cost + np.cumsum(cost_fn(batch)), max_cost
        )
        start = 0
        for end in np.flatnonzero(np.diff(chunk_ids, prepend=0)) + 1:
            yield pa.Table.from_batches([*buffer, batch[start:end]])
            buffer, start = [], end
        if start < len(batch):
            buffer.append(batch[start:])
        carried_cost = remainders[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def dictionary_encode(
    *columns: pa.ChunkedArray,
) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
    """Return a sorted dictionary shared by all columns, then each column's indices into it."""
    dictionary = (
        pa.chunked_array([column.unique() for column in columns]).unique().sort()
    )
    return dictionary, *(
        pc.index_in(c, dictionary).to_numpy().astype(np.int64) for c in columns
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the lowest node in its connected component."""
    labels = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
    return labels


register_pickle_by_value(__name__)
