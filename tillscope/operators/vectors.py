"""Sparse vector aggregation by key.

Equivalent to ``explode``, ``groupBy`` and ``sum``, optimized for when most sums are filtered out.
Vectors are shuffled whole and summed as arrays, and only sums that pass the filter become rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, xxhash64, zeroifnull

from tillscope.operators.arrays import (
    to_list_array,
    lengths,
    dictionary_encode,
    chunk_by_cost,
    concat_ranges,
    find_run_starts,
    register_pickle_by_value,
)

# Approximate number of vector entries that a task processes at a time (about 40 MB).
MAX_ENTRIES_IN_MEMORY = 500_000
# Spark passes a task thousands of rows per batch, so row length determines batch memory usage.
ENTRIES_PER_ROW = 64
# Target size of a block of keys: its links plus the entries of the vectors they reference.
ENTRIES_PER_BLOCK = 2_500_000


class SparseMatrix(NamedTuple):
    """A COO matrix sorted by ``row`` and ``column``, which index into ``heads`` and ``items``."""

    heads: pa.Table
    items: pa.Array
    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> SparseMatrix:
        return self._replace(
            row=self.row[mask], column=self.column[mask], weight=self.weight[mask]
        )

    def as_vectors(self) -> pa.Table:
        """Return ``heads`` with each row's ``items`` and ``weights``, split into short chunks."""
        sizes = np.bincount(self.row, minlength=len(self.heads))
        n_chunks = np.maximum(1, -(-sizes // ENTRIES_PER_ROW))
        row_idx = np.repeat(np.arange(len(sizes)), n_chunks)
        chunk_sizes = np.minimum(
            ENTRIES_PER_ROW,
            sizes[row_idx] - concat_ranges(0, n_chunks) * ENTRIES_PER_ROW,
        )
        return (
            self.heads.take(row_idx)
            .append_column(
                "items", to_list_array(self.items.take(self.column), chunk_sizes)
            )
            .append_column("weights", to_list_array(self.weight, chunk_sizes))
        )


def sum_vectors(
    vectors: DataFrame,
    top_k: int | None = None,
    top_of_items_too: bool = False,
    entries_in_memory: int = MAX_ENTRIES_IN_MEMORY,
) -> DataFrame:
    """Sum vectors by key and return ``key, item, total`` rows that meet the key's threshold.

    ``vectors`` has a ``key``, a ``floor`` and the parallel arrays ``items`` and ``weights``, all
    non-null bigints. A key's threshold is its minimum ``floor``, inclusive. If ``top_k`` is set,
    only the k largest totals per key are kept, with ties broken by the smaller item.
    ``top_of_items_too`` additionally keeps at least the k largest totals per item.

    The optional ``slack`` column is an upper bound on how much any total of the key may still
    increase. Totals that could reach the top k within that bound are also kept.

    Vectors are aggregated as a stream, so a task holds one sum per item, not all of a key's vectors.
    """

    def filter_totals(sums: SparseMatrix) -> pa.RecordBatch:
        sums = sums.where(sums.weight >= sums.heads["floor"].to_numpy()[sums.row])
        if top_k is not None:
            axes = (sums.row, sums.column) if top_of_items_too else (sums.row,)
            slack = sums.heads["slack"].to_numpy()[sums.row]
            candidate_masks = [
                _select_top_candidates(axis, sums.weight, slack, top_k) for axis in axes
            ]
            sums = sums.where(np.any(candidate_masks, axis=0))
        keys = sums.heads["key"].take(sums.row).combine_chunks()
        return pa.record_batch(
            {"key": keys, "item": sums.items.take(sums.column), "total": sums.weight}
        )

    slack = zeroifnull("slack") if "slack" in vectors.columns else lit(0)
    # Repartition by a hash of the key. After a join on the key, Spark optimizes away a repartition
    # by the key itself and may then split a key's vectors across partitions.
    return (
        vectors.select(
            "key", "floor", slack.cast("long").alias("slack"), "items", "weights"
        )
        .repartition(xxhash64("key"))
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: map(
                filter_totals, _sum_sorted_vectors(batches, entries_in_memory)
            ),
            "key long, item long, total long",
        )
    )


def sum_linked_vectors(
    links: DataFrame,
    vectors: DataFrame,
    top_k: int,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Sum each key's linked vectors and return its top k positive totals as ``key, item, total``.

    ``links`` has a bigint ``key`` and a ``name``. ``vectors`` has one row per ``name``, with
    ``items`` and ``weights`` as in ``sum_vectors``. Ties are broken by the smaller item.

    A join would shuffle one copy of a vector per link. Instead, keys are hash-partitioned into
    blocks that fit in memory, and each block receives one copy of every vector it references. All
    links of a key are in the same block. Both inputs are scanned more than once.
    """
    n_blocks = _estimate_num_blocks(links, vectors, entries_per_block)
    links = links.select(
        "key", "name", pmod(xxhash64("key"), lit(n_blocks)).alias("block")
    )
    block_refs = links.select("block", "name").distinct().toDF("reader", "ref")
    # The references are so small that Spark would otherwise run the whole join in a single task.
    block_vectors = block_refs.repartition(n_blocks).join(
        vectors.withColumnRenamed("name", "ref"), "ref"
    )
    return (
        links.groupBy("block")
        .cogroup(
            block_vectors.select("reader", "ref", "items", "weights").groupBy("reader")
        )
        .applyInArrow(
            lambda left, right: _sum_block_vectors(left, right, top_k),
            "key long, item long, total long",
        )
    )


def _estimate_num_blocks(
    links: DataFrame, vectors: DataFrame, entries_per_block: int
) -> int:
    """Start at a few blocks per core and double until the worst-case mean block size fits."""
    candidates = [
        links.sparkSession.sparkContext.defaultParallelism << n for n in range(2, 24)
    ]
    link_counts = links.groupBy("name").count().join(vectors, "name")
    block_sizes = link_counts.agg(
        *(
            F.sum(col("count") + F.size("items") * least("count", lit(n))) / n
            for n in candidates
        )
    ).first()
    feasible = (
        n
        for n, size in zip(candidates, block_sizes, strict=True)
        if (size or 0) <= entries_per_block
    )
    return next(feasible, candidates[-1])


def _sum_block_vectors(links: pa.Table, vectors: pa.Table, top_k: int) -> pa.Table:
    """Compute each key's top k totals in a dense accumulator, accessing only that key's entries."""
    items, item_idx = dictionary_encode(pc.list_flatten(vectors["items"]))
    end_offsets = np.cumsum(lengths(vectors["items"]))
    columns = np.split(item_idx, end_offsets)
    weights = np.split(pc.list_flatten(vectors["weights"]).to_numpy(), end_offsets)
    vector_idx = pc.index_in(links["name"], vectors["ref"].combine_chunks())
    links = pa.table({"key": links["key"], "vector": vector_idx}).drop_null()
    by_key = links.group_by("key", use_threads=False).aggregate([("vector", "list")])

    sums, last_position = np.zeros((2, len(items)), np.int64)
    top_items, top_totals = np.zeros((2, len(by_key), min(top_k, len(items))), np.int64)
    for row, vector_list in enumerate(by_key["vector_list"]):
        vector_ids = vector_list.values.to_numpy().tolist()
        column = np.concatenate([columns[vector_id] for vector_id in vector_ids])
        np.add.at(
            sums,
            column,
            np.concatenate([weights[vector_id] for vector_id in vector_ids]),
        )
        last_position[column] = positions = np.arange(len(column))
        column = column.compress(last_position[column] == positions)
        totals = sums[column]
        sums[column] = 0
        threshold = np.partition(totals, -top_k)[-top_k] if len(totals) > top_k else 1
        top_idx = np.flatnonzero(totals >= threshold)
        top_idx = top_idx[np.lexsort((column[top_idx], -totals[top_idx]))[:top_k]]
        top_items[row, : len(top_idx)] = column[top_idx]
        top_totals[row, : len(top_idx)] = totals[top_idx]
    positive_idx = np.nonzero(top_totals > 0)
    keys = by_key["key"].take(positive_idx[0])
    return pa.table(
        {
            "key": keys,
            "item": items.take(top_items[positive_idx]),
            "total": top_totals[positive_idx],
        }
    )


def _sum_sorted_vectors(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[SparseMatrix]:
    """Sum vectors sorted by key, carrying each chunk's last key over to the next chunk."""
    carryover = None
    for vectors in chunk_by_cost(
        batches, lambda batch: lengths(batch["items"]) + 1, limit
    ):
        if carryover is not None:
            vectors = pa.concat_tables(
                [carryover.as_vectors().cast(vectors.schema), vectors]
            )
        sums = _sum_by_key(vectors)
        is_last_key = sums.row == len(sums.heads) - 1
        last_key_sums = sums.where(is_last_key)
        carryover = last_key_sums._replace(
            heads=sums.heads[-1:], row=np.zeros_like(last_key_sums.row)
        )
        yield sums.where(~is_last_key)
    if carryover is not None:
        yield carryover


def _sum_by_key(vectors: pa.Table) -> SparseMatrix:
    keys, key_idx = dictionary_encode(vectors["key"])
    items, item_idx = dictionary_encode(pc.list_flatten(vectors["items"]))
    flat_idx = np.repeat(key_idx, lengths(vectors["items"])) * len(items) + item_idx
    order = np.argsort(flat_idx, kind="stable")
    starts = find_run_starts(flat_idx[order])
    totals = np.add.reduceat(
        pc.list_flatten(vectors["weights"]).to_numpy()[order], starts
    )
    floors = np.minimum.reduceat(vectors["floor"].to_numpy(), find_run_starts(key_idx))
    slacks = np.maximum.reduceat(vectors["slack"].to_numpy(), find_run_starts(key_idx))
    row_metadata = pa.table({"key": keys, "floor": floors, "slack": slacks})
    return SparseMatrix(
        row_metadata, items, *np.divmod(flat_idx[order[starts]], len(items)), totals
    )


def _select_top_candidates(
    group: np.ndarray, weight: np.ndarray, slack: np.ndarray, top_k: int
) -> np.ndarray:
    """Return a mask of each group's top k weights and those within ``slack`` of the k-th largest.

    Ties are broken by input order.
    """
    order = np.lexsort((-weight, group))
    sizes = np.bincount(group)
    starts = np.cumsum(sizes) - sizes
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.repeat(starts, sizes)
    kth_weight = weight[order[starts[group] + np.minimum(sizes[group], top_k) - 1]]
    return (ranks < top_k) | (slack > 0) & (weight + slack >= kth_weight)


register_pickle_by_value(__name__)
