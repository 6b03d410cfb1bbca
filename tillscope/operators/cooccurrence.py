"""Exact item co-occurrence counts, without exploding each basket into one row per pair.

Each pair is counted under the item that sorts last, its *anchor*; the other item is the
*companion*. Before the shuffle, each task pre-aggregates its baskets into one sparse vector of
companion counts per anchor (the "stripes" of Lin and Dyer, 2010), so an item that appears in every
basket causes no more skew than any other common item.

Long baskets could make counting quadratic. A pair that occurs in n baskets still occurs in one
after any n - 1 are excluded, so each anchor defers its longest baskets. Their pairs are not
enumerated; the few candidates found in other baskets are looked up in them instead. A basket with
a third of all lines therefore costs one lookup per companion, and the counts stay exact. Long
baskets that cannot be deferred are split into blocks, which are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    stack,
    xxhash64,
    zeroifnull,
)

from tillscope.operators.arrays import (
    lengths,
    dictionary_encode,
    chunk_by_cost,
    concat_ranges,
    register_pickle_by_value,
)
from tillscope.operators.partitioning import allow_skew_split
from tillscope.operators.vectors import SparseMatrix, sum_vectors
from tillscope.scratch import materialize
from tillscope.session import run_concurrently

# Baskets with more lines than this are never collected into a single array.
LONG_BASKET_LINES = 1024

# Approximate block area (anchors x members) a task processes at a time; about half of it is pairs.
_AREA_IN_MEMORY = 5_000_000
_CELLS_PER_BATCH = 250_000
_OUT_OF_REACH = 2**63 - 1


@dataclass(frozen=True)
class Baskets:
    """Baskets materialized for counting, with items encoded as order-preserving IDs.

    ``short`` has one row per ``basket`` with its sorted ``members``. ``long`` has one row per
    ``basket, item_id``, or is None if no basket is long. ``items`` has ``item_id, item, n_baskets``.
    """

    short: DataFrame
    long: DataFrame | None
    items: DataFrame
    n_baskets: int
    longest_short: int

    @classmethod
    def from_lines(
        cls, lines: DataFrame, longest_short: int = LONG_BASKET_LINES
    ) -> Baskets:
        """Build baskets from non-null ``basket, item`` rows, ignoring duplicates."""
        spark = lines.sparkSession
        sorted_items = lines.select("item").distinct().orderBy("item")
        oversized = lines.groupBy("basket").count().where(col("count") > longest_short)
        item_ids, long_baskets = run_concurrently(
            spark,
            lambda: materialize(
                sorted_items.withColumn("item_id", monotonically_increasing_id())
            ),
            lambda: materialize(oversized.select("basket")),
        )

        basket_items = lines.join(item_ids, "item").select("basket", "item_id")
        n_long, long = long_baskets.count(), None
        if n_long:
            long = materialize(
                basket_items.join(long_baskets, "basket", "left_semi").distinct()
            )
            basket_items = allow_skew_split(
                basket_items.join(long_baskets, "basket", "left_anti")
            )
        members = sort_array(collect_set("item_id")).alias("members")
        short = materialize(basket_items.groupBy("basket").agg(members))

        occurrences = short.select(explode("members").alias("item_id"))
        if long is not None:
            occurrences = occurrences.union(long.select("item_id"))
        counts = occurrences.groupBy("item_id").agg(count("*").alias("n_baskets"))
        items, n_short = run_concurrently(
            spark, lambda: materialize(item_ids.join(counts, "item_id")), short.count
        )
        return cls(short, long, items, n_short + n_long, longest_short)

    def without_items_rarer_than(self, min_count: int) -> Baskets:
        """Return a copy with only the items that appear in at least ``min_count`` baskets."""
        items = self.items.where(col("n_baskets") >= min_count)
        short = materialize(
            self.short.select("basket", explode("members").alias("item_id"))
            .join(items, "item_id", "left_semi")
            .groupBy("basket")
            .agg(sort_array(collect_list("item_id")).alias("members"))
        )
        long = self.long
        if long is not None:
            long = long.join(items, "item_id", "left_semi").select(*long.columns)
        return replace(self, short=short, long=long, items=items)

    def describe(self, rows: DataFrame, *id_columns: str) -> DataFrame:
        """For each ID column ``c``, add the item as ``c_item`` and its basket count as ``c_n``."""
        for column in id_columns:
            rows = rows.join(
                self.items.toDF(column, f"{column}_item", f"{column}_n"), column
            )
        return rows


def find_frequent_pairs(
    baskets: Baskets, min_count: Column, top_k: int | None = None
) -> DataFrame:
    """Return ``anchor, companion, n_together`` for ID pairs in at least ``min_count`` baskets.

    Each pair appears once. ``min_count`` must be at least 1 and may reference the anchor's
    ``n_baskets``. If ``top_k`` is set, pairs outside the top k of both items may be pruned.
    """
    anchors = baskets.items.where(col("n_baskets") >= min_count).select(
        col("item_id").alias("anchor"), min_count.alias("min_count")
    )
    blocks = baskets.short.select(col("members").alias("anchors"), "members")
    if baskets.long is None:
        return _count_block_pairs(blocks, anchors.select("*", lit(0)), top_k)

    anchor_baskets = materialize(_mark_deferred_baskets(baskets.long, anchors))
    deferred = anchor_baskets.where("is_set_aside").select("anchor", "basket")
    non_deferred = anchor_baskets.where("NOT is_set_aside").select(
        "basket", col("anchor").alias("item_id")
    )
    thresholds = anchors.join(
        deferred.groupBy("anchor").count(), "anchor", "left"
    ).select("anchor", col("min_count") - zeroifnull("count"), "count")
    blocks = blocks.union(
        _split_into_blocks(non_deferred, baskets.long, baskets.longest_short)
    )
    candidate_pairs = materialize(_count_block_pairs(blocks, thresholds, top_k))
    deferred_matches = (
        candidate_pairs.join(deferred, "anchor")
        .join(
            baskets.long.toDF("basket", "companion"),
            ["basket", "companion"],
            "left_semi",
        )
        .select("anchor", "companion", lit(1).alias("n_together"))
    )
    return (
        candidate_pairs.unionByName(deferred_matches)
        .groupBy("anchor", "companion")
        .agg(F.sum("n_together").alias("n_together"))
        .join(anchors, "anchor")
        .where(col("n_together") >= col("min_count"))
        .drop("min_count")
    )


def find_top_cooccurring_items(
    baskets: Baskets, top_k: int, min_count: int
) -> DataFrame:
    """For each item ID ``own``, return the ``top_k`` IDs ``other`` that co-occur with it most.

    Both IDs get the columns added by ``Baskets.describe``. ``partner_rank`` ranks by count, with
    ties broken by the smaller item. ``lift`` is ``n_together`` divided by the count expected
    under independence.
    """
    rank_window = Window.partitionBy("own").orderBy(desc("n_together"), "other")
    top_pairs = (
        _symmetrize_pairs(find_frequent_pairs(baskets, lit(min_count), top_k))
        .withColumn("partner_rank", row_number().over(rank_window))
        .where(col("partner_rank") <= top_k)
    )
    return _with_lift(baskets, top_pairs)


def find_all_cooccurring_items(baskets: Baskets, min_count: int) -> DataFrame:
    """Like ``find_top_cooccurring_items``, but return all pairs meeting ``min_count``, unranked."""
    return _with_lift(
        baskets, _symmetrize_pairs(find_frequent_pairs(baskets, lit(min_count)))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    anchor = col("anchor")
    companion = col("companion")
    both_directions = stack(lit(2), anchor, companion, companion, anchor)
    return pairs.select(both_directions.alias("own", "other"), "n_together")


def _with_lift(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    count_product = col("own_n").cast("double") * col("other_n")
    lift = col("n_together") * float(baskets.n_baskets) / count_product
    return baskets.describe(pairs, "own", "other").withColumn("lift", lift)


def _mark_deferred_baskets(long: DataFrame, anchors: DataFrame) -> DataFrame:
    """List each anchor's long baskets, marking up to ``min_count - 1`` of the longest deferred."""
    sizes = long.groupBy("basket").agg(count("*").alias("size"))
    anchor_baskets = long.toDF("basket", "anchor").join(
        allow_skew_split(sizes), "basket"
    )
    size_window = Window.partitionBy("anchor").orderBy(desc("size"))
    deferral_flags = (
        anchor_baskets.groupBy("anchor", "size")
        .count()
        .join(anchors, "anchor")
        .withColumn("is_set_aside", F.sum("count").over(size_window) < col("min_count"))
    )
    return anchor_baskets.join(
        deferral_flags.select("anchor", "size", "is_set_aside"), ["anchor", "size"]
    )


def _split_into_blocks(
    non_deferred: DataFrame, long: DataFrame, side: int
) -> DataFrame:
    """Split long baskets into blocks of about ``side`` non-deferred ``anchors`` and ``members``."""

    def bucket_items(rows: DataFrame, output_col: str) -> DataFrame:
        bucket_id = pmod(xxhash64("item_id"), "n_pieces").alias("piece_no")
        return (
            allow_skew_split(rows.join(count_buckets(rows), "basket"))
            .groupBy("basket", bucket_id)
            .agg(sort_array(collect_list("item_id")).alias(output_col))
        )

    def count_buckets(rows: DataFrame) -> DataFrame:
        return allow_skew_split(
            rows.groupBy("basket").agg(ceil(count("*") / side).alias("n_pieces"))
        )

    return (
        bucket_items(non_deferred, "anchors")
        .join(count_buckets(long), "basket")
        .withColumn("piece_no", explode(sequence(lit(0), col("n_pieces") - 1)))
        .join(bucket_items(long, "members"), ["basket", "piece_no"])
        .select("anchors", "members")
        .hint("rebalance")
    )


def _count_block_pairs(
    blocks: DataFrame, thresholds: DataFrame, top_k: int | None
) -> DataFrame:
    """Count the pairs in the blocks, keeping those that meet their anchor's threshold.

    ``thresholds`` has each anchor, its minimum count and its number of deferred baskets. That
    number bounds how much a count can still grow, so with ``top_k`` a pair is pruned if it could
    not reach the top k even then.
    """

    def build_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_cost(batches, _compute_block_costs, _AREA_IN_MEMORY):
            for counts in _count_cooccurrences(chunk):
                yield from counts.as_vectors().to_batches()

    # Union the thresholds in as empty vectors to avoid joining them to the stripes.
    vectors = (
        blocks.mapInArrow(
            build_stripes, "key long, items array<long>, weights array<long>"
        )
        .select("key", lit(_OUT_OF_REACH), lit(0), "items", "weights")
        .union(thresholds.select("*", array(), array()))
        .toDF("key", "floor", "slack", "items", "weights")
    )
    pair_counts = sum_vectors(vectors, top_k, top_of_items_too=True)
    return pair_counts.toDF("anchor", "companion", "n_together")


def _compute_block_costs(blocks: pa.RecordBatch) -> np.ndarray:
    return lengths(blocks["anchors"]) * lengths(blocks["members"])


def _count_cooccurrences(blocks: pa.Table) -> Iterator[SparseMatrix]:
    """Count the blocks in which each anchor co-occurs with each member that sorts before it."""
    items, anchor_codes, member_codes = dictionary_encode(
        *map(pc.list_flatten, (blocks["anchors"], blocks["members"]))
    )
    # Adding a per-block offset turns the members into one sorted array, in which each anchor's
    # companions are a contiguous slice.
    block_offsets = np.arange(len(blocks)) * len(items)
    member_keys = member_codes + np.repeat(block_offsets, lengths(blocks["members"]))
    anchor_offsets = np.repeat(block_offsets, lengths(blocks["anchors"]))
    slice_ends = np.searchsorted(member_keys, anchor_offsets + anchor_codes)
    slice_sizes = slice_ends - np.searchsorted(member_keys, anchor_offsets)
    pair_keys = member_codes[concat_ranges(slice_ends - slice_sizes, slice_sizes)]
    pair_keys += np.repeat(anchor_codes * len(items), slice_sizes)
    pair_keys.sort()
    # A pair that spans two batches yields two partial counts, which are summed downstream.
    for start in range(0, len(pair_keys), _CELLS_PER_BATCH):
        unique_keys, counts = np.unique(
            pair_keys[start : start + _CELLS_PER_BATCH], return_counts=True
        )
        row_idx, col_idx = np.divmod(unique_keys, len(items))
        row_keys = pa.table({"key": items[row_idx[0] : row_idx[-1] + 1]})
        yield SparseMatrix(row_keys, items, row_idx - row_idx[0], col_idx, counts)


register_pickle_by_value(__name__)
