"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into one equivalence class, so exact duplicates are
   never compared.
2. Apply a prefix filter in token hash (random) order to prune most sets that have no match.
3. Count token frequencies over the remaining sets and sort each set's tokens rarest first. Sets
   that share a prefix token in this order are assigned to the same neighbourhood.
4. Split neighbourhoods into blocks. Each task takes a tile of one or two blocks, filters its pairs
   under several token orders and verifies those that pass every filter; see ``prefix_filters``.

No step introduces false negatives. Shingles are compared by 64-bit hash and whole sets by 128-bit
hash.

Only ``doc_id`` and ``text`` are read. A null or blank text has no shingles and matches nothing,
including other null or blank texts. Texts are never truncated. Duplicate rows are treated like any
other exact duplicate. Rows with a null id match normally but never supply a group's id. The
threshold is inclusive. Empty input produces empty results.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillscope.llm.prefix_filters import SimilarityConfig, find_similar_pairs
from tillscope.llm.rows import (
    broadcast_if_small,
    filter_documents_by_key,
    get_keyed_texts,
)
from tillscope.llm.shingles import with_shingle_sets
from tillscope.operators.arrays import label_components, register_pickle_by_value
from tillscope.operators.components import connected_components
from tillscope.operators.partitioning import allow_skew_split
from tillscope.scratch import materialize, stored_step

# Target block size. A set counts as one extra set for every ``_TOKENS_PER_SET`` tokens it has.
SETS_PER_BLOCK = 400
_TOKENS_PER_SET = 1000

# The prefilter extends a set's prefix by one token for every this many tokens in the set.
_SCREEN_STRIDE = 6

_SET_KEY_COLUMNS = ["set_hash", "set_check"]
_TILE_KEY_COLUMNS = ["leader", "low_block", "high_block"]


class JaccardJoinResult(NamedTuple):
    """Result of ``jaccard_join``.

    ``members`` has ``doc_id, n_shingles, representative_id`` for each document. The representative
    is the smallest id with the same non-empty shingle set. ``pairs`` has ``left_id, right_id,
    n_shared, jaccard`` for each matching pair of representatives, with the smaller id on the left.
    """

    members: DataFrame
    pairs: DataFrame


class _JoinInputs(NamedTuple):
    similarity: SimilarityConfig
    members: DataFrame
    classes: DataFrame
    sets: DataFrame
    neighbourhoods: DataFrame


@stored_step
def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_orders: int = 3,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id, n_shingles, component_id, component_size, row_key, is_kept`` for every row.
    ``component_id`` is the smallest id in the component. ``is_kept`` marks the row with that id and
    its duplicate rows; if different texts share the id, the one with the lowest hash is kept.

    Sets already connected to the neighbourhood's leader within their own block are not compared
    with each other again. The cost of a very large group is therefore its size times its number of
    unattached sets, rather than quadratic in its size.
    """
    inputs = _prepare_join_inputs(documents, threshold, shingle_words, n_orders)
    components = connected_components(_find_spanning_edges(inputs, block_sets))
    classes = inputs.classes.join(
        components.toDF("set_id", "component"), "set_id", "left"
    )
    classes = classes.withColumn("component", coalesce("component", "set_id"))
    groups = classes.groupBy("component").agg(
        F.min("first_row").row_key.alias("kept"),
        F.sum("n_rows").alias("component_size"),
    )
    set_groups = classes.join(allow_skew_split(groups), "component").select(
        *_SET_KEY_COLUMNS, "kept", "component_size"
    )
    canonical_key = coalesce("kept", "row_key")
    return inputs.members.join(set_groups, _SET_KEY_COLUMNS, "left").select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        "row_key",
        (col("row_key") == canonical_key).alias("is_kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(documents, **options).where("component_size > 1")
    duplicate_keys = materialize(groups.groupBy("row_key", "is_kept").count())
    duplicate_keys = duplicate_keys.where("NOT is_kept OR count > 1")
    unique_rows = filter_documents_by_key(documents, duplicate_keys, "anti")
    canonical_keys = duplicate_keys.where("is_kept")
    if canonical_keys.isEmpty():
        return unique_rows
    canonical_rows = filter_documents_by_key(documents, canonical_keys, "semi")
    return unique_rows.union(canonical_rows.dropDuplicates(["doc_id", "text"]))


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_orders: int = 3,
    block_sets: int = SETS_PER_BLOCK,
) -> JaccardJoinResult:
    """Return all matching pairs of distinct shingle sets and the documents that have each set.

    The number of pairs can be quadratic in a group's distinct texts. Prefer
    ``near_duplicate_groups`` when only group membership is needed.
    """
    similarity, members, classes, sets, neighbourhoods = _prepare_join_inputs(
        documents, threshold, shingle_words, n_orders
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, overlap = find_similar_pairs(tile, similarity)
        ids = tile["set_id"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        return pa.table(
            {
                "one": np.minimum(ids[left], ids[right]),
                "other": np.maximum(ids[left], ids[right]),
                "n_shared": overlap,
                "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
            }
        )

    tiles = _build_tiles(neighbourhoods.withColumn("attached", lit(False)), block_sets)
    set_pairs = _apply_per_tile(
        tiles,
        sets,
        find_tile_pairs,
        "one long, other long, n_shared long, jaccard double",
    )
    classes = classes.withColumn("representative_id", col("first_row.row_key.doc_id"))
    id_lookup = classes.select("set_id", "representative_id")
    ids = array_sort(array("one_id", "other_id"))
    pairs = (
        set_pairs.distinct()
        .join(id_lookup.toDF("one", "one_id"), "one")
        .join(id_lookup.toDF("other", "other_id"), "other")
        .select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "n_shared", "jaccard"
        )
    )
    representative = coalesce("representative_id", "row_key.doc_id").alias(
        "representative_id"
    )
    members = members.join(
        classes.select(*_SET_KEY_COLUMNS, "representative_id"), _SET_KEY_COLUMNS, "left"
    )
    return JaccardJoinResult(
        members.select("row_key.doc_id", "n_shingles", representative), pairs
    )


def _prepare_join_inputs(
    documents: DataFrame, threshold: float, shingle_words: int, n_orders: int
) -> _JoinInputs:
    if not 0 < threshold <= 1 or shingle_words < 1 or n_orders < 1:
        raise ValueError(
            "threshold must be in (0, 1], and shingle_words and n_orders positive"
        )
    similarity = SimilarityConfig(Fraction(threshold).limit_denominator(), n_orders)
    texts = get_keyed_texts(documents)
    members = materialize(
        with_shingle_sets(texts, shingle_words, lambda size: 0).drop("tokens")
    )
    nulls_last_key = struct(col("row_key.doc_id").isNull().alias("no_id"), "row_key")
    classes = materialize(
        members.where("n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles")
        .agg(F.min(nulls_last_key).alias("first_row"), count("*").alias("n_rows"))
        .withColumn("set_id", monotonically_increasing_id())
    )
    candidates = _prefilter_candidates(texts, classes, shingle_words, similarity)
    sets = _order_tokens_by_frequency(texts, candidates, shingle_words, similarity)
    return _JoinInputs(
        similarity, members, classes, sets, _assign_leaders(sets, similarity)
    )


def _min_overlap(similarity: SimilarityConfig) -> Column:
    """Return ``SimilarityConfig.min_overlap`` as a column expression over ``n_shingles``."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


@stored_step
def _prefilter_candidates(
    texts: DataFrame,
    classes: DataFrame,
    shingle_words: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``row_key, set_id`` for one document from each class that may have a match.

    If both prefixes are extended by k tokens, matching sets share k more prefix tokens (Wang, Li
    and Feng, SIGMOD 2012). A set is pruned if too few of its prefix tokens appear in other sets'
    prefixes, so sharing a line or two is not enough to pass.
    """

    def prefix_size(size: int) -> int:
        return size - similarity.min_overlap(size) + 1 + size // _SCREEN_STRIDE

    unshared_counts = (
        with_shingle_sets(texts.select("text"), shingle_words, prefix_size)
        .select("set_hash", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last_holder")
        )
        .where("set_hash = last_holder")
        .groupBy("set_hash")
        .agg(count("*").alias("n_unshared"))
    )
    size = col("n_shingles")
    min_overlap = _min_overlap(similarity)
    prefix_len = least(size, size - min_overlap + 1 + floor(size / _SCREEN_STRIDE))
    passes_filter = prefix_len - coalesce("n_unshared", lit(0)) > floor(
        min_overlap / _SCREEN_STRIDE
    )
    has_hash_collision = count("*").over(Window.partitionBy("set_hash")) > 1
    return (
        classes.join(unshared_counts, "set_hash", "left")
        .withColumn("is_suspect", passes_filter | has_hash_collision)
        .where("is_suspect")
        .select("first_row.row_key", "set_id")
    )


@stored_step
def _order_tokens_by_frequency(
    texts: DataFrame,
    suspects: DataFrame,
    shingle_words: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Sort each candidate set's tokens rarest first, dropping those no other candidate shares.

    Returns ``set_id, n_shingles, tokens, holders_of_rarest``.
    """
    candidates = texts.join(broadcast_if_small(suspects), "row_key").select(
        "set_id", "text"
    )
    sets = with_shingle_sets(
        candidates.dropDuplicates(["set_id"]), shingle_words, lambda size: size
    )
    postings = materialize(sets).select(
        "set_id", "n_shingles", explode("tokens").alias("token")
    )
    shared_tokens = (
        postings.groupBy("token").agg(count("*").alias("holders")).where("holders > 1")
    )
    return (
        postings.join(allow_skew_split(shared_tokens), "token")
        .repartition("set_id")
        .groupBy("set_id", "n_shingles")
        .agg(sort_array(collect_list(struct("holders", "token"))).alias("ordered"))
        .where(F.size("ordered") >= _min_overlap(similarity))
        .select(
            "set_id",
            "n_shingles",
            col("ordered.token").alias("tokens"),
            col("ordered")[0].holders.alias("holders_of_rarest"),
        )
    )


@stored_step
def _assign_leaders(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``leader, set_id, load`` such that sets sharing a prefix token share a leader.

    Runs two rounds of max-label propagation. Each token first takes the most typical set whose
    prefix contains it, then the most typical set chosen by any prefix token of those sets.
    Near-duplicates therefore get a single leader, usually the original, rather than one per token.
    """
    n_tokens = F.size("tokens")
    typicality = struct(
        "holders_of_rarest", (n_tokens / col("n_shingles")).alias("part"), "set_id"
    )
    prefix = F.slice("tokens", 1, (n_tokens - _min_overlap(similarity) + 1).cast("int"))
    postings = sets.select(
        explode(prefix).alias("token"),
        "set_id",
        (1 + floor(n_tokens / _TOKENS_PER_SET)).alias("load"),
        typicality.alias("choice"),
    )

    def propagate_max_label(df: DataFrame) -> DataFrame:
        max_labels = df.groupBy("token").agg(
            F.max("choice").alias("choice"), count("*")
        )
        shared_tokens = (
            max_labels.toDF("token", "choice", "voters")
            .where("voters > 1")
            .drop("voters")
        )
        return df.drop("choice").join(allow_skew_split(shared_tokens), "token")

    max_label_per_set = F.max("choice").over(Window.partitionBy("set_id"))
    relabelled = materialize(
        propagate_max_label(postings).withColumn("choice", max_label_per_set)
    )
    leader = col("choice.set_id").alias("leader")
    return propagate_max_label(relabelled).select(leader, "set_id", "load").distinct()


def _find_spanning_edges(inputs: _JoinInputs, block_sets: int) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as the full similarity graph."""
    similarity = inputs.similarity
    members = inputs.neighbourhoods

    def build_tile_forest(tile: pa.Table) -> pa.Table:
        tile = tile.take(
            np.argsort(tile["set_id"].to_numpy() != tile["leader"].to_numpy())
        )
        left, right, _ = find_similar_pairs(tile, similarity)
        root = label_components(len(tile), left, right)
        edges = tile.select(["leader", "set_id"]).append_column(
            "root", tile["set_id"].take(root)
        )
        return edges.filter(root != np.arange(len(tile)))

    def build_forests(tiles: DataFrame) -> DataFrame:
        return _apply_per_tile(
            tiles, inputs.sets, build_tile_forest, "leader long, set_id long, root long"
        )

    block_counts = materialize(
        members.groupBy("leader").agg(_count_blocks(block_sets).alias("n_blocks"))
    )
    followers = members.where("set_id != leader").join(block_counts, "leader")
    all_block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    blocks = followers.select(
        "leader", "set_id", _assign_block("n_blocks").alias("block")
    ).union(block_counts.select("leader", "leader", all_block_ids))
    edges = materialize(
        build_forests(
            blocks.withColumns(dict.fromkeys(_TILE_KEY_COLUMNS[1:], col("block")))
        )
    )

    if not block_counts.where("n_blocks > 1").isEmpty():
        multi_block = followers.where("n_blocks > 1").join(
            edges, ["leader", "set_id"], "left"
        )
        is_attached = col("root").eqNullSafe(col("leader")).alias("attached")
        edges = edges.union(
            build_forests(
                _build_tiles(
                    multi_block.select(*members.columns, is_attached), block_sets
                )
            )
        )
    return edges.select(col("set_id").alias("src"), col("root").alias("dst")).distinct()


def _build_tiles(members: DataFrame, block_sets: int) -> DataFrame:
    """Build block pairs covering every two sets with the same leader, unless both are attached."""
    is_attached = col("attached")
    block_counts = members.groupBy("leader").agg(
        _count_blocks(block_sets, ~is_attached).alias("loose_blocks"),
        _count_blocks(block_sets, is_attached).alias("attached_blocks"),
    )
    n_unattached = col("loose_blocks")
    block = when(is_attached, n_unattached + _assign_block("attached_blocks"))
    n_partners = when(is_attached, n_unattached).otherwise(
        n_unattached + col("attached_blocks")
    )
    return (
        members.join(allow_skew_split(block_counts.where(n_unattached > 0)), "leader")
        .withColumn("block", block.otherwise(_assign_block("loose_blocks")))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
    )


def _count_blocks(block_sets: int, condition: Column | None = None) -> Column:
    load = (
        col("load") if condition is None else when(condition, col("load")).otherwise(0)
    )
    return ceil(F.sum(load) / block_sets)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("set_id"), n_blocks_col)


def _apply_per_tile(
    tiles: DataFrame, sets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        tiles.select(*_TILE_KEY_COLUMNS, "block", "set_id")
        .join(sets.select("set_id", "n_shingles", "tokens"), "set_id")
        .groupBy(*_TILE_KEY_COLUMNS)
        .applyInArrow(func, schema)
    )


register_pickle_by_value(__name__)
