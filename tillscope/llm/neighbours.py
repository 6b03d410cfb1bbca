"""Approximate maximum inner product search, with one small-world graph per shard.

Rows are hash-partitioned into shards by id, so clusters of similar vectors do not cause skew.
Queries are split into blocks and run against every shard, then the per-shard top results are merged.

Only ``vec_id`` and ``embedding`` are read. Rows with a null id are dropped, as are vectors that are
null, empty, all zeros or contain a null or non-finite component. Vectors are only compared with
vectors of the same dimension. Rows are deduplicated by id, keeping the smallest vector. The result
is empty if there are no rows or no queries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillscope.llm.small_world import NO_NODE, Graph, build_graph
from tillscope.operators.arrays import (
    to_list_array,
    lengths,
    concat_ranges,
    register_pickle_by_value,
)
from tillscope.scratch import materialize

# Target number of values (vector components plus edges) per shard, which is under 40 MB.
VALUES_PER_SHARD = 4_000_000
QUERIES_PER_BLOCK = 20_000

# Split small tables across a few tasks too, to keep some parallelism.
_FEWEST_SHARDS, _FEWEST_ROWS = 12, 500

_INDEX_SCHEMA = """
    shard int, dimension int, degree int,
    vectors array<double>, neighbours array<int>, ids array<long>, ids_per_node array<long>
"""
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    degree: int = 16,
    beam: int = 80,
    shard_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Index all valid embeddings. The result is a regular DataFrame that can be saved and reloaded.

    It has one row per shard and dimension, storing the graph's ``vectors`` and ``neighbours`` as
    flat arrays. Identical vectors share a node, whose ``ids`` are sorted in ascending order. Each
    node has ``degree`` neighbours (twice as many on the bottom layer), selected from ``beam``
    candidates.
    """
    if degree < 2 or beam < degree:
        raise ValueError("degree must be 2 or more, and beam at least as large")
    valid_df = _clean_embeddings(embeddings)
    n_rows, n_values = valid_df.agg(
        F.count("*"), F.sum(size("embedding") + 2 * degree)
    ).first()
    min_shards = min(_FEWEST_SHARDS, n_rows // _FEWEST_ROWS + 1)
    n_shards = max(min_shards, math.ceil((n_values or 0) / shard_values))

    def index_shard(shard: pa.Table) -> pa.Table:
        graphs = (
            _build_index_row(ids, vectors, degree, beam)
            for ids, vectors in _group_by_dimension(shard)
        )
        index_rows = pa.concat_tables(graphs)
        return index_rows.append_column("shard", shard["shard"][: len(index_rows)])

    return materialize(
        valid_df.withColumn("shard", _hash_bucket(n_shards))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 80,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

    Neighbours are ranked by descending score, with ties broken by the smaller id. The row with the
    query's own id is excluded. Scores are exact inner products in double precision.

    ``beam`` is the minimum beam width. To keep recall at 90% for any index size, each shard widens
    the beam until a sample of each query block reaches 95% recall against brute force. The
    neighbours that a query misses can therefore depend on the other queries submitted with it.
    """
    queries = _clean_embeddings(queries)
    n_blocks = queries.count() // queries_per_block + 1
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def partition_by_task(df: DataFrame) -> DataFrame:
        task_id = col("block") * n_shards + col("shard")
        return df.withColumn("task", task_id).repartitionById(
            n_blocks * n_shards, "task"
        )

    def search_shard(graphs: pa.Table, query_block: pa.Table) -> pa.Table:
        match_batches = (
            _matches(graphs[i : i + 1], ids, vectors, k, beam)
            for ids, vectors in _group_by_dimension(query_block)
            for i in np.flatnonzero(graphs["dimension"].to_numpy() == vectors.shape[1])
        )
        return pa.Table.from_batches(match_batches, _MATCHES_SCHEMA)

    graphs_df = partition_by_task(index.withColumn("block", explode_range(n_blocks)))
    blocks_df = partition_by_task(
        queries.withColumns(
            {"block": _hash_bucket(n_blocks), "shard": explode_range(n_shards)}
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        graphs_df.groupBy("task")
        .cogroup(blocks_df.groupBy("task"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        embeddings.where(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids in ascending order and the matrix of their vectors for each dimension."""
    table = table.sort_by("vec_id")
    dimensions = lengths(table["embedding"])
    for dimension in np.unique(dimensions):
        group = table.filter(dimensions == dimension)
        vectors = pc.list_flatten(group["embedding"]).to_numpy().reshape(-1, dimension)
        yield group["vec_id"].to_numpy(), vectors


def _build_index_row(
    ids: np.ndarray, vectors: np.ndarray, degree: int, beam: int
) -> pa.Table:
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = build_graph(unique_vectors[permutation], degree, beam)
    node_idx = np.argsort(permutation)[inverse.reshape(-1)]
    arrays = {
        "vectors": graph.vectors.reshape(-1),
        "neighbours": graph.flat(),
        "ids": ids[np.argsort(node_idx, kind="stable")],
        "ids_per_node": np.bincount(node_idx),
    }
    return pa.table(
        {"dimension": np.int32([vectors.shape[1]]), "degree": np.int32([degree])}
        | {
            name: to_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
    )


def _matches(
    index_row: pa.Table, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
) -> pa.RecordBatch:
    """Return the top ``k`` matches in one graph for each query."""
    vectors, neighbours, ids, ids_per_node = (
        pc.list_flatten(index_row[name]).to_numpy()
        for name in ("vectors", "neighbours", "ids", "ids_per_node")
    )
    vectors = vectors.reshape(-1, queries.shape[1])
    graph = Graph.from_flat(vectors, neighbours, index_row["degree"][0].as_py())
    query_idx, node_idx = graph.nearest(queries, k + 1, beam)
    # Sum the components in a fixed order so that scores are bitwise identical across shards.
    scores = np.zeros(len(node_idx))
    for query_component, node_component in zip(
        queries.T.copy(), vectors.T.copy(), strict=True
    ):
        scores += query_component[query_idx] * node_component[node_idx]

    n_ids = np.minimum(ids_per_node[node_idx], k + 1)
    vec_ids = ids[
        concat_ranges((np.cumsum(ids_per_node) - ids_per_node)[node_idx], n_ids)
    ]
    query_idx = np.repeat(query_idx, n_ids)
    scores = np.repeat(scores, n_ids)
    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[(vec_ids != query_ids[query_idx])[order]]
    top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
    return pa.record_batch(
        [query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]],
        schema=_MATCHES_SCHEMA,
    )


register_pickle_by_value(__name__)
