"""Test HNSW approximate nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table
from tillscope.llm.neighbours import VALUES_PER_SHARD, build_index, search_index
from tillscope.llm.small_world import NO_NODE, Graph, build_graph

SCHEMA = "vec_id long, embedding array<float>"


def nearest(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    results = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        results += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "clusters"])
def test_single_graph_reaches_90_percent_recall(shape):
    rng = np.random.default_rng(18)
    vectors = rng.normal(size=(3000, 32))
    if shape == "clusters":
        vectors = 0.2 * vectors + rng.normal(size=(30, 32))[rng.integers(0, 30, 3000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    graph = Graph.from_flat(vectors, build_graph(vectors, 16, 80).flat(), 16)

    assert [layer.shape for layer in graph.layers] == [(3000, 33), (187, 16), (11, 16)]
    assert all(
        NO_NODE <= layer.min() and layer.max() < len(layer) for layer in graph.layers
    )
    actual = graph.search(vectors[:100], 80).nodes[:, :20]
    ground_truth = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert (
        actual[:, :, None] == ground_truth[:, None, :]
    ).sum() >= 0.9 * ground_truth.size


@pytest.mark.parametrize(
    ("n_rows", "dimension"),
    [(VALUES_PER_SHARD // (64 + 2 * 16), 64), (4000, 256)],
    ids=["full shard", "long vectors"],
)
def test_reaches_90_percent_recall_where_narrow_beam_fails(
    spark, monkeypatch, n_rows, dimension
):
    # Simulate a single shard of a large table, where most query vectors belong to other shards.
    monkeypatch.setattr("tillscope.llm.neighbours._FEWEST_SHARDS", 1)
    matrix = (
        np.random.default_rng(20)
        .normal(size=(n_rows + 600, dimension))
        .astype(np.float32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = list(enumerate(matrix.tolist()))
    index_df = build_index(table(spark, SCHEMA, rows[:n_rows]))
    assert index_df.count() == 1

    actual = collect_rows(
        search_index(index_df, table(spark, SCHEMA, rows[n_rows:]), 20)
    )
    indexed_vectors = matrix[:n_rows].astype(np.float64)
    ground_truth = {
        query_id: np.argpartition(indexed_vectors @ vector, -20)[-20:]
        for query_id, vector in rows[n_rows:]
    }
    assert len(actual) == 20 * len(ground_truth)
    recall = np.mean(
        [vec_id in ground_truth[query_id] for query_id, _, vec_id, _ in actual]
    )
    assert recall >= 0.9


def test_beam_width_increases_only_when_needed():
    rng = np.random.default_rng(21)
    vectors = rng.normal(size=(400, 4))
    queries = rng.normal(size=(50, 4))
    assert build_graph(vectors, 16, 80).sufficient_beam(queries, 1, 80) == 80

    ring_graph = Graph(vectors, [np.roll(np.arange(400), -1)[:, None]])
    query_indices, node_indices = ring_graph.nearest(queries, 1, 1)
    assert (
        node_indices == (queries @ vectors.T).argmax(axis=1)[query_indices]
    ).mean() >= 0.95


def test_merges_shards_and_query_blocks_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(19).normal(size=(1500, 16)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, SCHEMA, vectors.items())
    index_df = build_index(vectors_df)
    assert sorted(
        vec_id for (ids,) in collect_rows(index_df.select("ids")) for vec_id in ids
    ) == list(vectors)
    assert index_df.count() > 1

    actual = collect_rows(
        search_index(
            index_df, vectors_df.where("vec_id % 20 = 0"), 20, queries_per_block=50
        )
    )
    expected = nearest(vectors, list(range(0, 1500, 20)), 20)
    assert len(actual) == len(expected)
    assert len(set(actual) & set(expected)) >= 0.97 * len(expected)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [2.0, 1.0],
        3: [2.0, -1.0],
        4: [-1.0, 0.0],
        5: [2.0**120, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            SCHEMA,
            [*valid_vectors.items(), *edge_case_rows, (20, [3.0]), (21, [2.0])],
        )
    )
    assert_rows_equal(
        search_index(build_index(vectors_df), vectors_df, 20),
        [
            *nearest(valid_vectors, list(valid_vectors), 20),
            (20, 1, 21, 6.0),
            (21, 1, 20, 6.0),
        ],
    )


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = table(spark, SCHEMA, [])
    single_row_df = table(spark, SCHEMA, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    index_df = build_index(single_row_df)
    assert (
        search_index(index_df, empty_df).isEmpty()
        and search_index(index_df, single_row_df).isEmpty()
    )
