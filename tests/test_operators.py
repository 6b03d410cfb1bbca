"""Tests of distributed operators against brute force, with limits low enough to be exceeded."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, pairwise
from random import Random
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.support import assert_rows_equal, collect_rows, table
from tillscope.operators import cooccurrence
from tillscope.operators.arrays import chunk_by_cost
from tillscope.operators.components import connected_components
from tillscope.operators.cooccurrence import (
    Baskets,
    find_top_cooccurring_items,
    find_frequent_pairs,
)
from tillscope.operators.itemsets import find_frequent_itemsets
from tillscope.operators.propagation import propagate_scores
from tillscope.operators.ranking import compute_running_totals
from tillscope.operators.timeline import TIMESTAMP_RESOLUTION, aggregate_as_of
from tillscope.operators.vectors import (
    _sum_sorted_vectors,
    sum_linked_vectors,
    sum_vectors,
)
from tillscope.scratch import materialize
from tillscope.session import settings


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Prevent adaptive query execution from coalescing these small inputs into one partition."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        yield


@given(st.lists(st.lists(st.integers(0, 9), max_size=6)), st.integers(1, 12))
def test_chunk_by_cost_preserves_rows_in_order_and_bounds_chunk_cost(costs, limit):
    batches = [
        pa.record_batch({"cost": pa.array(batch, pa.int64())}) for batch in costs
    ]
    chunks = [
        c["cost"].to_pylist()
        for c in chunk_by_cost(batches, lambda b: b["cost"].to_numpy(), limit)
    ]
    assert sum(chunks, []) == sum(costs, [])
    assert all(chunk and sum(chunk[:-1]) < limit for chunk in chunks)


@pytest.mark.parametrize("top", [None, 2])
def test_sum_vectors_aggregates_keys_across_chunks(spark, top):
    rng = Random(1)
    vectors, totals = [], defaultdict(Counter)
    for _ in range(200):
        key = rng.choice([-1, -1, -1, 0, 3, 5, 2**40])
        items = rng.sample(range(-3, 12), rng.randrange(5))
        weights = [rng.randint(-1, 2) for _ in items]
        vectors.append((key, key % 4, items, weights))
        totals[key].update(dict(zip(items, weights, strict=True)))
    expected = [
        (key, item, total)
        for key, sums in totals.items()
        for item, total in sorted(
            sums.items(), key=lambda entry: (-entry[1], entry[0])
        )[:top]
        if total >= key % 4
    ]
    vectors_df = table(
        spark, "key long, floor long, items array<long>, weights array<long>", vectors
    )
    assert_rows_equal(sum_vectors(vectors_df, top, entries_in_memory=7), expected)


def test_sum_sorted_vectors_evicts_completed_keys():
    rows = [
        {"key": key, "floor": 1, "slack": 0, "items": [7], "weights": [1]}
        for key in range(99)
    ]
    chunks = list(_sum_sorted_vectors([pa.RecordBatch.from_pylist(rows)], limit=10))
    assert sum(chunk.weight.sum() for chunk in chunks) == 99
    assert max(len(chunk.heads) for chunk in chunks) <= 6


def test_shuffled_count_vectors_stay_bounded_with_many_cooccurring_items(
    spark, monkeypatch
):
    max_lengths = []

    def sum_vectors_spy(vectors_df, *args, **kwargs):
        max_lengths.append(vectors_df.agg(F.max(F.size("items"))).first()[0])
        return sum_vectors(vectors_df, *args, **kwargs)

    monkeypatch.setattr(cooccurrence, "sum_vectors", sum_vectors_spy)
    pairs_df = find_frequent_pairs(
        build_baskets(spark, [[f"p{i}" for i in range(500)]] * 3), lit(3)
    )
    assert_rows_equal(pairs_df.groupBy("n_together").count(), [(3, 500 * 499 // 2)])
    assert max(max_lengths) <= 64


@pytest.mark.parametrize("entries_per_block", [5, 10_000])
def test_sum_linked_vectors_matches_join_then_sum(spark, entries_per_block):
    rng = Random(7)
    items_by_name = {f"v{i}": rng.sample(range(-3, 12), i % 7) for i in range(20)}
    rows = [
        (name, items, [rng.randint(-1, 2) for _ in items])
        for name, items in items_by_name.items()
    ]
    vectors_df = table(
        spark, "name string, items array<long>, weights array<long>", rows
    )
    links = [(rng.randrange(-5, 90), f"v{rng.randrange(24)}") for _ in range(300)]
    links_df = table(spark, "key long, name string", [*links, (2**40, "unknown")])
    joined_df = links_df.join(vectors_df, "name").withColumn("floor", lit(1))
    expected = collect_rows(sum_vectors(joined_df, 3))
    assert_rows_equal(
        sum_linked_vectors(links_df, vectors_df, 3, entries_per_block), expected
    )


def generate_random_baskets() -> list[list[str]]:
    """Generate many short baskets with duplicates and a hot item, plus overlapping long ones."""
    rng = Random(2)
    items = ["", "é", "🎬", "\uffee", *(f"p{i}" for i in range(16))]
    short_baskets = [["p0", *rng.choices(items, k=rng.randrange(5))] for _ in range(60)]
    return short_baskets + [rng.sample(items, size) for size in (8, 9, 9, 12, 20)]


def count_itemsets(baskets: list[list[str]], size: int) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted(set(basket)), size)
    )


def build_baskets(spark, baskets: list[list[str]], **limits: int) -> Baskets:
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return Baskets.from_lines(table(spark, "basket long, item string", lines), **limits)


@pytest.fixture(scope="module", params=[1000, 5], ids=["all short", "some long"])
def baskets(spark, request) -> Baskets:
    return build_baskets(spark, generate_random_baskets(), longest_short=request.param)


@pytest.mark.parametrize("min_count", [1, 4])
def test_frequent_pairs_match_brute_force(baskets, min_count):
    pairs_df = baskets.describe(
        find_frequent_pairs(baskets, lit(min_count)), "anchor", "companion"
    )
    assert baskets.n_baskets == len(generate_random_baskets())
    assert_rows_equal(
        pairs_df.select("companion_item", "anchor_item", "n_together"),
        [
            (*pair, n)
            for pair, n in count_itemsets(generate_random_baskets(), 2).items()
            if n >= min_count
        ],
    )


def test_top_cooccurring_items_break_ties_by_code_point(baskets):
    neighbours_by_item = defaultdict(list)
    for (item_a, item_b), n in count_itemsets(generate_random_baskets(), 2).items():
        if n >= 3:
            neighbours_by_item[item_a].append((-n, item_b))
            neighbours_by_item[item_b].append((-n, item_a))
    assert_rows_equal(
        find_top_cooccurring_items(baskets, 3, 3).select(
            "own_item", "partner_rank", "other_item"
        ),
        [
            (item, rank, neighbour)
            for item, neighbours in neighbours_by_item.items()
            for rank, (_, neighbour) in enumerate(sorted(neighbours)[:3], start=1)
        ],
    )


def test_frequent_itemsets_match_brute_force(baskets):
    basket_sets = [set(basket) for basket in generate_random_baskets()]
    # A frequent itemset occurs in several baskets, so skipping the longest loses no candidates.
    candidates = {
        itemset
        for n in range(2, 13)
        for itemset in count_itemsets(generate_random_baskets()[:-1], n)
    }
    counts = [
        (list(itemset), sum(basket >= set(itemset) for basket in basket_sets))
        for itemset in candidates
    ]
    expected = [(itemset, n) for itemset, n in counts if n >= 4]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_rows_equal(find_frequent_itemsets(baskets, 4), expected)


def test_top_cooccurring_items_avoid_materializing_all_pairs_with_one_long_basket(
    spark, monkeypatch
):
    rng = Random(3)
    items = [f"p{i}" for i in range(60)]
    pair_baskets = [items[start : start + 2] for start in range(0, 60, 2)] * 9
    baskets = [*pair_baskets, *(rng.sample(items, 4) for _ in range(200)), items]
    indexed_baskets = build_baskets(spark, baskets, longest_short=10)
    materialized_counts = []

    def materialize_spy(df):
        materialized_counts.append(df.count() if "companion" in df.columns else 0)
        return materialize(df)

    monkeypatch.setattr(cooccurrence, "materialize", materialize_spy)
    assert find_top_cooccurring_items(indexed_baskets, 1, 3).count() == 60
    assert max(materialized_counts) < len(count_itemsets(baskets[:-1], 2)) / 2


def test_frequent_pairs_avoid_enumerating_pairs_of_two_large_baskets(spark):
    large_basket = [f"p{i}" for i in range(100_000)]
    baskets = build_baskets(
        spark, [large_basket, large_basket, ["p1", "p2"], ["p3", "other"]]
    )
    pairs_df = baskets.describe(
        find_frequent_pairs(baskets, lit(3)), "anchor", "companion"
    )
    assert collect_rows(
        pairs_df.select("companion_item", "anchor_item", "n_together")
    ) == [("p1", "p2", 3)]


@pytest.mark.parametrize("edges_in_memory", [25, 1000])
def test_connected_components_of_chain_star_and_self_loop(spark, edges_in_memory):
    chain, star = range(200), range(1000, 1100)
    edges = [*pairwise(chain), *((leaf, 1050) for leaf in star), (-1, -1), (1, 0)]
    Random(3).shuffle(edges)
    nodes_by_component = defaultdict(list)
    edges_df = table(spark, "src long, dst long", edges)
    for node, component in sorted(
        collect_rows(connected_components(edges_df, edges_in_memory))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [[-1], list(chain), list(star)]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("max_broadcast_hubs", [0, 100], ids=["shuffled", "broadcast"])
def test_propagate_scores_matches_brute_force(spark, max_broadcast_hubs):
    rng = Random(4)
    links = sorted(
        {(rng.randrange(20), rng.randrange(8)) for _ in range(50)} | {(30, 9)}
    )
    seeds = {0: 1.0, 1: 0.0, 2: 0.25, 99: 1.0}
    scores = {node: seeds.get(node, 0.5) for node, _ in links}
    for _ in range(3):
        hub_scores = {
            hub: fmean(scores[n] for n, h in links if h == hub) for _, hub in links
        }
        node_means = {
            node: fmean(hub_scores[h] for n, h in links if n == node) for node in scores
        }
        scores = {node: seeds.get(node, mean) for node, mean in node_means.items()}
    result_df = propagate_scores(
        table(spark, "node long, hub long", links),
        table(spark, "node long, score double", seeds.items()),
        iterations=3,
        start=0.5,
        max_broadcast_hubs=max_broadcast_hubs,
    )
    assert_rows_equal(
        result_df, [(node, node in seeds, score) for node, score in scores.items()]
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    values = Random(5).choices([None, -3, 0, 7], k=100)
    df = table(spark, "id long, value long", enumerate(values))
    ranked_df, totals = compute_running_totals(
        df, [desc("id")], rank=lit(1), so_far=col("value")
    )
    running_sums = list(accumulate(value or 0 for value in reversed(values)))
    assert_rows_equal(
        ranked_df.drop("value"),
        [(99 - i, i + 1, total) for i, total in enumerate(running_sums)],
    )
    assert totals == {"rank": 100, "so_far": running_sums[-1]}


def test_aggregate_as_of_matches_brute_force(spark):
    rng = Random(6)

    def generate_key_and_timestamp() -> tuple[int, datetime]:
        offset = timedelta(
            hours=12 * rng.randrange(12)
        ) + TIMESTAMP_RESOLUTION * rng.randint(-1, 1)
        return rng.choice([1, 1, 1, 2, 3]), datetime(2024, 3, 8) + offset

    facts = [
        (*generate_key_and_timestamp(), *[rng.choice([None, -5, 1, 20])] * 2)
        for _ in range(80)
    ]
    probes = [generate_key_and_timestamp() for _ in range(60)] + [
        (9, datetime(2024, 3, 9))
    ]
    expected = []
    for key, as_of in set(probes):
        values = [
            value
            for k, t, value, _ in facts
            if k == key and t <= as_of and value is not None
        ]
        expected.append(
            (key, as_of, sum(values) if values else None, max(values, default=None))
        )
    result_df = aggregate_as_of(
        table(spark, "key long, at timestamp_ntz, total long, peak long", facts),
        table(spark, "key long, at timestamp_ntz", probes),
        ["key"],
        {"total": F.sum, "peak": F.max},
    )
    assert_rows_equal(result_df, expected)
