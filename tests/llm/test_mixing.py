"""Test source-mixing targets against iterative budget redistribution, and check sampling bounds."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.support import with_conflicting_columns, split_on_whitespace
from tests.support import assert_rows_equal, collect_rows, table
from tillscope.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["B", "a", "", "￮", "\U0001f600", "c", "d", None]
    rows = [
        (doc_id, "w\t" * int(rng.paretovariate(1.5) * 20), rng.choice(sources))
        for doc_id in range(900)
    ]
    edge_case_rows = [
        (900, None, "a"),
        (901, " ", "silent"),
        (None, "x y", "B"),
        (902, "v " * 9000, "hot"),
    ]
    return [*rows, *edge_case_rows, rows[0]]


def test_each_source_is_within_one_document_of_its_target(spark, corpus):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = compute_expected_targets(
        sizes, weights, Fraction(3, 2) * sizes.total(), 2
    )
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    plan_df = plan_mix(
        with_conflicting_columns(table(spark, SCHEMA, corpus)), (5, 2, 1), 1.5, 2
    )
    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "target"),
        [
            (
                doc_id,
                len(split_on_whitespace(text)),
                sizes[source],
                float(targets[source]),
            )
            for doc_id, text, source in corpus
        ],
    )
    plan_rows = plan_df.collect()
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            [0, *(row.size for row in source_rows)]
        )
        for row in source_rows:
            assert math.floor(target / sizes[source]) <= row.copies
            assert row.copies <= math.ceil(target / sizes[source])

    reordered_plan_df = plan_mix(
        table(spark, SCHEMA, corpus[::-1]).repartition(3), (5, 2, 1), 1.5, 2
    )
    assert_rows_equal(
        reordered_plan_df.drop("row_key"), collect_rows(plan_df.drop("row_key"))
    )


def test_resamples_by_named_weights_and_preserves_columns(spark):
    rows = [
        *[(1, "a b", "x")] * 2,
        (2, "c d e f", None),
        (3, "g h i j", "y"),
        (4, "", "x"),
    ]
    docs_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    mixed_df = mix_sources(docs_df, {"x": 2, None: 1})
    assert mixed_df.schema == docs_df.schema
    assert_rows_equal(
        mixed_df.select("doc_id", "copies"), [(1, "copies")] * 4 + [(2, "copies")]
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(table(spark, SCHEMA, []), (1, -1))


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(table(spark, SCHEMA, []), {"x": 1}).isEmpty()
