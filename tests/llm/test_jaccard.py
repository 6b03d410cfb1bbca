"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_words,
    generate_prose,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tillscope.llm import rows as row_helpers
from tillscope.llm.jaccard import jaccard_join, near_duplicate_groups
from tillscope.llm.prefix_filters import (
    SimilarityConfig,
    find_candidates,
    find_similar_pairs,
)


def make_shingles(text: str | None, size: int) -> frozenset:
    words = split_on_whitespace((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    boilerplate = generate_prose(rng, 30)
    base_text = generate_prose(rng, 120)
    long_text = generate_prose(rng, 30_000)
    sliding_window_words = generate_words(rng, 200)
    boundary_words = generate_words(rng, 14)
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(70)),
        *(
            f"{boilerplate}\n{generate_prose(rng, rng.randint(1, 40))}"
            for _ in range(40)
        ),
        *(
            " ".join(sliding_window_words[start : start + 80])
            for start in range(0, 120, 6)
        ),
        *(" ".join(boundary_words[:length]) for length in (14, 12, 10)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 200),
            long_text[: len(long_text) * 3 // 4],
        ),
        *("One two", "ONE\t\n two ", "one two three", "É", "é", "a b", "a b"),
        *("la " * 50, "la " * 7, None, None, "", " \r\n"),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def test_groups_match_connected_components_of_similar_pairs(spark, corpus):
    rows = [
        *corpus,
        corpus[9],
        (None, corpus[20][1]),
        (None, "alone"),
        (corpus[3][0], "other"),
    ]
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], 80):
            merged = groups[left] | groups[right]
            for idx in merged:
                groups[idx] = merged
    expected = [
        (
            doc_id,
            len(shingles),
            min({rows[idx][0] for idx in group} - {None}, default=None),
            len(group),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True)
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), block_sets=6)
    assert_rows_equal(groups_df.drop("row_key", "is_kept"), expected)


def test_join_returns_all_similar_pairs_of_distinct_sets(spark, corpus, monkeypatch):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_ROWS", 0)
    sets_by_id = {doc_id: make_shingles(text, 3) for doc_id, text in corpus}
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in reversed(sets_by_id.items())
        if shingles
    }
    members_df, pairs_df = jaccard_join(
        make_documents_df(spark, corpus), 0.55, shingle_words=3, block_sets=20
    )
    assert_rows_equal(
        members_df,
        [
            (doc_id, len(shingles), min_id_by_set.get(shingles, doc_id))
            for doc_id, shingles in sets_by_id.items()
        ],
    )
    assert_rows_equal(
        pairs_df,
        [
            (
                a,
                b,
                len(sets_by_id[a] & sets_by_id[b]),
                len(sets_by_id[a] & sets_by_id[b]) / len(sets_by_id[a] | sets_by_id[b]),
            )
            for a, b in combinations(sorted(min_id_by_set.values()), 2)
            if meets_jaccard_threshold(sets_by_id[a], sets_by_id[b], 55)
        ],
    )


def test_additional_orderings_prune_candidates_without_losing_pairs():
    rng = random.Random(2)
    token_sets = [frozenset(rng.sample(range(16), 10)) for _ in range(80)]
    tile = pa.table(
        {
            "block": [0] * 80,
            "n_shingles": [10] * 80,
            "tokens": list(map(sorted, token_sets)),
        }
    )
    expected_pairs = {
        pair
        for pair in combinations(range(80), 2)
        if meets_jaccard_threshold(*(token_sets[idx] for idx in pair), 80)
    }
    candidate_counts = []
    for n_orders in (1, 2, 4):
        config = SimilarityConfig(Fraction(4, 5), n_orders)
        assert (
            set(zip(*find_similar_pairs(tile, config)[:2], strict=True))
            == expected_pairs
        )
        candidate_counts.append(len(find_candidates(tile, config)[0]))
    assert (
        candidate_counts[0]
        > candidate_counts[1]
        > candidate_counts[2]
        >= len(expected_pairs)
        > 0
    )


def test_empty_input_returns_no_members_or_pairs(spark):
    members_df, pairs_df = jaccard_join(make_documents_df(spark, []))
    assert members_df.isEmpty() and pairs_df.isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)
