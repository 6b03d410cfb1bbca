"""Test spaced-seed overlap detection against a brute-force comparison of all alignments."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table
from tillscope.llm import rows as row_helpers
from tillscope.llm.decontamination import (
    SeedFamily,
    contamination_report,
    find_overlaps,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


def overlaps(doc_text: str | None, item_text: str | None) -> list[tuple]:
    """Return ``doc_start, item_start, n_words, n_substituted`` where at least 10 of 13 words match."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    positions_by_offset = defaultdict(list)
    for item_pos, word in enumerate(item_words):
        for doc_pos in (i for i, doc_word in enumerate(doc_words) if doc_word == word):
            positions_by_offset[doc_pos - item_pos].append(item_pos)
    results = []
    for offset, positions in positions_by_offset.items():
        windows = (
            [pos for pos in positions if 0 <= pos - start < 13] for start in positions
        )
        if matched_positions := [
            pos for window in windows if len(window) >= 10 for pos in window
        ]:
            span = range(min(matched_positions), max(matched_positions) + 1)
            mismatches = set(span) - set(positions)
            results.append((span[0] + offset, span[0], len(span), len(mismatches)))
    return results


def test_overlaps_match_brute_force_alignment(spark, monkeypatch):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(20)
    texts = [
        *(generate_prose(rng, size) for size in (9, 10, 12, 13, 30, 60)),
        "ho " * 14,
        None,
        "?!",
    ]
    items = [*enumerate(texts), (None, "Éa " + generate_prose(rng, 20))]
    rows = [
        (
            i,
            f"{generate_prose(rng, i % 7)} {apply_random_edits(rng, text, i % 9)[i % 4 * 9 :]} {generate_prose(rng, i % 5)}",
        )
        for i, text in enumerate(rng.choices(texts[:7], k=150))
    ]
    rows += [(None, items[-1][1].upper().replace(" ", ",\n")), (-1, None), (-2, "")]
    rows += [(-3, f"{generate_prose(rng, 30_000)} {texts[4]}"), *rows[:9]]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items * 2)
    )
    assert_rows_equal(
        overlaps_df.drop("row_key"),
        [
            (doc_id, item_id, *overlap)
            for doc_id, text in rows
            for item_id, item_text in items
            for overlap in overlaps(text, item_text)
        ],
    )


def test_tolerates_any_three_substitutions_but_not_four(spark):
    words = generate_words(random.Random(21), 13)
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    rows = [
        (
            doc_id,
            " ".join(
                "other" if pos in positions else word for pos, word in enumerate(words)
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    assert_rows_equal(
        contamination_report(make_documents_df(spark, rows * 2), benchmark_df).drop(
            "longest_overlap"
        ),
        [
            (doc_id, len(positions) == 3, 4 - len(positions))
            for doc_id, positions in enumerate(substitutions)
        ]
        * 2,
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = contamination_report(
        make_documents_df(spark, [(1, "a " * 20)]), make_benchmark_df(spark, [])
    )
    assert_rows_equal(report_df, [(1, False, 0, 0)])


def test_rejects_masks_that_could_miss_an_overlap():
    SeedFamily(window=8, substitutions=1, masks=("1111",))
    with pytest.raises(ValueError, match="no mask survives"):
        SeedFamily(window=8, substitutions=1, masks=("11111",))
