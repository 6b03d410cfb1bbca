"""Test the label model on votes of known accuracy and the quality scorer on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df, generate_words, generate_prose
from tests.support import assert_rows_equal, collect_rows
from tillscope.llm.labellers import (
    ABSTAIN,
    GOOD,
    JUNK,
    fit_label_model,
    apply_labellers,
)
from tillscope.llm.quality import drop_low_quality, score_quality, train_quality_model
from tillscope.llm.words import split_words


def generate_junk_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic low-quality text using one of four corruption patterns."""
    words = generate_words(rng, n_words)
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%&") * 2 for word in words),
            " ".join(f"{word.upper()}!!!" for word in words),
            " | ".join(words),
            " ".join(words[i // 15] for i in range(n_words)),
        ]
    )


def generate_mixed_quality_texts(seed: int, count: int) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows in which every fifth text is junk."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            (
                generate_prose(rng, rng.randint(3, 200))
                if doc_id % 5
                else generate_junk_text(rng, rng.randint(60, 200))
            ),
        )
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [*generate_mixed_quality_texts(12, 600), (None, None), (None, "")]
    )
    return train_quality_model(docs_df, training_words=40_000)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(13)
    accuracy_on_good, accuracy_on_junk = np.array(
        [[0.95, 0.6, 0.8, 0.9, 0.7], [0.7, 0.9, 0.85, 0.55, 0.95]]
    )
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, GOOD, JUNK)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels == GOOD, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random((60_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct, true_labels, -true_labels),
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.hstack(label_model) == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_junk], abs=0.02
    )


def test_labellers_abstain_on_short_texts():
    votes = apply_labellers(
        split_words(pa.array(["!!! ###", None, generate_prose(random.Random(14), 200)]))
    )
    assert [set(row) for row in votes.tolist()] == [{ABSTAIN}, {ABSTAIN}, {GOOD}]


def test_classifies_held_out_texts(spark, model):
    scored_df = score_quality(
        make_documents_df(spark, generate_mixed_quality_texts(15, 500)), model
    )
    assert scored_df.where("keep != (doc_id % 5 > 0)").count() <= 2


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(16)
    good_text = generate_prose(rng, 80)
    text_with_junk_suffix = (
        f"{generate_prose(rng, 3000)} {generate_junk_text(rng, 100_000)}"
    )
    rows = [
        (1, None),
        (2, " \n"),
        (3, good_text),
        (3, good_text),
        (3, generate_junk_text(rng, 90)),
        (None, good_text),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (4, text_with_junk_suffix), (5, generate_prose(rng, 100_000))]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert_rows_equal(
        filtered_df.select("doc_id", "keep"),
        [(doc_id, "keep") for doc_id in (3, 3, None, 5)],
    )


def test_filter_matches_scores_and_avoids_shuffle(spark, model):
    docs_df = make_documents_df(spark, generate_mixed_quality_texts(18, 300))
    filtered_df = drop_low_quality(docs_df, model, threshold=0.9)
    expected_df = (
        score_quality(docs_df, model, threshold=0.9).where("keep").select("doc_id")
    )
    assert_rows_equal(filtered_df.select("doc_id"), collect_rows(expected_df))
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_keeps_all_rows_of_clean_corpus(spark):
    clean_df = make_documents_df(
        spark, [row for row in generate_mixed_quality_texts(17, 200) if row[0] % 5]
    )
    assert drop_low_quality(clean_df, train_quality_model(clean_df)).count() == 160


def test_empty_training_set_yields_neutral_model(spark):
    neutral_model = train_quality_model(make_documents_df(spark, []))
    scored_df = score_quality(
        make_documents_df(spark, [(1, "some words"), (2, "")]), neutral_model
    )
    assert collect_rows(scored_df.drop("row_key")) == [
        (1, 0.5, True, 0.0),
        (2, 0.0, False, 0.0),
    ]
