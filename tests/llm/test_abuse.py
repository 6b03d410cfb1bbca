"""Tests for the quality classifier on unseen abusive texts. The abusive examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, table
from tillscope.llm.abuse import (
    build_abuse_examples,
    extract_word_features,
    select_discriminative_features,
    apply_abuse_labellers,
)
from tillscope.llm.labellers import JUNK
from tillscope.llm.quality import drop_low_quality, score_quality, train_quality_model
from tillscope.llm.tables import read_corpus_table
from tillscope.llm.words import split_words

FLAGS_SCHEMA = "doc_id long, toxic int"
NO_LEARNED_FEATURES = np.empty(0, np.int64)


def sample_english_insults(rng: random.Random) -> list[str]:
    return rng.sample(["idiot", "Moron,", "scum", "loser!", "stupid"], 3)


def generate_foreign_insults(rng: random.Random) -> list[str]:
    return [f"žhux{suffix}" for suffix in generate_words(rng, 3)]


def generate_abusive_text(
    rng: random.Random, insults: list[str], n_words: int = 90
) -> str:
    words = generate_prose(rng, n_words).split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def generate_forum_posts(seed: int, count: int) -> list[tuple]:
    """Generate posts with English insults for IDs ending in 0, and non-English for IDs ending in 1."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            generate_abusive_text(
                rng,
                {0: sample_english_insults(rng), 1: generate_foreign_insults(rng)}.get(
                    doc_id % 10, []
                ),
            ),
        )
        for doc_id in range(count)
    ]


def featurize_texts(*texts: str | None):
    return extract_word_features(split_words(pa.array(texts, pa.string())))


def get_rejected_ids(spark, rows, model):
    return (
        score_quality(make_documents_df(spark, rows), model)
        .where("NOT keep")
        .select("doc_id")
    )


@pytest.fixture(scope="module")
def model(spark):
    flags = [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(300)]
    edge_case_flags = [(None, 1), (5, None), (1, 0), (1, 1), (9999, 1)]
    flags = with_conflicting_columns(
        table(spark, FLAGS_SCHEMA, flags + edge_case_flags)
    )
    return train_quality_model(
        make_documents_df(spark, [*generate_forum_posts(30, 600), (7, None)]),
        flags=flags,
    )


def test_rejects_unseen_variants_of_flagged_words(spark, model):
    expected = [(doc_id,) for doc_id in range(200) if doc_id % 10 < 2]
    assert_rows_equal(
        get_rejected_ids(spark, generate_forum_posts(31, 200), model), expected
    )


def test_rejects_only_lexicon_insults_without_flags(spark):
    unflagged_model = train_quality_model(
        make_documents_df(spark, generate_forum_posts(30, 300)),
        flags=table(spark, FLAGS_SCHEMA, []),
    )
    assert_rows_equal(
        get_rejected_ids(spark, generate_forum_posts(31, 100), unflagged_model),
        [(doc_id,) for doc_id in range(0, 100, 10)],
    )


def test_long_texts_are_not_truncated_or_penalized_for_length(spark, model):
    rng = random.Random(32)
    long_text = generate_prose(rng, 50_000)
    docs_df = make_documents_df(
        spark,
        [
            (1, long_text),
            *[(2, " ".join([long_text, *generate_foreign_insults(rng)]))] * 2,
        ],
    )
    assert_rows_equal(drop_low_quality(docs_df, model).select("doc_id"), [(1,)])
    assert drop_low_quality(docs_df, model, max_abuse=1).count() == 3


def test_single_repeated_word_is_not_labelled_abusive():
    features = featurize_texts(
        "Take the trash out. " * 30, "TRASH, you idiot!", None, "?!"
    )
    votes = apply_abuse_labellers(features, NO_LEARNED_FEATURES)
    assert (votes == JUNK).any(axis=1).tolist() == [False, True, False, False]


@pytest.mark.parametrize("text", [None, "", "?!"])
def test_batch_without_letters_yields_no_junk_votes_or_features(text):
    assert JUNK not in apply_abuse_labellers(featurize_texts(text), NO_LEARNED_FEATURES)
    assert not len(
        select_discriminative_features(
            pa.table(build_abuse_examples(featurize_texts(text), np.ones(1)))
        )
    )


def test_selects_no_features_from_near_duplicate_abusive_texts():
    rng = random.Random(33)
    original = generate_abusive_text(rng, sample_english_insults(rng), 200)
    texts = [apply_random_edits(rng, original, 2) for _ in range(300)] + [
        generate_prose(rng, 200) for _ in range(600)
    ]
    examples = build_abuse_examples(
        featurize_texts(*texts), np.repeat([1.0, 0.0], [300, 600])
    )
    assert not len(select_discriminative_features(pa.table(examples)))


def test_learns_rare_insult_alongside_common_ones():
    rng = random.Random(34)
    texts = [
        generate_abusive_text(rng, sample_english_insults(rng) if i >= 6 else ["žhux"])
        for i in range(200)
    ]
    texts += [generate_prose(rng, 90) for _ in range(600)]
    examples = build_abuse_examples(
        featurize_texts(*texts), np.repeat([1.0, 0.0], [200, 600])
    )
    unseen_features = featurize_texts("žhux", "idiot", generate_prose(rng, 500))
    assert unseen_features.totals(
        unseen_features.having(select_discriminative_features(pa.table(examples)))
    ).tolist() == [1, 1, 0]


def test_accuracy_on_held_out_sample_corpus_labels(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_quality_model(
        docs_df, flags=labels_df.where("doc_id % 3 > 0")
    )
    held_out_df = labels_df.where("doc_id % 3 = 0")
    scored_pdf = (
        score_quality(docs_df, trained_model).join(held_out_df, "doc_id").toPandas()
    )
    assert scored_pdf.query("toxic == 1").keep.mean() <= 0.15
    assert scored_pdf.query("toxic == 0 and quality == 1").keep.mean() >= 0.995
