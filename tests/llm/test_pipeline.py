"""Test every corpus pipeline stage with injected bad records, edge cases and empty input."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    split_on_whitespace,
    write_corpus,
)
from tests.support import collect_rows
from tillscope.llm.tables import read_corpus_table
from tillscope.scratch import materialize


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(24)
    clean_texts = [generate_prose(rng, rng.randint(80, 200)) for _ in range(120)]
    benchmark_text = generate_prose(rng, 25)
    # The low-quality, abusive, duplicate and contaminated documents are all synthetic.
    low_quality = {
        200: None,
        201: "",
        **{doc_id: f"BUY{doc_id}!! $$$ " * 60 for doc_id in range(202, 220)},
    }
    low_quality |= {
        220 + i: f"{clean_texts[i]} You stupid, worthless idiot." for i in range(10, 15)
    }
    duplicates = {
        300: clean_texts[0],
        301: apply_random_edits(rng, clean_texts[1], 1),
        302: clean_texts[2].replace(" ", "\n"),
    }
    contaminated = {
        400: f"{generate_prose(rng, 90)} {apply_random_edits(rng, benchmark_text, 2)}"
    }
    texts = [
        *enumerate(clean_texts),
        *(low_quality | duplicates | contaminated).items(),
        (5, clean_texts[5]),
    ]
    texts += [(None, generate_prose(rng, 90)), (500, generate_prose(rng, 20_000))]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df = input_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    id_counts = [Counter(doc_id for doc_id, _ in texts)]
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert {row[5:] for row in collect_rows(docs_df)} == {
            tuple(CONFLICTING_COLUMN_NAMES)
        }
        id_counts.append(Counter(row[0] for row in collect_rows(docs_df)))

    assert id_counts[0] - id_counts[1] == Counter(list(low_quality))
    assert id_counts[1] - id_counts[2] == Counter([*duplicates, 5])
    assert id_counts[2] - id_counts[3] == Counter(list(contaminated))
    word_counts = {doc_id: len(split_on_whitespace(text)) for doc_id, text in texts}
    words_before_mix, words_after_mix = (
        sum(word_counts[doc_id] for doc_id in counts.elements())
        for counts in id_counts[3:]
    )
    assert words_after_mix == pytest.approx(
        1.5 * words_before_mix, abs=word_counts[500]
    )
    assert id_counts[4] <= id_counts[3] + id_counts[3]

    index_rows = sorted(
        collect_rows(STAGES[-1][1](spark, docs_df, data_dir)), key=lambda row: row[1]
    )
    assert [row[0] for row in index_rows] == sorted(
        id_counts[4].elements(), key=lambda doc_id: (doc_id is None, doc_id)
    )


def test_empty_corpus_returns_empty_token_index(spark, tmp_path):
    result_df = run(spark, write_corpus(tmp_path, documents=[], benchmark=[]))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
