"""Tests for the predefined queries on the sample corpus."""

import hashlib
import os
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_neighbours import nearest
from tests.llm.test_repeats import compute_expected_rows
from tests.support import assert_rows_equal, collect_rows
from tillscope.llm import queries
from tillscope.llm.tables import CORPUS_SCHEMAS


@pytest.fixture(scope="module")
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


def read_sorted_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(
            pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_groups, queries.JACCARD_GROUPS_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    ],
    ids=["jaccard_groups", "warc_round_trip"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for table_name in CORPUS_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(sql).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def test_repeated_passages(spark, data_dir):
    deduplicated_rows = compute_expected_rows(
        read_sorted_rows(data_dir, "documents", "doc_id", "text"), 200
    )
    assert_rows_equal(
        queries.repeated_passages(spark, data_dir),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained),
                len(span_starts),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, n_bytes, span_starts, _, retained in deduplicated_rows
        ],
    )


def test_token_ids(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
    )
    doc_ids, texts = zip(
        *read_sorted_rows(data_dir, "documents", "doc_id", "text"), strict=True
    )
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    assert_rows_equal(
        queries.token_ids(spark, data_dir),
        zip(doc_ids, offsets, map(len, ids), map(zlib.crc32, ids), strict=True),
    )


def test_quality_scores_match_held_out_labels(spark, data_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    labels = read_sorted_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    assert (
        np.mean(
            [
                (scores[doc_id].quality_score >= 0.5) == is_good
                for doc_id, is_good, _ in labels
            ]
        )
        >= 0.97
    )
    assert all(
        scores[doc_id].keep
        for doc_id, is_good, is_toxic in labels
        if is_good and not is_toxic
    )


def test_nearest_neighbours(spark, data_dir):
    vectors = dict(read_sorted_rows(data_dir, "embeddings", "vec_id", "embedding"))
    expected = nearest(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    actual = collect_rows(queries.nearest_neighbours(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    unranked = [
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (actual, expected)
    ]
    assert len(set.intersection(*unranked)) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("query", "name", "key"),
    [
        (queries.source_mix, "documents", "doc_id"),
        (queries.benchmark_contamination, "documents", "doc_id"),
        (queries.chat_texts, "conversations", "conv_id"),
    ],
)
def test_query_returns_one_row_per_id(spark, data_dir, query, name, key):
    assert_rows_equal(
        query(spark, data_dir).select(key), set(read_sorted_rows(data_dir, name, key))
    )
