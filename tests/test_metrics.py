"""Tests for the keyword classifier, behaviour metrics and dashboard."""

from collections import defaultdict
from decimal import Decimal
from math import sqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, purchase, collect_rows, table
from tillscope import session
from tillscope.analytics.classifier import classify_reviews
from tillscope.analytics.dashboard import dashboard
from tillscope.analytics.metrics import behaviour_metrics, sampled_metrics
from tillscope.analytics.quality import join_fanout
from tillscope.analytics.reviews import with_clean_tokens
from tillscope.schemas import (
    CLEAN_REVIEW_SCHEMA,
    METRICS_SCHEMA,
    PURCHASE_SCHEMA,
    REVIEW_SCHEMA,
    STOP_WORD_SCHEMA,
)

REVIEWS = [
    ("1", "This is GOOD  movie "),
    ("1", "good, not"),
    ("1", "Goodbye"),
    ("01", "good"),
    ("2", "a\tgood\nx"),
    ("2", "not good\u00a0film"),
    ("2", ""),
    ("3", None),
    ("zz", "not good"),
]


def test_classifies_reviews_by_keyword(spark):
    expected_labels = [True, False, False, True, True, False, False, False, True]
    assert collect_rows(
        classify_reviews(table(spark, REVIEW_SCHEMA, REVIEWS), "today")
    ) == [
        (cid, label, "today")
        for (cid, _), label in zip(REVIEWS, expected_labels, strict=True)
    ]


def test_stop_word_keyword_warns_and_matches_nothing(spark):
    with pytest.warns(UserWarning, match="stop word"):
        classified_df = classify_reviews(
            table(spark, REVIEW_SCHEMA, REVIEWS), keyword="Not", stop_words={"not"}
        )
    assert classified_df.where("positive_review").isEmpty()


def test_stop_word_join_matches_inline_filter(spark):
    reviews_df = table(spark, REVIEW_SCHEMA, REVIEWS * 2)
    stop_words_df = table(spark, STOP_WORD_SCHEMA, [("not",), ("is",), ("a",)])
    joined_df = with_clean_tokens(reviews_df, stop_words_df, max_inline_words=1)
    assert_rows_equal(
        joined_df, collect_rows(with_clean_tokens(reviews_df, stop_words_df))
    )


def test_metrics_count_each_purchase_line_once_per_review(spark):
    purchases = [
        purchase(1, 2, "1.5"),
        purchase(1, -1, "1"),
        purchase(2, 1, "0.125"),
        purchase(3, 4, "2"),
        purchase(4),
        purchase(None),
    ]
    classified_df = classify_reviews(table(spark, REVIEW_SCHEMA, REVIEWS))
    assert_rows_equal(
        behaviour_metrics(table(spark, PURCHASE_SCHEMA, purchases), classified_df),
        [(1, Decimal(8), 4, 8), (2, Decimal("0.375"), 1, 3), (3, Decimal(8), 0, 1)],
    )


_CUSTOMER_ID_STRATEGY = st.none() | st.integers(-1, 3)
_PRICE_STRATEGY = st.none() | st.decimals("-99999.999", "99999.999", places=3).map(str)
_PURCHASE_STRATEGY = st.builds(
    purchase, _CUSTOMER_ID_STRATEGY, st.none() | st.integers(-999, 999), _PRICE_STRATEGY
)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(_PURCHASE_STRATEGY, max_size=30),
    st.lists(st.tuples(_CUSTOMER_ID_STRATEGY, st.none() | st.booleans())),
)
def test_preaggregated_metrics_match_brute_force_join(spark, purchases, review_labels):
    rows_by_customer = defaultdict(list)
    for line in purchases:
        for reviewer_id, is_positive in review_labels:
            if reviewer_id is not None and reviewer_id == line["customer_id"]:
                rows_by_customer[reviewer_id].append(
                    (line["quantity"], line["unit_price"], bool(is_positive))
                )
    expected = []
    for customer_id, rows in rows_by_customer.items():
        amounts = [
            quantity * price
            for quantity, price, _ in rows
            if None not in (quantity, price)
        ]
        n_positive = sum(is_positive for *_, is_positive in rows)
        expected.append(
            (customer_id, sum(amounts) if amounts else None, n_positive, len(rows))
        )

    reviews_df = table(
        spark,
        CLEAN_REVIEW_SCHEMA,
        [(str(cid), label, "") for cid, label in review_labels],
    )
    assert_rows_equal(
        behaviour_metrics(table(spark, PURCHASE_SCHEMA, purchases), reviews_df),
        expected,
    )


def test_metrics_handle_join_fanout_of_ten_billion_rows(spark):
    range_df = spark.range(100_000)
    purchases_df = range_df.selectExpr(
        "1L AS customer_id", "2 AS quantity", "0.005 AS unit_price"
    )
    reviews_df = range_df.selectExpr(
        "'1' AS cid", "if(id < 10, 'good', 'bad') AS review_str"
    )
    metrics_df = behaviour_metrics(purchases_df, classify_reviews(reviews_df))
    assert collect_rows(metrics_df) == [(1, Decimal(10**8), 10**6, 10**10)]
    assert collect_rows(join_fanout(purchases_df, reviews_df)) == [
        (1, 10**5, 10**5, 10**10, 1.0, True)
    ]


def test_samples_ten_percent_of_customers_deterministically_with_complete_metrics(
    spark,
):
    customer_ids = range(0, 40_000, 10)
    purchases = [
        purchase(customer_id, quantity)
        for customer_id in customer_ids
        for quantity in (1, 2)
    ]
    reviews_df = classify_reviews(
        table(spark, REVIEW_SCHEMA, [(f" 0{c}", "good") for c in customer_ids])
    )
    sample = collect_rows(
        sampled_metrics(table(spark, PURCHASE_SCHEMA, purchases), reviews_df)
    )
    assert abs(len(sample) - len(customer_ids) / 10) <= 1.2 * sqrt(len(customer_ids))
    assert {row[1:] for row in sample} == {(Decimal(3), 2, 2)}
    assert_rows_equal(
        sampled_metrics(table(spark, PURCHASE_SCHEMA, purchases[::-1]), reviews_df),
        sample,
    )


def test_dashboard_sorts_by_label_and_averages_non_null_amounts(spark):
    amounts = [Decimal(90_000), None, Decimal(-30), Decimal(10_000), Decimal(30)]
    metrics_df = table(
        spark, METRICS_SCHEMA, [(i, amount, 0, 1) for i, amount in enumerate(amounts)]
    )
    assert collect_rows(dashboard(metrics_df)) == [
        ("0-9999", 2, 25_000.0),
        ("10000-19999", 1, 25_000.0),
        ("90000+", 2, 25_000.0),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("n_lines", "n_reviews"), [(45, 1), (1, 50)])
def test_amount_overflow_raises_regardless_of_ansi_mode(
    spark, ansi, n_lines, n_reviews
):
    purchases_df = table(
        spark, PURCHASE_SCHEMA, [purchase(1, 2**31 - 1, "99999.999")] * n_lines
    )
    reviews_df = table(spark, CLEAN_REVIEW_SCHEMA, [("1", True, "")] * n_reviews)
    ansi_mode = session.settings(spark, {"spark.sql.ansi.enabled": ansi})
    with ansi_mode, pytest.raises(PySparkException, match="(?i)overflow|out_of_range"):
        behaviour_metrics(purchases_df, reviews_df).collect()
