"""Boundary-value tests for column expressions."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col, lit

from tests.awkward_shop import REVIEWS
from tests.support import purchase, collect_rows, table
from tillscope.functions.dates import truncate_to_hour, truncate_to_month
from tillscope.functions.money import line_mills, spending_bin, to_money, sum_as_money
from tillscope.functions.parsing import (
    parse_customer_id,
    parse_invoice_date,
    parse_price,
)
from tillscope.functions.text import has_token, tokenize, remove_words
from tillscope.schemas import PURCHASE_SCHEMA


def evaluate_expression(spark, expression, values, value_type="string") -> dict:
    """Apply the expression to each value and return a dict of input to result."""
    df = table(spark, f"value {value_type}", [(value,) for value in values])
    return dict(collect_rows(df.select("value", expression(col("value")))))


def test_tokenize_splits_on_ascii_whitespace_only(spark):
    expected = {
        None: [],
        " \t": [],
        "The  END.": ["the", "end."],
        "a\tb\nc\x0bd\fe\rf": list("abcdef"),
        "no\u00a0break\u2003here": ["no\u00a0break\u2003here"],
        "ÉTÉ": ["été"],
    }
    assert evaluate_expression(spark, tokenize, expected) == expected


def test_text_cleaning_matches_ml_transformers(spark):
    remover = StopWordsRemover(inputCol="tokens", outputCol="cleaned")
    texts_df = table(
        spark, "text string", [(text,) for text in REVIEWS if text is not None]
    )
    cleaned_df = remover.transform(
        Tokenizer(inputCol="text", outputCol="tokens").transform(texts_df)
    )
    native_expr = remove_words(tokenize(col("text")), remover.getStopWords())
    for ml_tokens, native_tokens, has_keyword in collect_rows(
        cleaned_df.select("cleaned", native_expr, has_token(col("text"), "good"))
    ):
        assert native_tokens == [token for token in ml_tokens if token]
        assert has_keyword == ("good" in ml_tokens)


_TEXT_FRAGMENTS = [
    "good",
    "GooD",
    "go",
    "o\u212a",
    "OK",
    "a.b",
    "axb",
    "ÉTÉ",
    *" \t\n\x0b\x1c\x85\xa0,",
]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=5).map("".join),
        min_size=100,
    )
)
def test_has_token_matches_lookup_in_split_text(spark, texts):
    for word in ("good", "ok", "a.b", "été"):
        expected = {text: word in re.split(r"(?a)\s", text.lower()) for text in texts}
        assert (
            evaluate_expression(
                spark, lambda text, word=word: has_token(text, word), texts
            )
            == expected
        )


@pytest.mark.parametrize("word", ["", "two words"])
def test_has_token_requires_single_token_keyword(spark, word):
    with pytest.raises(ValueError, match="single token"):
        has_token(lit(""), word)


def test_parse_customer_id(spark):
    expected = {
        " 01\n": 1,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [None, "", "1.0", "1e3", "1 2", "\xa01", "\x001", "١", str(2**63)]
    )
    assert evaluate_expression(spark, parse_customer_id, expected) == expected


def test_parse_price_rounds_half_away_from_zero(spark):
    valid_prices = {
        "1.0005": "1.001",
        "-1.0005": "-1.001",
        "+.5": "0.5",
        "99999.9994": "99999.999",
    }
    expected = {text: Decimal(value) for text, value in valid_prices.items()}
    expected |= dict.fromkeys(["99999.9995", "1e2", ".", "NaN", "1,5", ""])
    assert evaluate_expression(spark, parse_price, expected) == expected


def test_parse_invoice_date_uses_month_first_format(spark):
    expected = {
        "4/9/2025 8:05": datetime(2025, 4, 9, 8, 5),
        "\t04/09/2025 08:05 ": datetime(2025, 4, 9, 8, 5),
        "2/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "10/10/1582 0:00": datetime(1582, 10, 10),
    }
    invalid_dates = [
        "2/29/2025 1:00",
        "0/1/2025 1:00",
        "1/1/0000 1:00",
        "1/1/2025 24:00",
    ]
    invalid_formats = [
        None,
        "",
        "1/1/25 1:00",
        "1/1/2025  1:00",
        "1/1/2025 1:0",
        "2025-01-01 01:00",
    ]
    expected |= dict.fromkeys(invalid_dates + invalid_formats)
    assert evaluate_expression(spark, parse_invoice_date, expected) == expected


def test_truncation_preserves_hour_in_dst_gap(spark):
    timestamps_df = table(
        spark, "at timestamp_ntz", [(datetime(2024, 3, 10, 2, 59, 59, 999999),)]
    )
    assert collect_rows(
        timestamps_df.select(truncate_to_hour("at"), truncate_to_month("at"))
    ) == [(datetime(2024, 3, 10, 2), date(2024, 3, 1))]


def test_spending_bin_boundaries(spark):
    boundary_cases = {
        "-5": "0-9999",
        "9999.9999": "0-9999",
        "10000": "10000-19999",
        "89999.99": "80000-89999",
        "90000": "90000+",
    }
    expected = {Decimal(amount): label for amount, label in boundary_cases.items()} | {
        None: "90000+"
    }
    assert (
        evaluate_expression(spark, spending_bin, expected, "decimal(20,4)") == expected
    )


def test_sum_as_money_is_exact_at_max_line_amount(spark):
    purchases = [
        purchase(quantity=2**31 - 1, price="99999.999"),
        purchase(price="0.001"),
    ]
    total_df = table(spark, PURCHASE_SCHEMA, purchases).agg(sum_as_money(line_mills()))
    assert collect_rows(total_df) == [
        ((2**31 - 1) * Decimal("99999.999") + Decimal("0.001"),)
    ]


def test_to_money_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).select(to_money(lit(10**18), times=lit(10))).collect()
