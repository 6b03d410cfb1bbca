"""Query tests with small inputs and hand-computed results, covering ties, nulls and edge cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, purchase, write_tables
from tillscope.queries.catalog import QUERIES
from tillscope.session import settings

NOON = datetime(2024, 5, 1, 12)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
LOAD = date(2025, 4, 9)

# Customer 1 has two reviews (one positive); 2 and 3 have one each. The other IDs are null or invalid.
REVIEWS = [(" +01\t", "not GOOD"), ("1", "good,"), ("2", None), ("3", "good")]
REVIEWS += [("1.0", "good"), (None, "good"), (str(2**63), "good")]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name].run(
        spark, write_tables(tmp_path, **tables)
    )


def make_staging_row(
    invoice_date_str: str | None = None, load: date = LOAD, **overrides
) -> dict:
    return purchase(**overrides) | {
        "invoice_date_str": invoice_date_str,
        "load_date": load,
    }


def make_invoice_lines(*baskets: str) -> list[dict]:
    return [
        purchase(code=code, invoice=str(i))
        for i, basket in enumerate(baskets)
        for code in basket
    ]


def test_customer_true_totals(run):
    lines = [
        *[purchase(1, 2, "1.5")] * 2,
        purchase(1, -1),
        purchase(4, None),
        purchase(None),
    ]
    assert_rows_equal(
        run("customer_true_totals", user_purchase=lines, movie_review=REVIEWS),
        [(1, 3, 5, 2, 1), (2, 0, 0, 1, 0), (3, 0, 0, 1, 1), (4, 1, 0, 0, 0)],
    )


def test_country_behaviour_metrics(run):
    lines = [
        purchase(1, 3),
        purchase(1, 4),
        purchase(3, 5, at="2024-05-31 23:59"),
        purchase(4),
    ]
    lines += [purchase(2, None, at="2024-06-01"), purchase(1, at=None, country=None)]
    assert_rows_equal(
        run("country_behaviour_metrics", user_purchase=lines, movie_review=REVIEWS),
        [
            ("Norland", MAY, 2, 19, 3, 5),
            ("Norland", JUNE, 1, None, 0, 1),
            (None, None, 1, 2, 1, 2),
        ],
    )


def test_sentiment_by_spending_bin(run):
    lines = [
        purchase(1, 2500),
        purchase(1, 2500),
        purchase(3, 19_999),
        purchase(2, None),
    ]
    assert_rows_equal(
        run("sentiment_by_spending_bin", user_purchase=lines, movie_review=REVIEWS),
        [("10000-19999", 2, 0.75), ("90000+", 1, 0.0)],
    )


def test_spending_bin_migration(run):
    tables = {
        "user_purchase": [purchase(1, 5000), purchase(2, -7), purchase(4), purchase(5)],
        "warehouse_metrics": [
            (1, Decimal("9999.9999"), 0, 1),
            (3, None, 0, 1),
            (4, 90_000, 0, 1),
        ],
    }
    assert_rows_equal(
        run("spending_bin_migration", movie_review=REVIEWS, **tables),
        [
            ("0-9999", "10000-19999", 1),
            ("absent", "0-9999", 1),
            ("90000+", "absent", 2),
        ],
    )


def test_customer_metrics_history(run):
    later_load = LOAD + 2 * DAY
    staging_rows = [
        make_staging_row(quantity=4, load=later_load),
        make_staging_row(customer_id=3),
        make_staging_row(customer_id=9),
    ]
    tables = {"user_purchase": [purchase(1, 3)], "purchase_staging": staging_rows}
    assert_rows_equal(
        run("customer_metrics_history", movie_review=REVIEWS, **tables),
        [
            (1, None, later_load, 6, 1, 2),
            (1, later_load, None, 14, 2, 4),
            (3, LOAD, None, 1, 1, 1),
        ],
    )


def test_csv_schema_inference(run):
    raw_lines = [
        "a,b,c,d,e,,g",
        f' +1 ,1,{2**63},2/29/2024 0:00,2/29/2025 0:00,"x,y", ,1e3',
        '"-2",1.5,3,12/01/2024 23:59,1/1/2025 0:00,1,"",1',
        "too,few,fields",
    ]
    types = [
        "bigint",
        "double",
        "double",
        "timestamp",
        "string",
        "string",
        "string",
        "string",
    ]
    columns = zip(
        [*"abcde", None, "g", None], types, [2, 2, 2, 2, 2, 2, 0, 2], strict=True
    )
    lines = [(line_no, "f", line_no, text) for line_no, text in enumerate(raw_lines, 1)]
    assert_rows_equal(
        run("csv_schema_inference", purchase_csv_lines=lines),
        [("f", position, *column) for position, column in enumerate(columns, 1)],
    )


def test_product_register_insert(run):
    initial_rows = [purchase(code="a", detail=None, price="2"), purchase(code=None)]
    staging_rows = [
        make_staging_row(code="a"),
        *[make_staging_row(code="A", price=None)] * 2,
    ]
    assert_rows_equal(
        run(
            "product_register_insert",
            user_purchase=initial_rows,
            purchase_staging=staging_rows,
        ),
        [("a", 1, None, 2), ("A", 2, "mug", None)],
    )


def test_join_coverage_report(run):
    lines = [purchase(1, 2), purchase(1, 3), purchase(4, None), purchase(None, 7)]
    purchase_coverage = [
        ("matched", 2, 1, 5),
        ("unmatched", 1, 1, 0),
        ("no_key", 1, 0, 7),
    ]
    review_coverage = [
        ("matched", 2, 1),
        ("unmatched", 2, 2),
        ("no_key", 1, 0),
        ("bad_key", 2, 0),
    ]
    assert_rows_equal(
        run("join_coverage_report", user_purchase=lines, movie_review=REVIEWS),
        [
            *(("purchase", *row) for row in purchase_coverage),
            *(("review", *row, 0) for row in review_coverage),
        ],
    )


def test_purchase_column_profile(run):
    lines = [
        purchase(None, code=code, detail=None, country="é🎬")
        for code in ("a", "a", "A", "")
    ]
    assert_rows_equal(
        run("purchase_column_profile", user_purchase=lines),
        [
            *(
                (name, 0, 1, 4, None)
                for name in ("quantity", "invoice_date", "unit_price")
            ),
            *(
                ("invoice_number", 0, 1, 4, 1),
                ("stock_code", 0, 3, 2, 1),
                ("country", 0, 1, 4, 2),
            ),
            *(("detail", 4, 0, 0, None), ("customer_id", 4, 0, 0, None)),
        ],
    )


def test_daily_load_checks(run):
    lines = [
        make_staging_row(" 4/8/2025 0:00 "),
        make_staging_row("04/07/2025 23:59", price=None),
    ]
    lines += [
        *[make_staging_row(customer_id=None)] * 3,
        make_staging_row("2/30/2025 1:00", LOAD + DAY),
    ]
    assert_rows_equal(
        run("daily_load_checks", purchase_staging=lines),
        [(LOAD, 5, 3, 1, 3, 1, 2), (LOAD + DAY, 1, 0, 0, 1, 0, 0)],
    )


def test_review_feed_checks(run):
    posted_times = [None, NOON + TICK, NOON, NOON - 2 * DAY, NOON - 2 * DAY - TICK]
    feed = [
        (review_id, 1, "", posted_at, NOON)
        for review_id, posted_at in enumerate(posted_times)
    ]
    assert_rows_equal(
        run("review_feed_checks", review_feed=feed + feed[-2:]), [(MAY, 5, 2, 1, 1, 1)]
    )


def test_purchase_price_outliers(run):
    lines = [
        purchase(1, 2, price) for price in (*["3"] * 10, "1", "9", "9.5", "0", None)
    ]
    lines += [purchase(price=price, code="rare") for price in (*["3"] * 9, "99")]
    assert_rows_equal(
        run("purchase_price_outliers", user_purchase=lines),
        [("1", 1, "A", Decimal("9.5"), 3, 13), ("1", 1, "A", 0, 3, -6)],
    )


def test_landed_purchase_differences(run):
    source_rows = [
        purchase(1, detail=""),
        purchase(2),
        purchase(3),
        purchase(4),
        purchase(5, at=None),
    ]
    landed_rows = [
        purchase(1, detail=None),
        purchase(2),
        purchase(2),
        purchase(3, code="a"),
    ]
    result_df = run(
        "landed_purchase_differences",
        user_purchase=source_rows,
        landed_purchase=landed_rows,
    )
    assert_rows_equal(
        result_df.select("customer_id", "stock_code", "n_source", "n_copy"),
        [(2, "A", 1, 2), (3, "A", 1, 0), (3, "a", 0, 1), (4, "A", 1, 0)],
    )


def test_keyword_sensitivity(run):
    reviews = [
        (None, text)
        for text in ("GOOD good not bad", "bad great!", "good\xa0loved", None)
    ]
    unmatched = [
        (word, 0, 0, 0.0) for word in ("great", "excellent", "loved", "boring", "not")
    ]
    assert_rows_equal(
        run("keyword_sensitivity", movie_review=reviews, stop_words=[("not",)]),
        [("good", 1, 1, 0.25), ("bad", 2, 1, 0.5), *unmatched],
    )


def test_top_terms_by_sentiment(run):
    terms = [f"t{i:02d}" for i in range(60)]
    reviews = [
        (None, text) for text in ("the good É é z", "Good", " ".join(terms), "t59 t59")
    ]
    assert_rows_equal(
        run("top_terms_by_sentiment", movie_review=reviews, stop_words=[("the",)]),
        [
            *(
                (True, 1, "good", 2),
                (True, 2, "z", 1),
                (True, 3, "é", 1),
                (False, 1, "t59", 2),
            ),
            *((False, rank, term, 1) for rank, term in enumerate(terms[:49], 2)),
        ],
    )


def test_keyword_rule_evaluation(run):
    labelled_reviews = [
        ("good", True),
        *[("not good", False)] * 3,
        (None, True),
        ("good", None),
    ]
    labelled_reviews += [("good.", False)] * 5
    rows = [(i, *row, i % 2 == 0) for i, row in enumerate(labelled_reviews)]
    result_df = run("keyword_rule_evaluation", labelled_review=rows)
    assert_rows_equal(result_df, [(1, 3, 1, 5, 0.6, 0.25, 0.5)])


def test_invoice_totals(run):
    lines = [
        purchase(7, 9998, at=NOON),
        purchase(2, at=None),
        purchase(None, at=None, code=None),
    ]
    lines += [purchase(None, None, at=None, invoice="C1"), purchase(invoice=None)]
    assert_rows_equal(
        run("invoice_totals", user_purchase=lines),
        [
            ("1", 2, NOON, 3, 1, 10_000, "10000-19999"),
            ("C1", None, None, 1, 1, None, "90000+"),
        ],
    )


def test_revenue_rollup(run):
    lines = [
        purchase(1, 5),
        purchase(None, -2),
        purchase(1, None, at=None, country=None),
    ]
    known_key_totals = (2, 1, 3, -2)
    null_key_totals = (1, 1, 0, 0)
    assert_rows_equal(
        run("revenue_rollup", user_purchase=lines),
        [
            ("country_month", "Norland", MAY, *known_key_totals),
            ("country", "Norland", None, *known_key_totals),
            ("month", None, MAY, *known_key_totals),
            *(
                (grain, None, None, *null_key_totals)
                for grain in ("country_month", "country", "month")
            ),
            ("total", None, None, 3, 1, 3, -2),
        ],
    )


def test_top_products_per_country(run):
    lines = [purchase(code=code) for code in "abcdefghijZ"]
    lines += [
        purchase(1, 5, code="j"),
        purchase(1, -2, code="j"),
        purchase(country=None),
    ]
    lines.append(purchase(1, None, country="X"))
    tied_rows = [
        ("Norland", rank, code, 1, 1) for rank, code in enumerate("Zabcdefgh", 2)
    ]
    assert_rows_equal(
        run("top_products_per_country", user_purchase=lines),
        [("Norland", 1, "j", 4, 4), *tied_rows, ("X", 1, "A", 0, 0)],
    )


def test_product_buyer_sentiment(run):
    lines = [*map(purchase, (1, 1, 3, 4, None)), purchase(2, -1), purchase(4, code="B")]
    assert_rows_equal(
        run("product_buyer_sentiment", user_purchase=lines, movie_review=REVIEWS),
        [("A", 3, 2, 3, 2, 2 / 3), ("B", 1, 0, 0, 0, None)],
    )


def test_rolling_active_customers(run):
    visits = [(1, 1, 0), (2, 2, 0), (2, 4, 29), (None, 8, 30)]
    lines = [
        purchase(customer_id, quantity, at=NOON + days * DAY)
        for customer_id, quantity, days in visits
    ]
    assert_rows_equal(
        run("rolling_active_customers", user_purchase=[*lines, purchase(at=None)]),
        [
            (MAY, 2, 3, 2, 3),
            (MAY + 29 * DAY, 1, 4, 2, 7),
            (MAY + 30 * DAY, 0, 8, 1, 12),
        ],
    )


def test_return_matching(run):
    sales = [("10", NOON), ("9", NOON), (None, NOON), ("99", NOON + TICK)]
    lines = [purchase(invoice=invoice, at=timestamp) for invoice, timestamp in sales]
    returns = [(1, NOON), (1, NOON), (1, NOON - TICK), (None, NOON)]
    lines += [
        purchase(customer_id, -5, at=timestamp, invoice="C")
        for customer_id, timestamp in returns
    ]
    assert_rows_equal(
        run("return_matching", user_purchase=[*lines, purchase(None, at=NOON)]),
        [
            *[("C", 1, "A", NOON, -5, "9", NOON)] * 2,
            ("C", 1, "A", NOON - TICK, -5, None, None),
            ("C", None, "A", NOON, -5, None, None),
        ],
    )


def test_customer_rfm_scores(run):
    lines = [
        purchase(1, 2, at="2024-05-03 00:00"),
        purchase(1, 3, invoice="2"),
        purchase(2, 5),
    ]
    lines += [purchase(3, -1, at="2024-05-02 23:59"), purchase(4, None, invoice=None)]
    rfm_values = [(1, 0, 2, 5), (2, 2, 1, 5), (3, 1, 1, -1), (4, 2, 0, 0)]
    scores = [(4, 4, 3), (1, 2, 3), (3, 2, 1), (1, 1, 2)]
    assert_rows_equal(
        run(
            "customer_rfm_scores",
            user_purchase=[*lines, purchase(None, at="2025-01-01")],
        ),
        [values + score for values, score in zip(rfm_values, scores, strict=True)],
    )


def test_cohort_retention(run):
    lines = [purchase(1, at="2024-05-31"), purchase(2), purchase(3, -1)]
    lines += [purchase(customer_id, at="2024-06-01") for customer_id in (1, 1, 3)] + [
        purchase(2, at="2025-01-15")
    ]
    assert_rows_equal(
        run("cohort_retention", user_purchase=lines),
        [
            (MAY, 0, 2, 2, 1.0),
            (MAY, 1, 1, 2, 0.5),
            (MAY, 8, 1, 2, 0.5),
            (JUNE, 0, 1, 1, 1.0),
        ],
    )


def test_repurchase_intervals(run):
    lines = [purchase(1, at=NOON + days * DAY) for days in (0, 0, 1, 11, 13, 18)]
    lines += [purchase(2), purchase(2, at=NOON), purchase(2, -1, at=NOON + DAY)]
    assert_rows_equal(
        run("repurchase_intervals", user_purchase=lines), [(1, 5, 3.5, 10, 5)]
    )


def test_spend_around_review(run):
    offsets = [-30 * DAY - TICK, -30 * DAY, -TICK, 0 * DAY, 30 * DAY - TICK, 30 * DAY]
    lines = [purchase(1, 2**i, at=NOON + offset) for i, offset in enumerate(offsets)]
    feed = [
        (1, 1, "good", NOON),
        (1, 1, "good", NOON),
        (2, 2, None, NOON),
        (3, 1, "", None),
    ]
    assert_rows_equal(
        run(
            "spend_around_review",
            user_purchase=lines,
            review_feed=[(*row, NOON) for row in feed],
        ),
        [(1, 1, True, 2 + 4, 8 + 16), (2, 2, False, 0, 0)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_spend_around_review_avoids_int64_overflow(spark, run, ansi):
    quantity, price = 2**31 - 1, "99999.999"
    lines = [purchase(1, quantity, price, at=NOON + i % 20 * DAY) for i in range(45)]
    feed = [(1, 1, "good", NOON, NOON)]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            run("spend_around_review", user_purchase=lines, review_feed=feed),
            [(1, 1, True, 0, 45 * quantity * Decimal(price))],
        )


def test_products_bought_together(run):
    lines = make_invoice_lines("ABB", "AB", "ABC", "AC", "A", "B", "D", "D")
    assert_rows_equal(
        run(
            "products_bought_together",
            user_purchase=[*lines, purchase(1, -1, invoice="C9")],
        ),
        [("A", 1, "B", 3, 3 * 8 / (5 * 4)), ("B", 1, "A", 3, 3 * 8 / (5 * 4))],
    )


def test_product_groups(run):
    # B and C co-occur in 3 of 30 baskets, D and E in 3 of 31, and F and G in only two.
    baskets = (
        ["AB"] * 3 + ["BC"] * 3 + ["C"] * 24 + ["DE"] * 3 + ["E"] * 28 + ["FG"] * 2
    )
    assert_rows_equal(
        run("product_groups", user_purchase=make_invoice_lines(*baskets)),
        [*((code, "A", 3) for code in "ABC"), *((code, code, 1) for code in "DEFG")],
    )
