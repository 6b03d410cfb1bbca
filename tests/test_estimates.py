"""Test sketch-based estimates against exact counts, with enough values to exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from random import Random

from tests.support import purchase, collect_rows, table, write_tables
from tillscope.analytics.estimates import spend_quantiles
from tillscope.queries import estimates
from tillscope.schemas import METRICS_SCHEMA

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def test_active_customer_estimates_merge_across_months(spark, tmp_path):
    purchases = [
        *(purchase(customer_id, at=JANUARY) for customer_id in range(40_000)),
        *(purchase(customer_id, at=FEBRUARY) for customer_id in range(30_000, 50_000)),
        *[purchase(at=MARCH, country="")] * 3,
        *(purchase(None), purchase(at=None), purchase(country=None)),
    ]
    exact_counts = {
        ("Norland", "2024-01"): (40_000, 40_000),
        ("Norland", "2024-02"): (20_000, 20_000),
        ("Norland", "all"): (60_000, 50_000),
        ("", "2024-03"): (3, 1),
        ("", "all"): (3, 1),
    }
    data_dir = write_tables(tmp_path, user_purchase=purchases)
    actual = collect_rows(estimates.approx_active_customers(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(exact_counts)
    for country, period, n_lines, estimate in actual:
        exact_lines, n_customers = exact_counts[country, period]
        assert n_lines == exact_lines
        assert abs(estimate - n_customers) <= 0.05 * n_customers


def test_buyer_reviewer_overlap_is_within_tolerance(spark, tmp_path):
    purchases = [
        purchase(customer_id, at=JANUARY) for customer_id in [*range(80_000), None, 1]
    ]
    reviewers = [(customer_id, JANUARY) for customer_id in range(70_000, 100_000)]
    reviewers += [(5, MARCH), (5, MARCH), (None, FEBRUARY), (6, None)]
    reviews = [
        (review_id, reviewer_id, "", event_time, MARCH)
        for review_id, (reviewer_id, event_time) in enumerate(reviewers)
    ]
    data_dir = write_tables(tmp_path, user_purchase=purchases, review_feed=reviews)
    january, march = sorted(
        estimates.approx_reviewer_overlap(spark, data_dir).collect()
    )
    assert abs(january[1] - 80_000) <= 0.05 * 80_000
    assert abs(january[2] - 30_000) <= 0.05 * 30_000
    assert abs(january[3] - 10_000) <= 0.03 * 100_000
    assert march == (date(2024, 3, 1), 0, 1, 0)


def test_percentiles_are_input_values_within_rank_error(spark):
    rng = Random(8)
    amounts = [Decimal(rng.randrange(-(10**5), 10**9)) / 1000 for _ in range(60_000)]
    amounts += [Decimal(0)] * 30_000
    rows = [
        (customer_id, amount, 0, 1)
        for customer_id, amount in enumerate([*amounts, None])
    ]
    actual = sorted(collect_rows(spend_quantiles(table(spark, METRICS_SCHEMA, rows))))
    amounts.sort()
    assert [percentile for percentile, _ in actual] == list(range(1, 100))
    assert actual == sorted(actual, key=lambda row: row[1])
    for percentile, amount in actual:
        lower_rank = bisect_left(amounts, amount)
        upper_rank = bisect_right(amounts, amount)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(amounts) - 0.002
            <= percentile / 100
            <= upper_rank / len(amounts) + 0.002
        )


def test_percentiles_preserve_decimal_precision(spark):
    amount = Decimal("1234567890123456.7891")
    actual = collect_rows(
        spend_quantiles(table(spark, METRICS_SCHEMA, [(1, amount, 0, 1)]), [1, 99])
    )
    assert sorted(actual) == [(1, amount), (99, amount)]


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    terms = [f"common{rank}" for rank in range(1, 200) for _ in range(3_000 // rank)]
    terms += [f"rare{i}" for i in range(100_000)]
    Random(9).shuffle(terms)
    texts = ["THE " * 50 + "\t".join(terms[start::500]).upper() for start in range(500)]
    data_dir = write_tables(
        tmp_path,
        movie_review=[(None, text) for text in [*texts, None]],
        stop_words=[("the",)],
    )
    estimated_counts = dict(
        collect_rows(estimates.approx_frequent_terms(spark, data_dir))
    )
    exact_counts, total = Counter(terms), len(terms)
    assert {
        term for term, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimated_counts)
    for term, estimate in estimated_counts.items():
        assert exact_counts[term] >= 0.0005 * total
        assert abs(estimate - exact_counts[term]) <= 0.0002 * total
