"""Tests that models beat their rule-based baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows_equal,
    purchase,
    collect_rows,
    run_sql,
    table,
    write_tables,
)
from tillscope.models.lda import fit_topics, assign_dominant_topics
from tillscope.models.recommendations import recommend
from tillscope.models.topics import discover_topics
from tillscope.queries import fragments, models
from tillscope.queries.metrics import USER_BEHAVIOUR_METRICS_SQL
from tillscope.schemas import PURCHASE_SCHEMA, REVIEW_SCHEMA, STOP_WORD_SCHEMA

# Purchase lines with their age in days; lines under 90 days old fall in the test period.
_LINES_WITH_AGE_SQL = """
    SELECT *, max(invoice_date::DATE) OVER () - invoice_date::DATE AS age
    FROM user_purchase WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
"""


@pytest.fixture(scope="module")
def sample(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def customers(sample) -> pd.DataFrame:
    """Return activity before and during the test period for customers first seen before it."""
    sql = f"""
        SELECT customer_id, min(age) >= 90 AS has_left, min(age) FILTER (age >= 90) AS silence,
               {fragments.total("if(age < 90, quantity * unit_price, 0)")} AS spent,
               {fragments.total("if(age // 90 = 1, quantity * unit_price, 0)")} AS spent_before
        FROM ({_LINES_WITH_AGE_SQL}) GROUP BY customer_id HAVING max(age) >= 90
    """
    return run_sql(sql, sample).to_pandas()


def join_with_facts(result_df, facts_pdf: pd.DataFrame, join_key: str) -> pd.DataFrame:
    """Join a Spark result to reference data, asserting that both have the same keys."""
    result_pdf = result_df.toArrow().to_pandas()
    assert sorted(result_pdf[join_key]) == sorted(facts_pdf[join_key])
    return result_pdf.merge(facts_pdf, on=join_key, suffixes=("", "_fact"))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_sentiment_model_beats_keyword_baseline(spark, sample):
    sql = f"SELECT *, {fragments.IS_POSITIVE} AS by_keyword FROM labelled_review WHERE is_holdout"
    holdout_pdf = run_sql(sql, sample).to_pandas()
    pdf = join_with_facts(
        models.sentiment_model_training(spark, sample), holdout_pdf, "sample_id"
    )
    assert pdf.positive_probability.between(0, 1).all()
    assert (pdf.positive_review == (pdf.positive_probability >= 0.5)).all()
    labelled_pdf = pdf.dropna(subset="is_positive")
    baseline_accuracy = (labelled_pdf.by_keyword == labelled_pdf.is_positive).mean()
    assert (
        labelled_pdf.positive_review == labelled_pdf.is_positive
    ).mean() >= baseline_accuracy + 0.1


def test_sentiment_model_ignores_case_and_holdout_labels(spark, tmp_path):
    training_rows = [
        ("good", True),
        ("not good", False),
        ("bad", False),
        ("not bad", True),
    ] * 5
    mislabelled_rows = [
        ("NOT Bad", False),
        ("not bad", False),
        ("not good", True),
        ("", True),
    ] * 20
    rows = [(*row, False) for row in training_rows] + [
        (*row, True) for row in mislabelled_rows
    ]
    rows += [(None, None, True), ("not good", None, False)]
    data_dir = write_tables(
        tmp_path, labelled_review=[(i, *row) for i, row in enumerate(rows)]
    )
    predictions = collect_rows(models.sentiment_model_training(spark, data_dir))
    prob_by_text = {
        rows[sample_id][0]: probability for sample_id, probability, _ in predictions
    }
    assert (
        prob_by_text["NOT Bad"]
        == prob_by_text["not bad"]
        > 0.5
        > prob_by_text["not good"]
    )
    assert prob_by_text[None] == prob_by_text[""]


def test_learned_metrics_differ_from_keyword_metrics_only_in_positive_count(
    spark, sample
):
    baseline_pdf = run_sql(USER_BEHAVIOUR_METRICS_SQL, sample).to_pandas()
    pdf = join_with_facts(
        models.learned_behaviour_metrics(spark, sample), baseline_pdf, "customer_id"
    )
    assert pdf.amount_spent.equals(pdf.amount_spent_fact)
    assert pdf.num_reviews.equals(pdf.num_reviews_fact)
    positive_share = pdf.num_positive_reviews / pdf.num_reviews
    assert positive_share.between(0, 1).all()
    assert positive_share.corr(pdf.num_positive_reviews_fact / pdf.num_reviews) >= 0.3


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(
    spark, sample, customers
):
    pdf = join_with_facts(
        models.churn_prediction(spark, sample), customers, "customer_id"
    )
    assert (pdf.churned == pdf.has_left).all()
    assert pdf.churn_probability.between(0, 1).all()
    recency_auc = compute_roc_auc(pdf.silence, pdf.churned)
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) >= recency_auc - 0.02
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)


def test_spend_forecast_beats_constant_and_previous_period_baselines(
    spark, sample, customers
):
    pdf = join_with_facts(
        models.customer_spend_forecast(spark, sample), customers, "customer_id"
    )
    assert (pdf.actual_amount == pdf.spent).all()
    assert (pdf.predicted_amount >= 0).all()
    log_amounts = np.log1p(
        pdf[["predicted_amount", "spent", "spent_before"]].astype(float).clip(0)
    )
    rmsle = log_amounts.sub(log_amounts.spent, axis=0).pow(2).mean() ** 0.5
    assert rmsle.predicted_amount < log_amounts.spent.std(ddof=0)
    assert rmsle.predicted_amount <= 0.9 * rmsle.spent_before


@pytest.mark.parametrize(
    "query", [models.churn_prediction, models.customer_spend_forecast]
)
def test_holdout_period_does_not_leak_into_predictions(spark, tmp_path_factory, query):
    rng, last_day = Random(10), datetime(2025, 1, 1)

    def generate_purchases(ages: range) -> list[dict]:
        days = (last_day - timedelta(rng.choice(ages)) for _ in range(150))
        return [purchase(rng.randrange(40), rng.randint(-1, 9), at=day) for day in days]

    history = [*generate_purchases(range(90, 400)), purchase(at=last_day)]
    predictions = []
    for text in ("good", "bad"):
        posted_at, received_at = last_day - timedelta(200), last_day - timedelta(89)
        data_dir = write_tables(
            tmp_path_factory.mktemp("shop"),
            user_purchase=history + generate_purchases(range(90)),
            review_feed=[(i, i, text, posted_at, received_at) for i in range(20)],
        )
        predictions.append(
            [(row[0], row[-1]) for row in collect_rows(query(spark, data_dir))]
        )
    assert dict(predictions[0]) == pytest.approx(dict(predictions[1]))


def test_outlook_matches_backtest_run_ninety_days_later(spark, sample, tmp_path):
    history = run_sql(
        f"SELECT * FROM ({_LINES_WITH_AGE_SQL}) WHERE age >= 90", sample
    ).to_pylist()
    feed = run_sql("SELECT * FROM review_feed", sample).to_pylist()
    data_dir = write_tables(tmp_path, user_purchase=history, review_feed=feed)
    outlook_df = models.customer_outlook(spark, data_dir)
    backtest_df = models.churn_prediction(spark, sample).join(
        models.customer_spend_forecast(spark, sample), "customer_id"
    )
    assert_rows_equal(outlook_df, collect_rows(backtest_df.select(*outlook_df.columns)))


def test_segmentation_converges(spark, sample):
    pdf = models.customer_segments(spark, sample).toArrow().to_pandas()
    spending = pdf.amount.astype(float).clip(0)
    features = np.column_stack(
        [np.log1p(pdf.n_lines), np.log1p(spending), pdf.positive_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == pdf.segment).mean() >= 0.99


@pytest.mark.parametrize("n_kinds", [1, 3, 5])
def test_few_distinct_customer_profiles_get_one_segment_each(spark, tmp_path, n_kinds):
    quantities = [1] * 200 + list(range(1, n_kinds + 1))
    purchases = [
        purchase(customer_id, quantity)
        for customer_id, quantity in enumerate(quantities)
    ]
    segments_df = models.customer_segments(
        spark, write_tables(tmp_path, user_purchase=purchases)
    )
    profiles = collect_rows(segments_df.select("amount", "segment").distinct())
    assert sorted(segment for _, segment in profiles) == list(range(n_kinds))


def test_segmentation_raises_if_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr("tillscope.models.segments._MAX_ITERATIONS", 2)
    monkeypatch.setattr("tillscope.models.segments._MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        models.customer_segments(spark, sample)


def test_recommendations_exclude_purchased_items_and_beat_best_seller_baseline(
    spark, sample
):
    sales_sql = f"{_LINES_WITH_AGE_SQL} AND quantity > 0 AND stock_code IS NOT NULL"
    sql = f"SELECT DISTINCT customer_id, stock_code, age < 90 FROM ({sales_sql})"
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommendations = defaultdict(list)
    for customer_id, code, in_test_period in collect_rows(run_sql(sql, sample)):
        (test_items if in_test_period else train_items)[customer_id].add(code)
    for customer_id, *recommendation in sorted(
        collect_rows(models.product_recommendations(spark, sample))
    ):
        recommendations[customer_id].append(recommendation)
    n_buyers = Counter(code for codes in train_items.values() for code in codes)
    best_sellers = sorted(n_buyers, key=lambda code: (-n_buyers[code], code))

    assert recommendations.keys() == train_items.keys()
    hits = best_seller_hits = 0
    for customer_id, customer_recs in recommendations.items():
        ranks, codes, scores = map(list, zip(*customer_recs, strict=True))
        candidates = [
            code for code in best_sellers if code not in train_items[customer_id]
        ]
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(codes) & set(candidates)) == 10
        hits += len(test_items[customer_id] & set(codes))
        best_seller_hits += len(test_items[customer_id] & set(candidates[:10]))
    assert hits > best_seller_hits


@pytest.mark.parametrize("busy_from", [0, 1000])
def test_recommendations_fall_back_to_available_best_sellers(
    spark, monkeypatch, busy_from
):
    monkeypatch.setattr(
        "tillscope.models.recommendations.BUSY_CUSTOMER_PRODUCTS", busy_from
    )
    carts = {
        1: "AB",
        2: "AB",
        3: "AB",
        4: "A",
        5: "C",
        6: "C",
        7: "C",
        8: "CD",
        9: "ABCDE",
    }
    purchases = [
        purchase(buyer, code=code, invoice=None)
        for buyer in carts
        for code in carts[buyer]
    ]
    recommendations = defaultdict(str)
    for customer_id, _, code, _ in sorted(
        collect_rows(recommend(table(spark, PURCHASE_SCHEMA, purchases * 2), 4))
    ):
        recommendations[customer_id] += code
    assert [recommendations[customer_id] for customer_id in (1, 4, 5, 9)] == [
        "CDE",
        "BCDE",
        "ABDE",
        "",
    ]


def test_discover_topics_recovers_known_topics(spark):
    # Synthetic reviews: only those about space are positive.
    space_terms = ["rocket", "orbit", "planet", "alien"]
    kitchen_terms = ["recipe", "oven", "chef", "sauce"]
    rng = Random(11)
    texts = [f"good the {' '.join(rng.choices(space_terms, k=9))}" for _ in range(60)]
    texts += [f"The {', '.join(rng.choices(kitchen_terms, k=9))}!" for _ in range(40)]
    reviews_df = table(
        spark, REVIEW_SCHEMA, [(None, text) for text in [*texts, None, "", "the"]]
    )
    topics_df = discover_topics(
        reviews_df, table(spark, STOP_WORD_SCHEMA, [("the",)]), n_topics=2, n_terms=9
    )
    assert_rows_equal(
        topics_df.selectExpr(
            "sort_array(slice(split(top_terms, ' '), 1, 4))", *topics_df.columns[2:]
        ),
        [
            (sorted(space_terms), 60, 1.0),
            (sorted(kitchen_terms), 40, 0.0),
            ([""], 3, 0.0),
        ],
    )


def test_lda_pass_counts_each_word_once_regardless_of_partitioning(spark):
    rng = Random(12)
    bags = [rng.sample(range(40), rng.randrange(30)) for _ in range(300)]
    rows = [
        (doc_id, bag, [float(rng.randint(1, 3)) for _ in bag])
        for doc_id, bag in enumerate(bags)
    ]
    rows.append((300, [0, 1], [1e6, 1.0]))
    expected_counts = np.zeros(40)
    for _, bag, counts in rows:
        expected_counts[bag] += counts
    documents_df = table(
        spark, "no int, indices array<int>, values array<double>", rows
    )
    initial_model, single_partition_model, multi_partition_model = (
        fit_topics(documents_df.repartition(n_partitions), 40, 4, n_passes, seed=0)
        for n_partitions, n_passes in [(1, 0), (1, 1), (5, 1)]
    )
    learning_rate = 2**-0.51
    learned_counts = (
        single_partition_model.word_counts
        - (1 - learning_rate) * initial_model.word_counts
    ) / learning_rate - 1 / 4
    assert learned_counts.sum(axis=0) == pytest.approx(expected_counts, rel=1e-5)
    assert multi_partition_model.word_counts == pytest.approx(
        single_partition_model.word_counts, rel=1e-3
    )
    assert_rows_equal(
        assign_dominant_topics(documents_df, single_partition_model).selectExpr(
            "no", "topic IS NULL"
        ),
        [(doc_id, not bag) for doc_id, bag, _ in rows],
    )


def test_review_topics_separate_subjects_and_count_all_reviews_at_scale(
    spark, sample_tables
):
    data_dir = str(sample_tables / "sf0.1")
    topics = models.review_topics(spark, data_dir).collect()
    topic_ids_by_word = {
        word: {topic.topic_id for topic in topics if word in topic.top_terms.split()}
        for word in ("wedding", "harbour")
    }
    assert all(topic_ids_by_word.values()) and topic_ids_by_word["wedding"].isdisjoint(
        topic_ids_by_word["harbour"]
    )
    n_reviews = sum(topic.n_reviews for topic in topics)
    assert collect_rows(run_sql("SELECT count(*) FROM movie_review", data_dir)) == [
        (n_reviews,)
    ]
