"""Tests for erasing inactive customers from three stores, including interruptions and reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_rows_equal,
    list_data_files,
    purchase,
    collect_rows,
    table,
)
from tillscope.analytics.quality import summarize_stores_by_customer
from tillscope.cli.main import main
from tillscope.plans import erasure
from tillscope.schemas import METRICS_SCHEMA, PURCHASE_SCHEMA, REVIEW_SCHEMA
from tillscope.sinks.files import replace_parquet

RUN_DATE = date(2025, 4, 8)
STORES = ("purchases", "reviews", "metrics")
EXPECTED_AFTER_ERASURE = [
    (None, 3, 11, 1, False),
    (2, 1, 4, 1, True),
    (3, 1, 16, 0, False),
    (4, 0, 0, 0, True),
]


@pytest.fixture
def stores(spark, tmp_path) -> list[str]:
    """Write stores where customer 1 is inactive for 366 days, 2 for 365, and 3 has no dated purchase."""
    datasets = {
        "purchases/old": (
            PURCHASE_SCHEMA,
            [purchase(1, 1, at="2024-04-07 23:59"), purchase(None, 2)],
        ),
        "purchases/new": (PURCHASE_SCHEMA, [purchase(2, 4, at="2024-04-08 00:00")]),
        "purchases/undated": (
            PURCHASE_SCHEMA,
            [purchase(1, 8, at=None), purchase(3, 16, at=None)],
        ),
        "reviews": (REVIEW_SCHEMA, [(" +01", "a"), ("1.0", "b"), ("2", "c")]),
        "metrics/v000000": (METRICS_SCHEMA, [(1, None, 0, 1)]),
        "metrics/v000001": (
            METRICS_SCHEMA,
            [(1, None, 0, 1), (2, None, 0, 1), (4, None, 0, 1)],
        ),
    }
    for name, schema_and_rows in datasets.items():
        table(spark, *schema_and_rows).write.parquet(str(tmp_path / name))
    return [str(tmp_path / name) for name in STORES]


def read_store_contents(spark, stores):
    return summarize_stores_by_customer(
        *(spark.read.parquet(path, recursiveFileLookup=True) for path in stores)
    )


def test_rewrites_only_affected_directories_and_is_idempotent(spark, stores, tmp_path):
    unaffected_files = list_data_files(tmp_path / "purchases/new")
    assert erasure.erase_inactive_customers(spark, *stores, RUN_DATE) == 1
    assert_rows_equal(read_store_contents(spark, stores), EXPECTED_AFTER_ERASURE)
    assert list_data_files(tmp_path / "purchases/new") == unaffected_files
    assert not list_data_files(tmp_path / "purchases_erasure")

    files_before = list_data_files(tmp_path)
    flags = ("--purchase-store", "--review-store", "--metrics-store")
    main(
        [
            "erase-inactive",
            f"--run-date={RUN_DATE}",
            *map("{}={}".format, flags, stores),
        ]
    )
    assert list_data_files(tmp_path) == files_before


def test_rerun_recovers_from_interrupted_rewrite_of_last_directory(
    spark, stores, monkeypatch
):
    def failing_replace_parquet(df, path):
        replace_parquet(df.limit(0) if path.endswith("undated") else df, path)
        if path.endswith("undated"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "replace_parquet", failing_replace_parquet)
        erasure.erase_inactive_customers(spark, *stores, RUN_DATE)
    erasure.erase_inactive_customers(spark, *stores, RUN_DATE)
    assert_rows_equal(read_store_contents(spark, stores), EXPECTED_AFTER_ERASURE)


def test_rejects_store_with_hidden_directory_before_writing(spark, stores, tmp_path):
    table(spark, METRICS_SCHEMA, [(1, None, 0, 1)]).write.parquet(
        str(tmp_path / "metrics/_backup")
    )
    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="_backup"):
        erasure.erase_inactive_customers(spark, *stores, RUN_DATE)
    assert list_data_files(tmp_path) == files_before


OLD_TIMESTAMP = "2023-01-01 10:00"
EDGE_CASE_PURCHASES = [
    *[purchase(1, at=OLD_TIMESTAMP)] * 2,
    purchase(1, at=None),
    purchase(None, at=OLD_TIMESTAMP),
    purchase(2),
]
EDGE_CASE_REVIEWS = [
    *[("1", None)] * 2,
    *[("2", "")] * 2,
    (None, None),
    ("", "a"),
    ("9" * 20, "b"),
]


def write_unpartitioned_stores(spark, base_dir, *rows_per_store) -> list[str]:
    """Write each of the three stores as a single directory and return their paths."""
    paths = [str(base_dir / "a b+c%20" / name) for name in STORES]
    for path, schema, rows in zip(
        paths,
        (PURCHASE_SCHEMA, REVIEW_SCHEMA, METRICS_SCHEMA),
        rows_per_store,
        strict=True,
    ):
        table(spark, schema, rows).write.parquet(path)
    return paths


@pytest.fixture
def searches(spark, monkeypatch) -> list[set[str]]:
    """Record the names of the store directories scanned by each ``collect`` call."""
    dataframe_cls = type(spark.range(0))
    scanned_stores = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        scanned_stores.append(
            {file.split("/")[-2] for file in df.inputFiles()} & set(STORES)
        )
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return scanned_stores


def test_affected_directory_lookup_runs_once_and_skips_unpartitioned_purchases(
    spark, tmp_path, searches
):
    stores = write_unpartitioned_stores(
        spark, tmp_path, EDGE_CASE_PURCHASES, EDGE_CASE_REVIEWS, [(1, None, 0, 1)]
    )
    for n_expired in (1, 0):
        assert erasure.erase_inactive_customers(spark, *stores, RUN_DATE) == n_expired
        assert searches == [{"reviews", "metrics"}]


def test_preserves_null_duplicate_and_malformed_rows(spark, tmp_path):
    purchase_rows = [*EDGE_CASE_PURCHASES, dict.fromkeys(PURCHASE_SCHEMA.names)]
    stores = write_unpartitioned_stores(
        spark, tmp_path, purchase_rows, EDGE_CASE_REVIEWS, [(2, None, 0, 1)]
    )
    unaffected_files = set(spark.read.parquet(stores[2]).inputFiles())
    assert erasure.erase_inactive_customers(spark, *stores, RUN_DATE) == 1
    anonymized_rows = [
        row | {"customer_id": None} if row["customer_id"] == 1 else row
        for row in purchase_rows
    ]
    assert_rows_equal(
        spark.read.parquet(stores[0]),
        collect_rows(table(spark, PURCHASE_SCHEMA, anonymized_rows)),
    )
    assert_rows_equal(spark.read.parquet(stores[1]), EDGE_CASE_REVIEWS[2:])
    assert set(spark.read.parquet(stores[2]).inputFiles()) == unaffected_files


@pytest.mark.parametrize("n_lines", [0, 1])
def test_handles_empty_stores(spark, tmp_path, n_lines):
    stores = write_unpartitioned_stores(
        spark, tmp_path, EDGE_CASE_PURCHASES[:n_lines], [], []
    )
    assert erasure.erase_inactive_customers(spark, *stores, RUN_DATE) == n_lines
    assert_rows_equal(
        read_store_contents(spark, stores), [(None, 1, 1, 0, False)] * n_lines
    )


def test_infers_schema_once_per_store(spark, tmp_path, monkeypatch):
    stores = write_unpartitioned_stores(
        spark, tmp_path, EDGE_CASE_PURCHASES, EDGE_CASE_REVIEWS, [(1, None, 0, 1)]
    )
    original_read, inferred_paths = erasure._read, []

    def read_spy(spark, path, *schema):
        if not any(schema):
            inferred_paths.append(path)
        return original_read(spark, path, *schema)

    monkeypatch.setattr(erasure, "_read", read_spy)
    erasure.erase_inactive_customers(spark, *stores, RUN_DATE)
    assert inferred_paths == stores


def test_preserves_schema_of_each_directory(spark, stores):
    metrics_df = table(spark, METRICS_SCHEMA, [(5, None, 0, 1)]).withColumn(
        "merge_action", lit("kept")
    )
    metrics_df.write.parquet(f"{stores[2]}/v000001", mode="append")
    reviews_df = table(spark, REVIEW_SCHEMA, [("5", "d")]).withColumn("stars", lit(4))
    reviews_df.write.parquet(stores[1], mode="append")
    erasure.erase_inactive_customers(spark, *stores, RUN_DATE)
    assert spark.read.parquet(f"{stores[2]}/v000000").columns == METRICS_SCHEMA.names
    assert spark.read.parquet(f"{stores[2]}/v000001").columns == metrics_df.columns
    expected_reviews = [("1.0", "b", None), ("2", "c", None), ("5", "d", 4)]
    assert_rows_equal(spark.read.parquet(stores[1]), expected_reviews)
