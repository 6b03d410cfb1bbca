"""Tests for reading CSV files, text files, Parquet glob patterns and JDBC tables."""

import csv
import gzip
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from tests.support import assert_rows_equal, purchase, collect_rows, table
from tillscope.plans.lake import Lake
from tillscope.schemas import METRICS_SCHEMA, PURCHASE_SCHEMA, REVIEW_SCHEMA
from tillscope.session import settings
from tillscope.sources.jdbc import JdbcTable
from tillscope.sources.tables import read_parquet


@pytest.fixture(params=[16, 1 << 20], ids=["split", "whole"])
def any_split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_extract_round_trips_boundary_values(spark, tmp_path):
    lines = [
        purchase(-(2**63), -(2**31), "-99999.999", datetime(1, 1, 1), code="007"),
        purchase(
            2**63 - 1, 2**31 - 1, "0.001", datetime(9999, 12, 31, 23, 59, 59, 999999)
        ),
        purchase(price="0", at="2024-03-10 02:30"),
        dict.fromkeys(PURCHASE_SCHEMA.names),
    ]
    source_df = table(spark, PURCHASE_SCHEMA, lines)
    lake = Lake(spark, f"file://{tmp_path}")
    lake.extract_purchases(source_df)
    assert_rows_equal(lake.read_purchases(), collect_rows(source_df))


def test_read_parquet_supports_globs_and_fails_on_corrupt_files(spark, tmp_path):
    table(spark, REVIEW_SCHEMA, [("1", "good")]).write.parquet(
        str(tmp_path / "reviews")
    )
    (tmp_path / "reviews" / "notes.txt").write_text("no Parquet")
    assert collect_rows(
        read_parquet(spark, REVIEW_SCHEMA, f"{tmp_path}/reviews/*.parquet")
    ) == [("1", "good")]
    ignore_corrupt_files = settings(
        spark, {"spark.sql.files.ignoreCorruptFiles": "true"}
    )
    with ignore_corrupt_files, pytest.raises(Py4JJavaError, match="notes.txt"):
        read_parquet(spark, REVIEW_SCHEMA, f"{tmp_path}/reviews").collect()


@pytest.mark.parametrize("column", ["invoice_date", "customer_id"])
@pytest.mark.parametrize("n_months", [0, 1, 12])
def test_extract_jdbc_table_with_range_partitioning(spark, tmp_path, column, n_months):
    # Derby runs embedded in the test JVM and does not open a port.
    url = f"jdbc:derby:memory:{column}{n_months};create=true"
    lines = [
        purchase(month, at=datetime(2024, month + 1, 10, 2, 30))
        for month in range(n_months)
    ]
    source_df = table(
        spark, PURCHASE_SCHEMA, [*lines, purchase(None, None, None, at=None)]
    )
    source_df.toDF(*map(str.upper, source_df.columns)).coalesce(1).write.jdbc(
        url, "user_purchase"
    )
    jdbc_conf = {
        "shop.url": url,
        "shop.numPartitions": 3,
        "shop.partitionColumn": column,
    }
    with settings(spark, jdbc_conf):
        jdbc_table = JdbcTable.from_settings(spark, "shop.", "user_purchase")

    assert jdbc_table.read(spark).rdd.getNumPartitions() == (3 if n_months > 1 else 1)
    assert url not in repr(jdbc_table)
    lake = Lake(spark, str(tmp_path))
    lake.extract_purchases(jdbc_table)
    assert_rows_equal(lake.read_purchases(), collect_rows(source_df))


def test_extract_catalog_table_casts_to_declared_schema(spark, tmp_path):
    source_df = table(spark, PURCHASE_SCHEMA, [purchase(price="2.5")])
    source_df.selectExpr(
        "* EXCEPT (customer_id)", "int(customer_id) AS customer_id", "'x' AS further"
    ).createOrReplaceTempView("stored_purchases")
    lake = Lake(spark, str(tmp_path))
    lake.extract_purchases("stored_purchases")
    assert collect_rows(lake.read_purchases().select("unit_price", "customer_id")) == [
        (Decimal("2.5"), 1)
    ]
