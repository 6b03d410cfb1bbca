"""Physical plan checks that ensure queries scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from tillscope.operators.partitioning import allow_skew_split
from tillscope.queries.catalog import QUERIES
from tillscope.session import settings

# Queries that do their work in the returned plan rather than in eagerly executed jobs.
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.run.__module__.endswith(
        ("metrics", "quality", "reviews", "sales", "customers")
    )
]

# Simulate large inputs by lowering the AQE size thresholds and disabling auto-broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query_plan(spark, sample_tables, plan_of):
    return lambda name: plan_of(
        QUERIES[name].run(spark, str(sample_tables / "sf0.001"))
    )


def test_metrics_plan_has_one_shuffle_no_join_and_prunes_purchase_columns(query_plan):
    plan = query_plan("user_behaviour_metrics")
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "struct<quantity:int,unit_price:decimal(8,3),customer_id:bigint>" in plan


def test_sampling_filters_both_inputs_before_shuffle(query_plan):
    after_shuffle, before_shuffle = query_plan("behaviour_metrics_sample").split(
        "Exchange"
    )
    assert "xxhash64" not in after_shuffle
    assert re.sub("FileScan.*", "", before_shuffle).count("xxhash64") == 2


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_plan_avoids_broadcasts_cross_joins_python_udfs_and_global_windows(
    spark, query_plan, name
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = query_plan(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert all("range_no" in join for join in re.findall("BroadcastHashJoin.*", plan))


@pytest.mark.parametrize("name", ["top_products_per_country", "top_terms_by_sentiment"])
def test_top_n_limit_is_applied_before_shuffle(query_plan, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", query_plan(name))


def test_skewed_partition_is_split_in_join_with_aggregate(spark, plan_of):
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(100_000, numPartitions=8).select(skewed_key, xxhash64("id"))
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = df.join(allow_skew_split(df.groupBy("key").count()), "key")
        joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)
