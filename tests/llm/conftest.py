"""Shared Spark configuration for the training-data operator tests."""

from collections.abc import Iterator

import pytest

from tillscope.session import settings


@pytest.fixture(scope="package", autouse=True)
def few_separate_partitions(spark) -> Iterator[None]:
    """Keep small test tables in multiple partitions so they are processed like large ones."""
    partition_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        yield
