"""Partitioning helpers that balance task load for small inputs and skewed joins."""

from pyspark.sql import DataFrame

MEGABYTE = 1 << 20

_UNBOUNDED_PARTITIONS = 2**31 - 1


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for a scan) without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer if the inputs are small.

    Intended for streaming state and cached data, whose partitions adaptive query execution (AQE)
    never coalesces.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(map(estimated_bytes, dfs))
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // MEGABYTE + 1
    )
    target_partitions = max(min_partitions, total_bytes // (32 * MEGABYTE))
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_small_input(
    rows: DataFrame, max_bytes_per_core: int = 8 * MEGABYTE
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few megabytes of Parquet often form a single row group, and so a single task, even when other
    cores are idle. Larger inputs are already split and tiny ones are not worth a shuffle, so both
    are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if MEGABYTE // 2 < estimated_bytes(rows) < cores * max_bytes_per_core:
        return rows.repartition(cores)
    return rows


def allow_skew_split(rows: DataFrame) -> DataFrame:
    """Let AQE split a skewed join that precedes or follows an aggregation on the same key.

    Call this between the join and the aggregation. Spark would otherwise reuse one partitioning
    for both, and AQE does not split the hot key of a join whose partitioning is shared. The
    coalesce merges no partitions; it only makes the planner discard the known partitioning.
    """
    return rows.coalesce(_UNBOUNDED_PARTITIONS)
