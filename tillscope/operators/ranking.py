"""Global running totals that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from tillscope.functions.money import sum_or_zero
from tillscope.scratch import materialize


class RunningTotals(NamedTuple):
    rows: DataFrame
    grand_totals: dict[str, int]


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> RunningTotals:
    """Add the inclusive cumulative sum of each integer measure, ordered by ``order_by``.

    The measure ``lit(1)`` gives the row's rank. ``order_by`` must be unique across rows.

    The input is range-partitioned by ``order_by``. Each partition is summed independently and then
    offset by the totals of the preceding partitions. Only those totals, one row per shuffle
    partition, are collected or broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    partition_totals = sorted(
        partitioned_df.groupBy("range_no")
        .agg(*(sum_or_zero(measure).alias(name) for name, measure in measures.items()))
        .collect()
    )
    offsets = {
        "range_no": pa.array([total.range_no for total in partition_totals], pa.int32())
    }
    grand_totals = {}
    for name in measures:
        *prefix_sums, grand_totals[name] = accumulate(
            (row[name] for row in partition_totals), initial=0
        )
        offsets[f"{name}_offset"] = pa.array(prefix_sums, pa.int64())

    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = (
        (
            col(f"{name}_offset")
            + coalesce(F.sum(measure).over(running_window), lit(0))
        ).alias(name)
        for name, measure in measures.items()
    )
    offsets_df = broadcast(df.sparkSession.createDataFrame(pa.table(offsets)))
    return RunningTotals(
        partitioned_df.join(offsets_df, "range_no").select(
            *df.columns, *running_totals
        ),
        grand_totals,
    )
