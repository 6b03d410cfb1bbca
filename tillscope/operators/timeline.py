"""As-of lookups and time-range sums that avoid a range join between facts and probe rows."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, create_map, explode, lit, when

from tillscope.functions.dates import to_day

# Smallest timestamp increment: "before t" equals "at or before t - TIMESTAMP_RESOLUTION".
TIMESTAMP_RESOLUTION = timedelta(microseconds=1)

Aggregator = Callable[[str], Column]


def aggregate_as_of(
    facts: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, Aggregator],
) -> DataFrame:
    """For each distinct probe, aggregate all facts with the same key at or before its timestamp.

    Both inputs must have non-null ``keys`` and a non-null timestamp ``at``. ``folds`` maps a column
    of ``facts`` to ``F.sum``, ``F.min`` or ``F.max``. The result has ``keys``, ``at`` and those
    columns, which are null if no fact precedes the probe. A maximum acts as an as-of join, and the
    difference of two sums is the sum over the interval between them.

    A key's full history is never sorted in a single task. Rows with the same timestamp are
    pre-aggregated, each day is scanned separately, and earlier days are carried forward as a
    single opening balance.
    """

    def build_aggregates(window: WindowSpec | None = None) -> list[Column]:
        columns = {name: agg_fn(name) for name, agg_fn in folds.items()}
        return [
            (c.over(window) if window else c).alias(name) for name, c in columns.items()
        ]

    has_probe = bool_or("is_probe").alias("is_probe")
    per_timestamp = (
        facts.select(*keys, "at", *folds, lit(False).alias("is_probe"))
        .unionByName(
            probes.select(*keys, "at", lit(True).alias("is_probe")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "at")
        .agg(has_probe, *build_aggregates())
        .withColumn("day", to_day("at"))
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = (
        per_timestamp.groupBy(*keys, "day")
        .agg(has_probe, *build_aggregates())
        .select(*keys, "day", *build_aggregates(prior_days_window), "is_probe")
        .where("is_probe")
        .withColumn("is_probe", lit(False))
    )
    intraday_window = (
        Window.partitionBy(*keys, "day")
        .orderBy(col("at").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        per_timestamp.unionByName(opening_balances, allowMissingColumns=True)
        .select(*keys, "at", *build_aggregates(intraday_window), "is_probe")
        .where("is_probe")
        .drop("is_probe")
    )


def aggregate_at_offsets(
    facts: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, Aggregator],
    offsets: Mapping[str, timedelta],
) -> DataFrame:
    """Add the ``aggregate_as_of`` results at several offsets from each anchor's timestamp ``at``.

    The aggregate of column ``c`` at the offset named ``o`` is returned as ``c_o``. Anchors are
    deduplicated.
    """
    probe_times = create_map(
        *(
            expr
            for name, delta in offsets.items()
            for expr in (lit(name), col("at") + lit(delta))
        )
    )
    anchor_columns = [name for name in anchors.columns if name != "at"]
    probes = anchors.distinct().select(
        *anchor_columns,
        col("at").alias("anchored_at"),
        explode(probe_times).alias("offset", "at"),
    )
    pivoted_columns = (
        F.max(when(col("offset") == offset, col(name))).alias(f"{name}_{offset}")
        for name in folds
        for offset in offsets
    )
    return (
        probes.join(aggregate_as_of(facts, probes, keys, folds), [*keys, "at"], "left")
        .groupBy(*anchor_columns, col("anchored_at").alias("at"))
        .agg(*pivoted_columns)
    )
