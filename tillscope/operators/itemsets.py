"""Frequent itemset mining by level-wise projection of the baskets.

Spark's FP-growth needs every basket as a single array and builds trees as deep as the longest
basket. Here a basket only contributes the frequent itemsets that it contains.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillscope.operators.cooccurrence import Baskets, find_frequent_pairs
from tillscope.operators.partitioning import allow_skew_split
from tillscope.scratch import materialize, stored_step


def find_frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return ``items, n_baskets`` for itemsets of size 2 or more in at least ``min_count`` baskets.

    A *level* maps each frequent ``prefix`` of a given size to the items that extend it to a larger
    frequent itemset. A *projection* records that ``weight`` baskets contain a prefix and the
    extensions in ``tail``. Each iteration moves one item from the tail to the prefix. Identical
    projections are aggregated, so the baskets of a very common item never end up in a single task.
    """
    baskets = baskets.without_items_rarer_than(min_count)
    return _grow_itemsets(
        _frequent_pairs_by_rarer_item(baskets, min_count), baskets, min_count
    )


@stored_step
def _grow_itemsets(pairs: DataFrame, baskets: Baskets, min_count: int) -> DataFrame:
    levels = [_materialize_level(pairs)]
    projections = _materialize_projections(_project_on_single_items(baskets, levels[0]))
    while not projections.isEmpty():
        extended_projections = (
            projections.select("*", posexplode("tail").alias("place", "item_id"))
            .where(col("place") > 0)
            .select(
                array_append("prefix", col("item_id")).alias("prefix"),
                F.slice("tail", 1, col("place")).alias("tail"),
                "weight",
            )
        )
        frequent_extensions = (
            extended_projections.select(
                "prefix", "weight", explode("tail").alias("item_id")
            )
            .groupBy("prefix", "item_id")
            .agg(F.sum("weight").alias("n_baskets"))
            .where(col("n_baskets") >= min_count)
        )
        levels.append(_materialize_level(frequent_extensions))
        projections = _materialize_projections(
            extended_projections.join(
                _filter_branching_prefixes(levels[-1]), "prefix"
            ).withColumn("tail", array_intersect("tail", "extensions"))
        )

    return (
        reduce(DataFrame.union, levels)
        .select("prefix", inline("extensions"))
        .select(array_append("prefix", col("item_id")).alias("ids"), "n_baskets")
        .withColumn("item_id", explode("ids"))
        .join(baskets.items.drop("n_baskets"), "item_id")
        .groupBy("ids", "n_baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "n_baskets")
    )


def _frequent_pairs_by_rarer_item(baskets: Baskets, min_count: int) -> DataFrame:
    """Return frequent pairs with the rarer item as prefix, so common items have few extensions."""
    pairs = baskets.describe(
        find_frequent_pairs(baskets, lit(min_count)), "anchor", "companion"
    )
    rarer_first = when(
        col("anchor_n") <= col("companion_n"), array("anchor", "companion")
    ).otherwise(array("companion", "anchor"))
    return pairs.select(
        array(rarer_first[0]).alias("prefix"),
        rarer_first[1].alias("item_id"),
        col("n_together").alias("n_baskets"),
    )


def _project_on_single_items(baskets: Baskets, first_level: DataFrame) -> DataFrame:
    """For each item in each basket, return its sorted extensions within that basket."""
    roots = _filter_branching_prefixes(first_level).select(
        col("prefix")[0].alias("root"), "extensions"
    )
    tails = (
        baskets.short.select("members", explode("members").alias("root"))
        .join(roots, "root")
        .select("root", array_intersect("members", "extensions").alias("tail"))
    )
    if baskets.long is not None:
        tails = tails.unionByName(
            baskets.long.toDF("basket", "root")
            .join(roots.select("root", explode("extensions").alias("item_id")), "root")
            .join(baskets.long, ["basket", "item_id"], "left_semi")
            .groupBy("basket", "root")
            .agg(sort_array(collect_list("item_id")).alias("tail"))
            .drop("basket")
        )
    return tails.select(array("root").alias("prefix"), "tail", lit(1).alias("weight"))


def _filter_branching_prefixes(level: DataFrame) -> DataFrame:
    """Keep prefixes with at least two extensions, as only these can grow by more than one item."""
    extension_ids = col("extensions.item_id").alias("extensions")
    return level.where(size("extensions") >= 2).select("prefix", extension_ids)


def _materialize_level(frequent_extensions: DataFrame) -> DataFrame:
    extensions = collect_list(struct("item_id", "n_baskets")).alias("extensions")
    return materialize(frequent_extensions.groupBy("prefix").agg(extensions))


def _materialize_projections(projections: DataFrame) -> DataFrame:
    """Aggregate identical projections and materialize those that can yield a larger itemset."""
    return materialize(
        allow_skew_split(projections)
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
        .where(size("tail") >= 2)
    )
