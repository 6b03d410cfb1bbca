"""Helpers that join per-document results back to their documents with minimal text shuffling.

Operators work on narrow tables that identify each document by its ``row_key``, which remains
usable when ids are null or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from tillscope.operators.partitioning import allow_skew_split, repartition_small_input
from tillscope.operators.ranking import compute_running_totals

ROW_KEY = "row_key struct<doc_id: long, content_hash: long>"

# A million rows of a few fixed-width fields make a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def row_key(documents: DataFrame, *extra_columns: str) -> Column:
    """Build a non-null key from ``doc_id`` and a hash of the text and any extra columns."""
    hashes = (xxhash64(documents[name]) for name in extra_columns)
    return struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        xxhash64(documents["text"], *hashes).alias("content_hash"),
    ).alias("row_key")


def get_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``row_key, text`` for every row, replacing null text with an empty string."""
    text = coalesce(documents["text"], lit("")).alias("text")
    return repartition_small_input(documents.select(row_key(documents), text))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if its row count is low."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def join_by_row_key(
    texts: DataFrame, lookup_df: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Join ``get_keyed_texts`` output to a materialized table with one row per ``row_key``.

    Lookup rows can have any width. If there are few enough keys to broadcast, only the matching
    texts are shuffled.
    """
    if lookup_df.count() > MAX_BROADCAST_ROWS:
        return texts.join(lookup_df, "row_key", "left" if keep_others else "inner")
    keys = broadcast(lookup_df.select("row_key"))
    joined = texts.join(keys, "row_key", "semi").join(lookup_df, "row_key")
    if keep_others:
        return joined.unionByName(
            texts.join(keys, "row_key", "anti"), allowMissingColumns=True
        )
    return joined


def filter_documents_by_key(
    documents: DataFrame, materialized_df: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``"semi"`` or ``"anti"`` join to ``materialized_df`` on ``row_key``."""
    keys = broadcast_if_small(materialized_df.select("row_key"))
    return documents.join(keys, row_key(documents) == keys["row_key"], how)


def with_grouped_running_sum(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    name: str,
    measure: Column,
) -> DataFrame:
    """Add column ``name`` with the per-group running sum of a non-negative integer ``measure``.

    A window function would send each group to a single task. Instead, this computes a global
    running sum over range partitions, which may split a group, and subtracts each group's starting
    offset. ``group`` must not be null.
    """
    totals = compute_running_totals(rows, [group, *order], overall=measure).rows
    group_offsets = totals.groupBy(group).agg(
        F.min(col("overall") - measure).alias("earlier")
    )
    running_sum = (col("overall") - col("earlier")).alias(name)
    return totals.join(allow_skew_split(group_offsets), group).select(
        *rows.columns, running_sum
    )
