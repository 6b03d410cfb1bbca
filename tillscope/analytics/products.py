"""Product affinity analytics based on shared invoices and shared customers."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    size,
    try_divide,
)

from tillscope.analytics.lines import get_customer_product_pairs, filter_sales_lines
from tillscope.analytics.metrics import count_reviews_by_customer
from tillscope.operators.components import connected_components
from tillscope.operators.cooccurrence import (
    Baskets,
    find_top_cooccurring_items,
    find_frequent_pairs,
)
from tillscope.operators.itemsets import find_frequent_itemsets
from tillscope.operators.partitioning import allow_skew_split
from tillscope.operators.propagation import propagate_scores

NEUTRAL_SENTIMENT = 0.5


def build_invoice_baskets(purchases: DataFrame) -> Baskets:
    """Build one basket per invoice from the distinct products sold on it."""
    columns = ("invoice_number", "stock_code")
    lines = filter_sales_lines(purchases, *columns).select(*columns)
    return Baskets.from_lines(lines.toDF("basket", "item"))


def bought_together(
    baskets: Baskets, top_n: int = 5, min_pair_count: int = 3
) -> DataFrame:
    """Return the top co-occurring products for each product, with their lift."""
    return find_top_cooccurring_items(baskets, top_n, min_pair_count).select(
        col("own_item").alias("stock_code"),
        "partner_rank",
        col("other_item").alias("other_code"),
        "n_together",
        "lift",
    )


def frequent_product_sets(
    baskets: Baskets, min_baskets: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the product itemsets that meet both the minimum basket count and minimum support."""
    min_count = max(min_baskets, ceil(min_support * baskets.n_baskets))
    return find_frequent_itemsets(baskets, min_count).select(
        array_join("items", "|").alias("stock_codes"),
        size("items").alias("set_size"),
        "n_baskets",
        try_divide("n_baskets", lit(baskets.n_baskets)).alias("support"),
    )


def product_groups(
    baskets: Baskets, min_pair_count: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into connected components, each labelled with its smallest stock code.

    Two products share an edge if they co-occur in at least ``min_pair_count`` baskets and the
    Jaccard similarity of their basket sets is at least ``min_jaccard``.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    # The union includes all of the anchor's baskets, which gives a lower bound for pruning pairs.
    lower_bound = call_function("div", col("n_baskets") * numerator, lit(denominator))
    candidates = find_frequent_pairs(
        baskets, greatest(lit(min_pair_count), lower_bound)
    )
    union_size = col("anchor_n") + col("companion_n") - col("n_together")
    edges = (
        baskets.describe(candidates, "anchor", "companion")
        .where(col("n_together") * denominator >= union_size * numerator)
        .select(col("anchor").alias("src"), col("companion").alias("dst"))
    )
    components = connected_components(edges).toDF("item_id", "component")
    products = baskets.items.join(components, "item_id", "left").select(
        col("item").alias("stock_code"), coalesce("component", "item_id").alias("group")
    )
    groups = products.groupBy("group").agg(
        F.min("stock_code").alias("group_code"), count("*").alias("group_size")
    )
    return products.join(allow_skew_split(groups), "group").drop("group")


def propagated_sentiment(
    purchases: DataFrame, reviews: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score every buyer by propagating reviewer sentiment over the customer-product graph."""
    seeds = count_reviews_by_customer(reviews).select(
        "customer_id", col("n_positive") / col("n_reviews")
    )
    return propagate_scores(
        get_customer_product_pairs(purchases).toDF("node", "hub"),
        seeds.toDF("node", "score"),
        iterations,
        NEUTRAL_SENTIMENT,
    ).withColumnRenamed("node", "customer_id")
