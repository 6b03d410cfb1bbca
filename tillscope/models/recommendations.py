"""Product recommendations based on co-purchase association rules.

Candidates are the products associated with a customer's past purchases. The cost therefore scales
with the number of purchases, whereas a factor model would have to score every customer-product
pair.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
)

from tillscope.analytics.lines import get_customer_product_pairs, filter_sales_lines
from tillscope.functions.dates import to_day
from tillscope.models.outlook import HORIZON_DAYS
from tillscope.operators.cooccurrence import Baskets, find_all_cooccurring_items
from tillscope.operators.partitioning import allow_skew_split
from tillscope.operators.ranking import compute_running_totals
from tillscope.operators.vectors import sum_linked_vectors
from tillscope.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tillscope.scratch import materialize
from tillscope.session import run_concurrently

RECOMMENDATION_SCHEMA = build_schema(
    customer_id=LONG, product_rank=INT, stock_code=STRING, score=DOUBLE
)

# Customers with more products than this have their vectors summed across tasks to avoid skew.
BUSY_CUSTOMER_PRODUCTS = 1000

# Affinities are integer millionths, so that scores and ties do not depend on summation order.
_SCORE_SCALE = 1_000_000
# Outweighs any sum of affinities, which excludes products the customer has already purchased.
_EXCLUSION_WEIGHT = -(2**62)
_MIN_COOCCURRENCES = 3
_RANKS_PER_ROW = 100
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


class AssociationThresholds(NamedTuple):
    """Support, confidence and lift thresholds for an association rule between two products.

    The products must co-occur in at least ``min_together`` baskets, those must make up at least
    ``min_confidence`` of the antecedent's baskets, and the lift must exceed ``min_lift``.
    """

    min_together: int = 3
    min_confidence: float = 0.02
    min_lift: float = 1.0


DEFAULT_THRESHOLDS = AssociationThresholds()


def get_training_sales(purchases: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return complete sales lines, holding out the last ``horizon`` days for testing."""
    sales = filter_sales_lines(purchases, *_CUSTOMER_PRODUCT_KEYS, "invoice_date")
    day = unix_date(to_day("invoice_date"))
    last_day = sales.agg(F.max(day)).first()[0] or 0
    return sales.where(day <= last_day - horizon)


def recommend(
    sales: DataFrame,
    top_n: int = 10,
    thresholds: AssociationThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return, for each customer, the ``top_n`` products in ``sales`` that they have not purchased.

    Personalized recommendations rank first and have positive scores. Any remaining slots are
    filled with the products that have the most buyers, with negative scores.
    """
    purchased, affinities = run_concurrently(
        sales.sparkSession,
        lambda: materialize(get_customer_product_pairs(sales)),
        lambda: materialize(_build_affinity_vectors(sales, thresholds)),
    )
    personalized, popular = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            _get_personalized_recommendations(purchased, affinities, top_n)
        ),
        lambda: _rank_by_popularity(purchased),
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "stock_code")
    return (
        personalized.unionByName(
            _get_popularity_fallback(purchased, personalized, popular, top_n)
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .where(col("product_rank") <= top_n)
        .select(*RECOMMENDATION_SCHEMA.names)
    )


def _build_affinity_vectors(
    sales: DataFrame, thresholds: AssociationThresholds
) -> DataFrame:
    """Build a sparse vector per product of its affinities to associated products.

    Affinity is the increase in purchase probability over the baseline. Each vector also holds an
    exclusion weight for the product itself. Baskets are keyed by customer, day and invoice.
    """
    day = unix_date(to_day("invoice_date"))
    basket_key = concat_ws("/", "customer_id", day, "invoice_number")
    baskets = Baskets.from_lines(
        sales.select(basket_key, "stock_code").toDF("basket", "item")
    )
    affinity = col("n_together") / col("own_n") * (1 - 1 / col("lift"))
    return (
        find_all_cooccurring_items(baskets, thresholds.min_together)
        .where(col("n_together") >= thresholds.min_confidence * col("own_n"))
        .where(col("lift") > thresholds.min_lift)
        .select("own_item", "own", "other", ceil(affinity * _SCORE_SCALE))
        .union(
            baskets.items.select("item", "item_id", "item_id", lit(_EXCLUSION_WEIGHT))
        )
        .toDF("stock_code", "item_id", "other", "pull")
        .groupBy("stock_code", "item_id")
        .agg(collect_list(struct("other", "pull")).alias("pulls"))
        .withColumns({"items": col("pulls.other"), "weights": col("pulls.pull")})
        .drop("pulls")
    )


def _get_personalized_recommendations(
    purchased: DataFrame, affinities: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's top unpurchased products by affinity summed over their purchases."""
    product_counts = purchased.groupBy("customer_id").count()
    skewed_customers = materialize(
        product_counts.where(col("count") > BUSY_CUSTOMER_PRODUCTS)
    )
    vectors = affinities.select(col("stock_code").alias("name"), "items", "weights")

    def build_links(how: str) -> DataFrame:
        return (
            purchased.join(skewed_customers, "customer_id", how)
            .select(*_CUSTOMER_PRODUCT_KEYS)
            .toDF("key", "name")
        )

    rank_window = Window.partitionBy("key").orderBy(desc("total"), "item")
    skewed_customer_scores = (
        build_links("left_semi")
        .join(vectors, "name")
        .select("key", inline(arrays_zip("items", "weights")).alias("item", "weight"))
        .groupBy("key", "item")
        .agg(F.sum("weight").alias("total"))
        .withColumn("place", row_number().over(rank_window))
        .where((col("place") <= top_n) & (col("total") > 0))
        .drop("place")
    )
    return (
        sum_linked_vectors(build_links("left_anti"), vectors, top_n)
        .union(skewed_customer_scores)
        .toDF("customer_id", "item_id", "pull")
        .join(affinities, "item_id")
        .select(*_CUSTOMER_PRODUCT_KEYS, (col("pull") / _SCORE_SCALE).alias("score"))
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    buyer_counts = purchased.groupBy("stock_code").count()
    return compute_running_totals(
        buyer_counts, [desc("count"), "stock_code"], place=lit(1)
    ).rows


def _get_popularity_fallback(
    purchased: DataFrame, personalized: DataFrame, popular: DataFrame, top_n: int
) -> DataFrame:
    """Return popular products for customers with fewer than ``top_n`` personalized recommendations.

    A customer who purchased m products only needs the m + ``top_n`` most popular as candidates, so
    the candidate count is linear in the purchases even for a customer who bought nearly everything.
    """
    excluded = purchased.unionByName(personalized, allowMissingColumns=True)
    fallback_customers = materialize(
        excluded.groupBy("customer_id")
        .agg(
            (count("*") - count("score") + top_n).alias("last"),
            count("score").alias("picks"),
        )
        .where(col("picks") < top_n)
    )
    rank_range_end = least(col("first") + _RANKS_PER_ROW - 1, "last")
    return (
        fallback_customers.withColumn(
            "first", explode(sequence(lit(1), "last", lit(_RANKS_PER_ROW)))
        )
        .repartition("customer_id", "first")
        .withColumn("place", explode(sequence("first", rank_range_end)))
        .join(popular, "place")
        .join(
            excluded.join(fallback_customers, "customer_id", "left_semi"),
            _CUSTOMER_PRODUCT_KEYS,
            "left_anti",
        )
        .select(*_CUSTOMER_PRODUCT_KEYS, (-col("place")).cast(DOUBLE).alias("score"))
    )
