"""Queries for market basket and co-purchase graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics import products
from tillscope.operators.cooccurrence import Baskets
from tillscope.queries import fragments as sql
from tillscope.sources.tables import read_table, read_tables

_BASKETS = """
    members AS (
        SELECT DISTINCT invoice_number, stock_code FROM user_purchase
        WHERE quantity > 0 AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
    ),
    all_baskets AS (SELECT count(DISTINCT invoice_number) AS n FROM members)"""

_PAIRS = """
    counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM members),
    pairs AS (
        SELECT a.stock_code, b.stock_code AS other_code, a.n AS n_own, b.n AS n_other,
               count(*) AS n_together
        FROM counted a JOIN counted b USING (invoice_number)
        WHERE a.stock_code <> b.stock_code
        GROUP BY ALL HAVING count(*) >= 3
    )"""


def _load_invoice_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return products.build_invoice_baskets(read_table(spark, data_dir, "user_purchase"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by invoice count, with their lift."""
    return products.bought_together(_load_invoice_baskets(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
    WITH {_BASKETS}, {_PAIRS}
    SELECT stock_code, (row_number() OVER ranking)::INTEGER AS partner_rank, other_code, n_together,
           n_together * (SELECT n FROM all_baskets) / (n_own * n_other) AS lift
    FROM pairs
    WINDOW ranking AS (PARTITION BY stock_code ORDER BY n_together DESC, other_code)
    QUALIFY partner_rank <= 5
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of products bought on the same invoice."""
    return products.frequent_product_sets(_load_invoice_baskets(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""
    WITH RECURSIVE {_BASKETS},
    occurrences AS (
        SELECT invoice_number, [stock_code] AS codes FROM members
        UNION ALL
        SELECT invoice_number, list_append(codes, stock_code)
        FROM occurrences JOIN members USING (invoice_number)
        WHERE stock_code > codes[-1]
        QUALIFY count(*) OVER (PARTITION BY codes, stock_code) * 1000
            >= (SELECT greatest(10 * 1000, n) FROM all_baskets)
    )
    SELECT array_to_string(codes, '|') AS stock_codes, len(codes)::INTEGER AS set_size,
           count(*) AS n_baskets, count(*) / (SELECT n FROM all_baskets) AS support
    FROM occurrences WHERE len(codes) >= 2 GROUP BY codes
"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component of the co-purchase graph."""
    return products.product_groups(_load_invoice_baskets(spark, data_dir))


PRODUCT_GROUPS_SQL = f"""
    WITH RECURSIVE {_BASKETS}, {_PAIRS},
    links AS MATERIALIZED (
        SELECT * FROM pairs WHERE n_together * 10 >= n_own + n_other - n_together
    ),
    reached AS (
        SELECT DISTINCT stock_code, stock_code AS origin FROM members
        UNION
        SELECT other_code, origin FROM reached JOIN links USING (stock_code)
        WHERE origin < other_code
    )
    SELECT stock_code, min(origin) AS group_code,
           count(*) OVER (PARTITION BY group_code) AS group_size
    FROM reached GROUP BY stock_code
"""


def sentiment_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment for buyers without reviews by label propagation over shared products."""
    tables = read_tables(spark, data_dir, "user_purchase", "movie_review")
    return products.propagated_sentiment(*tables)


SENTIMENT_PROPAGATION_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT customer_id, stock_code FROM user_purchase
        WHERE quantity > 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL
    ),
    scores AS (
        SELECT 0 AS step, customer_id, count(positive) > 0 AS is_seed,
               coalesce(avg(positive::INTEGER), 0.5) AS score
        FROM (SELECT DISTINCT customer_id FROM links) LEFT JOIN {sql.REVIEWS} USING (customer_id)
        GROUP BY customer_id
        UNION ALL
        SELECT step + 1, customer_id, is_seed, if(is_seed, score, avg(product_score))
        FROM (
            SELECT *, avg(score) OVER (PARTITION BY stock_code) AS product_score
            FROM scores JOIN links USING (customer_id) WHERE step < 10
        )
        GROUP BY step, customer_id, is_seed, score
    )
    SELECT customer_id, is_seed, score FROM scores WHERE step = 10
"""
