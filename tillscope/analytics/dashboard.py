"""Dashboard reports built on the behaviour metrics table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from tillscope.functions.money import spending_bin


def _amount_bin(alias: str = "spending_bin") -> Column:
    return spending_bin(col("amount_spent")).alias(alias)


def average_spent(metrics: DataFrame) -> DataFrame:
    """Return one row with the mean non-null ``amount_spent``, summed exactly and divided once."""
    mean = try_divide(F.sum("amount_spent").cast("double"), count("amount_spent"))
    return metrics.agg(mean.alias("average_spent"))


def spending_histogram(metrics: DataFrame) -> DataFrame:
    """Count the customers in each non-empty spending bin, ordered by bin label."""
    return metrics.groupBy(_amount_bin()).count().orderBy("spending_bin")


def dashboard(metrics: DataFrame) -> DataFrame:
    """Return the spending histogram with the overall average spend added to every row."""
    return spending_histogram(metrics).withColumn(
        "average_spent", average_spent(metrics).scalar()
    )


def sentiment_by_spending_bin(metrics: DataFrame) -> DataFrame:
    """Average the per-customer share of positive reviews within each spending bin."""
    positive_share = try_divide("num_positive_reviews", "num_reviews")
    return metrics.groupBy(_amount_bin()).agg(
        count("*").alias("n_customers"),
        avg(positive_share).alias("mean_positive_share"),
    )


def bin_migration(stored_metrics: DataFrame, fresh_metrics: DataFrame) -> DataFrame:
    """Count customers by stored and fresh spending bin, using 'absent' if missing from a table."""
    return (
        stored_metrics.select("customer_id", _amount_bin("stored_bin"))
        .join(
            fresh_metrics.select("customer_id", _amount_bin("fresh_bin")),
            "customer_id",
            "full",
        )
        .fillna("absent", ["stored_bin", "fresh_bin"])
        .groupBy("stored_bin", "fresh_bin")
        .agg(count("*").alias("n_customers"))
    )
