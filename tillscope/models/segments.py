"""Customer segmentation by purchase activity, spending and review sentiment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
)

from tillscope.analytics.metrics import true_totals
from tillscope.scratch import materialize

_MAX_ITERATIONS = 500
# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 1e-3
_MAX_STARTS = 10


def segment_customers(
    purchases: DataFrame, reviews: DataFrame, k: int = 5
) -> DataFrame:
    """Assign a ``segment`` to each customer with purchases, running k-means to convergence.

    The features are log line count, log spend and the share of positive reviews, all standardised.
    """
    positive_share = coalesce(try_divide("n_positive", "n_reviews"), lit(0.0))
    customers = materialize(
        true_totals(purchases, reviews)
        .where(F.col("n_lines") > 0)
        .select(
            "customer_id", "n_lines", "amount", positive_share.alias("positive_share")
        )
    )
    features = [
        log1p("n_lines"),
        log1p(greatest(F.col("amount").cast("double"), lit(0.0))),
        F.col("positive_share"),
    ]
    n_segments = len(customers.select(*features).distinct().head(k))
    if n_segments < 2:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn(
        "features", _standardise_features(customers, features)
    )
    return (
        _fit_until_converged(features_df, n_segments)
        .transform(features_df)
        .drop("features")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return a vector of the features scaled to mean 0 and variance 1. Constant ones become 0."""
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    scaled = (
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    )
    return array_to_vector(array(*scaled))


def _fit_until_converged(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it does not converge or leaves a cluster empty."""
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=k,
            predictionCol="segment",
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(features_df)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means did not converge on {k} segments in {_MAX_STARTS} starts"
    )
