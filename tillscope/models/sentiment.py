"""A sentiment model trained on manually labelled reviews.

The model is naive Bayes over binary unigram and bigram features; bigrams distinguish 'not good'
from 'good'. Training takes a single pass, and feature hashing keeps the model size fixed
regardless of vocabulary size.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillscope.analytics.classifier import DEFAULT_RUN_ID
from tillscope.operators.partitioning import repartition_small_input

HASH_BUCKETS = 2**17

# Written as SQL so that the text preprocessing is saved and loaded with the model.
_UNIGRAMS_AND_BIGRAMS_SQL = r"""
    SELECT * EXCEPT (words),
           words || zip_with(words, array_prepend(words, 0), (word, before) -> hash(before, word))
               AS terms
    FROM (
        SELECT *,
               transform(
                   array_remove(split(lower(coalesce(review_str, '')), r"[^\p{L}']"), ''),
                   word -> hash(word)
               ) AS words
        FROM __THIS__
    )
"""


def train_sentiment_model(labelled_reviews: DataFrame, model_path: str) -> None:
    """Train on the labelled, non-holdout rows and save the model to a new directory."""
    train_df = labelled_reviews.where(
        ~col("is_holdout") & col("is_positive").isNotNull()
    ).select("review_str", col("is_positive").cast("double").alias("label"))
    # One empty example per class smooths the priors and ensures the model has both classes
    # even if the training data contains only one.
    smoothing_df = labelled_reviews.sparkSession.range(2, numPartitions=1).select(
        lit(""), col("id").cast("double")
    )
    feature_stages = [
        SQLTransformer(statement=_UNIGRAMS_AND_BIGRAMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=HASH_BUCKETS,
            binary=True,
        ),
    ]
    features_df = PipelineModel(feature_stages).transform(
        repartition_small_input(train_df).union(smoothing_df)
    )
    PipelineModel([*feature_stages, NaiveBayes().fit(features_df)]).save(model_path)


class SentimentModel:
    """A saved sentiment model, loaded together with its preprocessing stages."""

    def __init__(self, model_path: str):
        self._stages = PipelineModel.load(model_path)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``positive_probability`` and ``positive_review`` (probability of at least 0.5)."""
        probability = vector_to_array(col("probability"))[1]
        return (
            self._stages.transform(repartition_small_input(reviews))
            .select(*reviews.columns, probability.alias("positive_probability"))
            .withColumn("positive_review", col("positive_probability") >= 0.5)
        )

    def classify(self, reviews: DataFrame, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
        """Classify reviews as a drop-in for the keyword classifier. Null text is never positive."""
        is_positive = col("review_str").isNotNull() & col("positive_review")
        return self.predict(reviews).select(
            "cid",
            is_positive.alias("positive_review"),
            lit(run_id).alias("insert_date"),
        )
