"""Queries that train a model and return its predictions, saving artifacts to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analytics.metrics import behaviour_metrics
from tillscope.models import outlook, recommendations, segments, sentiment, topics
from tillscope.plans.lake import Lake
from tillscope.scratch import new_scratch_folder
from tillscope.sinks.warehouse import WarehouseTable
from tillscope.sources.tables import read_table, read_tables


def _train_and_load_sentiment_model(
    spark: SparkSession, data_dir: str
) -> sentiment.SentimentModel:
    model_path = new_scratch_folder(spark, "sentiment_model").path
    sentiment.train_sentiment_model(
        read_table(spark, data_dir, "labelled_review"), model_path
    )
    return sentiment.SentimentModel(model_path)


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model to replace the keyword rule and return its holdout predictions."""
    holdout_reviews = read_table(spark, data_dir, "labelled_review").where("is_holdout")
    predictions = _train_and_load_sentiment_model(spark, data_dir).predict(
        holdout_reviews
    )
    return predictions.select("sample_id", "positive_probability", "positive_review")


def learned_behaviour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer metrics using a trained sentiment model instead of the keyword rule."""
    purchases, reviews = read_tables(spark, data_dir, "user_purchase", "movie_review")
    lake = Lake(spark, new_scratch_folder(spark, "lake").path)
    lake.store_clean_reviews(
        _train_and_load_sentiment_model(spark, data_dir).classify(reviews)
    )
    return behaviour_metrics(purchases, lake.read_clean_reviews())


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of no purchase in the last 90 days from earlier data."""
    tables = read_tables(spark, data_dir, "user_purchase", "review_feed")
    return outlook.predict_churn(*tables, new_scratch_folder(spark, "churn_model").path)


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spend in the last 90 days from earlier data."""
    purchases = read_table(spark, data_dir, "user_purchase")
    return outlook.forecast_spend(
        purchases, new_scratch_folder(spark, "spend_model").path
    )


def customer_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and expected spend for the next 90 days."""
    tables = read_tables(spark, data_dir, "user_purchase", "review_feed")
    return outlook.predict_customer_outlook(
        *tables, new_scratch_folder(spark, "outlook_models").path
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase activity, spend and review sentiment."""
    tables = read_tables(spark, data_dir, "user_purchase", "movie_review")
    return segments.segment_customers(*tables)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, training on sales before the last 90 days."""
    training_sales = recommendations.get_training_sales(
        read_table(spark, data_dir, "user_purchase")
    )
    table = WarehouseTable.scratch(
        spark, "recommendations", recommendations.RECOMMENDATION_SCHEMA
    )
    table.insert(recommendations.recommend(training_sales))
    return table.read()


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's top terms, size and share of positive reviews."""
    return topics.discover_topics(
        *read_tables(spark, data_dir, "movie_review", "stop_words")
    )
