"""Customer churn prediction and spend forecasting.

Each model predicts a *target* period of ``horizon`` days. It is trained on the preceding period,
with features from the history before that period, and then scored on the history before the target.
No target data leaks into features or training labels, so the same code can backtest on the last
days of the purchase data and forecast the days after them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    unix_date,
    when,
)

from tillscope.analytics.classifier import positive_review
from tillscope.analytics.lines import filter_dated_customer_lines, having
from tillscope.functions.dates import to_day
from tillscope.functions.money import (
    MILLS_PER_UNIT,
    checked_sum,
    line_mills,
    sum_or_zero,
    to_money,
)
from tillscope.scratch import materialize

HORIZON_DAYS = 90

_RIDGE_PENALTY = 0.01
# Added to a customer's observed days, so that a single recent visit does not imply a daily rate.
_PRIOR_DAYS = 30
# ln(1 + amount) for the maximum value of the money type.
_MAX_LOG_AMOUNT = 36.8


@dataclass(frozen=True)
class _Periods:
    """Consecutive training and target periods ending on ``last_day`` (days since the epoch)."""

    last_day: int
    horizon: int

    @classmethod
    def ending_with(cls, purchases: DataFrame, horizon: int) -> _Periods:
        lines = filter_dated_customer_lines(purchases)
        last_day = lines.agg(unix_date(F.max(to_day("invoice_date")))).first()[0]
        return cls(last_day or 0, horizon)

    def next(self) -> _Periods:
        return _Periods(self.last_day + self.horizon, self.horizon)

    def view(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per period, adding ``is_target`` and ``ago``.

        ``ago`` is the number of days from ``day`` to the period's first day, so it is positive for
        rows before the period.
        """
        first_day = (
            self.last_day + 1 - self.horizon * when(col("is_target"), 1).otherwise(2)
        )
        return df.withColumn("is_target", explode(lit([False, True]))).withColumn(
            "ago", first_day - unix_date("day")
        )


def predict_churn(
    purchases: DataFrame,
    review_feed: DataFrame,
    model_path: str,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest churn, returning each existing customer's actual outcome and predicted probability.

    A customer has churned if they have no purchase lines in the last ``horizon`` days.
    """
    periods = _Periods.ending_with(purchases, horizon)
    customers = _with_positive_share(
        _build_customer_histories(purchases, periods), review_feed, periods
    )
    predictions = _with_churn_probability(materialize(customers), model_path).where(
        "is_target"
    )
    return predictions.select("customer_id", "churned", "churn_probability")


def forecast_spend(
    purchases: DataFrame, model_path: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest actual against predicted spend per existing customer in the last ``horizon`` days."""
    customers = _build_customer_histories(
        purchases, _Periods.ending_with(purchases, horizon)
    )
    predictions = _with_predicted_amount(materialize(customers), model_path).where(
        "is_target"
    )
    actual_amount = to_money(col("period_mills")).alias("actual_amount")
    return predictions.select("customer_id", actual_amount, "predicted_amount")


def predict_customer_outlook(
    purchases: DataFrame,
    review_feed: DataFrame,
    models_path: str,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each customer's ``churn_probability`` and ``predicted_amount`` for the next period."""
    periods = _Periods.ending_with(purchases, horizon).next()
    customers = _with_positive_share(
        _build_customer_histories(purchases, periods), review_feed, periods
    )
    churn_scores = _with_churn_probability(
        materialize(customers), f"{models_path}/churn"
    )
    predictions = _with_predicted_amount(churn_scores, f"{models_path}/spend").where(
        "is_target"
    )
    return predictions.select("customer_id", "churn_probability", "predicted_amount")


def _with_churn_probability(customers: DataFrame, model_path: str) -> DataFrame:
    features = {
        **_build_activity_features(),
        "mood": coalesce("positive_share", lit(0.5)),
    }
    predictions = _fit_and_predict(
        customers, features, col("churned"), "binomial", model_path
    )
    return predictions.withColumnRenamed("prediction", "churn_probability")


def _with_predicted_amount(customers: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_amount``, regressing on ``ln(1 + amount)`` so top spenders do not dominate."""
    features = {
        **_build_activity_features(),
        "visit_value": _log_amount(col("mills") / col("n_visits")),
        "recent_value": _log_amount(col("recent_mills")),
    }
    label = _log_amount(col("period_mills"))
    clipped = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_AMOUNT))
    predictions = _fit_and_predict(customers, features, label, "gaussian", model_path)
    return predictions.withColumn("predicted_amount", expm1(clipped)).drop("prediction")


def _build_customer_histories(purchases: DataFrame, periods: _Periods) -> DataFrame:
    """Aggregate prior activity and in-period outcomes per period and previously seen customer."""
    visits = (
        filter_dated_customer_lines(purchases)
        .groupBy("customer_id", to_day("invoice_date").alias("day"))
        .agg(checked_sum(line_mills()).alias("mills"))
    )
    days_ago, mills = col("ago"), col("mills")
    before_period = days_ago > 0
    is_recent = days_ago.between(1, periods.horizon)
    in_period = days_ago.between(1 - periods.horizon, 0)
    return (
        periods.view(visits)
        .groupBy("customer_id", "is_target")
        .agg(
            F.min(when(before_period, days_ago)).alias("silence"),
            F.max(days_ago).alias("tenure"),
            count_if(before_period).alias("n_visits"),
            count_if(is_recent).alias("n_recent_visits"),
            sum_or_zero(when(before_period, mills)).alias("mills"),
            sum_or_zero(when(is_recent, mills)).alias("recent_mills"),
            bool_and(~in_period).alias("churned"),
            sum_or_zero(when(in_period, mills)).alias("period_mills"),
        )
        .where(col("n_visits") > 0)
    )


def _with_positive_share(
    customers: DataFrame, review_feed: DataFrame, periods: _Periods
) -> DataFrame:
    """Add the smoothed ``positive_share`` of reviews received before the period, or null if none."""
    reviews = (
        having(review_feed, "customer_id")
        .select(
            "review_id",
            "customer_id",
            to_day("received_at").alias("day"),
            positive_review(),
        )
        .distinct()
    )
    sentiment = (
        periods.view(reviews)
        .where(col("ago") > 0)
        .groupBy("customer_id", "is_target")
        .agg(
            ((count_if("positive_review") + 1) / (count("*") + 2)).alias(
                "positive_share"
            )
        )
    )
    return customers.join(sentiment, ["customer_id", "is_target"], "left")


def _build_activity_features() -> dict[str, Column]:
    recency = col("silence")
    n_visits = col("n_visits")
    active_visit_rate = n_visits / (col("tenure") - recency + _PRIOR_DAYS)
    return {
        "silent_days": recency,
        "log_silence": log1p(recency),
        "log_pace": log(n_visits / (col("tenure") + _PRIOR_DAYS)),
        "log_recent_visits": log1p("n_recent_visits"),
        "log_missed_visits": log1p(recency * active_visit_rate),
    }


def _log_amount(mills: Column) -> Column:
    return log1p(greatest(mills / MILLS_PER_UNIT, lit(0.0)))


def _fit_and_predict(
    customers: DataFrame,
    features: dict[str, Column],
    label: Column,
    family: str,
    model_path: str,
) -> DataFrame:
    """Fit on the training period, save the model to a new folder and add its ``prediction``."""
    examples = customers.withColumns({**features, "label": label.cast("double")})
    training = examples.where(~col("is_target"))
    model: PipelineModel = _build_estimator(training, list(features), family).fit(
        training
    )
    model.save(model_path)
    return model.transform(examples).select(*customers.columns, "prediction")


def _build_estimator(
    training: DataFrame, features: list[str], family: str
) -> Estimator:
    """Build a GLM pipeline on the non-constant features.

    Falls back to predicting the smoothed label mean if the label or all features are constant.
    """
    stats = training.agg(
        ((sum_or_zero("label") + 0.5) / (count("*") + 1)).alias("smoothed_mean"),
        *((F.min(name) < F.max(name)).alias(name) for name in ("label", *features)),
    ).first()
    varying_features = [name for name in features if stats[name]]
    if not (varying_features and stats["label"]):
        baseline_sql = (
            f"SELECT *, double({stats.smoothed_mean}) AS prediction FROM __THIS__"
        )
        return Pipeline(stages=[SQLTransformer(statement=baseline_sql)])
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=varying_features, outputCol="features"),
            GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY),
        ]
    )
