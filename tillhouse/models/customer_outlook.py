"""Predict each customer's churn probability and spend for a future period.

Both models are trained on historical data: features are computed as of one period before the cutoff,
and labels come from the training window that follows. That window covers at most the later half of all
visits. If this makes it shorter than the period, day counts are scaled up proportionally, so a short
history trains the same models for the same horizon. Predictions never use sales on or after the cutoff.
"""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import THIRD_QUARTER
from tillhouse.functions.dates import Period
from tillhouse.functions.money import amount_or_zero, total, sum_or_zero
from tillhouse.sources.layout import filter_sales_by_period
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

_QUARTER_DAYS = 91
_YEAR_DAYS = 365

# Minimal regularisation to keep coefficients finite with constant features or perfect separation.
_REG_PARAM = 1e-4


def _build_customer_features(visits: DataFrame) -> DataFrame:
    """Compute features per customer and ``cutoff``, plus the ``later_spend`` label (null if they churned)."""
    days_ago = F.ceil(F.datediff("cutoff", "sale_date") * F.col("clock_speed")).cast(
        "int"
    )
    is_past = days_ago > 0
    in_last_year = days_ago.between(1, _YEAR_DAYS)
    features = visits.groupBy("customer_id", "cutoff").agg(
        F.min(F.when(is_past, days_ago)).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        F.count_if(is_past).alias("visits"),
        F.count_if(days_ago.between(1, _QUARTER_DAYS)).alias("quarter_visits"),
        F.count_if(in_last_year).alias("year_visits"),
        F.sum(F.when(in_last_year, F.col("orders")).otherwise(0)).alias("year_orders"),
        sum_or_zero(F.when(in_last_year, F.col("spend"))).alias("year_spend"),
        sum_or_zero(F.when(is_past, F.col("spend"))).alias("past_spend"),
        total(F.when(~is_past, F.col("spend"))).alias("later_spend"),
    )
    return features.filter(F.col("visits") > 0)


def _get_training_window_days(visits: DataFrame, period: Period) -> int:
    """Return the smaller of the period length and the median visit age, in days."""
    median_age = visits.agg(
        F.median(F.datediff(F.lit(period.first), "sale_date"))
    ).first()[0]
    return min(period.length, int(median_age or 1))


def _build_training_and_scoring_features(
    sales: DataFrame, period: Period
) -> list[DataFrame]:
    """Return customer features as of the start of the training window and as of the start of ``period``."""
    visits = materialize(
        sales.filter(
            F.col("customer_id").isNotNull() & (F.col("sale_date") < period.first)
        )
        .groupBy("customer_id", "sale_date")
        .agg(F.count("*").alias("orders"), sum_or_zero("total_amount").alias("spend"))
    )
    training_days = _get_training_window_days(visits, period)
    cutoffs = [period.first - timedelta(training_days), period.first]
    time_scale = F.when(
        F.col("cutoff") < period.first, period.length / training_days
    ).otherwise(1.0)
    visits_by_cutoff = visits.withColumn(
        "cutoff", F.explode(F.lit(cutoffs))
    ).withColumn("clock_speed", time_scale)
    features = materialize(_build_customer_features(visits_by_cutoff))
    return [features.filter(F.col("cutoff") == cutoff) for cutoff in cutoffs]


def _linear_model_to_expr(model, features: list[Column]) -> Column:
    """Convert a fitted linear model to a column expression, so that scoring stays in whole-stage codegen."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _fit_churn_model(training_set: DataFrame) -> Column:
    """Fit a logistic regression on recency and frequency, and return the churn probability expression.

    If the training set contains only one class, every customer gets its Laplace-smoothed churn rate.
    """
    churned = F.col("later_spend").isNull()
    customer_count, churned_count = training_set.agg(
        F.count("*"), F.count_if(churned)
    ).first()
    if churned_count in (0, customer_count):
        return F.lit((churned_count + 1) / (customer_count + 2))

    active_days = F.col("tenure_days") - F.col("recency_days") + _QUARTER_DAYS
    visits_missed = F.col("recency_days") * F.col("visits") / active_days
    raw_features = [
        "recency_days",
        "tenure_days",
        "visits",
        "quarter_visits",
        "year_visits",
        visits_missed,
    ]
    features = [F.log1p(feature) for feature in raw_features]
    examples = training_set.select(
        array_to_vector(F.array(*features)).alias("features"),
        churned.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(examples)
    return 1 / (1 + F.exp(-_linear_model_to_expr(model, features)))


def _fit_conditional_spend_model(training_set: DataFrame) -> Column:
    """Regress retained customers' spend on their recent daily spend and orders, and return the prediction.

    A linear model extrapolates to accounts far larger than the rest. These also have higher
    variance, so they are down-weighted to stop them dominating the fit. If the training set has
    no retained customers, each customer's own spend rate is used instead.
    """
    retained = training_set.filter(F.col("later_spend").isNotNull())
    observed_days = F.least("tenure_days", F.lit(_YEAR_DAYS)) + _QUARTER_DAYS
    daily_spend = (
        F.greatest(F.col("year_spend").cast("double"), F.lit(0.0)) / observed_days
    )
    if retained.isEmpty():
        return daily_spend * _QUARTER_DAYS

    features = [daily_spend, F.col("year_orders") / observed_days]
    examples = retained.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("later_spend").cast("double").alias("label"),
        (1 / (1 + F.col("year_orders"))).alias("weight"),
    )
    model = LinearRegression(
        regParam=_REG_PARAM, weightCol="weight", solver="normal"
    ).fit(examples)
    return F.greatest(_linear_model_to_expr(model, features), F.lit(0.0))


def predict_churn(sales: DataFrame, period: Period) -> DataFrame:
    """Return recency and the probability of no sale in ``period`` for each customer who bought before it."""
    training_set, scoring_set = _build_training_and_scoring_features(sales, period)
    return scoring_set.select(
        "customer_id",
        "recency_days",
        _fit_churn_model(training_set).alias("churn_probability"),
    )


def predict_spend(sales: DataFrame, period: Period) -> DataFrame:
    """Return past spend and the expected spend in ``period`` for each customer who bought before it."""
    training_set, scoring_set = _build_training_and_scoring_features(sales, period)
    expected_spend = (
        1 - _fit_churn_model(training_set)
    ) * _fit_conditional_spend_model(training_set)
    return scoring_set.select(
        "customer_id", "past_spend", expected_spend.alias("predicted_spend")
    )


def _with_actual_spend(
    predictions: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Add each customer's actual spend in the period as ``spent``, null if they had no sale."""
    actuals = (
        filter_sales_by_period(sales, period)
        .groupBy("customer_id")
        .agg(sum_or_zero("total_amount").alias("spent"))
    )
    return predictions.join(actuals, "customer_id", "left")


def churn_prediction(sales: DataFrame, period: Period) -> DataFrame:
    """Backtest the churn model: return predicted and actual churn per customer for a past ``period``."""
    return _with_actual_spend(predict_churn(sales, period), sales, period).select(
        "customer_id",
        "recency_days",
        F.col("spent").isNull().alias("churned"),
        "churn_probability",
    )


def customer_value_prediction(sales: DataFrame, period: Period) -> DataFrame:
    """Backtest the spend model: return predicted and actual spend per customer for a past ``period``."""
    return _with_actual_spend(predict_spend(sales, period), sales, period).select(
        "customer_id",
        "past_spend",
        amount_or_zero("spent").alias("actual_spend"),
        "predicted_spend",
    )


def run_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual churn in the last third quarter."""
    return churn_prediction(SourceTables(spark, data_dir).sales, THIRD_QUARTER)


def run_customer_value_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend in the last third quarter."""
    return customer_value_prediction(SourceTables(spark, data_dir).sales, THIRD_QUARTER)
