"""Next-quarter repurchase and spend predictions for known customers.

Both models train on features computed one quarter before the cutoff, so their labels are already
observed. Training and scoring use the same lookback window.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import days_before
from tallyhouse.functions.money import money_sum
from tallyhouse.models import registry
from tallyhouse.plans.gold import filter_known_customers
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

REPURCHASE_MODEL = "repurchase"
NEXT_QUARTER_SALES_MODEL = "next_quarter_sales"

HORIZON_DAYS = 91

_QUARTER_DAYS = 90
_LOOKBACK_DAYS = 180
_HALF_LIVES = {"sales_lately": 20, "sales_this_season": 80}

# Pseudo-count for shrinking a customer's mean sale amount towards the global mean.
_PRIOR_SALES = 20


def aggregate_customer_days(sales: DataFrame) -> DataFrame:
    """Aggregate the ``sales`` count and total ``spend`` by known customer and order date."""
    grouped = filter_known_customers(sales).groupBy("customer_id", "order_date")
    return grouped.agg(
        F.count("*").alias("sales"), money_sum("total_amount").alias("spend")
    )


def build_customer_profiles(customer_days: DataFrame, cutoff: date) -> DataFrame:
    """Build features and next-quarter labels for customers with a purchase by ``cutoff``.

    Only the labels, ``later_sales`` and ``actual_spend``, use data after the cutoff.
    """
    age_days = days_before(cutoff, "order_date")
    in_history = age_days >= 0
    in_horizon = age_days.between(-HORIZON_DAYS, -1)
    in_last_quarter = in_history & (age_days < _QUARTER_DAYS)
    in_lookback = in_history & (age_days < _LOOKBACK_DAYS)

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    decayed_sales = (
        sum_if(in_lookback, F.col("sales") * F.pow(0.5, age_days / half_life)).alias(
            name
        )
        for name, half_life in _HALF_LIVES.items()
    )
    profiles = customer_days.groupBy("customer_id").agg(
        F.min(F.when(in_history, age_days)).alias("recency_days"),
        F.count_if(in_last_quarter).alias("days_last_quarter"),
        F.count_if(in_lookback).alias("days_in_lookback"),
        *decayed_sales,
        sum_if(in_history, F.col("sales")).alias("past_sales"),
        sum_if(in_history, F.col("spend")).cast("double").alias("past_spend"),
        money_sum(F.when(in_last_quarter, F.col("spend"))).alias("previous_spend"),
        sum_if(in_horizon, F.col("sales")).alias("later_sales"),
        money_sum(F.when(in_horizon, F.col("spend"))).alias("actual_spend"),
    )
    return profiles.filter(F.col("past_sales") > 0)


def _build_training_profiles(customer_days: DataFrame, cutoff: date) -> DataFrame:
    history = customer_days.filter(F.col("order_date") <= cutoff)
    return build_customer_profiles(history, cutoff - timedelta(days=HORIZON_DAYS))


def _recency_frequency_features() -> dict[str, Column]:
    input_cols = ("recency_days", "days_last_quarter", "days_in_lookback")
    return {f"log_{name}": F.log1p(name) for name in input_cols}


def train_repurchase(
    warehouse: Warehouse, customer_days: DataFrame, cutoff: date
) -> None:
    """Fit and save a repurchase logistic regression on recency and frequency up to ``cutoff``."""
    features = _recency_frequency_features()
    label = (F.col("later_sales") > 0).cast("double").alias("label")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    pipeline = Pipeline(
        stages=[assembler, LogisticRegression(weightCol="count", regParam=0.001)]
    )
    with Scratch(warehouse.spark) as scratch:
        grouped = (
            _build_training_profiles(customer_days, cutoff)
            .withColumns(features)
            .groupBy(*features, label)
        )
        registry.fit_and_store(
            warehouse, REPURCHASE_MODEL, pipeline, scratch.checkpoint(grouped.count())
        )


def score_repurchase(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Add each customer's ``repurchase_probability`` using the saved model."""
    probability = vector_to_array(F.col("probability"))[1]
    features = _recency_frequency_features()
    scored = registry.score(
        warehouse,
        REPURCHASE_MODEL,
        profiles.withColumns(features),
        "repurchase_probability",
        probability,
    )
    return scored.drop(*features)


def train_spend(warehouse: Warehouse, customer_days: DataFrame, cutoff: date) -> None:
    """Fit and save a regression of next-quarter sales count on recent sales up to ``cutoff``.

    A linear model extrapolates to resellers with a thousand times the typical volume. Sample
    weights account for variance growing with the count, so those resellers do not dominate the fit.
    """
    assembler = VectorAssembler(inputCols=list(_HALF_LIVES), outputCol="features")
    regression = LinearRegression(
        labelCol="later_sales", weightCol="weight", regParam=0.001
    )
    with Scratch(warehouse.spark) as scratch:
        weight = (1 / (1 + F.col("sales_this_season"))).alias("weight")
        train_df = _build_training_profiles(customer_days, cutoff).select(
            *_HALF_LIVES, "later_sales", weight
        )
        pipeline = Pipeline(stages=[assembler, regression])
        registry.fit_and_store(
            warehouse, NEXT_QUARTER_SALES_MODEL, pipeline, scratch.checkpoint(train_df)
        )


def score_spend(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Add ``predicted_spend``: predicted sales count times the customer's smoothed mean sale."""
    global_mean = (
        profiles.agg(F.sum("past_spend") / F.sum("past_sales")).first()[0] or 0.0
    )
    prior_spend = _PRIOR_SALES * global_mean
    smoothed_mean = (F.col("past_spend") + prior_spend) / (
        F.col("past_sales") + _PRIOR_SALES
    )
    spend = F.greatest("prediction", F.lit(0.0)) * smoothed_mean
    return registry.score(
        warehouse, NEXT_QUARTER_SALES_MODEL, profiles, "predicted_spend", spend
    )
