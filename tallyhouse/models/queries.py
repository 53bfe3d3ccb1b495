"""Entry points that train and score models on a directory of Parquet extracts.

Each predictive model uses a time-based split: it trains on earlier sales and returns predictions
alongside actuals for the holdout period.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import forecast, outlook, recommendations, returns, segments
from tallyhouse.plans.extract import EXTRACTED_AT, Extract, create_warehouse
from tallyhouse.plans.gold import MART_KEY
from tallyhouse.sources.feeds import WEB
from tallyhouse.sources.scratch import checkpoint

QUARTER_END = date(2025, 3, 31)
HOLDOUT_START = date(2025, 5, 1)
FORECAST_ORIGIN = date(2025, 6, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster known customers into five segments by recency, frequency and spend."""
    customers = Extract(spark, data_dir).customers()
    warehouse = create_warehouse(spark)
    features = checkpoint(
        segments.build_segment_features(customers, EXTRACTED_AT.date())
    )
    segments.train_segments(warehouse, features)
    return segments.assign_segments(warehouse, features)


def return_risk_scores(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the return probability of each settled web order dated on or after ``start``."""
    orders = checkpoint(
        returns.get_settled_orders(Extract(spark, data_dir).silver(WEB))
    )
    warehouse = create_warehouse(spark)
    returns.train_return_risk(warehouse, orders, before=start)
    scored = returns.score_return_risk(
        warehouse, orders.filter(F.col("order_date") >= start)
    )
    return scored.select("order_id", "returned", "return_probability")


def repurchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_END
) -> DataFrame:
    """Predict each customer's repurchase probability for the quarter after ``cutoff``."""
    customer_days = checkpoint(
        outlook.aggregate_customer_days(Extract(spark, data_dir).core_sales())
    )
    warehouse = create_warehouse(spark)
    outlook.train_repurchase(warehouse, customer_days, cutoff)
    scored = outlook.score_repurchase(
        warehouse, outlook.build_customer_profiles(customer_days, cutoff)
    )
    bought_again = (F.col("later_sales") > 0).alias("bought_again")
    return scored.select(
        "customer_id", "recency_days", bought_again, "repurchase_probability"
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_END
) -> DataFrame:
    """Predict each customer's spend in the quarter after ``cutoff``."""
    customer_days = checkpoint(
        outlook.aggregate_customer_days(Extract(spark, data_dir).core_sales())
    )
    warehouse = create_warehouse(spark)
    outlook.train_spend(warehouse, customer_days, cutoff)
    scored = outlook.score_spend(
        warehouse, checkpoint(outlook.build_customer_profiles(customer_days, cutoff))
    )
    return scored.select(
        "customer_id", "previous_spend", "actual_spend", "predicted_spend"
    )


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, last_known: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast each market's daily revenue for the four weeks after ``last_known``."""
    daily = checkpoint(
        Extract(spark, data_dir).daily().select(*MART_KEY, "total_revenue")
    )
    return forecast.join_actuals(forecast.forecast_revenue(daily, last_known), daily)


def product_recommendations(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Publish each known customer's top ten products, excluding those bought before ``start``."""
    history = recommendations.get_first_purchases(Extract(spark, data_dir).core_sales())
    top_products = recommendations.recommend(history, before=start)
    return create_warehouse(spark).publish(
        recommendations.RECOMMENDATIONS, top_products
    )
