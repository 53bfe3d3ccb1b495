"""Return risk for web orders: a logistic regression on features available at checkout."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models import registry
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

RETURN_RISK_MODEL = "return_risk"

_BULK_QUANTITY = 4

# Strength of the L2 prior that shrinks coefficients towards zero, as an equivalent order count.
_PRIOR_STRENGTH = 3.0


def get_settled_orders(web_sales: DataFrame) -> DataFrame:
    """Select completed and returned orders with features (``traits``) and a ``returned`` label."""
    features = {
        "category": F.col("category"),
        "payment": F.col("payment_method"),
        "platform": F.col("platform"),
        "quantity": F.least("quantity", F.lit(_BULK_QUANTITY)),
    }
    return web_sales.filter(F.col("order_status").isin("Completed", "Returned")).select(
        "order_id",
        "order_date",
        F.array(
            *(F.concat_ws("=", F.lit(name), features[name]) for name in features)
        ).alias("traits"),
        (F.col("order_status") == "Returned").alias("returned"),
    )


def train_return_risk(warehouse: Warehouse, orders: DataFrame, before: date) -> None:
    """Fit and save the return risk model on settled orders dated earlier than ``before``.

    Orders with identical features and label are aggregated into one weighted example, so the cost
    of each iteration does not grow with the number of orders.
    """
    history = orders.filter(F.col("order_date") < before)
    with Scratch(warehouse.spark) as scratch:
        train_df = scratch.checkpoint(
            history.groupBy(
                "traits", F.col("returned").cast("double").alias("label")
            ).count()
        )
        order_count = train_df.agg(F.sum("count")).first()[0] or 1
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_STRENGTH / order_count,
            standardization=False,
        )
        vectorizer = CountVectorizer(inputCol="traits", outputCol="features")
        pipeline = Pipeline(stages=[vectorizer, regression])
        registry.fit_and_store(warehouse, RETURN_RISK_MODEL, pipeline, train_df)


def score_return_risk(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add ``return_probability`` using the saved model. Unseen feature values are ignored."""
    probability = vector_to_array(F.col("probability"))[1]
    return registry.score(
        warehouse, RETURN_RISK_MODEL, orders, "return_probability", probability
    )
