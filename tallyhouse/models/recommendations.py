"""Product recommendations from matrix factorization of purchase history.

Implicit-feedback alternating least squares (Hu, Koren and Volinsky, 2008) learns latent factors for
each customer and product from all purchases. Its cost is linear rather than quadratic in history
length, so even a reseller's history does not need truncating.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.factorization import recommend_unowned_products, factorize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import compute_running_sums
from tallyhouse.plans.gold import filter_known_customers
from tallyhouse.sources.scratch import Scratch, checkpoint

RECOMMENDATIONS = "product_recommendations"


def get_first_purchases(sales: DataFrame) -> DataFrame:
    """Return the first purchase date for each known customer and product."""
    purchases = (
        filter_known_customers(sales)
        .dropna(subset="product_id")
        .groupBy("customer_id", "product_id")
    )
    return purchases.agg(F.min("order_date").alias("first_day"))


def _index_products(purchases: DataFrame) -> DataFrame:
    """Assign each distinct ``product_id`` a zero-based index, ``item``."""
    products = purchases.select("product_id").distinct()
    indexed = compute_running_sums(
        products, [F.asc("product_id")], {"item": F.lit(1)}
    ).rows
    return indexed.select("product_id", (F.col("item") - 1).cast("int").alias("item"))


def recommend(history: DataFrame, before: date, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` unowned products, trained on data prior to ``before``.

    ``bought_later`` flags products the customer went on to buy on or after that date.
    """
    is_train = F.col("first_day") < before
    item = F.col("item")
    with Scratch(history.sparkSession) as scratch:
        history = scratch.checkpoint(
            history.dropna(subset=["customer_id", "product_id"])
        )
        product_index = scratch.checkpoint(_index_products(history.filter(is_train)))
        # Repartition first: partial aggregation with collect_list would not reduce shuffle size.
        baskets = scratch.checkpoint(
            lookup_join(history, product_index, ["product_id"], "inner")
            .repartition("customer_id")
            .groupBy("customer_id")
            .agg(
                F.sort_array(F.collect_list(F.when(is_train, item))).alias("owned"),
                F.collect_list(F.when(~is_train, item)).alias("later"),
            )
            .filter(F.size("owned") > 0)
        )
        top_items = recommend_unowned_products(
            baskets, factorize(baskets, product_index.count()), count
        )
        top_products = top_items.join(F.broadcast(product_index), "item").select(
            "customer_id",
            "position",
            "product_id",
            F.greatest("score", F.lit(0.0)).alias("score"),
            "bought_later",
        )
        return checkpoint(top_products)
