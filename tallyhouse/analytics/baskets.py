"""Market basket analysis. A basket is the set of products a known customer bought on one day.

Typical baskets are small enough to explode into product pairs. Resellers can buy much of the
catalog every day, and exploding those baskets would dominate the job. Wide baskets are instead
encoded as per-product bitmasks of purchase days, so each pair is compared once per 64 days. The
comparisons are split into bounded-size tiles and distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.graph import pagerank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.gold import filter_known_customers
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import Scratch, checkpoint

MIN_SHARED_BASKETS = 3
MAX_EXPLODED_BASKET_SIZE = 32
TILE_SIZE = 128

_BASKET_KEY = ("customer_id", "order_date")
_BASKET_CHUNK_KEY = ("customer_id", "stretch")


def _build_basket_items(sales: DataFrame) -> DataFrame:
    """Return one row per basket item, listing subsequent items in ``later`` unless ``wide``."""
    basket_window = Window.partitionBy(*_BASKET_KEY).orderBy("product_id")
    position = F.row_number().over(basket_window)
    next_items = F.collect_list("product_id").over(
        basket_window.rowsBetween(1, MAX_EXPLODED_BASKET_SIZE)
    )
    return (
        filter_known_customers(sales)
        .select(*_BASKET_KEY, "product_id")
        .dropna()
        .distinct()
        .withColumns({"position": position, "later": next_items})
        .withColumn(
            "wide", F.col("position") + F.size("later") > MAX_EXPLODED_BASKET_SIZE
        )
        .withColumn("later", F.when(~F.col("wide"), F.col("later")))
    )


def _count_pairs_by_explode(basket_items: DataFrame) -> DataFrame:
    pairs = basket_items.select("product_id", F.explode("later"), F.lit(1))
    return pairs.toDF("product_a", "product_b", "baskets")


def _count_pairs_by_bitmask(basket_items: DataFrame) -> DataFrame:
    epoch_day = F.unix_date("order_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, F.lit(64))
    )
    position = F.row_number().over(
        Window.partitionBy(*_BASKET_CHUNK_KEY).orderBy("product_id")
    )
    mask_blocks = (
        basket_items.groupBy(
            "customer_id", F.shiftright(epoch_day, 6).alias("stretch"), "product_id"
        )
        .agg(F.bit_or(day_bit).alias("days"))
        .withColumn("strip", F.ceil(position / TILE_SIZE))
        .groupBy(*_BASKET_CHUNK_KEY, "strip")
        .agg(F.collect_list(F.struct("product_id", "days")).alias("masks"))
    )
    tiles = (
        mask_blocks.toDF(*_BASKET_CHUNK_KEY, "row", "row_masks")
        .join(
            mask_blocks.toDF(*_BASKET_CHUNK_KEY, "column", "column_masks"),
            list(_BASKET_CHUNK_KEY),
        )
        .filter(F.col("row") <= F.col("column"))
        .repartition(
            shuffle_partitions(basket_items.sparkSession),
            *_BASKET_CHUNK_KEY,
            "row",
            "column",
        )
    )
    return (
        tiles.select(F.explode("row_masks").alias("a"), "column_masks")
        .select("a", F.explode("column_masks").alias("b"))
        .select(
            F.col("a.product_id").alias("product_a"),
            F.col("b.product_id").alias("product_b"),
            F.bit_count(F.col("a.days").bitwiseAND(F.col("b.days"))).alias("baskets"),
        )
        .filter((F.col("baskets") > 0) & (F.col("product_a") < F.col("product_b")))
    )


def product_affinity(
    sales: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    with Scratch(sales.sparkSession) as scratch:
        basket_items = scratch.checkpoint(_build_basket_items(sales))
        total_baskets = float(basket_items.filter(F.col("position") == 1).count())
        product_counts = basket_items.groupBy("product_id").count()
        frequent_products = checkpoint(
            product_counts.filter(F.col("count") >= min_baskets)
        )
        wide_items = basket_items.filter("wide").select(*_BASKET_KEY, "product_id")
        frequent_wide_items = lookup_join(
            wide_items, frequent_products, ["product_id"], "semi"
        )
        pairs = checkpoint(
            _count_pairs_by_explode(basket_items)
            .union(_count_pairs_by_bitmask(frequent_wide_items))
            .groupBy("product_a", "product_b")
            .agg(F.sum("baskets").alias("pair_baskets"))
            .filter(F.col("pair_baskets") >= min_baskets)
        )

    enriched = pairs
    for side in "ab":
        counts = frequent_products.toDF(f"product_{side}", f"baskets_{side}")
        enriched = lookup_join(
            enriched, counts, [f"product_{side}"], "inner", skewed_like=pairs
        )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("pair_baskets") * total_baskets / lift_denominator
    return enriched.select(*pairs.columns, "baskets_a", "baskets_b", lift.alias("lift"))


def rank_anchor_products(affinity: DataFrame) -> DataFrame:
    """Score products by PageRank on the co-purchase graph."""
    ranks = pagerank(affinity, "product_a", "product_b", "pair_baskets")
    return ranks.toDF("product_id", "partners", "score")
