"""Customer identity resolution across accounts, cards and guest orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import normalize_name
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.gold import (
    filter_known_customers,
    when_channel,
    preferred_channel,
    count_channel_sales,
    tier_for_orders,
)
from tallyhouse.plans.silver import mark_shared_orders
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.scratch import checkpoint


def resolve_identity_groups(links: DataFrame) -> DataFrame:
    """Map each linked ID to the minimum ID and size of its connected component."""
    components = connected_components(links, "customer_id", "linked_id")
    return components.toDF("customer_id", "group_id", "group_size")


def cross_channel_customers(sales: DataFrame, identity_groups: DataFrame) -> DataFrame:
    """Aggregate web and store sales across linked IDs into one row per resolved customer."""
    is_unshared = F.col("shared_order_id").isNull()
    account_totals = checkpoint(
        mark_shared_orders(filter_known_customers(sales))
        .groupBy("customer_id", "shared_order_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.when(is_unshared, F.col("order_id"))).alias("unshared_orders"),
            F.sum(when_channel(WEB.channel, "total_amount")).alias("web_spend"),
            F.sum(when_channel(POS.channel, "total_amount")).alias("pos_spend"),
            count_channel_sales(WEB.channel).alias("web_sales"),
            count_channel_sales(POS.channel).alias("pos_sales"),
        )
    )
    total_orders = F.sum("unshared_orders") + F.count_distinct("shared_order_id")
    return (
        lookup_join(
            account_totals,
            identity_groups.select("customer_id", "group_id"),
            ["customer_id"],
        )
        .groupBy(F.coalesce("group_id", "customer_id").alias("group_id"))
        .agg(
            F.count_distinct("customer_id").alias("buying_ids"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            total_orders.alias("total_orders"),
            money_sum("web_spend").alias("web_spend"),
            money_sum("pos_spend").alias("pos_spend"),
            preferred_channel(F.sum("web_sales"), F.sum("pos_sales")).alias(
                "preferred_channel"
            ),
            tier_for_orders(total_orders).alias("customer_tier"),
        )
    )


def attribute_guest_orders(web_sales: DataFrame) -> DataFrame:
    """Count accounts matching each guest order by name and country, and return any unique match.

    Name matching ignores case and word order. Accounts are aggregated by join key first, so
    common names do not cause join fan-out.
    """
    is_guest = F.col("customer_id") == WEB.anonymous_id
    # Keep order IDs only for guests, so account orders deduplicate to their distinct name spellings.
    normalized = checkpoint(
        web_sales.withColumn("order_id", F.when(is_guest, F.col("order_id")))
        .select("customer_id", "customer_name", "country", "order_id")
        .distinct()
        .withColumn("customer_name", normalize_name("customer_name"))
    )
    join_keys = ["customer_name", "country"]
    candidates = (
        normalized.filter(~is_guest)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("customer_id").alias("found"),
            F.min("customer_id").alias("account"),
        )
    )
    return lookup_join(normalized.filter(is_guest), candidates, join_keys).select(
        "order_id",
        F.coalesce("found", F.lit(0)).alias("candidates"),
        F.when(F.col("found") == 1, F.col("account")).alias("matched_customer_id"),
    )
