"""Audits of the rows, revenue and orders dropped during cleaning."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import TOTAL_TYPE, line_total, money_sum
from tallyhouse.operators.dedup import dedup_latest, get_discarded_rows, top_per_key
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import silver
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.warehouse import Warehouse


def quarantine_table(feed: Feed) -> str:
    """Return the name of the table that stores the feed's rejected rows."""
    return f"rejected_{feed.name}_sales"


def find_rejected_rows(raw: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Return the raw rows excluded from the silver table, each with its rejection ``reason``."""
    versions = silver.conform_columns(raw, feed)
    sort_order = silver.version_order(versions)
    rejected = get_discarded_rows(
        versions, ["order_id"], sort_order, keep=silver.is_valid(as_of)
    )
    reason = F.when(F.col("superseded"), "duplicate").otherwise(
        silver.invalid_reason(as_of)
    )
    raw_columns = (
        F.col(feed.shared_name(field.name)).cast(field.dataType).alias(field.name)
        for field in feed.schema
    )
    return rejected.select(*raw_columns, reason.alias("reason"))


def quarantine_rejected_rows(
    warehouse: Warehouse, feeds: Mapping[Feed, DataFrame], as_of: datetime
) -> None:
    """Overwrite each feed's quarantine table with its rejected rows."""
    rejected = run_concurrently(
        warehouse.spark,
        lambda feed: find_rejected_rows(feeds[feed], feed, as_of),
        feeds,
    )
    warehouse.publish_all(dict(zip(map(quarantine_table, feeds), rejected)))


def lost_orders(raw: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Return the orders dropped because an invalid latest version supersedes a valid one.

    Each row holds the cleaned values of the order's highest-ranked valid version. Only the few
    orders that have both valid and invalid versions are ranked.
    """
    versions = (
        silver.conform_columns(raw, feed)
        .dropna(subset="order_id")
        .withColumn("valid", silver.invalid_reason(as_of).isNull())
    )
    mixed_validity_orders = (
        versions.groupBy("order_id")
        .agg(
            F.count("*").alias("versions"), F.count_if("valid").alias("valid_versions")
        )
        .filter(F.col("valid_versions").between(1, F.col("versions") - 1))
    )
    candidates = lookup_join(
        versions, checkpoint(mixed_validity_orders), ["order_id"], "inner"
    )
    sort_order = silver.version_order(versions, silver.CORE_DETAILS)
    latest_by_validity = dedup_latest(candidates, ["order_id", "valid"], sort_order)
    ranked = top_per_key(latest_by_validity, ["order_id"], sort_order, 2, "place")
    superseded_valid = ranked.filter(F.col("valid") & (F.col("place") == 2))
    return silver.clean_sales(superseded_valid, as_of).select(
        "order_id",
        "versions",
        "valid_versions",
        "order_date",
        "customer_id",
        "product_id",
        "total_amount",
    )


def _select_line_amounts(versions: DataFrame, **flags: Column) -> DataFrame:
    return versions.select(
        F.col("sales_channel").alias("feed"),
        month_start(F.col("sale_time").cast("date")).alias("sale_month"),
        line_total(F.col("quantity"), F.col("unit_price"), TOTAL_TYPE).alias("amount"),
        *(flag.alias(name) for name, flag in flags.items()),
    )


def build_revenue_bridge(
    feeds: Mapping[Feed, DataFrame], daily_mart: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate raw, duplicate and invalid totals alongside mart revenue, per feed and month.

    Duplicate totals are computed as raw minus deduplicated to avoid shuffling superseded rows.
    """
    always_true = F.lit(True)
    is_invalid = silver.invalid_reason(as_of).isNotNull()
    deduped = union_by_name(
        silver.dedup_feed(feeds[feed], feed, silver.CORE_DETAILS) for feed in feeds
    )
    mart_revenue = daily_mart.select(
        F.col("sales_channel").alias("feed"),
        month_start("order_date").alias("sale_month"),
        "total_revenue",
    )
    entries = union_by_name(
        [
            _select_line_amounts(silver.union_feed_versions(feeds), raw=always_true),
            _select_line_amounts(deduped, winner=always_true, invalid=is_invalid),
            mart_revenue,
        ]
    )

    def sum_amount(flag: str) -> Column:
        return money_sum(F.when(F.col(flag), F.col("amount")))

    return entries.groupBy("feed", "sale_month").agg(
        F.count_if("raw").alias("raw_rows"),
        sum_amount("raw").alias("raw_amount"),
        (F.count_if("raw") - F.count_if("winner")).alias("duplicate_rows"),
        (sum_amount("raw") - sum_amount("winner"))
        .cast(TOTAL_TYPE)
        .alias("duplicate_amount"),
        F.count_if("invalid").alias("invalid_rows"),
        sum_amount("invalid").alias("invalid_amount"),
        money_sum("total_revenue").alias("mart_revenue"),
    )


def reconcile_revenue(
    feeds: Mapping[Feed, DataFrame], daily_mart: DataFrame, as_of: datetime
) -> DataFrame:
    """Verify that the revenue bridge balances and return it.

    Raises:
        DataQualityError: If duplicates and invalid rows do not explain a month's difference.
    """
    bridge = checkpoint(build_revenue_bridge(feeds, daily_mart, as_of))
    expected = F.col("raw_amount") - F.col("duplicate_amount") - F.col("invalid_amount")
    gaps = bridge.select(
        "feed", "sale_month", (F.col("mart_revenue") - expected).alias("gap")
    )
    if mismatches := gaps.filter(F.col("gap") != 0).collect():
        details = "; ".join(
            sorted(f"{feed} {month}: {gap:+}" for feed, month, gap in mismatches)
        )
        raise DataQualityError(
            f"the mart's revenue differs from the feeds' in {details}"
        )
    return bridge
