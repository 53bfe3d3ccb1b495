"""Data quality checks and profiling for the raw feeds. Each result includes a ``feed`` column."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.silver import conform_columns
from tallyhouse.quality import checks, losses, profiles
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import POS, WEB, Feed

Feeds = Mapping[Feed, DataFrame]

# Data contract for the source systems: non-nullable columns and accepted codes.
REQUIRED_COLUMNS = {
    WEB: ("order_id", "customer_id", "product_id", "quantity", "unit_price"),
    POS: ("receipt_no", "item_code", "qty", "item_price"),
}
ALLOWED_CODES = {
    WEB: {"order_status": ("Completed", "Cancelled", "Returned")},
    POS: {"tender_type": ("Card", "Cash", "Contactless")},
}


def _audit_each_feed(
    feeds: Feeds, audit: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    def run_audit(feed: Feed) -> DataFrame:
        return audit(feeds[feed], feed).select(F.lit(feed.channel).alias("feed"), "*")

    spark = next(iter(feeds.values())).sparkSession
    return union_by_name(run_concurrently(spark, run_audit, feeds))


def select_audit_columns(violations: Feeds, finding_column: str) -> DataFrame:
    """Select ``finding_column`` and each row's identifying raw values under shared column names."""

    def audit(violations_df: DataFrame, feed: Feed) -> DataFrame:
        detail_columns = (
            "customer_id",
            "country",
            "product_id",
            "quantity",
            "unit_price",
        )
        return violations_df.select(
            finding_column,
            F.col(feed.raw_name("order_id")).alias("order_id"),
            F.col(feed.raw_name("sale_time")).cast("timestamp_ntz").alias("sale_time"),
            *(F.col(feed.raw_name(column)).alias(column) for column in detail_columns),
        )

    return _audit_each_feed(violations, audit)


def find_duplicate_ids(feeds: Feeds) -> DataFrame:
    """Return the order and receipt numbers that are duplicated within their feed."""
    return _audit_each_feed(
        feeds,
        lambda raw_df, feed: checks.check_unique(raw_df, feed.raw_name("order_id")),
    )


def find_missing_values(feeds: Feeds) -> DataFrame:
    """Return the rows with nulls in required columns, once per null column."""
    violations = {
        feed: checks.check_not_null(raw_df, *REQUIRED_COLUMNS[feed])
        for feed, raw_df in feeds.items()
    }
    return select_audit_columns(violations, "column_name")


def find_unknown_codes(feeds: Feeds, stores_df: DataFrame) -> DataFrame:
    """Return unrecognized order statuses and tender types, and countries with no store."""
    allowed_countries = {"country": stores_df.select("country")}

    def audit(raw_df: DataFrame, feed: Feed) -> DataFrame:
        return union_by_name(
            checks.check_accepted_values(raw_df, column, allowed_values).select(
                F.lit(column).alias("column_name"), "*"
            )
            for column, allowed_values in (
                ALLOWED_CODES[feed] | allowed_countries
            ).items()
        )

    return _audit_each_feed(feeds, audit)


def find_lost_orders(feeds: Feeds, as_of: datetime) -> DataFrame:
    """Return the orders whose latest version is invalid and supersedes a valid one."""
    return _audit_each_feed(
        feeds, lambda raw_df, feed: losses.lost_orders(raw_df, feed, as_of)
    )


def profile_feeds(feeds: Feeds) -> DataFrame:
    """Profile the nulls, distinct values, range and length of each feed's twelve columns."""
    return _audit_each_feed(
        feeds,
        lambda raw_df, feed: profiles.profile_columns(raw_df.select(*feed.columns)),
    )


def find_hot_keys(feeds: Feeds) -> DataFrame:
    """Return the order, customer and product ids that account for at least 1% of a feed's rows."""

    def audit(raw_df: DataFrame, feed: Feed) -> DataFrame:
        key_columns = [
            feed.raw_name(column)
            for column in ("order_id", "customer_id", "product_id")
        ]
        return profiles.find_heavy_hitters(raw_df, key_columns)

    return _audit_each_feed(feeds, audit)


def summarize_late_arrivals(updates: Feeds, previous_feeds: Feeds) -> DataFrame:
    """Report how late each day's ``updates`` are and how many match ``previous_feeds`` orders."""

    def audit(updates_df: DataFrame, feed: Feed) -> DataFrame:
        previous_df = conform_columns(previous_feeds[feed], feed)
        return profiles.late_arrivals(conform_columns(updates_df, feed), previous_df)

    return _audit_each_feed(updates, audit)
