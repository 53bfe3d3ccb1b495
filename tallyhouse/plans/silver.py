"""Silver layer: one cleaned row per order, with columns conformed across both feeds.

Each raw row is one *version* of an order. The feeds are first mapped to the same column names, so
that full refreshes, audits, merges and streaming jobs share one set of rules:

1. Deduplicate to the latest version of each order, whether it is valid or not.
2. Drop the order if its latest version is invalid. Never fall back to an older version.
3. Normalize the remaining rows and compute their line totals.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.clock import as_of_timestamp, timestamp_literal, to_utc_ntz
from tallyhouse.functions.money import PRICE_TYPE, line_total
from tallyhouse.operators.dedup import dedup_latest
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.feeds import POS, WEB, Feed
from tallyhouse.sources.scratch import Scratch

ORDER_KEY = ("sales_channel", "order_id")

# Feed columns after the id and sale time, in file order. CORE_DETAILS stops at the unit price;
# VERSION_DETAILS includes all of them.
CORE_DETAILS = (
    "customer_id",
    "customer_name",
    "store_location",
    "country",
    "product_id",
    "category",
    "quantity",
    "unit_price",
)
VERSION_DETAILS = (
    *CORE_DETAILS,
    "payment_method",
    "order_status",
    "platform",
    "register_no",
    "cashier_id",
)

_PURCHASE_COLUMNS = (
    "customer_id",
    "customer_name",
    "country",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
)
_SALE_DETAILS = (*_PURCHASE_COLUMNS, "payment_method", "order_status", "platform")
_POS_COLUMNS = ("store_location", "register_no", "cashier_id")
_LINEAGE_COLUMNS = ("sales_channel", "_transformed_at")
CORE_COLUMNS = (*ORDER_KEY, "order_date", *_PURCHASE_COLUMNS)
CONFORMED_COLUMNS = (
    "order_id",
    "order_date",
    "transaction_timestamp",
    *_SALE_DETAILS,
    *_LINEAGE_COLUMNS,
)
SILVER_COLUMNS = {
    WEB: CONFORMED_COLUMNS,
    POS: (
        "order_id",
        "transaction_timestamp",
        "order_date",
        *_SALE_DETAILS,
        *_POS_COLUMNS,
        *_LINEAGE_COLUMNS,
    ),
}

# Constant values for POS rows in the columns that only the web feed provides.
POS_CONSTANTS = {
    "customer_name": "In-Store Customer",
    "order_status": "Completed",
    "platform": "Physical POS",
}


def _feed_setting_by_channel(get_setting: Callable[[Feed], str]) -> Column:
    return F.when(F.col("sales_channel") == WEB.channel, get_setting(WEB)).otherwise(
        get_setting(POS)
    )


def _load_time(raw_df: DataFrame) -> Column:
    if "loaded_at" in raw_df.columns:
        return F.col("loaded_at")
    if "_loaded_at" in raw_df.columns:
        return to_utc_ntz(F.col("_loaded_at"))
    return F.lit(None).cast("timestamp_ntz")


def conform_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's raw, bronze or update rows to the shared column names without cleaning values.

    ``sale_time`` is midnight for a web order. ``loaded_at`` is null if no load time was recorded.
    """
    column_exprs = {
        "sales_channel": F.lit(feed.channel),
        **{feed.shared_name(column): F.col(column) for column in feed.columns},
        "sale_time": F.col(feed.raw_name("sale_time")).cast("timestamp_ntz"),
        "loaded_at": _load_time(raw_df),
    }
    if feed is POS:
        column_exprs |= {name: F.lit(value) for name, value in POS_CONSTANTS.items()}
    return raw_df.select(*(expr.alias(name) for name, expr in column_exprs.items()))


def union_feed_versions(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Conform each feed and union the order versions into one DataFrame."""
    return union_by_name(
        conform_columns(raw_df, feed) for feed, raw_df in feeds.items()
    )


def version_order(
    versions: DataFrame, tiebreakers: Sequence[str] = VERSION_DETAILS
) -> list[Column]:
    """Return the sort expressions that rank an order's versions, latest first.

    Versions are ranked by sale time, with null treated as latest, then by load time. The
    ``tiebreakers`` columns resolve remaining ties, so the result is independent of input order.
    """
    return [
        F.desc_nulls_first("sale_time"),
        F.desc_nulls_last("loaded_at"),
        *(
            F.asc_nulls_last(column)
            for column in tiebreakers
            if column in versions.columns
        ),
    ]


def get_latest_versions(
    versions: DataFrame, scratch: Scratch | None = None, rereadable: bool = False
) -> DataFrame:
    """Return the latest version of each order. The input may contain multiple channels."""
    return dedup_latest(
        versions, ORDER_KEY, version_order(versions), scratch, rereadable
    )


def dedup_feed(
    raw_df: DataFrame,
    feed: Feed,
    tiebreakers: Sequence[str] = VERSION_DETAILS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Conform and deduplicate one feed, keeping the latest version of each order.

    The output for either feed is partitioned by ``order_id`` alone, so Spark can count distinct
    orders over their union without another shuffle. This does not hold with ``scratch``, where
    single-version orders are not shuffled (see ``dedup_latest``).
    """
    versions = conform_columns(raw_df, feed)
    return dedup_latest(
        versions, ["order_id"], version_order(versions, tiebreakers), scratch
    )


def _validity_rules(as_of: datetime | None) -> dict[str, Column]:
    return {
        "bad_time": F.col("sale_time") <= as_of_timestamp(as_of),
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": F.col("unit_price") > 0,
        "bad_country": F.col("country")
        != _feed_setting_by_channel(lambda feed: feed.fault_country),
    }


def is_valid(as_of: datetime | None) -> Column:
    """Return a predicate for versions valid at ``as_of``; null if nulls leave it undetermined."""
    return reduce(and_, _validity_rules(as_of).values())


def invalid_reason(as_of: datetime | None) -> Column:
    """Return the name of the first rule that a version's raw values fail, or null if valid."""
    rules = _validity_rules(as_of)
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(reason)
            for reason, condition in rules.items()
        )
    )


def became_due(previous_as_of: datetime, as_of: datetime) -> Column:
    """Return a predicate for versions future-dated at ``previous_as_of`` but not at ``as_of``."""
    sale_time = F.col("sale_time")
    return (sale_time > as_of_timestamp(previous_as_of)) & (
        sale_time <= as_of_timestamp(as_of)
    )


def filter_valid(versions: DataFrame, as_of: datetime | None) -> DataFrame:
    """Keep the versions that pass all validity rules."""
    return versions.filter(is_valid(as_of))


def impute_customer_id(versions: DataFrame) -> DataFrame:
    """Fill null customer ids with the channel's placeholder id."""
    placeholder_id = _feed_setting_by_channel(lambda feed: feed.anonymous_id)
    return versions.withColumn("customer_id", F.coalesce("customer_id", placeholder_id))


def normalize_text(versions: DataFrame) -> DataFrame:
    """Trim customer names and countries, and uppercase the countries."""
    return versions.withColumns(
        {
            "customer_name": F.trim("customer_name"),
            "country": F.upper(F.trim("country")),
        }
    )


def map_tender_type(versions: DataFrame) -> DataFrame:
    """Map the POS tender type ``Card`` to the web feed's ``Credit Card``."""
    payment_method = F.col("payment_method")
    is_pos_card = (F.col("sales_channel") == POS.channel) & (payment_method == "Card")
    return versions.withColumn(
        "payment_method", F.when(is_pos_card, "Credit Card").otherwise(payment_method)
    )


def cast_sale_types(versions: DataFrame) -> DataFrame:
    """Split the sale time into date and timestamp, and round the price and line total to cents."""
    return versions.withColumns(
        {
            "order_date": F.col("sale_time").cast("date"),
            "total_amount": line_total(F.col("quantity"), F.col("unit_price")),
            "unit_price": F.col("unit_price").cast(PRICE_TYPE),
        }
    ).withColumnRenamed("sale_time", "transaction_timestamp")


def clean_sales(latest_df: DataFrame, as_of: datetime) -> DataFrame:
    """Drop invalid rows from the deduplicated versions and normalize the rest.

    Validation runs before normalization, so a country of ``" unknown "`` does not match the
    invalid-country sentinel.
    """
    return (
        filter_valid(latest_df, as_of)
        .transform(impute_customer_id)
        .transform(normalize_text)
        .transform(map_tender_type)
        .transform(cast_sale_types)
        .withColumn("_transformed_at", timestamp_literal(as_of))
    )


def build_silver_sales(
    raw_df: DataFrame, feed: Feed, as_of: datetime, scratch: Scratch | None = None
) -> DataFrame:
    """Deduplicate, validate and normalize a feed's sales, returning one row per order."""
    latest_df = dedup_feed(raw_df, feed, scratch=scratch)
    return clean_sales(latest_df, as_of).select(*SILVER_COLUMNS[feed])


def conformed_sales(*silver_tables: DataFrame) -> DataFrame:
    """Union the silver tables on their shared columns. An id in both channels yields two rows."""
    return union_by_name(
        sales_df.select(*CONFORMED_COLUMNS) for sales_df in silver_tables
    )


def core_sales(feeds: Mapping[Feed, DataFrame], as_of: datetime) -> DataFrame:
    """Build the conformed sales with only the columns needed for aggregation.

    Columns after the unit price only break ties between versions with identical core columns.
    Excluding them from the ranking means they are neither read nor shuffled.
    """
    return union_by_name(
        clean_sales(dedup_feed(raw_df, feed, CORE_DETAILS), as_of).select(*CORE_COLUMNS)
        for feed, raw_df in feeds.items()
    )


def mark_shared_orders(sales_df: DataFrame) -> DataFrame:
    """Add ``shared_order_id``: the order id if it is in both channels (e.g. a store pickup).

    All other ids are unique, so a distinct order count can pre-aggregate those rows and only
    needs to track the few shared ids.
    """
    in_both_channels = F.count("order_id").over(Window.partitionBy("order_id")) > 1
    return sales_df.withColumn(
        "shared_order_id", F.when(in_both_channels, F.col("order_id"))
    )
