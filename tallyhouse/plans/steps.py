"""Individual raw-to-gold pipeline steps that run on a directory of Parquet extracts.

Each shows the effect of a single transformation, which helps when tracing a metric to its source.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import bronze, gold, silver, tables
from tallyhouse.plans.extract import EXTRACTED_AT, Extract, create_warehouse
from tallyhouse.sources.csv_files import export_feed, read_feed
from tallyhouse.sources.feeds import FEEDS, POS, WEB, Feed
from tallyhouse.sources.layouts import by_period
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.warehouse import publish_view


def _round_trip_csv(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    export_dir = export_feed(
        Extract(spark, data_dir).raw(feed), feed, scratch_folder(spark, "export")
    )
    return read_feed(spark, feed, export_dir)


def _load_versions(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    extract = Extract(spark, data_dir)
    return silver.union_feed_versions({feed: extract.raw(feed) for feed in feeds}).drop(
        "loaded_at"
    )


def csv_seed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the web orders to CSV and read them back as typed rows."""
    return _round_trip_csv(spark, data_dir, WEB)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the POS receipts to CSV and read them back."""
    return _round_trip_csv(spark, data_dir, POS)


def bronze_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to the raw web orders."""
    return bronze.to_bronze(Extract(spark, data_dir).raw(WEB), EXTRACTED_AT)


def bronze_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to the raw POS receipts."""
    return bronze.to_bronze(Extract(spark, data_dir).raw(POS), EXTRACTED_AT)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conformed sales as a SQL view without writing them to storage."""
    return publish_view(Extract(spark, data_dir).sales(), tables.CONFORMED_SALES)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw web orders partitioned by month and read them back."""
    orders_df = Extract(spark, data_dir).raw(WEB)
    return create_warehouse(spark).publish(
        WEB.raw_table, orders_df, by_period(spark, "order_date")
    )


def gold_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension and read back the columns used by the dashboard."""
    warehouse = create_warehouse(spark)
    warehouse.publish(tables.CUSTOMERS, Extract(spark, data_dir).customers())
    return warehouse.read(
        tables.CUSTOMERS,
        "customer_id",
        "customer_tier",
        "preferred_channel",
        "lifetime_spend",
    )


def conform_pos_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the POS receipts to the web feed's column names without cleaning values."""
    return _load_versions(spark, data_dir, POS)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order in both feeds, whether valid or not."""
    versions = silver.union_feed_versions(Extract(spark, data_dir).feeds())
    return silver.get_latest_versions(versions).drop("loaded_at")


def filter_valid_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web rows that pass the validity rules, including superseded versions."""
    return silver.filter_valid(_load_versions(spark, data_dir, WEB), EXTRACTED_AT)


def filter_valid_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS rows that pass the validity rules, including superseded versions."""
    return silver.filter_valid(_load_versions(spark, data_dir, POS), EXTRACTED_AT)


def impute_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's customer id, filling nulls with the channel's placeholder."""
    imputed_df = silver.impute_customer_id(_load_versions(spark, data_dir, *FEEDS))
    return imputed_df.select(*silver.ORDER_KEY, "customer_id")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized customer name and country of each raw row."""
    normalized_df = silver.normalize_text(_load_versions(spark, data_dir, *FEEDS))
    return normalized_df.select(*silver.ORDER_KEY, "customer_name", "country")


def map_tender_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed payment method of each POS row."""
    mapped_df = silver.map_tender_type(_load_versions(spark, data_dir, POS))
    return mapped_df.select("order_id", "payment_method")


def cast_sale_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, timestamp, quantity and rounded amounts of each valid raw row."""
    valid_df = silver.filter_valid(
        _load_versions(spark, data_dir, *FEEDS), EXTRACTED_AT
    )
    typed_columns = (
        "order_date",
        "transaction_timestamp",
        "quantity",
        "unit_price",
        "total_amount",
    )
    return silver.cast_sale_types(valid_df).select(*silver.ORDER_KEY, *typed_columns)


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid raw row's total, computed from the unrounded price and rounded once."""
    return cast_sale_types(spark, data_dir).select(*silver.ORDER_KEY, "total_amount")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's surrogate key and the three columns it is derived from."""
    return (
        Extract(spark, data_dir)
        .fact()
        .select("sales_key", *silver.ORDER_KEY, "product_id")
    )


def customer_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's display name."""
    return Extract(spark, data_dir).customers().select("customer_id", "customer_name")


def preferred_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently used sales channel."""
    return (
        Extract(spark, data_dir).customers().select("customer_id", "preferred_channel")
    )


def customer_tier(
    spark: SparkSession,
    data_dir: str,
    vip: int = gold.VIP_MIN_ORDERS,
    repeat: int = gold.REPEAT_MIN_ORDERS,
) -> DataFrame:
    """Return each customer's tier. ``vip`` and ``repeat`` set those tiers' minimum order counts."""
    customers_df = gold.dim_customers(
        Extract(spark, data_dir).core_sales(), vip=vip, repeat=repeat
    )
    return customers_df.select("customer_id", "customer_tier")


def daily_mart_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart sorted for display, without materializing it."""
    return gold.sort_daily_mart(Extract(spark, data_dir).daily())
