"""Predefined data quality checks and audits over a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.extract import EXTRACTED_AT, Extract, create_warehouse
from tallyhouse.plans.gold import with_sales_key
from tallyhouse.plans.tables import DAILY_MART, store_tables
from tallyhouse.quality import (
    audits,
    checks,
    completeness,
    faults,
    losses,
    profiles,
    rules,
)
from tallyhouse.sources.csv_lines import audit_files
from tallyhouse.sources.feeds import FEEDS, POS, WEB


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven warehouse tables and run all 39 checks on them."""
    warehouse = create_warehouse(spark)
    store_tables(warehouse, Extract(spark, data_dir).feeds(), EXTRACTED_AT)
    return rules.build_contract_report(warehouse.read)


def failed_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven tables with all updates applied and return the rows that fail a check."""
    extract = Extract(spark, data_dir).updated()
    warehouse = create_warehouse(spark)
    store_tables(warehouse, extract.feeds(), extract.as_of)
    return rules.find_failed_rows(
        warehouse.read, rules.build_contract_report(warehouse.read)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order and receipt numbers in each raw feed."""
    return audits.find_duplicate_ids(Extract(spark, data_dir).feeds())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a null in a required column, once per such column."""
    return audits.find_missing_values(Extract(spark, data_dir).feeds())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown order statuses and tender types, and countries that have no store."""
    extract = Extract(spark, data_dir)
    return audits.find_unknown_codes(extract.feeds(), extract.table("pos_stores"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose product is missing from the catalog."""
    extract = Extract(spark, data_dir)
    sales = with_sales_key(extract.core_sales()).select(
        "sales_key",
        "order_id",
        "sales_channel",
        "order_date",
        "product_id",
        "total_amount",
    )
    catalog = extract.table("product_catalog")
    return checks.check_relationships(sales, "product_id", catalog, "product_id")


def check_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose total rounds to zero, with all updates applied."""
    sales = with_sales_key(Extract(spark, data_dir).updated().core_sales())
    violations = checks.check_positive(sales, "total_amount")
    return violations.select("sales_key", "order_id", "sales_channel", "total_amount")


def inject_web_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web feed with faults injected into about 8% of its rows."""
    return faults.inject_web_anomalies(Extract(spark, data_dir).raw(WEB), EXTRACTED_AT)


def inject_pos_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS feed with faults injected into about 6% of its rows."""
    return faults.inject_pos_anomalies(Extract(spark, data_dir).raw(POS), EXTRACTED_AT)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and return each with its rejection reason."""
    warehouse = create_warehouse(spark)
    losses.quarantine_rejected_rows(
        warehouse, Extract(spark, data_dir).feeds(), EXTRACTED_AT
    )
    rejected = {feed: warehouse.read(losses.quarantine_table(feed)) for feed in FEEDS}
    return audits.select_audit_columns(rejected, "reason")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw totals with the stored mart, raising if a month does not balance."""
    extract = Extract(spark, data_dir)
    mart = create_warehouse(spark).publish(DAILY_MART, extract.daily())
    return losses.reconcile_revenue(extract.feeds(), mart, extract.as_of)


def lost_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose invalid latest version supersedes a valid one."""
    return audits.find_lost_orders(Extract(spark, data_dir).feeds(), EXTRACTED_AT)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each incoming CSV file."""
    return audit_files(Extract(spark, data_dir).table("feed_csv_lines"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, range and length of every column in both raw feeds."""
    return audits.profile_feeds(Extract(spark, data_dir).feeds())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, customer and product IDs found in at least 1% of a raw feed's rows."""
    return audits.find_hot_keys(Extract(spark, data_dir).feeds())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving updates and their maximum lag per load date."""
    extract = Extract(spark, data_dir)
    return audits.summarize_late_arrivals(
        {feed: extract.updates(feed) for feed in FEEDS}, extract.feeds()
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-level and feed-wide outages, flagging those that are ongoing."""
    extract = Extract(spark, data_dir)
    today = EXTRACTED_AT.date()
    return completeness.detect_outages(
        extract.versions(), extract.table("pos_stores"), today
    )


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing order and receipt numbers."""
    return completeness.find_sequence_gaps(Extract(spark, data_dir).versions())


def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales priced outside their product's catalog range."""
    extract = Extract(spark, data_dir)
    return profiles.find_price_band_violations(
        extract.core_sales(), extract.table("product_catalog")
    )
