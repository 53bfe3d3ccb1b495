"""Predefined incremental jobs over a folder of Parquet extracts.

Each writes a table built from the feeds, applies the update tables, and returns the stored result.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.clock import timestamp_ntz_literal
from tallyhouse.incremental.backfill import backfill_daily_mart
from tallyhouse.incremental.history import (
    compute_changes_from_updates,
    merge_snapshot,
    join_snapshots,
)
from tallyhouse.plans.extract import EXTRACTED_AT, UPDATED_AT, Extract, create_warehouse
from tallyhouse.plans.gold import MART_KEY
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, FACT, PRODUCTS
from tallyhouse.sources.layouts import MART_BY_DAY


def daily_mart_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 6, 1),
    end_date: date = date(2025, 6, 15),
) -> DataFrame:
    """Backfill the mart with the updates, only from ``start_date`` through ``end_date``."""
    extract = Extract(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.commit(
        {DAILY_MART: warehouse.stage(DAILY_MART, extract.daily(), MART_BY_DAY)}
    )
    backfill_daily_mart(
        warehouse, extract.updated().feeds(), start_date, end_date, UPDATED_AT
    )
    return warehouse.read(DAILY_MART)


def fct_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's inserts, updates and deletes caused by the update tables."""
    extract = Extract(spark, data_dir)
    existing_df = extract.versions()
    updates_df = extract.update_versions()
    return compute_changes_from_updates(
        existing_df, updates_df, EXTRACTED_AT, UPDATED_AT
    )


def dim_products_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 product history from snapshots taken before and after the updates."""
    extract = Extract(spark, data_dir)
    warehouse = create_warehouse(spark)
    table_name = f"{PRODUCTS}_history"
    for snapshot in (extract, extract.updated()):
        merge_snapshot(
            warehouse, table_name, snapshot.products(), ["product_id"], snapshot.as_of
        )
    return warehouse.read(table_name)
