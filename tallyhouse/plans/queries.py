"""Warehouse job entry points that run on a directory of Parquet extracts.

Jobs that materialize tables write to a new warehouse under ``spark.checkpoint.dir`` and return
the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans import build, gold, tables
from tallyhouse.plans.extract import EXTRACTED_AT, Extract, create_warehouse
from tallyhouse.plans.ingest import ingest_feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import export_feed, read_feed
from tallyhouse.sources.feeds import FEEDS, POS, WEB, Feed
from tallyhouse.sources.scratch import Scratch, scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def _build_and_read_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    warehouse = create_warehouse(spark)
    tables.store_tables(
        warehouse, Extract(spark, data_dir).feeds(), EXTRACTED_AT, [table_name]
    )
    return warehouse.read(table_name)


def _export_feeds(extract: Extract, output_dir: str) -> dict[Feed, str]:
    export_paths = run_concurrently(
        extract.spark,
        lambda feed: export_feed(extract.raw(feed), feed, output_dir),
        FEEDS,
    )
    return dict(zip(FEEDS, export_paths))


def silver_web_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and clean the web orders into their silver table."""
    return _build_and_read_table(spark, data_dir, WEB.silver_table)


def silver_pos_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and conform the POS receipts into their silver table."""
    return _build_and_read_table(spark, data_dir, POS.silver_table)


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned sales from both channels as one table."""
    return _build_and_read_table(spark, data_dir, tables.CONFORMED_SALES)


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sales fact table, partitioned by month."""
    return _build_and_read_table(spark, data_dir, tables.FACT)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension."""
    return create_warehouse(spark).publish(
        tables.CUSTOMERS, Extract(spark, data_dir).customers()
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product dimension."""
    return create_warehouse(spark).publish(
        tables.PRODUCTS, Extract(spark, data_dir).products()
    )


def daily_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily mart and return it sorted by date descending."""
    mart_df = create_warehouse(spark).publish(
        tables.DAILY_MART, Extract(spark, data_dir).daily()
    )
    return gold.sort_daily_mart(mart_df)


def ingest_web_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed web order CSV files and return their bronze view."""
    lines_df = Extract(spark, data_dir).table("feed_csv_lines")
    return ingest_feed(create_warehouse(spark), lines_df, WEB, EXTRACTED_AT)


def ingest_pos_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed POS receipt CSV files and return their bronze view."""
    lines_df = Extract(spark, data_dir).table("feed_csv_lines")
    return ingest_feed(create_warehouse(spark), lines_df, POS, EXTRACTED_AT)


def feed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds to CSV and return the rows read back from the files."""
    feed_paths = _export_feeds(
        Extract(spark, data_dir), scratch_folder(spark, "export")
    )
    return union_by_name(
        read_feed(spark, feed, path).select(F.lit(feed.channel).alias("feed"), "*")
        for feed, path in feed_paths.items()
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated full refresh from raw tables and return each table's status and row count."""
    feeds = Extract(spark, data_dir).feeds()
    outcomes = build.build_warehouse(create_warehouse(spark), feeds, EXTRACTED_AT)
    return build.outcomes_to_df(spark, outcomes).select(
        "table_name", "status", "row_count"
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feeds to CSV, run a validated full refresh from them and return the outcomes."""
    with Scratch(spark) as scratch:
        feed_paths = _export_feeds(Extract(spark, data_dir), scratch.new_path())
        outcomes = build.build_from_csv(
            create_warehouse(spark), feed_paths, EXTRACTED_AT
        )
    return build.outcomes_to_df(spark, outcomes).drop("attempt")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, refresh it with updates and return per-table totals before and after."""
    extract = Extract(spark, data_dir)
    warehouse = create_warehouse(spark)
    tables.store_tables(warehouse, extract.feeds(), extract.as_of)
    before_df = build.compute_stored_totals(warehouse).toDF(
        "table_name", "rows_before", "revenue_before"
    )

    updated_extract = extract.updated()
    outcomes = build.build_warehouse(
        warehouse, updated_extract.feeds(), updated_extract.as_of
    )
    after_df = build.compute_stored_totals(warehouse).toDF(
        "table_name", "rows_after", "revenue_after"
    )
    metric_columns = ("rows_before", "rows_after", "revenue_after", "failed_checks")
    return (
        build.outcomes_to_df(spark, outcomes)
        .join(before_df, "table_name")
        .join(after_df, "table_name")
        .select("table_name", "status", *metric_columns)
    )


def warehouse_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both feeds' silver tables, then resume the build for the remaining tables."""
    feeds = Extract(spark, data_dir).feeds()
    warehouse = create_warehouse(spark)
    build.build_warehouse(
        warehouse, feeds, EXTRACTED_AT, [feed.silver_table for feed in FEEDS]
    )
    outcomes = build.resume_build(Warehouse(spark, warehouse.folder), feeds)
    return build.outcomes_to_df(spark, outcomes).drop("failed_checks")
