"""Predefined report queries over a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import gold
from tallyhouse.plans.extract import Extract, create_warehouse
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, PRODUCTS
from tallyhouse.reports import panels, publish
from tallyhouse.session import background_jobs
from tallyhouse.sources.feeds import WEB
from tallyhouse.sources.scratch import Scratch, scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def _build_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    with Scratch(spark) as scratch, background_jobs(spark, 1) as submit:
        sales = scratch.checkpoint(Extract(spark, data_dir).core_sales())
        mart_future = submit(
            warehouse.publish, DAILY_MART, gold.daily_channel_performance(sales)
        )
        shared_ids = scratch.checkpoint(gold.find_shared_order_ids(sales))
        dimensions = {CUSTOMERS: gold.dim_customers, PRODUCTS: gold.dim_products}
        warehouse.publish_all(
            {name: build(sales, shared_ids) for name, build in dimensions.items()}
        )
        mart_future.result()
    return warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    channel: str = WEB.channel,
    country: str = panels.ALL,
) -> DataFrame:
    """Publish the gold tables and return every dashboard panel's data for the given filters."""
    return publish.build_dashboard(
        _build_gold_warehouse(spark, data_dir), channel, country
    )


def static_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables and the static report's four series, and return the report data."""
    return publish.publish_static_report(
        _build_gold_warehouse(spark, data_dir), scratch_folder(spark, "report")
    )


def filter_daily(
    spark: SparkSession,
    data_dir: str,
    channel: str = WEB.channel,
    country: str = panels.ALL,
) -> DataFrame:
    """Filter the daily mart by channel and country."""
    return panels.filter_daily(Extract(spark, data_dir).daily(), channel, country)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's channel and country filter options."""
    return panels.filter_options(Extract(spark, data_dir).daily())


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    channel: str = panels.ALL,
    country: str = panels.ALL,
) -> DataFrame:
    """Return revenue, orders, units and average order value for the given filters."""
    return panels.executive_kpis(Extract(spark, data_dir).daily(), channel, country)


def kpis_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs for every dashboard filter combination."""
    mart = create_warehouse(spark).publish(DAILY_MART, Extract(spark, data_dir).daily())
    return panels.kpis_by_filter(mart)


def revenue_series(
    spark: SparkSession,
    data_dir: str,
    channel: str = panels.ALL,
    country: str = panels.ALL,
) -> DataFrame:
    """Return the dashboard's revenue time series for the given filters."""
    return panels.revenue_series(Extract(spark, data_dir).daily(), channel, country)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by day and channel."""
    return panels.daily_revenue_trend(Extract(spark, data_dir).daily())


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by country."""
    return panels.country_revenue(Extract(spark, data_dir).daily())


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units by product category."""
    return panels.category_summary(Extract(spark, data_dir).products())


def tier_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and spend by tier and preferred channel."""
    return panels.tier_channel_summary(Extract(spark, data_dir).customers())


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers in each tier."""
    return panels.tier_distribution(Extract(spark, data_dir).customers())


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ranked by revenue."""
    return panels.product_ranking(Extract(spark, data_dir).products())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return panels.top_products(Extract(spark, data_dir).products())
