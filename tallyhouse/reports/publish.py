"""Build the dashboard and static report datasets from a warehouse's gold tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, PRODUCTS
from tallyhouse.reports import panels
from tallyhouse.sources.warehouse import Warehouse

GOLD_TABLES = (DAILY_MART, CUSTOMERS, PRODUCTS)


def _select_series(df: DataFrame, *kept: str, **aliases: str) -> DataFrame:
    return df.select(*kept, *(F.col(old).alias(new) for new, old in aliases.items()))


def _union_series(series_column: str, series: Mapping[str, DataFrame]) -> DataFrame:
    """Union the series in order, sorting trends by date and the rest by descending revenue."""
    points = union_by_name(
        df.withColumn(series_column, F.lit(name)) for name, df in series.items()
    )
    return points.orderBy(
        F.array_position(F.lit(list(series)), F.col(series_column)),
        "order_date",
        F.desc("revenue"),
        F.col("label").eqNullSafe(panels.ALL).desc(),
        F.asc_nulls_last("label"),
    )


def build_dashboard(
    warehouse: Warehouse, channel: str = panels.ALL, country: str = panels.ALL
) -> DataFrame:
    """Return the data for every dashboard panel. Filters apply only to the KPIs and the trend.

    Raises:
        NotBuiltError: If one of the gold tables has not been built.
    """
    daily, customers, products = map(warehouse.read, GOLD_TABLES)
    options = panels.filter_options(daily)
    sales_aliases = {"revenue": "total_revenue", "units": "total_units_sold"}
    series = {
        "kpi": _select_series(
            panels.executive_kpis(daily, channel, country),
            "aov",
            revenue="total_revenue",
            orders="total_orders",
            units="total_units",
        ),
        "trend": _select_series(
            panels.revenue_series(daily, channel, country),
            "order_date",
            "sales_channel",
            label="country",
            revenue="total_revenue",
        ),
        "category": _select_series(
            panels.category_summary(products.dropna(subset="category")),
            label="category",
            **sales_aliases
        ),
        "tier": _select_series(
            panels.tier_distribution(customers),
            label="customer_tier",
            customers="customer_count",
        ),
        "country": _select_series(
            panels.country_revenue(daily), label="country", revenue="total_revenue"
        ),
        "top_product": _select_series(
            panels.top_products(products),
            label="product_id",
            orders="total_orders",
            **sales_aliases
        ),
        "channel_option": _select_series(
            options.filter("dimension = 'sales_channel'"), label="value"
        ),
        "country_option": _select_series(
            options.filter("dimension = 'country'"), label="value"
        ),
    }
    measures = ("revenue", "orders", "units", "customers", "aov")
    points = _union_series("panel", series)
    return points.select("panel", "order_date", "sales_channel", "label", *measures)


def publish_static_report(warehouse: Warehouse, report_folder: str) -> DataFrame:
    """Publish the report's four series as tables in ``report_folder`` and return their union.

    All four tables atomically replace those of the previous report.
    """
    daily, customers, products = map(warehouse.read, GOLD_TABLES)
    series = {
        "trend": _select_series(
            panels.daily_revenue_trend(daily),
            "order_date",
            label="sales_channel",
            revenue="daily_revenue",
        ),
        "category": _select_series(
            panels.category_summary(products), label="category", revenue="total_revenue"
        ),
        "tier": _select_series(
            panels.tier_distribution(customers),
            "pct",
            label="customer_tier",
            customers="customer_count",
        ),
        "country": _select_series(
            panels.country_revenue(daily), label="country", revenue="total_revenue"
        ),
    }
    report = Warehouse(warehouse.spark, report_folder)
    report.publish_all(series)
    points = _union_series("chart", {name: report.read(name) for name in series})
    return points.select("chart", "order_date", "label", "revenue", "customers", "pct")
