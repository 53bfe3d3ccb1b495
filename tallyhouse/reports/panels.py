"""One function per panel in the dashboard and the static report.

They read the daily mart and the two dimension tables, never the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.money import TOTAL_TYPE, exact_quotient, money_mean, money_sum
from tallyhouse.operators.frames import create_small_df, union_by_name
from tallyhouse.operators.running import compute_running_sums
from tallyhouse.plans.gold import MARKET_KEY, MART_KEY

# Sentinel that disables a filter. Countries are uppercase, so none can collide with it.
ALL = "All"

_PRODUCT_COLUMNS = (
    "product_id",
    "category",
    "avg_unit_price",
    "total_units_sold",
    "total_revenue",
    "total_orders",
)


def revenue_sort_order(tie_breaker: str) -> list[Column]:
    """Return sort keys: ``total_revenue`` descending, then ``tie_breaker`` with nulls last."""
    return [F.desc("total_revenue"), F.asc_nulls_last(tie_breaker)]


def filter_daily(daily: DataFrame, channel: str = ALL, country: str = ALL) -> DataFrame:
    """Filter the daily mart by channel and country; ``ALL`` disables either filter."""
    for column, value in zip(MARKET_KEY, (channel, country)):
        if value != ALL:
            daily = daily.filter(F.col(column) == value)
    return daily


def filter_options(daily: DataFrame) -> DataFrame:
    """Return the channel and country filter options as ``dimension``, ``value`` rows."""
    options = daily.unpivot([], list(MARKET_KEY), "dimension", "value").distinct()
    sentinel_rows = [(dimension, ALL) for dimension in MARKET_KEY]
    return create_small_df(daily.sparkSession, sentinel_rows, options.schema).union(
        options
    )


def _kpi_aggregates() -> list[Column]:
    revenue = money_sum("total_revenue")
    orders = F.coalesce(F.sum("total_orders"), F.lit(0))
    return [
        revenue.alias("total_revenue"),
        orders.alias("total_orders"),
        F.coalesce(F.sum("total_units_sold"), F.lit(0)).alias("total_units"),
        F.coalesce(exact_quotient(revenue, orders, TOTAL_TYPE), F.lit(0)).alias("aov"),
    ]


def executive_kpis(
    daily: DataFrame, channel: str = ALL, country: str = ALL
) -> DataFrame:
    """Return one row of revenue, orders, units and average order value; zeros if no rows match."""
    return filter_daily(daily, channel, country).agg(*_kpi_aggregates())


def kpis_by_filter(daily: DataFrame) -> DataFrame:
    """Compute the executive KPIs for every filter combination, including those matching no rows.

    Each mart row is exploded across the channel options (three at most) and contributes its
    measures only to those it matches. Combinations with no matches still get a row of zeros.
    """
    measures = ("total_revenue", "total_orders", "total_units_sold")
    channel_options = daily.agg(
        F.array_append(F.collect_set("sales_channel"), ALL)
    ).scalar()
    matches_channel = F.col("channel_option").isin(F.col("sales_channel"), ALL)
    exploded = daily.withColumn("channel_options", channel_options).withColumn(
        "channel_option", F.explode("channel_options")
    )
    contributions = exploded.select(
        F.col("channel_option").alias("sales_channel"),
        F.explode(F.array("country", F.lit(ALL))).alias("country"),
        *(
            F.when(matches_channel, F.col(measure)).alias(measure)
            for measure in measures
        ),
    )
    unfiltered = create_small_df(
        daily.sparkSession, [(ALL, ALL)], daily.select(*MARKET_KEY).schema
    )
    return (
        union_by_name([contributions, unfiltered])
        .groupBy(*MARKET_KEY)
        .agg(*_kpi_aggregates())
    )


def revenue_series(
    daily: DataFrame, channel: str = ALL, country: str = ALL
) -> DataFrame:
    """Return revenue per matching mart row, ordered by date and not aggregated across countries."""
    filtered = filter_daily(daily, channel, country)
    return filtered.select(*MART_KEY, "total_revenue").orderBy(*MART_KEY)


def daily_revenue_trend(daily: DataFrame) -> DataFrame:
    """Aggregate revenue by day and channel across all countries, ordered by date."""
    key = ("order_date", "sales_channel")
    return (
        daily.groupBy(*key)
        .agg(money_sum("total_revenue").alias("daily_revenue"))
        .orderBy(*key)
    )


def country_revenue(daily: DataFrame) -> DataFrame:
    """Aggregate revenue by country, highest first."""
    totals = daily.groupBy("country").agg(
        money_sum("total_revenue").alias("total_revenue")
    )
    return totals.orderBy(revenue_sort_order("country"))


def category_summary(products: DataFrame) -> DataFrame:
    """Sum revenue and units by category, highest revenue first. Each product has one category."""
    totals = products.groupBy("category").agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_units_sold").alias("total_units_sold"),
    )
    return totals.orderBy(revenue_sort_order("category"))


def tier_channel_summary(customers: DataFrame) -> DataFrame:
    """Compute customer count, total spend and average spend by tier and preferred channel."""
    return customers.groupBy("customer_tier", "preferred_channel").agg(
        F.count("*").alias("customer_count"),
        money_sum("lifetime_spend").alias("total_spend"),
        money_mean("lifetime_spend", TOTAL_TYPE).alias("avg_spend"),
    )


def tier_distribution(customers: DataFrame) -> DataFrame:
    """Compute the count and percentage of customers in each tier."""
    tiers = customers.groupBy("customer_tier").agg(F.count("*").alias("customer_count"))
    # Collect the four tiers and their total into one row, so customers are scanned only once.
    summary = tiers.agg(
        F.collect_list(F.struct("*")).alias("tiers"),
        F.sum("customer_count").alias("everyone"),
    )
    pct = exact_quotient(
        F.col("customer_count") * 100, F.col("everyone"), DecimalType(4, 1)
    )
    return (
        summary.select(F.inline("tiers"), "everyone")
        .withColumn("pct", pct)
        .drop("everyone")
    )


def product_ranking(products: DataFrame) -> DataFrame:
    """Rank all products by revenue, highest first."""
    metrics = products.select(*_PRODUCT_COLUMNS)
    ranked = compute_running_sums(
        metrics, revenue_sort_order("product_id"), {"position": F.lit(1)}
    ).rows
    return ranked.select("position", *_PRODUCT_COLUMNS).orderBy("position")


def top_products(products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue without a full sort."""
    return (
        products.select(*_PRODUCT_COLUMNS)
        .orderBy(revenue_sort_order("product_id"))
        .limit(count)
    )
