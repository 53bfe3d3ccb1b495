"""Gold layer: the star schema and the daily mart.

Cancelled and returned orders count like any other. Both dimensions are aggregated from sales, so
a product that never sold has no row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import exact_quotient, money_mean, money_sum
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import semi_join
from tallyhouse.sources.feeds import ANONYMOUS_IDS, POS, WEB

MARKET_KEY = ("sales_channel", "country")
MART_KEY = ("order_date", *MARKET_KEY)

# Customer tiers, and the minimum order counts for the top two.
VIP_TIER = "VIP / High Frequency"
REPEAT_TIER = "Repeat Customer"
ONE_TIME_TIER = "One-Time Customer"
ANONYMOUS_TIER = "Anonymous"
TIERS = (VIP_TIER, REPEAT_TIER, ONE_TIME_TIER, ANONYMOUS_TIER)
VIP_MIN_ORDERS = 5
REPEAT_MIN_ORDERS = 2

# Display names for the two placeholder customers.
ANONYMOUS_NAMES = {
    WEB.anonymous_id: "Guest Web Shopper",
    POS.anonymous_id: "Anonymous Walk-in",
}

# Dimension metrics that are aggregated with min or max. All others are summed.
MIN_METRICS = ("first_day", "lowest_price")
MAX_METRICS = ("label", "last_day", "highest_price")


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Keep the rows of known customers, excluding the anonymous placeholders."""
    return df.filter(~F.col("customer_id").isin(*ANONYMOUS_IDS))


def with_sales_key(sales: DataFrame) -> DataFrame:
    """Add ``sales_key``, a surrogate key that is stable across runs."""
    return sales.withColumn(
        "sales_key", surrogate_key("order_id", "product_id", "sales_channel")
    )


def fct_sales(sales: DataFrame) -> DataFrame:
    """Build the sales fact table: every conformed sale with its surrogate key."""
    return with_sales_key(sales).select(
        "sales_key",
        "order_id",
        "sales_channel",
        "order_date",
        "transaction_timestamp",
        "customer_id",
        "product_id",
        "category",
        "country",
        "quantity",
        "unit_price",
        "total_amount",
        "payment_method",
        "order_status",
        "platform",
    )


def customer_display_name(customer_id: Column, customer_name: Column) -> Column:
    """Return a fixed label for a placeholder customer, otherwise the customer's name."""
    labels = (
        F.when(customer_id == key, label) for key, label in ANONYMOUS_NAMES.items()
    )
    return F.coalesce(*labels, customer_name)


def preferred_channel(web_sales: Column, pos_sales: Column) -> Column:
    """Return the channel with the higher sales count, regardless of revenue; ties go to web."""
    return F.when(web_sales >= pos_sales, WEB.channel).otherwise(POS.channel)


def tier_for_orders(
    order_count: Column, vip: int = VIP_MIN_ORDERS, repeat: int = REPEAT_MIN_ORDERS
) -> Column:
    """Return a known customer's tier based on their order count."""
    return (
        F.when(order_count >= vip, VIP_TIER)
        .when(order_count >= repeat, REPEAT_TIER)
        .otherwise(ONE_TIME_TIER)
    )


def customer_tier(
    customer_id: Column,
    order_count: Column,
    vip: int = VIP_MIN_ORDERS,
    repeat: int = REPEAT_MIN_ORDERS,
) -> Column:
    """Return a customer's tier. Placeholder customers are anonymous regardless of order count."""
    is_anonymous = customer_id.isin(*ANONYMOUS_IDS)
    return F.when(is_anonymous, ANONYMOUS_TIER).otherwise(
        tier_for_orders(order_count, vip, repeat)
    )


def when_channel(channel: str, column: str) -> Column:
    """Return the column's value for sales in ``channel``, and null otherwise."""
    return F.when(F.col("sales_channel") == channel, F.col(column))


def count_channel_sales(channel: str) -> Column:
    """Return an aggregate expression that counts the sales in ``channel``."""
    return F.count_if(F.col("sales_channel") == channel)


def find_shared_order_ids(sales: DataFrame) -> DataFrame:
    """Find the few order IDs in both channels, such as store pickups. Only IDs are shuffled."""
    ids = sales.select("order_id").dropna()
    return ids.groupBy("order_id").count().filter(F.col("count") > 1).select("order_id")


def _aggregate_sales(
    sales: DataFrame,
    key: str,
    extra_group_cols: Sequence[str],
    shared_ids: DataFrame | None,
    label_col: str,
    **metrics: Column,
) -> DataFrame:
    """Aggregate sales by ``key``, counting each order once and keeping the maximum label.

    A string ``max`` forces a sort aggregate instead of a hash aggregate, so sales are first
    pre-aggregated per label. Freshly deduplicated sales are already partitioned by order, so a
    window detects an order's second sale with no extra shuffle. For materialized sales, the window
    is applied only to the orders in ``shared_ids``.
    """
    order_window = Window.partitionBy("order_id", key).orderBy("sales_channel")
    is_duplicate_order = F.col("order_id").isNotNull() & (
        F.row_number().over(order_window) > 1
    )
    duplicate_flag = is_duplicate_order if shared_ids is None else F.lit(False)
    group_cols = [key, *extra_group_cols]
    label_totals = (
        sales.withColumn("repeats_order", duplicate_flag)
        .groupBy(*group_cols, F.col(label_col).alias("label"))
        .agg(
            F.count("*").alias("sales"),
            (F.count("order_id") - F.count_if("repeats_order")).alias("orders"),
            F.sum("quantity").alias("units"),
            money_sum("total_amount").alias("revenue"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    if shared_ids is not None:
        correction = (-is_duplicate_order.cast("long")).alias("orders")
        label_totals = union_by_name(
            [label_totals, semi_join(sales, shared_ids).select(*group_cols, correction)]
        )
    return combine_totals(label_totals, *group_cols)


def combine_totals(totals: DataFrame, *key: str) -> DataFrame:
    """Merge partial aggregates into one row per ``key``."""
    agg_functions = dict.fromkeys(MIN_METRICS, F.min) | dict.fromkeys(
        MAX_METRICS, F.max
    )
    return totals.groupBy(*key).agg(
        *(
            agg_functions.get(field.name, F.sum)(field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in totals.drop(*key).schema
        )
    )


def aggregate_customer_totals(
    sales: DataFrame, *extra_group_cols: str, shared_ids: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales into the per-customer metrics used by the customer dimension."""
    return _aggregate_sales(
        sales,
        "customer_id",
        extra_group_cols,
        shared_ids,
        "customer_name",
        first_day=F.min("order_date"),
        last_day=F.max("order_date"),
        web_sales=count_channel_sales(WEB.channel),
    )


def build_customer_dimension(
    totals: DataFrame, vip: int = VIP_MIN_ORDERS, repeat: int = REPEAT_MIN_ORDERS
) -> DataFrame:
    """Build the customer dimension from the output of ``aggregate_customer_totals``."""
    customer_id, sales, web_sales = map(F.col, ("customer_id", "sales", "web_sales"))
    return totals.select(
        customer_id,
        customer_display_name(customer_id, F.col("label")).alias("customer_name"),
        F.col("first_day").alias("first_order_date"),
        F.col("last_day").alias("last_order_date"),
        F.col("orders").alias("total_orders"),
        F.col("units").alias("total_units_purchased"),
        F.col("revenue").alias("lifetime_spend"),
        exact_quotient(F.col("revenue"), sales).alias("avg_order_value"),
        preferred_channel(web_sales, sales - web_sales).alias("preferred_channel"),
        customer_tier(customer_id, F.col("orders"), vip, repeat).alias("customer_tier"),
    )


def dim_customers(
    sales: DataFrame,
    shared_ids: DataFrame | None = None,
    vip: int = VIP_MIN_ORDERS,
    repeat: int = REPEAT_MIN_ORDERS,
) -> DataFrame:
    """Return one row per customer with lifetime metrics, display name, preferred channel and tier.

    Args:
        shared_ids: The materialized output of ``find_shared_order_ids``. Avoids a shuffle when
            ``sales`` is read from storage.
        vip, repeat: The minimum order counts for the VIP and repeat tiers.
    """
    return build_customer_dimension(
        aggregate_customer_totals(sales, shared_ids=shared_ids), vip, repeat
    )


def aggregate_product_totals(
    sales: DataFrame, *extra_group_cols: str, shared_ids: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales into the per-product metrics used by the product dimension."""
    return _aggregate_sales(
        sales,
        "product_id",
        extra_group_cols,
        shared_ids,
        "category",
        lowest_price=F.min("unit_price"),
        highest_price=F.max("unit_price"),
        all_prices=money_sum("unit_price"),
    )


def build_product_dimension(totals: DataFrame) -> DataFrame:
    """Build the product dimension from the output of ``aggregate_product_totals``."""
    return totals.select(
        "product_id",
        F.col("label").alias("category"),
        F.col("lowest_price").alias("min_unit_price"),
        F.col("highest_price").alias("max_unit_price"),
        exact_quotient(F.col("all_prices"), F.col("sales")).alias("avg_unit_price"),
        F.col("units").alias("total_units_sold"),
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
    )


def dim_products(sales: DataFrame, shared_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per product sold, using its lexicographically greatest category."""
    return build_product_dimension(
        aggregate_product_totals(sales, shared_ids=shared_ids)
    )


def daily_channel_performance(fact: DataFrame) -> DataFrame:
    """Build the daily mart: orders, customers, units and revenue per day, channel and country.

    The fact table's grain is one row per channel and order, so orders need no distinct count.
    """
    return fact.groupBy(*MART_KEY).agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_unique_customers"),
        F.sum("quantity").alias("total_units_sold"),
        money_sum("total_amount").alias("total_revenue"),
        money_mean("total_amount").alias("avg_order_value"),
    )


def sort_daily_mart(daily: DataFrame) -> DataFrame:
    """Sort the daily mart for display: newest date first, then by channel and country."""
    return daily.orderBy(F.desc("order_date"), *MARKET_KEY)
