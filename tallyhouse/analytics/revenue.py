"""Revenue breakdowns, trends and anomaly detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import TOTAL_TYPE, exact_quotient, money_sum, safe_ratio
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import fill_calendar
from tallyhouse.plans.gold import MARKET_KEY
from tallyhouse.plans.silver import mark_shared_orders
from tallyhouse.sources.scratch import checkpoint

_ROLLUP_DIMENSIONS = ("sale_month", "category", "customer_tier")
_MEDIAN_TYPE = DecimalType(20, 4)


def build_sales_rollup(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the fact table by month, product category and customer tier, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and
    1 for tier. Sales are pre-aggregated by customer, month and category, so neither the customer
    join nor the grouping-set expansion runs on individual sales.
    """
    categories = checkpoint(products.select("product_id", "category"))
    sales = mark_shared_orders(fact.drop("category"))
    customer_totals = checkpoint(
        lookup_join(sales, categories, ["product_id"], null_safe=True, skewed_like=fact)
        .withColumn("sale_month", month_start("order_date"))
        .groupBy("customer_id", "sale_month", "category", "shared_order_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    tiers = checkpoint(customers.select("customer_id", "customer_tier"))
    totals_with_tier = lookup_join(customer_totals, tiers, ["customer_id"])

    rollup_level = F.grouping_id().cast("int").alias("rollup_level")
    month, category, tier = _ROLLUP_DIMENSIONS
    tier_grouping_sets = [
        [month, category, tier],
        [month, tier],
        [category, tier],
        [tier],
    ]
    tier_subtotals = totals_with_tier.groupingSets(
        tier_grouping_sets, *_ROLLUP_DIMENSIONS
    ).agg(
        rollup_level,
        F.count_distinct("customer_id").alias("customers"),
        *(F.sum(metric).alias(metric) for metric in ("orders", "units", "revenue")),
    )
    # Each customer has one tier, so the per-tier rows can be summed into the all-tier subtotals.
    tier_bit = F.col("tier_left_out")
    totals = tier_subtotals.withColumn(
        "tier_left_out", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "rollup_level": F.col("rollup_level") + tier_bit,
            tier: F.when(tier_bit == 0, F.col(tier)),
        }
    )
    order_count_corrections = (
        totals_with_tier.dropna(subset="shared_order_id")
        .cube(*_ROLLUP_DIMENSIONS)
        .agg(
            rollup_level,
            (F.count_distinct("shared_order_id") - F.sum("orders")).alias("orders"),
        )
    )
    return (
        union_by_name([totals, order_count_corrections])
        .groupBy("rollup_level", *_ROLLUP_DIMENSIONS)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("customers").alias("total_customers"),
            F.sum("units").alias("total_units"),
            money_sum("revenue").alias("total_revenue"),
        )
    )


def build_daily_revenue_series(daily_mart: DataFrame, today: date) -> DataFrame:
    """Return gap-filled daily ``revenue`` per channel and country, from first sale to ``today``."""
    revenue = daily_mart.select(
        *MARKET_KEY, "order_date", F.col("total_revenue").alias("revenue")
    )
    return fill_calendar(revenue, MARKET_KEY, "order_date", today)


def moving_trend(daily_mart: DataFrame, today: date) -> DataFrame:
    """Compute rolling, month-to-date and week-over-week revenue metrics per market and day."""
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("order_date")
    month_window = Window.partitionBy(*MARKET_KEY, month_start("order_date")).orderBy(
        "order_date"
    )
    windows = {
        "revenue_7d": market_window.rowsBetween(-6, 0),
        "revenue_28d": market_window.rowsBetween(-27, 0),
        "month_to_date": month_window,
    }
    sums = {
        name: F.sum("revenue").over(window).cast(TOTAL_TYPE)
        for name, window in windows.items()
    }
    return (
        build_daily_revenue_series(daily_mart, today)
        .withColumns(sums)
        .withColumn(
            "week_ratio",
            safe_ratio(F.col("revenue_7d"), F.lag("revenue_7d", 7).over(market_window)),
        )
    )


def _median(values: Column, count: int) -> Column:
    sorted_values = F.sort_array(values)
    return ((sorted_values[(count - 1) // 2] + sorted_values[count // 2]) / 2).cast(
        _MEDIAN_TYPE
    )


def detect_revenue_anomalies(
    daily_mart: DataFrame, today: date, weeks: int = 8, tolerance: int = 5
) -> DataFrame:
    """Flag daily revenue outliers per market against the same weekday in the previous ``weeks``.

    An outlier is more than ``tolerance`` median absolute deviations (MAD) from the median. This
    baseline is robust to a single earlier promotion or outage.
    """
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("order_date")
    weekly_lags = (
        F.lag("revenue", 7 * week).over(market_window) for week in range(1, weeks + 1)
    )
    history = F.col("history")
    baseline = F.col("usual_revenue")
    deviation = F.col("revenue") - baseline
    threshold = F.col("spread") * tolerance
    flag = (
        F.when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return (
        build_daily_revenue_series(daily_mart, today)
        .withColumn("history", F.array(*weekly_lags))
        .filter(history[weeks - 1].isNotNull())
        .withColumn("usual_revenue", _median(history, weeks))
        .withColumn(
            "spread",
            _median(F.transform(history, lambda x: F.abs(x - baseline)), weeks),
        )
        .withColumn("flag", flag)
        .drop("history")
    )


def price_volume_bridge(sales: DataFrame, today: date) -> DataFrame:
    """Decompose each channel's month-over-month revenue change into product-level effects.

    For a product sold in both months, ``volume_effect`` is the change in units at the previous
    month's mean price, and ``price_effect`` is the remainder. Any other product is new or lapsed.
    The four effects reconcile with the total change to the cent.
    """
    monthly_sales = sales.groupBy(
        "sales_channel", "product_id", month_start("order_date").alias("month")
    ).agg(F.sum("quantity").alias("units"), money_sum("total_amount").alias("amount"))

    def get_monthly_value(column: str, months_ago: int) -> Column:
        return F.max(F.when(F.col("months_ago") == months_ago, F.col(column)))

    month_over_month = (
        monthly_sales.withColumn("months_ago", F.explode(F.lit([0, 1])))
        .withColumn("sale_month", F.add_months("month", "months_ago"))
        .filter(F.col("sale_month") <= today)
        .groupBy("sale_month", "sales_channel", "product_id")
        .agg(
            get_monthly_value("amount", 0).alias("now"),
            get_monthly_value("amount", 1).alias("before"),
            get_monthly_value("units", 1).alias("units_before"),
            (get_monthly_value("units", 0) - get_monthly_value("units", 1)).alias(
                "more_units"
            ),
        )
    )
    current_revenue = F.col("now")
    previous_revenue = F.col("before")
    volume_effect = exact_quotient(
        previous_revenue * F.col("more_units"), F.col("units_before"), TOTAL_TYPE
    )
    return month_over_month.groupBy("sale_month", "sales_channel").agg(
        money_sum(previous_revenue).alias("previous_revenue"),
        money_sum(volume_effect).alias("volume_effect"),
        money_sum(current_revenue - previous_revenue - volume_effect).alias(
            "price_effect"
        ),
        money_sum(F.when(previous_revenue.isNull(), current_revenue)).alias(
            "new_products_effect"
        ),
        money_sum(F.when(current_revenue.isNull(), -previous_revenue)).alias(
            "lapsed_products_effect"
        ),
        money_sum(current_revenue).alias("revenue"),
    )


def net_revenue_by_category(web_sales: DataFrame) -> DataFrame:
    """Compute gross, cancelled, returned and net web revenue by month and category."""
    amount = F.col("total_amount")
    is_cancelled = F.col("order_status") == "Cancelled"
    is_returned = F.col("order_status") == "Returned"
    return web_sales.groupBy(
        month_start("order_date").alias("sale_month"), "category"
    ).agg(
        F.count("*").alias("orders"),
        money_sum(amount).alias("gross_revenue"),
        F.count_if(is_cancelled).alias("cancelled_orders"),
        money_sum(F.when(is_cancelled, amount)).alias("cancelled_revenue"),
        F.count_if(is_returned).alias("returned_orders"),
        money_sum(F.when(is_returned, amount)).alias("returned_revenue"),
        money_sum(F.when(is_cancelled | is_returned, None).otherwise(amount)).alias(
            "net_revenue"
        ),
        safe_ratio(
            F.count_if(is_returned), F.count("*") - F.count_if(is_cancelled)
        ).alias("return_rate"),
    )


def payment_platform_mix(fact: DataFrame) -> DataFrame:
    """Compute each payment method's sales and revenue share by country and platform."""
    payment_totals = fact.groupBy("country", "platform", "payment_method").agg(
        F.count("*").alias("sale_count"), money_sum("total_amount").alias("revenue")
    )
    platform_revenue = F.sum("revenue").over(Window.partitionBy("country", "platform"))
    return payment_totals.withColumn(
        "revenue_share", safe_ratio(F.col("revenue"), platform_revenue)
    )
