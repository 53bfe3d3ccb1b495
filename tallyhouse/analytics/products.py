"""Product analytics: market performance, pricing and revenue contribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    PRICE_TYPE,
    TOTAL_TYPE,
    money_mean,
    money_sum,
    safe_ratio,
)
from tallyhouse.operators.dedup import top_per_key
from tallyhouse.operators.running import compute_running_sums
from tallyhouse.plans.gold import MARKET_KEY, when_channel
from tallyhouse.reports.panels import revenue_sort_order
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.scratch import checkpoint

# A product gets the first class whose limit exceeds the revenue share (%) of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def top_products_by_market(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per channel and country, with their revenue share."""
    product_totals = checkpoint(
        fact.groupBy(*MARKET_KEY, "product_id").agg(
            money_sum("total_amount").alias("total_revenue"),
            F.sum("quantity").alias("total_units_sold"),
        )
    )
    market_totals = product_totals.groupBy(*MARKET_KEY).agg(
        F.sum("total_revenue").alias("market_revenue")
    )
    top_products = top_per_key(
        product_totals, MARKET_KEY, revenue_sort_order("product_id"), top_n, "position"
    )
    return top_products.join(market_totals, list(MARKET_KEY)).select(
        *MARKET_KEY,
        "position",
        "product_id",
        "total_revenue",
        "total_units_sold",
        safe_ratio(F.col("total_revenue"), F.col("market_revenue")).alias(
            "market_share"
        ),
    )


def assign_abc_classes(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify products as A, B or C by revenue, and flag catalog products with no sales."""
    revenue = F.col("total_revenue")
    ranked, totals = compute_running_sums(
        products.select("product_id", revenue),
        revenue_sort_order("product_id"),
        {"so_far": revenue},
    )
    preceding_revenue = (F.col("so_far") - revenue).cast(TOTAL_TYPE)
    abc_class = F.when(preceding_revenue.isNull(), "unsold")
    for name, percent in ABC_LIMITS.items():
        abc_class = abc_class.when(
            preceding_revenue * 100 < totals["so_far"] * percent, name
        )
    catalog_products = catalog.select("product_id", F.lit(True).alias("listed"))
    return ranked.join(catalog_products, "product_id", "full").select(
        "product_id",
        F.col("listed").isNotNull().alias("listed"),
        F.coalesce(revenue, F.lit(0)).alias("total_revenue"),
        preceding_revenue.alias("revenue_before"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def price_distribution(sales: DataFrame) -> DataFrame:
    """Compute the exact quartiles and mode of each product's unit price.

    Uses a histogram with one row per price (to the cent) rather than individual sales.
    """
    product_window = Window.partitionBy("product_id")
    histogram = (
        sales.groupBy("product_id", "unit_price")
        .count()
        .withColumn("so_far", F.sum("count").over(product_window.orderBy("unit_price")))
        .withColumn("all_sales", F.sum("count").over(product_window))
    )

    def compute_quartile(quartile: int) -> Column:
        meets_threshold = F.col("so_far") * 4 >= F.col("all_sales") * quartile
        return F.min(F.when(meets_threshold, F.col("unit_price")))

    return histogram.groupBy("product_id").agg(
        F.sum("count").alias("sale_count"),
        F.count("*").alias("distinct_prices"),
        compute_quartile(1).alias("p25_price"),
        compute_quartile(2).alias("median_price"),
        compute_quartile(3).alias("p75_price"),
        F.min_by("unit_price", F.struct(-F.col("count"), "unit_price")).alias(
            "mode_price"
        ),
    )


def channel_comparison(sales: DataFrame) -> DataFrame:
    """Compare each product's units, revenue and average price between web and store sales."""
    web, pos = WEB.channel, POS.channel
    channel_metrics = sales.groupBy("product_id").agg(
        F.sum(when_channel(web, "quantity").otherwise(0)).alias("web_units"),
        F.sum(when_channel(pos, "quantity").otherwise(0)).alias("pos_units"),
        money_sum(when_channel(web, "total_amount")).alias("web_revenue"),
        money_sum(when_channel(pos, "total_amount")).alias("pos_revenue"),
        money_mean(when_channel(web, "unit_price")).alias("web_avg_price"),
        money_mean(when_channel(pos, "unit_price")).alias("pos_avg_price"),
    )
    price_gap = F.col("web_avg_price") - F.col("pos_avg_price")
    return channel_metrics.withColumn("price_gap", price_gap.cast(PRICE_TYPE))


def price_elasticity(sales: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit an OLS regression of log quantity on log price over each product's individual sales."""
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")
    has_variance = {
        name: F.min(name) < F.max(name) for name in ("unit_price", "quantity")
    }
    fitted = (
        sales.filter(F.col("product_id").isNotNull() & (F.col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("observations"),
            F.regr_slope(log_quantity, log_price).alias("slope"),
            F.regr_intercept(log_quantity, log_price).alias("constant"),
            F.try_divide(F.var_pop(log_price), F.var_pop(log_quantity)).alias(
                "variance_ratio"
            ),
            F.min(log_quantity).alias("least_log_quantity"),
            has_variance["unit_price"].alias("price_varies"),
            has_variance["quantity"].alias("quantity_varies"),
        )
    )
    quantity_varies = F.col("quantity_varies")
    slope = F.col("slope")
    return fitted.filter(
        F.col("price_varies") & (F.col("observations") >= min_observations)
    ).select(
        "product_id",
        "observations",
        F.when(quantity_varies, slope).otherwise(0.0).alias("elasticity"),
        F.coalesce(
            F.when(quantity_varies, F.col("constant")), "least_log_quantity"
        ).alias("intercept"),
        F.when(quantity_varies, slope * slope * F.col("variance_ratio")).alias(
            "r_squared"
        ),
    )


def build_label_history(sales: DataFrame) -> DataFrame:
    """Return the sale date range of each category label for products that were relabelled.

    ``is_current`` marks the label of the channel's latest sale, which may differ from the
    dimension's ``max(category)``. ``is_stray`` marks a likely labelling error: the label has under
    5% of the sales, and the product was sold under other labels both before and after it. Sales
    with a null product or category are excluded.
    """
    periods = (
        sales.dropna(subset=["product_id", "category"])
        .groupBy("product_id", "sales_channel", "category")
        .agg(
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
            F.count("*").alias("sale_count"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    product_window = Window.partitionBy("product_id", "sales_channel")
    recency_window = product_window.orderBy(
        F.desc("last_sale_date"), F.desc("first_sale_date"), "category"
    )
    is_mislabelled = (
        (20 * F.col("sale_count") < F.sum("sale_count").over(product_window))
        & (F.col("first_sale_date") > F.min("first_sale_date").over(product_window))
        & (F.col("last_sale_date") < F.max("last_sale_date").over(product_window))
    )
    return (
        periods.withColumn("is_current", F.row_number().over(recency_window) == 1)
        .withColumn("is_stray", is_mislabelled)
        .withColumn("relabelled", F.count("*").over(product_window) > 1)
        .filter("relabelled")
        .drop("relabelled")
    )
