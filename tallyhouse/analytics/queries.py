"""Predefined analytics queries over a directory of Parquet extracts.

Queries that scan their input more than once checkpoint the required columns first, so the feeds
are cleaned only once.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    baskets,
    customers,
    estimates,
    identity,
    products,
    revenue,
    stores,
)
from tallyhouse.plans import gold
from tallyhouse.plans.extract import EXTRACTED_AT, Extract, create_warehouse
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.scratch import Scratch, checkpoint

_TODAY = EXTRACTED_AT.date()


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates each customer entered and left each tier."""
    return customers.build_tier_history(Extract(spark, data_dir).core_sales())


def revenue_by_tier_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by point-in-time customer tier."""
    return customers.revenue_by_tier_at_sale(Extract(spark, data_dir).core_sales())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for known customers."""
    dim_customers = Extract(spark, data_dir).customers()
    rfm_inputs = dim_customers.select(
        "customer_id", "last_order_date", "total_orders", "lifetime_spend"
    )
    return customers.compute_rfm_scores(checkpoint(rfm_inputs), _TODAY)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by monthly acquisition cohort."""
    return customers.cohort_retention(Extract(spark, data_dir).core_sales())


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return customers.growth_accounting(Extract(spark, data_dir).core_sales(), _TODAY)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per channel over the trailing 1, 7 and 28 days."""
    return customers.count_rolling_active_customers(
        Extract(spark, data_dir).core_sales(), _TODAY
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between purchases for each repeat customer."""
    return customers.repeat_purchase_gaps(Extract(spark, data_dir).core_sales(), _TODAY)


def customer_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known customers by spend, with their cumulative share of revenue."""
    return customers.spend_concentration(Extract(spark, data_dir).customers())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts and cards that are linked directly or transitively."""
    return identity.resolve_identity_groups(
        Extract(spark, data_dir).table("account_links")
    )


def cross_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the web and store sales of linked accounts per resolved customer."""
    identity_groups = customer_identity_groups(spark, data_dir)
    return identity.cross_channel_customers(
        Extract(spark, data_dir).core_sales(), identity_groups
    )


def guest_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match guest web orders to their likely customer accounts."""
    return identity.attribute_guest_orders(Extract(spark, data_dir).core_sales([WEB]))


def star_schema_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by month, product category and customer tier, with all subtotals."""
    with Scratch(spark) as scratch:
        sales = scratch.checkpoint(Extract(spark, data_dir).core_sales())
        shared_ids = scratch.checkpoint(gold.find_shared_order_ids(sales))
        dimensions = gold.dim_products(sales, shared_ids), gold.dim_customers(
            sales, shared_ids
        )
        return checkpoint(revenue.build_sales_rollup(sales, *dimensions))


def revenue_moving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing, month-to-date and week-over-week revenue metrics per market."""
    return revenue.moving_trend(Extract(spark, data_dir).daily(), _TODAY)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a market's revenue is anomalous for that day of the week."""
    return revenue.detect_revenue_anomalies(Extract(spark, data_dir).daily(), _TODAY)


def revenue_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue change into volume, price and assortment effects."""
    return revenue.price_volume_bridge(Extract(spark, data_dir).core_sales(), _TODAY)


def net_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute web revenue net of cancellations and returns, per month and category."""
    return revenue.net_revenue_by_category(Extract(spark, data_dir).silver(WEB))


def payment_platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down payment methods by country and platform."""
    return revenue.payment_platform_mix(Extract(spark, data_dir).fact())


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics per store, including stores with no sales."""
    extract = Extract(spark, data_dir)
    return stores.store_performance(extract.silver(POS), extract.table("pos_stores"))


def cashier_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cashiers with unusually many returns or zero-price sales for their store."""
    return stores.cashier_exceptions(Extract(spark, data_dir).raw(POS))


def pos_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each POS return to its most likely original purchase."""
    extract = Extract(spark, data_dir)
    return stores.match_returns(extract.raw(POS), extract.silver(POS))


def store_pickup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find web orders picked up in store, with the revenue reported by both channels."""
    return stores.find_pickup_orders(Extract(spark, data_dir).core_sales())


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per channel and country."""
    return products.top_products_by_market(Extract(spark, data_dir).core_sales())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to all products by revenue contribution."""
    extract = Extract(spark, data_dir)
    return products.assign_abc_classes(
        extract.products(), extract.table("product_catalog")
    )


def product_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and mode of each product's selling prices."""
    return products.price_distribution(Extract(spark, data_dir).core_sales())


def product_channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare web and store sales metrics for each product."""
    return products.channel_comparison(Extract(spark, data_dir).core_sales())


def product_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category label history of relabelled products."""
    return products.build_label_history(Extract(spark, data_dir).core_sales())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each product."""
    return products.price_elasticity(Extract(spark, data_dir).core_sales())


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that customers buy on the same day."""
    return baskets.product_affinity(Extract(spark, data_dir).core_sales())


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by centrality in the co-purchase graph."""
    return baskets.rank_anchor_products(product_affinity(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily customer sketches and roll them up into monthly distinct count estimates."""
    sketches = estimates.build_daily_customer_sketches(
        Extract(spark, data_dir).core_sales()
    )
    published = create_warehouse(spark).publish(estimates.CUSTOMER_SKETCHES, sketches)
    return estimates.estimate_monthly_unique_customers(published)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 sale amounts per month and channel."""
    return estimates.estimate_order_value_quantiles(
        Extract(spark, data_dir).core_sales()
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of product categories."""
    return estimates.estimate_category_overlap(Extract(spark, data_dir).core_sales())


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic audit sample of sales that covers every channel and country."""
    sales = (
        Extract(spark, data_dir)
        .core_sales()
        .select("product_id", *estimates.AUDITED_COLUMNS)
    )
    with Scratch(spark) as scratch:
        return checkpoint(
            estimates.audit_sample(gold.with_sales_key(scratch.checkpoint(sales)))
        )
