"""Registry of the audits, analyses and models that run in production on a persisted warehouse."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import (
    baskets,
    customers,
    estimates,
    identity,
    products,
    revenue,
    stores,
)
from tallyhouse.cli.sources import Sources
from tallyhouse.models import forecast, outlook, recommendations, returns, segments
from tallyhouse.plans.silver import union_feed_versions
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, FACT, PRODUCTS
from tallyhouse.quality import audits, checks, completeness, profiles
from tallyhouse.reports import panels
from tallyhouse.sources.feeds import FEEDS, POS, WEB
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.streaming import monitors

# Web orders within this window may still be returned, so they are scored but not used for training.
_RETURN_WINDOW = timedelta(days=60)


def _resolve_identity_groups(data: Sources) -> DataFrame:
    return identity.resolve_identity_groups(data.extract.table("account_links"))


def _find_late_arrivals(data: Sources) -> DataFrame:
    return audits.summarize_late_arrivals(
        {feed: data.extract.updates(feed) for feed in FEEDS}, data.feeds
    )


def _estimate_unique_customers(data: Sources) -> DataFrame:
    sketches = estimates.build_daily_customer_sketches(data[FACT])
    published_sketches = data.results.publish(estimates.CUSTOMER_SKETCHES, sketches)
    return estimates.estimate_monthly_unique_customers(published_sketches)


def _assign_segments(data: Sources) -> DataFrame:
    features = segments.build_segment_features(data[CUSTOMERS], data.today)
    segments.train_segments(data.results, features)
    return segments.assign_segments(data.results, features)


def _score_return_risk(data: Sources) -> DataFrame:
    orders = returns.get_settled_orders(data[WEB.silver_table])
    cutoff_date = data.today - _RETURN_WINDOW
    returns.train_return_risk(data.results, orders, before=cutoff_date)
    return returns.score_return_risk(
        data.results, orders.filter(F.col("order_date") >= cutoff_date)
    )


def _score_repurchase(data: Sources) -> DataFrame:
    customer_days = checkpoint(outlook.aggregate_customer_days(data[FACT]))
    outlook.train_repurchase(data.results, customer_days, data.today)
    outlook.train_spend(data.results, customer_days, data.today)
    scored = outlook.score_spend(
        data.results,
        checkpoint(outlook.build_customer_profiles(customer_days, data.today)),
    )
    return outlook.score_repurchase(data.results, scored).select(
        "customer_id",
        "recency_days",
        "previous_spend",
        "repurchase_probability",
        "predicted_spend",
    )


def _recommend_products(data: Sources) -> DataFrame:
    first_purchases = recommendations.get_first_purchases(data[FACT])
    return recommendations.recommend(
        first_purchases, data.today + timedelta(days=1)
    ).drop("bought_later")


ANALYSES: dict[str, Callable[[Sources], DataFrame]] = {
    # Raw feeds
    "check_unique": lambda data: audits.find_duplicate_ids(data.feeds),
    "check_not_null": lambda data: audits.find_missing_values(data.feeds),
    "check_accepted_values": lambda data: audits.find_unknown_codes(
        data.feeds, data.extract.table("pos_stores")
    ),
    "feed_column_profile": lambda data: audits.profile_feeds(data.feeds),
    "approx_hot_keys": lambda data: audits.find_hot_keys(data.feeds),
    "lost_orders_report": lambda data: audits.find_lost_orders(data.feeds, data.as_of),
    "late_arrival_report": _find_late_arrivals,
    "feed_outages": lambda data: completeness.detect_outages(
        union_feed_versions(data.feeds), data.extract.table("pos_stores"), data.today
    ),
    "order_number_gaps": lambda data: completeness.find_sequence_gaps(
        union_feed_versions(data.feeds)
    ),
    # Customers
    "tier_channel_summary": lambda data: panels.tier_channel_summary(data[CUSTOMERS]),
    "customer_tier_history": lambda data: customers.build_tier_history(data[FACT]),
    "revenue_by_tier_at_sale": lambda data: customers.revenue_by_tier_at_sale(
        data[FACT]
    ),
    "customer_rfm_scores": lambda data: customers.compute_rfm_scores(
        data[CUSTOMERS], data.today
    ),
    "customer_spend_concentration": lambda data: customers.spend_concentration(
        data[CUSTOMERS]
    ),
    "cohort_retention": lambda data: customers.cohort_retention(data[FACT]),
    "customer_growth_accounting": lambda data: customers.growth_accounting(
        data[FACT], data.today
    ),
    "rolling_active_customers": lambda data: customers.count_rolling_active_customers(
        data[FACT], data.today
    ),
    "repeat_purchase_gaps": lambda data: customers.repeat_purchase_gaps(
        data[FACT], data.today
    ),
    "customer_identity_groups": _resolve_identity_groups,
    "cross_channel_customers": lambda data: identity.cross_channel_customers(
        data[FACT], _resolve_identity_groups(data)
    ),
    "guest_order_attribution": lambda data: identity.attribute_guest_orders(
        data[WEB.silver_table]
    ),
    # Revenue
    "kpis_by_filter": lambda data: panels.kpis_by_filter(data[DAILY_MART]),
    "star_schema_rollup": lambda data: revenue.build_sales_rollup(
        data[FACT], data[PRODUCTS], data[CUSTOMERS]
    ),
    "revenue_moving_trend": lambda data: revenue.moving_trend(
        data[DAILY_MART], data.today
    ),
    "daily_revenue_anomalies": lambda data: revenue.detect_revenue_anomalies(
        data[DAILY_MART], data.today
    ),
    "daily_revenue_forecast": lambda data: forecast.forecast_revenue(
        data[DAILY_MART], data.today
    ),
    "revenue_price_volume_bridge": lambda data: revenue.price_volume_bridge(
        data[FACT], data.today
    ),
    "net_revenue_by_category": lambda data: revenue.net_revenue_by_category(
        data[WEB.silver_table]
    ),
    "payment_platform_mix": lambda data: revenue.payment_platform_mix(data[FACT]),
    "approx_order_value_quantiles": lambda data: estimates.estimate_order_value_quantiles(
        data[FACT]
    ),
    "stratified_audit_sample": lambda data: estimates.audit_sample(data[FACT]),
    # Stores
    "store_performance": lambda data: stores.store_performance(
        data[POS.silver_table], data.extract.table("pos_stores")
    ),
    "cashier_exceptions": lambda data: stores.cashier_exceptions(data.feeds[POS]),
    "pos_return_matching": lambda data: stores.match_returns(
        data.feeds[POS], data[POS.silver_table]
    ),
    "store_pickup_orders": lambda data: stores.find_pickup_orders(data[FACT]),
    "register_sessions": lambda data: monitors.build_register_sessions(
        data[monitors.REGISTER_SLOTS]
    ),
    # Products
    "check_relationships": lambda data: checks.check_relationships(
        data[FACT], "product_id", data.extract.table("product_catalog"), "product_id"
    ),
    "product_ranking": lambda data: panels.product_ranking(data[PRODUCTS]),
    "top_products_by_market": lambda data: products.top_products_by_market(data[FACT]),
    "product_abc_classes": lambda data: products.assign_abc_classes(
        data[PRODUCTS], data.extract.table("product_catalog")
    ),
    "price_band_violations": lambda data: profiles.find_price_band_violations(
        data[FACT], data.extract.table("product_catalog")
    ),
    "product_price_distribution": lambda data: products.price_distribution(data[FACT]),
    "product_channel_comparison": lambda data: products.channel_comparison(data[FACT]),
    "product_label_history": lambda data: products.build_label_history(data[FACT]),
    "price_elasticity": lambda data: products.price_elasticity(data[FACT]),
    "product_affinity": lambda data: baskets.product_affinity(data[FACT]),
    "anchor_product_rank": lambda data: baskets.rank_anchor_products(
        baskets.product_affinity(data[FACT])
    ),
    "approx_category_overlap": lambda data: estimates.estimate_category_overlap(
        data[FACT]
    ),
    # Models and sketches, persisted alongside their results
    "approx_unique_customers": _estimate_unique_customers,
    "customer_segments": _assign_segments,
    "return_risk_scores": _score_return_risk,
    "customer_outlook": _score_repurchase,
    "product_recommendations": _recommend_products,
}
