"""Tests for analytics and audits, each using one example with hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.analytics import customers, products, revenue, stores
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans import gold, silver
from tallyhouse.quality import audits
from tallyhouse.sources.feeds import POS
from tests.support import (
    AS_OF,
    make_feeds,
    order,
    raw,
    receipt,
    make_conformed_sales,
    values,
)

MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in (3, 4, 5, 6))


@pytest.fixture
def shoppers(spark):
    """Return sales of 10.00 each: A in March, April and June; B in March; C in April; a guest in May."""
    purchases = [
        ("A", MARCH),
        ("A", APRIL),
        ("A", JUNE),
        ("B", MARCH),
        ("C", APRIL),
        (None, MAY),
    ]
    rows = (
        order(f"W{n}", customer_id=customer_id, order_date=day)
        for n, (customer_id, day) in enumerate(purchases)
    )
    return make_conformed_sales(spark, *rows)


def test_rollup_counts_store_pickup_order_once(spark):
    pickup = receipt("W1", loyalty_card_no=None)
    sales_df = make_conformed_sales(
        spark, order("W1"), pickup, order("W2", product_id="P2", category="Toys")
    )
    rollup_df = revenue.build_sales_rollup(
        sales_df, gold.dim_products(sales_df), gold.dim_customers(sales_df)
    )
    assert values(rollup_df.filter("rollup_level > 4").drop("sale_month")) == [
        (5, "Reading", None, 1, 2, 2, 20),
        (5, "Toys", None, 1, 1, 1, 10),
        (6, None, gold.ANONYMOUS_TIER, 1, 1, 1, 10),
        (6, None, gold.REPEAT_TIER, 2, 1, 2, 20),
        (7, None, None, 2, 2, 3, 30),
    ]


def test_tied_customers_get_equal_rfm_scores(shoppers):
    assert values(customers.compute_rfm_scores(gold.dim_customers(shoppers), JUNE)) == [
        ("A", 0, 3, 30, 4, 4, 4),
        ("B", 92, 1, 10, 1, 1, 1),
        ("C", 61, 1, 10, 2, 1, 1),
    ]


def test_cohort_size_is_constant_across_inactive_months(shoppers):
    assert values(customers.cohort_retention(shoppers)) == [
        (MARCH, 0, 2, 2, 1.0, 20, 20),
        (MARCH, 1, 2, 1, 0.5, 10, 30),
        (MARCH, 3, 2, 1, 0.5, 10, 40),
        (APRIL, 0, 1, 1, 1.0, 10, 10),
    ]


def test_growth_accounting_counts_new_retained_returning_and_lapsed(shoppers):
    assert values(customers.growth_accounting(shoppers, JUNE)) == [
        (MARCH, 2, 2, 0, 0, 0),
        (APRIL, 2, 1, 1, 0, 1),
        (MAY, 0, 0, 0, 0, 2),
        (JUNE, 1, 0, 0, 1, 0),
    ]


def test_rolling_active_customers_respect_window_boundaries(shoppers):
    counts_by_day = {
        row[1]: row[2:]
        for row in values(customers.count_rolling_active_customers(shoppers, JUNE))
    }
    actual = [
        counts_by_day[MARCH + timedelta(offset)] for offset in (0, 6, 7, 27, 28, 31)
    ]
    assert actual == [(2, 2, 2), (0, 2, 2), (0, 0, 2), (0, 0, 2), (0, 0, 0), (2, 2, 2)]


@pytest.mark.parametrize(
    ("last", "flag"), [(235, "normal"), (236, "high"), (34, "low")]
)
def test_flags_anomalies_beyond_five_deviations_from_weekday_baseline(
    spark, last, flag
):
    weekly_amounts = enumerate([*range(100, 180, 10), last])
    rows = [
        (MARCH + timedelta(weeks=week), "WEB", "US", Decimal(amount))
        for week, amount in weekly_amounts
    ]
    schema = "order_date date, sales_channel string, country string, total_revenue decimal(18,2)"
    anomalies_df = revenue.detect_revenue_anomalies(
        create_small_df(spark, rows, schema), rows[-1][0]
    )
    assert values(anomalies_df, "usual_revenue", "spread", "flag") == [(135, 20, flag)]


def test_store_ranking_allows_ties_and_includes_stores_without_sales(spark):
    receipts = [receipt("R1"), receipt("R2", loyalty_card_no=None)]
    receipts += [
        receipt("R3", store_location="S2", qty=2),
        receipt("R4", store_location="pop-up"),
    ]
    store_rows = [(name, "US") for name in ("S1", "S2", "S3")]
    performance_df = stores.store_performance(
        silver.build_silver_sales(raw(spark, POS, receipts), POS, AS_OF),
        create_small_df(spark, store_rows, "store_location string, country string"),
    )
    assert values(performance_df) == [
        (JUNE, "S1", "US", 2, 2, 20, 0.5, 1),
        (JUNE, "S2", "US", 1, 2, 20, 1.0, 1),
        (JUNE, "S3", "US", 0, 0, 0, None, 3),
        (JUNE, "pop-up", None, 1, 1, 10, 1.0, None),
    ]


def test_price_elasticity_is_minus_one_for_constant_spend(spark):
    orders = [
        order(f"W{price}", unit_price=str(price), quantity=8 // price)
        for price in (1, 2, 8)
    ]
    (fitted,) = values(
        products.price_elasticity(
            make_conformed_sales(spark, *orders), min_observations=3
        )
    )
    assert fitted == pytest.approx(("P1", 3, -1, math.log(8), 1))


def test_label_history_flags_outlier_label_but_not_new_label(spark):
    labels = ["Books"] * 15 + ["Boks"] + ["Books"] * 15 + ["Media"]
    days = (MARCH + timedelta(offset) for offset in range(len(labels)))
    orders = (
        order(str(day), order_date=day, category=label)
        for day, label in zip(days, labels)
    )
    history_df = products.build_label_history(make_conformed_sales(spark, *orders))
    assert values(history_df, "category", "is_current", "is_stray") == [
        ("Boks", False, True),
        ("Books", False, False),
        ("Media", True, False),
    ]


def test_order_is_lost_only_if_invalid_version_supersedes_valid_version(spark):
    superseded_orders = [
        order("W1", order_date=APRIL),
        order("W1", order_date=MAY, quantity=3),
    ]
    other_orders = [
        order("W2", quantity=0),
        order("W3", order_date=MAY, quantity=0),
        order("W3"),
    ]
    feeds = make_feeds(
        spark, *superseded_orders, order("W1", country="UNKNOWN"), *other_orders
    )
    assert values(audits.find_lost_orders(feeds, AS_OF)) == [
        ("WEB", "W1", 3, 2, MAY, "C1", "P1", 30)
    ]


def test_late_arrival_summary_counts_late_early_and_undated_rows(spark):
    order_dates = [
        ("W1", MAY),
        ("W1", MAY),
        ("W2", JUNE),
        ("W3", date(2025, 6, 2)),
        (None, None),
    ]
    loaded_at = datetime(2025, 6, 1, 23)
    updates = make_feeds(
        spark,
        *(
            order(order_id, order_date=day, loaded_at=loaded_at)
            for order_id, day in order_dates
        ),
    )
    report_df = audits.summarize_late_arrivals(
        updates, make_feeds(spark, order("W1"), order(None), receipt("W2"))
    )
    assert values(report_df) == [("WEB", JUNE, 5, 2, 1, 1, 2, 1, 31)]
