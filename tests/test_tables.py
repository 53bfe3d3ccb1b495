"""Tests for the silver and gold tables against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from tallyhouse.plans import gold, silver
from tallyhouse.reports import panels
from tallyhouse.sources.feeds import WEB
from tests.support import AS_OF, order, raw, receipt, make_conformed_sales, values

LAST_DATE = date(2025, 6, 30)
GADGET_PRODUCT = {"product_id": "P2", "category": "Gadgets"}
DEVICE_ITEM = {
    "item_code": "P2",
    "department": "Devices",
    "item_price": "4.00",
    "loyalty_card_no": None,
}

SAMPLE_ORDERS = [
    order("W1", order_date=date(2025, 6, 1), quantity=9),
    order("W1", customer_name=" Ann ", country=" us ", quantity=2),
    order("W2"),
    order("W2", order_date=date(2025, 7, 15)),
    order(
        "W3",
        **GADGET_PRODUCT,
        customer_id=None,
        quantity=3,
        unit_price="1.115",
        order_status="Cancelled",
    ),
    order("W4", quantity=-1),
    order("W5", unit_price="-15.00"),
    order("W6", country="UNKNOWN"),
    order(
        "W7",
        **GADGET_PRODUCT,
        order_date=LAST_DATE,
        customer_id="C2",
        country=" unknown ",
        unit_price="5",
    ),
    order("W8"),
    order("W8", order_date=None),
    order("W9", country=None),
    receipt("R1", loyalty_card_no="C1", item_price="12.01", tender_type="Card"),
    receipt("R2", **DEVICE_ITEM, sale_datetime=datetime(2025, 6, 1, 10), qty=4),
    receipt("R2", **DEVICE_ITEM, qty=2),
    receipt("R3", sale_datetime=AS_OF.replace(second=1)),
    receipt("R4", item_price="0.00"),
    receipt("R5", country="XX"),
    receipt("R6", qty=-2),
    receipt("R7", sale_datetime=AS_OF, country="DE", item_price="9.00"),
]


def format_rows(rows):
    return [" | ".join(map(str, row)) for row in rows]


@pytest.fixture(scope="module")
def sales(spark):
    return make_conformed_sales(spark, *SAMPLE_ORDERS).checkpoint()


def test_fact_table_contains_valid_latest_versions(sales):
    columns = (
        "order_id",
        "customer_id",
        "country",
        "unit_price",
        "total_amount",
        "payment_method",
    )
    assert format_rows(values(gold.fct_sales(sales), *columns)) == [
        "R1 | C1 | US | 12.01 | 12.01 | Credit Card",
        "R2 | WALK-IN | US | 4.00 | 8.00 | Cash",
        "R7 | M1 | DE | 9.00 | 9.00 | Cash",
        "W1 | C1 | US | 10.00 | 20.00 | Wallet",
        "W3 | CUST-GUEST | US | 1.12 | 3.35 | Wallet",
        "W7 | C2 | UNKNOWN | 5.00 | 5.00 | Wallet",
    ]
    sales_keys = dict(values(gold.fct_sales(sales), "order_id", "sales_key"))
    assert sales_keys["W1"] == "5aa2be9e07ffd7b678354a669d85e8f1"


def test_customer_dimension(sales):
    assert format_rows(values(gold.dim_customers(sales).drop("first_order_date"))) == [
        "C1 | In-Store Customer | 2025-06-02 | 2 | 3 | 32.01 | 16.01 | WEB | Repeat Customer",
        "C2 | Ann | 2025-06-30 | 1 | 1 | 5.00 | 5.00 | WEB | One-Time Customer",
        "CUST-GUEST | Guest Web Shopper | 2025-06-02 | 1 | 3 | 3.35 | 3.35 | WEB | Anonymous",
        "M1 | In-Store Customer | 2025-06-30 | 1 | 1 | 9.00 | 9.00 | POS | One-Time Customer",
        "WALK-IN | Anonymous Walk-in | 2025-06-02 | 1 | 2 | 8.00 | 8.00 | POS | Anonymous",
    ]


def test_product_dimension(sales):
    assert format_rows(values(gold.dim_products(sales))) == [
        "P1 | Reading | 9.00 | 12.01 | 10.34 | 4 | 41.01 | 3",
        "P2 | Gadgets | 1.12 | 5.00 | 3.37 | 6 | 16.35 | 3",
    ]


def test_daily_mart_is_sorted_by_date_descending(sales):
    assert format_rows(
        gold.sort_daily_mart(gold.daily_channel_performance(sales)).collect()
    ) == [
        "2025-06-30 | POS | DE | 1 | 1 | 1 | 9.00 | 9.00",
        "2025-06-30 | WEB | UNKNOWN | 1 | 1 | 1 | 5.00 | 5.00",
        "2025-06-02 | POS | US | 2 | 2 | 3 | 20.01 | 10.01",
        "2025-06-02 | WEB | US | 2 | 2 | 5 | 23.35 | 11.68",
    ]


def test_kpis_for_unfiltered_and_empty_selections(sales):
    daily_df = gold.daily_channel_performance(sales)
    assert format_rows(values(panels.executive_kpis(daily_df))) == [
        "57.36 | 6 | 10 | 9.56"
    ]
    assert values(panels.executive_kpis(daily_df, "WEB", "DE")) == [(0, 0, 0, 0)]
    assert ("WEB", "DE", 0, 0, 0, 0) in values(panels.kpis_by_filter(daily_df))
    assert values(panels.kpis_by_filter(daily_df.limit(0))) == [
        ("All", "All", 0, 0, 0, 0)
    ]


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplication_breaks_ties_ascending_with_nulls_last(spark, direction):
    tied_rows = [
        order("W1", customer_id=customer_id) for customer_id in (None, "b", "a", "B")
    ]
    deduplicated_df = silver.build_silver_sales(
        raw(spark, WEB, tied_rows[::direction]), WEB, AS_OF
    )
    assert values(deduplicated_df, "customer_id") == [("B",)]


def test_deduplication_orders_by_sale_time_then_load_time(spark):
    later_load = {"loaded_at": datetime(2025, 7, 1), "quantity": 2}
    rows = [
        order("W1"),
        order("W1", **later_load),
        order("W2", order_date=LAST_DATE),
        order("W2", **later_load),
    ]
    assert values(make_conformed_sales(spark, *rows), "order_id", "quantity") == [
        ("W1", 2),
        ("W2", 1),
    ]


def test_invalid_country_code_and_card_label_are_feed_specific(spark):
    rows = [
        order("W1", country="XX", payment_method="Card"),
        receipt("R1", country="UNKNOWN"),
    ]
    actual = values(make_conformed_sales(spark, *rows), "country", "payment_method")
    assert actual == [("UNKNOWN", "Cash"), ("XX", "Card")]


def test_tiers_count_cross_channel_order_once(spark):
    rows = [
        order(f"{customer_id}{n}", customer_id=customer_id)
        for customer_id in "AB"
        for n in range(4)
    ]
    rows += [receipt("A0", loyalty_card_no="A"), order(None, customer_id="A")]
    rows += [receipt("A1", loyalty_card_no="B")]
    customers_df = gold.dim_customers(make_conformed_sales(spark, *rows))
    assert values(customers_df, "customer_id", "total_orders", "customer_tier") == [
        ("A", 4, "Repeat Customer"),
        ("B", 5, "VIP / High Frequency"),
    ]


def test_sums_can_exceed_input_decimal_precision(spark):
    sales_df = make_conformed_sales(
        spark, *(order(order_id, unit_price="99999999.99") for order_id in "AB")
    )
    assert values(gold.dim_products(sales_df), "total_revenue") == [
        (Decimal("199999999.98"),)
    ]


def test_amount_overflow_raises_unless_row_is_filtered_out(spark):
    overflow_fields = {"quantity": 2, "unit_price": "99999999.99"}
    assert (
        make_conformed_sales(
            spark, order("W1", **overflow_fields, country="UNKNOWN")
        ).collect()
        == []
    )
    with pytest.raises(ArithmeticException):
        make_conformed_sales(spark, order("W1", **overflow_fields)).collect()


def test_tier_thresholds_are_configurable(spark):
    orders = [
        order(f"W{n}", customer_id=f"C{count}") for n, count in enumerate("223334444")
    ]
    customers_df = gold.dim_customers(
        make_conformed_sales(spark, *orders), vip=4, repeat=3
    )
    expected = [
        ("C2", gold.ONE_TIME_TIER),
        ("C3", gold.REPEAT_TIER),
        ("C4", gold.VIP_TIER),
    ]
    assert values(customers_df, "customer_id", "customer_tier") == expected
