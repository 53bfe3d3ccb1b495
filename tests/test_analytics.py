"""Test analytics against hand-computed cases, brute-force basket results and exact counts."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import (
    baskets,
    customers,
    estimates,
    products,
    queries,
    revenue,
    stores,
)
from tallyhouse.operators.frames import create_small_df
from tests.support import data_dir, order, receipt, make_conformed_sales, values

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark):
    sales_df = make_conformed_sales(
        spark,
        order("W1", order_date=MAY, quantity=2, unit_price="10.00"),
        order("W2", order_date=JUNE, quantity=3, unit_price="12.00"),
        order("W3", order_date=MAY, product_id="lapsed", unit_price="7.00"),
        order("W4", order_date=JUNE, product_id=None, unit_price="5.00"),
    )
    assert values(revenue.price_volume_bridge(sales_df, JUNE)) == [
        (MAY, "WEB", 0, 0, 0, 27, 0, 27),
        (JUNE, "WEB", 27, 10, 6, 5, -7, 41),
    ]


def test_sale_is_attributed_to_start_of_day_tier(spark):
    first_day_orders = [order(f"W{i}", order_date=MAY) for i in range(5)]
    sales_df = make_conformed_sales(
        spark, *first_day_orders, order("W5"), order("W6", customer_id=None)
    )
    assert values(customers.revenue_by_tier_at_sale(sales_df)) == [
        (MAY, "New Customer", 1, 5, 50),
        (JUNE, "VIP / High Frequency", 1, 1, 10),
    ]


def test_pickup_is_double_counted_only_if_product_matches(spark):
    pickups = [
        receipt("W1", item_price="8.00"),
        receipt("W2", item_code="P2"),
        receipt(None),
    ]
    sales_df = make_conformed_sales(
        spark, *map(order, ["W1", "W2", "W3", None]), *pickups
    )
    actual = values(stores.find_pickup_orders(sales_df), "order_id", "counted_twice")
    assert actual == [("W1", 8), ("W2", 0)]


def test_label_history_ignores_cross_channel_differences(spark):
    pos_receipt = receipt("R1", sale_datetime=datetime(2025, 6, 9))
    sales_df = make_conformed_sales(
        spark, order("W1", order_date=MAY, category="Toys"), order("W2"), pos_receipt
    )
    history = values(
        products.build_label_history(sales_df),
        "sales_channel",
        "category",
        "is_current",
    )
    assert history == [("WEB", "Books", True), ("WEB", "Toys", False)]


@pytest.mark.usefixtures("as_at_scale")
def test_affinity_is_exact_for_all_basket_sizes(spark):
    rng = random.Random(0)
    start_date = date(2025, 1, 1)
    product_ids = [f"P{i}" for i in range(2 * baskets.TILE_SIZE + 5)]
    limit = baskets.MAX_EXPLODED_BASKET_SIZE
    sizes = {
        ("reseller", day): rng.choice([1, limit, limit + 1, 70]) for day in range(140)
    }
    sizes |= {(f"C{i}", 3): rng.choice([1, 2, 3, 40]) for i in range(50)}
    basket_items = {
        key: sorted(rng.sample(product_ids, size)) for key, size in sizes.items()
    }
    rows = [
        (customer, start_date + timedelta(day), product)
        for (customer, day), basket in basket_items.items()
        for product in [*basket, basket[0], None]
    ]
    sales_df = create_small_df(
        spark, rows, "customer_id string, order_date date, product_id string"
    )

    item_counts = Counter(
        product for basket in basket_items.values() for product in basket
    )
    pair_counts = Counter(
        pair for basket in basket_items.values() for pair in combinations(basket, 2)
    )
    assert values(baskets.product_affinity(sales_df)) == sorted(
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(basket_items) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 3
    )


def test_anchor_scores_cover_paired_products_and_sum_to_one(spark):
    affinity_df = queries.product_affinity(spark, data_dir("sf0.01"))
    partner_counts = Counter(sum(values(affinity_df, "product_a", "product_b"), ()))
    ranks = baskets.rank_anchor_products(affinity_df).collect()
    assert {row.product_id: row.partners for row in ranks} == partner_counts
    assert sum(row.score for row in ranks) == pytest.approx(1)
    assert baskets.rank_anchor_products(affinity_df.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def many_sales(spark):
    """Generate sales with enough customers to fill the sketches; a third use one placeholder ID."""
    row_id = F.col("id")

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64(row_id, F.lit(salt)), F.lit(num_buckets)).cast("int")

    customer = F.when(row_id == 1, "").when(row_id % 3 == 0, "WALK-IN")
    product = (
        F.when(row_id < 3, 99)
        .when(row_id == 3, 98)
        .when(row_id > 9, hash_bucket(3, 12))
    )
    sales_df = spark.range(150_000).select(
        F.date_add(F.lit(date(2025, 1, 20)), hash_bucket(0, 20)).alias("order_date"),
        F.when(hash_bucket(1, 3) == 0, "POS").otherwise("WEB").alias("sales_channel"),
        F.when(row_id == 1, "ALL")
        .when(hash_bucket(2, 4) == 0, "DE")
        .otherwise("US")
        .alias("country"),
        customer.otherwise(hash_bucket(4, 60_000).cast("string")).alias("customer_id"),
        product.cast("string").alias("product_id"),
        F.when(product > 20, product)
        .when(product > 0, product % 3)
        .cast("string")
        .alias("category"),
        (F.pow(hash_bucket(5, 900), 2) / 100)
        .cast("decimal(10,2)")
        .alias("total_amount"),
    )
    sales_pdf = (
        sales_df.withColumn("sale_month", F.trunc("order_date", "month"))
        .toArrow()
        .to_pandas()
    )
    return sales_df, sales_pdf


def test_merged_sketches_estimate_unique_customers(many_sales):
    sales_df, sales_pdf = many_sales
    rows = estimates.estimate_monthly_unique_customers(
        estimates.build_daily_customer_sketches(sales_df)
    ).collect()
    assert len(rows) == 2 * 3 * 3 + 2
    for month, channel, country, sale_count, estimate in rows:
        group_pdf = sales_pdf[
            (sales_pdf.sale_month == month)
            & ((sales_pdf.sales_channel == channel) | (channel == "All"))
            & ((sales_pdf.country == country) | (country == "All"))
        ]
        assert sale_count == len(group_pdf)
        assert estimate == pytest.approx(group_pdf.customer_id.nunique(), rel=0.03)


def test_quantiles_are_observed_amounts_within_rank_tolerance(many_sales):
    sales_df, sales_pdf = many_sales
    groups = sales_pdf.groupby(["sale_month", "sales_channel"]).total_amount
    rows = estimates.estimate_order_value_quantiles(sales_df).collect()
    assert len(rows) == groups.ngroups
    for month, channel, sale_count, *quantiles in rows:
        amounts = groups.get_group((month, channel))
        assert sale_count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (amounts == estimate).any()
            assert (
                (amounts < estimate).mean() - 0.002
                <= probability
                <= (amounts <= estimate).mean() + 0.002
            )


def test_category_overlap_estimates_are_close_to_exact_counts(many_sales):
    sales_df, sales_pdf = many_sales
    customers_by_category = (
        sales_pdf[sales_pdf.customer_id != "WALK-IN"]
        .groupby("category")
        .customer_id.agg(set)
    )
    rows = values(estimates.estimate_category_overlap(sales_df))
    assert [row[:2] for row in rows] == list(
        combinations(customers_by_category.index, 2)
    )
    for category_a, category_b, count_a, count_b, overlap in rows:
        a = customers_by_category[category_a]
        b = customers_by_category[category_b]
        assert (count_a, count_b) == pytest.approx((len(a), len(b)), rel=0.03)
        assert 0 <= overlap <= min(count_a, count_b)
        assert abs(overlap - len(a & b)) <= 0.03 * len(a | b)
