"""Tests for incremental loads: date-range backfills and SCD Type 2 snapshot merges."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.incremental.backfill import backfill_daily_mart
from tallyhouse.incremental.history import merge_snapshot
from tallyhouse.operators.frames import create_small_df, union_by_name
from tallyhouse.plans import gold
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.silver import (
    union_feed_versions,
    clean_sales,
    conform_columns,
    get_latest_versions,
)
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, FACT, PRODUCTS
from tallyhouse.sources.layouts import MART_BY_DAY
from tests.support import (
    make_feeds,
    order,
    make_conformed_sales,
    values,
)

LATER_AS_OF = datetime(2025, 7, 7, 18)
JANUARY = date(2025, 1, 5)
JUNE = date(2025, 6, 2)
JULY = date(2025, 7, 3)


def correction(order_id, hour, **overrides):
    return order(order_id, loaded_at=datetime(2025, 7, 1, hour), **overrides)


@pytest.mark.parametrize("layout", [MART_BY_DAY, None])
def test_backfill_overwrites_only_requested_date_range(spark, warehouse, layout):
    published_orders = [order("W1", order_date=JANUARY), order("W2")]
    initial_mart_df = gold.daily_channel_performance(
        make_conformed_sales(spark, *published_orders)
    )
    warehouse.publish(DAILY_MART, initial_mart_df, layout)
    end_date = date(2025, 6, 3)
    out_of_range_update = correction("W1", 1, order_date=JANUARY, quantity=9)
    moved_order = order("W2", order_date=JULY)
    new_order = order("W3", order_date=end_date)
    feeds = make_feeds(
        spark, *published_orders, out_of_range_update, moved_order, new_order
    )
    for _ in range(2):
        backfill_daily_mart(warehouse, feeds, JUNE, end_date, LATER_AS_OF)
        mart_df = warehouse.read(DAILY_MART, "order_date", "total_units_sold")
        assert values(mart_df) == [(JANUARY, 1), (end_date, 1)]


def test_merge_snapshot_closes_and_reopens_records_and_is_idempotent(spark, warehouse):
    def apply_snapshot(day, *rows):
        snapshot_df = create_small_df(spark, rows, "id string, price int")
        history_df = merge_snapshot(
            warehouse, "history", snapshot_df, ["id"], datetime(2025, 1, day)
        )
        return values(
            history_df.select("id", F.day("valid_from"), F.day("valid_to"), "price")
        )

    apply_snapshot(1, ("same", None), ("gone", 1), (None, 1))
    day_two_history = apply_snapshot(2, ("same", None), (None, 2))
    assert apply_snapshot(2, ("same", None), (None, 2)) == day_two_history
    assert apply_snapshot(3, ("same", None), ("gone", 1), (None, 2)) == [
        ("gone", 1, 2, 1),
        ("gone", 3, None, 1),
        ("same", 1, None, None),
        (None, 1, 2, 1),
        (None, 2, None, 2),
    ]
    with pytest.raises(ValueError, match="later"):
        apply_snapshot(2)
