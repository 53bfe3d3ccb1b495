"""Backfill a date range of the daily mart from the feeds."""

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import timestamp_ntz_literal
from tallyhouse.incremental.merge import merge_rows
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.plans import gold, silver
from tallyhouse.plans.tables import DAILY_MART
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.warehouse import Warehouse


def get_sales_between(
    raw_df: DataFrame, feed: Feed, start_date: date, end_date: date, as_of: datetime
) -> DataFrame:
    """Return a feed's core sales in an inclusive date range, deduplicated across the whole feed.

    Versions dated before the range cannot supersede one within it, so they are skipped. Later or
    undated versions always do, so only their order IDs are read.
    """
    sale_time = F.col(feed.raw_name("sale_time"))
    start = timestamp_ntz_literal(datetime.combine(start_date, time.min))
    end = timestamp_ntz_literal(
        datetime.combine(end_date + timedelta(days=1), time.min)
    )
    in_range_df = silver.core_sales(
        {feed: raw_df.filter((sale_time >= start) & (sale_time < end))}, as_of
    )
    later_df = silver.conform_columns(
        raw_df.filter(sale_time.isNull() | (sale_time >= end)), feed
    )
    superseded_ids_df = later_df.select("order_id").distinct()
    return join_null_safe(in_range_df, superseded_ids_df, ["order_id"], "anti")


def backfill_daily_mart(
    warehouse: Warehouse,
    feeds: Mapping[Feed, DataFrame],
    start_date: date,
    end_date: date,
    as_of: datetime,
) -> None:
    """Recompute and overwrite an inclusive date range of the mart; other dates are unchanged."""
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} holds no days")
    mart = warehouse.table(DAILY_MART)
    dates_df = warehouse.spark.tvf.explode(
        F.sequence(F.lit(start_date), F.lit(end_date))
    ).toDF("order_date")
    sales_df = union_by_name(
        get_sales_between(raw_df, feed, start_date, end_date, as_of)
        for feed, raw_df in feeds.items()
    )
    recomputed_df = gold.daily_channel_performance(sales_df)
    warehouse.commit(
        {
            DAILY_MART: merge_rows(
                mart, ["order_date"], delete=dates_df, insert=recomputed_df
            )
        }
    )
