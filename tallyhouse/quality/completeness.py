"""Completeness checks that detect missing data, which row-level validation cannot catch."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.series import fill_calendar, find_missing_ranges
from tallyhouse.sources.feeds import POS
from tallyhouse.sources.scratch import checkpoint

_SOURCE_KEY = ("feed", "store_location")


def find_sequence_gaps(versions: DataFrame) -> DataFrame:
    """Return the ranges of order and receipt numbers missing from each feed.

    Each source system assigns sequential IDs starting at 1, such as ``WEB-17``. IDs outside that
    sequence, such as a placeholder ``WEB-0`` or a web order ID in the POS feed, are ignored.
    """
    channel = F.col("sales_channel")
    digits = F.regexp_extract("order_id", r"\A[A-Z]+-([1-9][0-9]{0,17})\z", 1)
    matching_prefix = versions.filter(
        F.col("order_id").startswith(F.concat(channel, F.lit("-")))
    )
    numbers = matching_prefix.select(
        channel.alias("feed"), digits.try_cast("long").alias("number")
    )
    gap_size = F.col("last_missing") - F.col("first_missing") + 1
    return find_missing_ranges(numbers, ["feed"], "number").withColumn(
        "missing_numbers", gap_size
    )


def _daily_source_counts(versions: DataFrame, last_day: date) -> DataFrame:
    """Count daily ``rows`` per store and per feed, starting at each source's first active day.

    The earliest and latest 1% of a source's rows may be misdated, so days entirely within those
    tails do not count as ``trading``.
    """
    day = F.col("day")
    store = F.col("store_location")
    row_count = F.col("rows")
    daily_counts = (
        versions.withColumns(
            {"feed": F.col("sales_channel"), "day": F.to_date("sale_time")}
        )
        .groupBy(*_SOURCE_KEY, day)
        .count()
        .withColumn(
            "store_location", F.explode(F.array_distinct(F.array(store, F.lit(None))))
        )
        .groupBy(*_SOURCE_KEY, day)
        .agg(F.sum("count").alias("rows"))
    )
    window = Window.partitionBy(*_SOURCE_KEY)
    running_total = F.sum(row_count).over(window.orderBy(day))
    total = F.sum(row_count).over(window)
    return (
        fill_calendar(daily_counts, _SOURCE_KEY, "day", last_day)
        .withColumns(
            {
                "begun": 100 * running_total > total,
                "trading": 100 * (running_total - row_count) < 99 * total,
            }
        )
        .filter("begun")
    )


def detect_outages(
    versions: DataFrame,
    stores: DataFrame,
    today: date,
    threshold_percent: int = 10,
    min_expected_rows: int = 10,
) -> DataFrame:
    """Find ranges of consecutive days on which a store or an entire feed had little or no data.

    Misdated rows and later versions can fall on any day, so a day is low-volume if its row count is
    at most ``threshold_percent`` of the source's median for that weekday. A range is reported only
    if at least ``min_expected_rows`` rows were expected, to avoid false positives for small stores.
    It is ``ongoing`` if it extends to the day before ``today``. ``store_location`` is null for
    feed-wide outages. A store in ``stores`` that never sent a row is reported for the entire
    period, with null ``expected_rows``.
    """
    day = F.col("day")
    row_count = F.col("rows")
    last_day = today - timedelta(days=1)
    daily_counts = checkpoint(_daily_source_counts(versions, last_day))
    weekday_window = Window.partitionBy(*_SOURCE_KEY, F.dayofweek(day))
    baseline = F.coalesce(
        F.median(F.when(F.col("trading"), row_count)).over(weekday_window), F.lit(0)
    )
    is_low_volume = 100 * row_count <= threshold_percent * F.col("usual")
    outages = (
        daily_counts.withColumn("usual", baseline)
        .withColumn(
            "run",
            F.count_if(~is_low_volume).over(
                Window.partitionBy(*_SOURCE_KEY).orderBy(day)
            ),
        )
        .filter(is_low_volume)
        .groupBy(*_SOURCE_KEY, "run")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.sum(row_count).alias("actual_rows"),
            F.sum("usual").alias("expected_rows"),
        )
        .filter(F.col("expected_rows") >= min_expected_rows)
    )
    missing_stores = stores.join(daily_counts, "store_location", "anti").select(
        F.lit(POS.channel).alias("feed"),
        "store_location",
        daily_counts.agg(F.min(day)).scalar().alias("first_day"),
        F.lit(last_day).alias("last_day"),
        F.lit(0).alias("actual_rows"),
    )
    return union_by_name([outages, missing_stores.dropna()]).select(
        *_SOURCE_KEY,
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("silent_days"),
        "actual_rows",
        "expected_rows",
        (F.col("last_day") == last_day).alias("ongoing"),
    )
