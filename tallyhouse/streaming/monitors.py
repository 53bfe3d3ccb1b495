"""Streaming monitors for the raw feeds: hourly sales, register activity and invalid-row rates.

None uses a watermark, because late data must never be dropped. The two POS monitors do not use
Spark's state store: they keep their deduplication state in a table partitioned by sale date.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.clock import slot_start
from tallyhouse.functions.money import TOTAL_TYPE, line_total, money_sum
from tallyhouse.plans import silver
from tallyhouse.sources.feeds import POS
from tallyhouse.streaming.runner import start_running_totals, start_upserts

STORE_HOURS = "store_hourly_sales"
REGISTER_SLOTS = "register_activity"
FAULT_RATES = "feed_fault_rates"

SESSION_GAP_MINUTES = 15
_REGISTER_KEY = ("store_location", "register_no")
_HOUR_KEY = ("store_location", "hour_start")
_SLOT_KEY = (*_REGISTER_KEY, "slot_start")


def get_valid_pos_sales(receipts: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the valid rows of a POS stream with their ``revenue``.

    ``digest`` is the deduplication key, a hash of all twelve columns. Exact duplicates therefore
    count once, while each distinct version of a receipt counts separately.
    """
    valid_df = silver.filter_valid(silver.conform_columns(receipts, POS), as_of)
    hash_inputs = [
        F.col(POS.shared_name(column)).cast("string") for column in POS.columns
    ]
    return valid_df.select(
        F.unhex(F.sha2(F.to_json(F.array(*hash_inputs)), 256)).alias("digest"),
        *_REGISTER_KEY,
        "sale_time",
        "quantity",
        line_total(F.col("quantity"), F.col("unit_price"), TOTAL_TYPE).alias("revenue"),
    )


def _aggregate_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*_HOUR_KEY).agg(
        F.sum("sale_count").alias("sale_count"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )


def _aggregate_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*_SLOT_KEY).agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.sum("sale_count").alias("sale_count"),
        money_sum("revenue").alias("revenue"),
    )


def build_register_sessions(slots: DataFrame) -> DataFrame:
    """Sessionize each register's time slots, starting a new session after an inactivity gap.

    The number of slots per register is bounded by elapsed time, regardless of sales volume.
    """
    register_window = Window.partitionBy(*_REGISTER_KEY).orderBy("slot_start")
    gap = F.col("first_sale") - F.lag("last_sale").over(register_window)
    is_new_session = gap > F.lit(SESSION_GAP_MINUTES).cast("interval minute")
    return (
        slots.withColumn("session", F.count_if(is_new_session).over(register_window))
        .groupBy(*_REGISTER_KEY, "session")
        .agg(
            F.min("first_sale").alias("session_start"),
            F.max("last_sale").alias("session_end"),
            F.sum("sale_count").alias("sale_count"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("session")
    )


def compute_fault_rates(
    versions: DataFrame, as_of: datetime | None, alert_percent: int = 20
) -> DataFrame:
    """Count total and invalid rows per feed in six-hour load-time windows that slide hourly."""
    row_count = F.count("*")
    invalid_count = F.count("fault")
    return (
        versions.withColumn("fault", silver.invalid_reason(as_of))
        .groupBy("sales_channel", F.window("loaded_at", "6 hours", "1 hour"))
        .agg(
            row_count.alias("row_count"),
            invalid_count.alias("invalid_rows"),
            (invalid_count * 100 > row_count * alert_percent).alias("alert"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnsRenamed({"sales_channel": "feed", "window": "window_start"})
    )


def stream_hourly_sales(
    receipts: DataFrame,
    folder: str,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain sale counts, units and revenue per store and hour in the warehouse at ``folder``."""
    hours = get_valid_pos_sales(receipts, as_of).withColumns(
        {
            "hour_start": slot_start(F.col("sale_time"), 60),
            "sale_count": F.lit(1),
            "units": F.col("quantity"),
        }
    )
    return start_running_totals(
        hours, folder, STORE_HOURS, _aggregate_hours, _HOUR_KEY, every
    )


def stream_register_slots(
    receipts: DataFrame,
    folder: str,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the time slots for ``build_register_sessions`` in the warehouse at ``folder``.

    The slot length equals the session gap, so a slot never spans two sessions and a late-arriving
    row updates only its own slot.
    """
    sale_time = F.col("sale_time")
    slots = get_valid_pos_sales(
        receipts.dropna(subset=_REGISTER_KEY), as_of
    ).withColumns(
        {
            "slot_start": slot_start(sale_time, SESSION_GAP_MINUTES),
            "first_sale": sale_time,
            "last_sale": sale_time,
            "sale_count": F.lit(1),
        }
    )
    return start_running_totals(
        slots, folder, REGISTER_SLOTS, _aggregate_slots, _SLOT_KEY, every
    )


def stream_fault_rates(
    versions: DataFrame,
    folder: str,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed fault-rate windows into the warehouse at ``folder``."""
    key = ("feed", "window_start")
    return start_upserts(
        compute_fault_rates(versions, as_of), folder, FAULT_RATES, key, key[1], every
    )
