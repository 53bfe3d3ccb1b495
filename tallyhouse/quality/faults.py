"""Fault injection that corrupts a fraction of a feed to exercise the cleaning jobs.

A hash of the row's ID alone determines whether and how it is corrupted, so results are
deterministic across runs and partitionings. The added ``fault`` column names the injected fault.
"""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import timestamp_ntz_literal
from tallyhouse.functions.keys import hash_bucket
from tallyhouse.sources.feeds import POS, WEB, Feed

# Default fraction of rows to corrupt in each feed.
WEB_FAULT_RATE = 0.08
POS_FAULT_RATE = 0.06

_BUCKETS = 1000


def _bucket_to_range(low: int, high: int) -> Column:
    """Map the row's hash bucket to an integer between ``low`` and ``high``, inclusive."""
    return low + F.col("_bucket") % (high - low + 1)


def _inject_faults(
    raw: DataFrame, feed: Feed, rate: float, faults: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Corrupt about ``rate`` of the rows, each with one (column, value) pair from ``faults``."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    bucket = F.col("_bucket")
    is_sampled = bucket < Decimal(str(rate)) * _BUCKETS
    bucketed = raw.withColumn(
        "_bucket", hash_bucket(feed.raw_name("order_id"), _BUCKETS)
    )
    labeled = bucketed.withColumn(
        "fault", F.when(is_sampled, F.lit(list(faults))[bucket % len(faults)])
    )
    corrupted_columns = {
        column: F.when(F.col("fault") == name, value)
        .otherwise(F.col(column))
        .cast(feed.schema[column].dataType)
        for name, (column, value) in faults.items()
    }
    return labeled.withColumns(corrupted_columns).drop("_bucket")


def inject_web_anomalies(
    orders: DataFrame, as_of: datetime, rate: float = WEB_FAULT_RATE
) -> DataFrame:
    """Corrupt about ``rate`` of the raw web orders, each with one of six fault types."""
    faults = {
        "null_customer": ("customer_id", F.lit(None)),
        "negative_quantity": ("quantity", -_bucket_to_range(1, 5)),
        "invalid_price": ("unit_price", -_bucket_to_range(10, 100)),
        "future_date": (
            "order_date",
            F.date_add(
                timestamp_ntz_literal(as_of).cast("date"), _bucket_to_range(10, 60)
            ),
        ),
        "invalid_country": ("country", F.lit(WEB.fault_country)),
        "duplicate_order": ("order_id", F.lit("WEB-10001")),
    }
    return _inject_faults(orders, WEB, rate, faults)


def inject_pos_anomalies(
    receipts: DataFrame, as_of: datetime, rate: float = POS_FAULT_RATE
) -> DataFrame:
    """Corrupt about ``rate`` of the raw POS receipts, each with one of five fault types."""
    future_timestamp = F.timestamp_add(
        "DAY", _bucket_to_range(5, 30), timestamp_ntz_literal(as_of)
    )
    faults = {
        "negative_qty_return": ("qty", -_bucket_to_range(1, 3)),
        "zero_price": ("item_price", F.lit(0)),
        "duplicate_receipt": ("receipt_no", F.lit("POS-50001")),
        "invalid_country": ("country", F.lit(POS.fault_country)),
        "future_timestamp": ("sale_datetime", future_timestamp),
    }
    return _inject_faults(receipts, POS, rate, faults)
