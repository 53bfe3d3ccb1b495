"""Partition layouts for new tables. Existing tables keep the layout they were created with."""

from pyspark.sql import SparkSession

from tallyhouse.sources.tables import Layout

PERIOD_SETTING = "spark.tallyhouse.partitionPeriod"
BUCKETS_SETTING = "spark.tallyhouse.dimensionBuckets"

MART_BY_DAY = Layout("order_date", small=True, time_column="order_date")


def by_day(time_column: str) -> Layout:
    """Partition by day."""
    return Layout(f"cast({time_column} as date)", time_column=time_column)


def by_period(spark: SparkSession, time_column: str) -> Layout:
    """Partition by the configured period: ``month`` (the default), ``week`` or ``day``.

    The period is the unit of partition pruning and compaction, so it should be as short as
    possible while still filling a few files.
    """
    period = spark.conf.get(PERIOD_SETTING, "month")
    daily = by_day(time_column)
    if period not in ("day", "week", "month"):
        raise ValueError(f"{PERIOD_SETTING} must be day, week or month, not {period}")
    return (
        daily
        if period == "day"
        else daily._replace(label=f"trunc({daily.label}, '{period}')")
    )


def bulk_by_period(spark: SparkSession, time_column: str) -> Layout:
    """Partition like ``by_period``, for tables too large to shuffle on every write.

    Only monthly layouts skip the shuffle: daily and weekly ones have too many partitions for
    every task to write to each of them.
    """
    is_monthly = spark.conf.get(PERIOD_SETTING, "month") == "month"
    return by_period(spark, time_column)._replace(unshuffled=is_monthly)


def by_bucket(spark: SparkSession, key_column: str) -> Layout:
    """Hash-partition by key into evenly sized buckets; merges skip unaffected buckets."""
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, "16"))
    return Layout(f"pmod(xxhash64({key_column}), {num_buckets})")
