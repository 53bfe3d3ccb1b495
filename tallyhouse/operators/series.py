"""Gap filling and gap detection for date and integer series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.running import compute_running_sums

_WORD_BITS = 64


def fill_calendar(
    df: DataFrame,
    series_key: Sequence[str],
    date_col: str,
    end_date: date,
    step: str = "day",
) -> DataFrame:
    """Fill each series to one row per ``day`` or ``month``, from its first date to ``end_date``.

    ``df`` must have at most one row per series and date. Its other columns must be numeric, and
    are set to 0 in the added rows. Rows after ``end_date`` are dropped.
    """
    series_window = Window.partitionBy(*series_key).orderBy(date_col)
    fill_until = F.coalesce(
        F.date_sub(F.lead(date_col).over(series_window), 1), F.lit(end_date)
    )
    dates = F.sequence(date_col, "_until", F.expr(f"interval 1 {step}"))
    is_original = F.col("_date") == F.col(date_col)
    metrics = (
        F.when(is_original, F.col(field.name))
        .otherwise(0)
        .cast(field.dataType)
        .alias(field.name)
        for field in df.schema
        if field.name not in (*series_key, date_col)
    )
    return (
        df.filter(F.col(date_col) <= end_date)
        .withColumn("_until", fill_until)
        .withColumn("_date", F.explode(dates))
        .select(*series_key, F.col("_date").alias(date_col), *metrics)
    )


def find_missing_ranges(
    df: DataFrame, series_key: Sequence[str], number_col: str
) -> DataFrame:
    """Return the ``first_missing`` and ``last_missing`` value of each gap in an integer series.

    Values are packed into bitmasks before the shuffle, and only the boundaries of consecutive runs
    are sorted. The work after the scan therefore scales with the number of gaps, not rows.
    """
    value = F.col(number_col)
    zero = F.lit(0).cast("long")

    def build_bitmask(shift: int) -> Column:
        bit = F.call_function(
            "shiftleft", zero + 1, F.pmod("_value", _WORD_BITS).cast("int")
        )
        return F.bit_or(F.when(F.col("_shift") == shift, bit).otherwise(zero))

    # A value n is a boundary when exactly one of n and n - 1 is present.
    boundary_masks = (
        df.dropna(subset=number_col)
        .select(
            *series_key,
            F.posexplode(F.array(value, value + 1)).alias("_shift", "_value"),
        )
        .groupBy(
            *series_key,
            (F.col("_value") - F.pmod("_value", _WORD_BITS)).alias("_start"),
        )
        .agg(build_bitmask(0).bitwiseXOR(build_bitmask(1)).alias("_edges"))
    )
    boundaries = (
        boundary_masks.filter(F.col("_edges") != 0)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.bit_get("_edges", "_bit") == 1)
        .select(*series_key, (F.col("_start") + F.col("_bit")).alias("_edge"))
    )
    # Every run has two boundaries, so a gap spans from each even-numbered boundary to the next.
    order_by = [F.asc(column) for column in (*series_key, "_edge")]
    numbered = compute_running_sums(boundaries, order_by, {"_position": F.lit(1)}).rows
    return (
        numbered.groupBy(*series_key, F.shiftright("_position", 1).alias("_hole"))
        .agg(
            F.min("_edge").alias("first_missing"),
            (F.max("_edge") - 1).alias("last_missing"),
        )
        .filter(F.col("first_missing") <= F.col("last_missing"))
        .drop("_hole")
    )
