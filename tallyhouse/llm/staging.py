"""Helpers for checkpointing intermediate results and passing input columns through unchanged."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import Scratch, checkpoint

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield shared scratch space and clean up shuffle files after each job in the ``with`` block.

    Operators checkpoint every step, so the shuffle files are never read again. Spark would
    otherwise retain them until garbage collection runs.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def hash_columns(*columns: Column | str) -> Column:
    """Return a 16-byte hash of the column values."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *columns)), 16, "0") for salt in range(2)
    )
    return F.unhex(F.concat(*hex_hashes))


def compute_once(column: Column) -> Column:
    """Prevent Spark from recomputing an expensive column in each filter that references it."""
    return F.explode(F.array(column))


def wrap_record(rows: DataFrame, **derived_cols: Column) -> DataFrame:
    """Add ``derived_cols``, nesting the input in a ``record`` struct to avoid name collisions."""
    aliased_cols = (column.alias(name) for name, column in derived_cols.items())
    return rows.select(F.struct("*").alias("record"), *aliased_cols)


def wrap_with_row_id(rows: DataFrame, **derived_cols: Column) -> DataFrame:
    """Apply ``wrap_record`` and checkpoint with a ``row`` id that is unique even for duplicates."""
    return checkpoint(
        wrap_record(rows, **derived_cols).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def unwrap_record(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any with the same name."""
    field_names = rows.schema["record"].dataType.names
    input_cols = (
        F.col("record")[name].alias(name)
        for name in field_names
        if name.lower() not in result_cols
    )
    return rows.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )
