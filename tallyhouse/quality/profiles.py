"""Profiling of incoming data: column statistics, hot keys, late arrivals and price outliers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.joins import lookup_join


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1)
        if isinstance(data_type, TimestampNTZType)
        else text
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    string_df = df.select(*(F.col(column).cast("string") for column in df.columns))
    return string_df.unpivot([], df.columns, "column_name", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, min, max and max string length.

    All statistics are derived from value counts computed in a single scan.
    """
    value = F.col("value")

    def typed_value(data_type: DataType) -> Column:
        names = [field.name for field in df.schema if field.dataType == data_type]
        return F.when(F.col("column_name").isin(names), value.cast(data_type))

    def aggregate_by_type(agg_func: Callable[[Column], Column]) -> Column:
        types = dict.fromkeys(field.dataType for field in df.schema)
        return F.coalesce(
            *(
                _cast_to_string(agg_func(typed_value(data_type)), data_type)
                for data_type in types
            )
        )

    counts = _unpivot_columns(df).groupBy("column_name", value).count()
    # Add zero-count rows so that every column is listed even when the input is empty.
    zero_counts = [(name, None, 0) for name in df.columns]
    counts = counts.union(create_small_df(df.sparkSession, zero_counts, counts.schema))
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(value.isNull(), F.col("count")).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        aggregate_by_type(F.min).alias("min_value"),
        aggregate_by_type(F.max).alias("max_value"),
        F.max(F.length(typed_value(StringType()))).alias("max_length"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in_n: int = 100
) -> DataFrame:
    """Return the values of ``columns`` found in at least ``1 / one_in_n`` of rows, with counts.

    The first pass builds a candidate list in constant memory with no false negatives (Karp, Shenker
    and Papadimitriou, 2003). The second pass counts only those candidates, to avoid shuffling
    high-cardinality ID columns.
    """
    candidates = df.stat.freqItems(list(columns), support=1 / (2 * one_in_n)).first()
    candidate_df = df.select(
        *(
            F.when(F.col(column).isin(values), F.col(column)).alias(column)
            for column, values in zip(columns, candidates)
        )
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        _unpivot_columns(candidate_df)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("dominant", F.col("estimated_rows") * one_in_n >= total_rows)
        .filter(F.col("dominant") & F.col("value").isNotNull())
        .drop("dominant")
    )


def late_arrivals(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Summarize one feed's arrival lag and updates to existing orders, per load date.

    Args:
        updates: Incoming order versions, with their ``loaded_at`` timestamp.
        existing: Order versions received before ``updates``.
    """
    # Pre-aggregate by ID and date so that a hot key does not skew the join.
    update_counts = updates.groupBy(
        "order_id",
        F.col("loaded_at").cast("date").alias("load_date"),
        F.col("sale_time").cast("date").alias("sale_date"),
    ).agg(F.count("*").alias("rows"))
    known_ids = existing.select("order_id").distinct().withColumn("known", F.lit(True))
    lag_days = F.datediff("load_date", "sale_date")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        update_counts.join(known_ids, "order_id", "left")
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(F.col("known")).alias("known_id_rows"),
            count_rows_where(lag_days.isNull()).alias("undated_rows"),
            count_rows_where(lag_days < 0).alias("future_rows"),
            count_rows_where(lag_days > 0).alias("late_rows"),
            F.count_distinct(F.when(lag_days > 0, F.col("sale_date"))).alias(
                "late_dates"
            ),
            F.max(F.when(lag_days > 0, lag_days)).alias("max_lag_days"),
        )
    )


def find_price_band_violations(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the sales priced outside their product's catalog range, with the deviation amount."""
    price, min_price, max_price = map(
        F.col, ("unit_price", "base_price_min", "base_price_max")
    )
    bound = F.when(price < min_price, min_price).otherwise(max_price)
    price_bands = catalog.select("product_id", min_price, max_price)
    return (
        lookup_join(sales, price_bands, ["product_id"], "inner")
        .filter((price < min_price) | (price > max_price))
        .select(
            "sales_channel",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            F.when(price < min_price, "below").otherwise("above").alias("side"),
            bound.alias("bound"),
            (F.col("quantity") * F.abs(price - bound))
            .cast(TOTAL_TYPE)
            .alias("amount_outside"),
        )
    )
