"""Point-of-sale (POS) analytics: store performance, cashier exceptions, returns and pickups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import TOTAL_TYPE, money_sum, safe_ratio
from tallyhouse.operators.asof import join_latest_before
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.gold import when_channel
from tallyhouse.plans.silver import mark_shared_orders
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.scratch import checkpoint

RETURN_PERIOD = timedelta(days=30)


def store_performance(pos_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute monthly store metrics and revenue rank by country, including stores with no sales."""
    monthly_sales = checkpoint(
        pos_sales.groupBy(
            month_start("order_date").alias("sale_month"), "store_location"
        ).agg(
            F.count("*").alias("receipts"),
            F.count_if(F.col("customer_id") != POS.anonymous_id).alias("with_card"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    sale_months = monthly_sales.agg(F.collect_set("sale_month")).scalar()
    store_months = stores.withColumn("months", sale_months).select(
        F.explode("months").alias("sale_month"), "store_location", "country"
    )
    store_metrics = (
        union_by_name([monthly_sales, store_months])
        .groupBy("sale_month", "store_location")
        .agg(
            F.max("country").alias("store_country"),
            F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            money_sum("revenue").alias("revenue"),
            safe_ratio(F.sum("with_card"), F.sum("receipts")).alias("loyalty_share"),
        )
    )
    rank_window = Window.partitionBy("sale_month", "store_country").orderBy(
        F.desc("revenue")
    )
    rank = F.when(F.col("store_country").isNotNull(), F.rank().over(rank_window))
    return store_metrics.withColumn("country_rank", rank)


def cashier_exceptions(receipts: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Compare each cashier's rate of returns and zero prices in raw POS rows with the store rate."""
    is_exception = (F.col("qty") < 0) | (F.col("item_price") == 0)
    cashier_counts = (
        receipts.dropna(subset=["store_location", "cashier_id"])
        .distinct()
        .groupBy("store_location", "cashier_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_exception).alias("exceptions"),
        )
    )
    store_window = Window.partitionBy("store_location")
    rows = F.col("row_count")
    exceptions = F.col("exceptions")
    store_rows = F.sum(rows).over(store_window)
    store_exceptions = F.sum(exceptions).over(store_window)
    # Scale both terms of the z-score by the store's row count, so the numerator is an integer
    # that is exactly 0 when the cashier's rate equals the store's.
    count_type = "decimal(18,0)"
    numerator = (
        exceptions.cast(count_type) * store_rows
        - rows.cast(count_type) * store_exceptions
    )
    denominator = F.sqrt(
        rows.cast("double") * store_exceptions * (store_rows - store_exceptions)
    )
    z_score = F.when(numerator == 0, 0.0).otherwise(
        numerator.cast("double") / denominator
    )
    return cashier_counts.withColumns(
        {"store_rate": safe_ratio(store_exceptions, store_rows), "z_score": z_score}
    ).withColumn("flagged", F.col("z_score") > z_threshold)


def match_returns(
    receipts: DataFrame, pos_sales: DataFrame, lookback: timedelta = RETURN_PERIOD
) -> DataFrame:
    """Match each raw POS return to the latest prior purchase with the same loyalty card and item."""
    join_keys = ["loyalty_card_no", "item_code"]
    returns = checkpoint(
        receipts.filter(F.col("qty") < 0)
        .distinct()
        .select("receipt_no", "sale_datetime", *join_keys, "qty")
    )
    purchases = pos_sales.select(
        "customer_id", "product_id", "transaction_timestamp", "order_id", "unit_price"
    ).toDF(*join_keys, "sale_datetime", "order_id", "unit_price")
    matched = join_latest_before(
        returns,
        purchases,
        join_keys,
        "sale_datetime",
        lookback,
        [F.asc_nulls_last("order_id")],
    )
    return matched.select(
        *returns.columns,
        F.col("match.order_id").alias("purchase_order_id"),
        F.col("match.sale_datetime").alias("purchase_time"),
        F.col("match.unit_price").alias("purchase_unit_price"),
        (-F.col("match.unit_price") * F.col("qty"))
        .cast(TOTAL_TYPE)
        .alias("refund_amount"),
    )


def find_pickup_orders(sales: DataFrame) -> DataFrame:
    """Find web orders that were recorded again as POS sales at in-store pickup.

    The fact table keeps both rows. When their products match, the smaller amount is
    double-counted in the mart's revenue and is reported as ``counted_twice``.
    """

    def get_web_value(column: str) -> Column:
        return F.max(when_channel(WEB.channel, column))

    def get_pos_value(column: str) -> Column:
        return F.max(when_channel(POS.channel, column))

    is_same_product = get_web_value("product_id").eqNullSafe(
        get_pos_value("product_id")
    )
    min_amount = F.least(get_web_value("total_amount"), get_pos_value("total_amount"))
    return (
        mark_shared_orders(sales)
        .dropna(subset="shared_order_id")
        .groupBy("order_id")
        .agg(
            get_web_value("customer_id").alias("customer_id"),
            get_web_value("order_date").alias("order_date"),
            get_pos_value("order_date").alias("pickup_date"),
            get_web_value("total_amount").alias("web_amount"),
            get_pos_value("total_amount").alias("pos_amount"),
            F.when(is_same_product, min_amount)
            .otherwise(0)
            .cast(TOTAL_TYPE)
            .alias("counted_twice"),
        )
    )
