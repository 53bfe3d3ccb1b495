"""Customer behavior over time, excluding the two anonymous placeholder customers.

Sales are aggregated to one row per customer and day or month before windowing, so window partition
size is bounded by the date range regardless of a customer's purchase volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.clock import month_start
from tallyhouse.functions.money import TOTAL_TYPE, money_sum, safe_ratio
from tallyhouse.operators.running import compute_running_sums
from tallyhouse.operators.series import fill_calendar
from tallyhouse.plans.gold import filter_known_customers, tier_for_orders

ACTIVITY_WINDOWS = (1, 7, 28)
INITIAL_TIER = "New Customer"
_SCORE_BANDS = 5


def days_before(as_of_date: date, day: Column | str) -> Column:
    """Return the number of days from ``day`` to ``as_of_date``."""
    return F.datediff(F.lit(as_of_date), day)


def _compute_daily_tiers(sales: DataFrame) -> DataFrame:
    """Return the opening ``tier_before`` and closing ``customer_tier`` per customer purchase day."""
    order_window = Window.partitionBy("order_id", "customer_id").orderBy("order_date")
    new_order_id = F.when(F.row_number().over(order_window) == 1, F.col("order_id"))
    daily_sales = (
        filter_known_customers(sales)
        .withColumn("new_id", new_order_id)
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("new_id").alias("new_orders"),
            F.count("*").alias("sales"),
            money_sum("total_amount").alias("spend"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        daily_sales.withColumn(
            "orders_so_far", F.sum("new_orders").over(customer_window)
        )
        .withColumn("customer_tier", tier_for_orders(F.col("orders_so_far")))
        .withColumn("tier_before", F.lag("customer_tier").over(customer_window))
    )


def build_tier_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer tiers, evaluated at the end of each day."""
    tier_changes = _compute_daily_tiers(sales).filter(
        ~F.col("customer_tier").eqNullSafe(F.col("tier_before"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return tier_changes.select(
        "customer_id",
        "customer_tier",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(customer_window).alias("valid_to"),
        F.col("orders_so_far").alias("orders_at_entry"),
    )


def revenue_by_tier_at_sale(sales: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the customer's tier at the start of the day of sale.

    Grouping by the dimension's current tier would attribute even a VIP's first order to that tier.
    """
    tier = F.coalesce("tier_before", F.lit(INITIAL_TIER)).alias("tier_at_sale")
    return (
        _compute_daily_tiers(sales)
        .groupBy(month_start("order_date").alias("sale_month"), tier)
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("sales").alias("sale_count"),
            money_sum("spend").alias("revenue"),
        )
    )


def compute_rfm_scores(customers: DataFrame, as_of_date: date) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend using exact quintiles.

    A score is ``1 + floor(5 * p)``, where ``p`` is the fraction of customers ranked strictly lower.
    Thresholds come from a histogram, which avoids sorting customers and gives ties the same
    score. ``customers`` is the customer dimension and is scanned twice.
    """
    rfm_metrics = filter_known_customers(customers).select(
        "customer_id",
        days_before(as_of_date, "last_order_date").alias("recency_days"),
        "total_orders",
        "lifetime_spend",
    )
    measures = {
        "r_score": -F.col("recency_days").cast(TOTAL_TYPE),
        "f_score": F.col("total_orders").cast(TOTAL_TYPE),
        "m_score": F.col("lifetime_spend"),
    }
    unpivoted = rfm_metrics.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "merit")
    )
    histogram, totals = compute_running_sums(
        unpivoted.groupBy("measure", "merit").count(),
        [F.asc("measure"), F.asc("merit")],
        {"so_far": F.col("count")},
    )
    # The running sum spans all three histograms, each of which counts every customer once.
    num_customers = F.lit(totals["so_far"] // len(measures)).cast("long")
    num_below = F.col("so_far") - F.col("count") - F.col("measure") * num_customers
    score = 1 + F.call_function("div", num_below * _SCORE_BANDS, num_customers)
    thresholds = sorted(
        histogram.groupBy("measure", score).agg(F.min("merit")).collect()
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for measure_index, quintile, lower_bound in thresholds:
        name = list(measures)[measure_index]
        scores[name] = F.when(measures[name] >= lower_bound, quintile).otherwise(
            scores[name]
        )
    return rfm_metrics.withColumns(scores)


def spend_concentration(customers: DataFrame) -> DataFrame:
    """Rank customers by descending lifetime spend and compute cumulative spend and share."""
    ranked, totals = compute_running_sums(
        filter_known_customers(customers).select("customer_id", "lifetime_spend"),
        [F.desc("lifetime_spend"), F.asc("customer_id")],
        {"position": F.lit(1), "so_far": F.col("lifetime_spend")},
    )
    return ranked.select(
        "customer_id",
        "position",
        "lifetime_spend",
        F.col("so_far").cast(TOTAL_TYPE).alias("cumulative_spend"),
        safe_ratio(F.col("so_far"), F.lit(totals["so_far"])).alias("cumulative_share"),
    )


def _aggregate_monthly_spend(sales: DataFrame) -> DataFrame:
    grouped = filter_known_customers(sales).groupBy(
        "customer_id", month_start("order_date").alias("sale_month")
    )
    return grouped.agg(F.sum("total_amount").alias("spend"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    first_month = F.min("sale_month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("sale_month", "cohort_month").cast("int")
    activity = (
        _aggregate_monthly_spend(sales)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), money_sum("spend").alias("revenue")
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_ratio(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
        F.sum("revenue")
        .over(cohort_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_revenue"),
    )


def growth_accounting(sales: DataFrame, as_of_date: date) -> DataFrame:
    """Count active (new, retained or returning) and lapsed customers per month."""
    last_active = F.lag("sale_month").over(
        Window.partitionBy("customer_id").orderBy("sale_month")
    )
    previous_month = F.add_months("sale_month", -1)
    monthly_counts = (
        _aggregate_monthly_spend(sales)
        .withColumn("last_active", last_active)
        .groupBy("sale_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.col("last_active").isNull()).alias("new_customers"),
            F.count_if(F.col("last_active") == previous_month).alias(
                "retained_customers"
            ),
            F.count_if(F.col("last_active") < previous_month).alias(
                "returning_customers"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    previous_active = F.lag("active_customers", default=0).over(
        Window.orderBy("sale_month")
    )
    return fill_calendar(
        monthly_counts, [], "sale_month", as_of_date, "month"
    ).withColumn("lapsed_customers", previous_active - F.col("retained_customers"))


def count_rolling_active_customers(
    sales: DataFrame, as_of_date: date, windows: tuple[int, ...] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Compute exact distinct customer counts for each trailing window, per channel and day.

    A purchase day keeps a customer active until it falls out of the window or is superseded by
    their next purchase day. Counts are running sums of these entry and exit events, so the cost
    is independent of window length.
    """
    day = F.col("order_date")
    customer_window = Window.partitionBy("sales_channel", "customer_id").orderBy(day)
    purchases = (
        filter_known_customers(sales)
        .select("sales_channel", "customer_id", day)
        .distinct()
        .withColumn(
            "gap",
            F.least(
                F.datediff(F.lead(day).over(customer_window), day), F.lit(max(windows))
            ),
        )
        .groupBy("sales_channel", day, "gap")
        .count()
    )
    # Window length 0 is a sentinel for the entry event, which all windows share.
    window_days = F.col("window")
    num_customers = F.col("count")
    events = purchases.withColumn("window", F.explode(F.lit([0, *windows])))
    output_cols = {length: f"active_{length}d" for length in windows}
    daily_deltas = events.groupBy(
        "sales_channel",
        F.date_add(day, F.least(window_days, F.col("gap"))).alias("order_date"),
    ).agg(
        *(
            F.sum(
                F.when(window_days == 0, num_customers).when(
                    window_days == length, -num_customers
                )
            ).alias(name)
            for length, name in output_cols.items()
        )
    )
    channel_window = Window.partitionBy("sales_channel").orderBy(day)
    return fill_calendar(
        daily_deltas, ["sales_channel"], "order_date", as_of_date
    ).withColumns(
        {name: F.sum(name).over(channel_window) for name in output_cols.values()}
    )


def repeat_purchase_gaps(sales: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize each repeat customer's purchase intervals and days since their last purchase."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (
        filter_known_customers(sales)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn(
            "gap", F.datediff("order_date", F.lag("order_date").over(customer_window))
        )
        .dropna(subset="gap")
    )
    return gaps.groupBy("customer_id").agg(
        (F.count("*") + 1).alias("purchase_days"),
        F.min_by("gap", "order_date").alias("first_gap_days"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        days_before(as_of_date, F.max("order_date")).alias("days_since_last"),
    )
