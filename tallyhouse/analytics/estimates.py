"""Approximate analytics using sketches and samples where exact computation is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import month_start
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.plans.gold import MARKET_KEY, MART_KEY
from tallyhouse.plans.silver import ORDER_KEY
from tallyhouse.reports.panels import ALL
from tallyhouse.sources.feeds import ANONYMOUS_IDS
from tallyhouse.sources.scratch import checkpoint

CUSTOMER_SKETCHES = "daily_customer_sketches"
AUDITED_COLUMNS = ("order_id", *MARKET_KEY, "order_date", "total_amount")

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _build_customer_sketch(customer_id: Column) -> Column:
    # Hash IDs first because the sketch ignores empty strings.
    id_hash = F.when(customer_id.isNotNull(), F.xxhash64(customer_id))
    return F.hll_sketch_agg(id_hash, _HLL_LG_CONFIG_K).alias("customers")


def build_daily_customer_sketches(fact: DataFrame) -> DataFrame:
    """Compute the sale count and an HLL sketch of customers per day, channel and country."""
    return fact.groupBy(*MART_KEY).agg(
        F.count("*").alias("sale_count"), _build_customer_sketch(F.col("customer_id"))
    )


def estimate_monthly_unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly estimates by channel and country, with ``All`` rollups."""

    def merge_sketches(df: DataFrame) -> DataFrame:
        return df.groupBy("sale_month", *MARKET_KEY).agg(
            F.sum("sale_count").alias("sale_count"),
            F.hll_union_agg("customers").alias("customers"),
        )

    monthly = merge_sketches(
        sketches.withColumn("sale_month", month_start("order_date"))
    )
    for column in MARKET_KEY:
        monthly = monthly.withColumn(column, F.explode(F.array(column, F.lit(ALL))))
    estimate = F.hll_sketch_estimate("customers")
    return (
        merge_sketches(monthly)
        .withColumn("unique_customers", estimate)
        .drop("customers")
    )


def estimate_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts per month and channel."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("total_amount", probabilities, _QUANTILE_ACCURACY)
    return fact.groupBy(
        month_start("order_date").alias("sale_month"), "sales_channel"
    ).agg(
        F.count("*").alias("sale_count"),
        *(
            quantiles[index].alias(f"p{percentile}_amount")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_category_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the number of known customers shared by each pair of product categories.

    A single pass computes each product's customer sketch and category, using the same rule as the
    product dimension. Sketches are merged per category before the pairwise comparison.
    """
    known_customer_id = F.when(
        ~F.col("customer_id").isin(*ANONYMOUS_IDS), F.col("customer_id")
    )
    category_sketches = checkpoint(
        sales.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.max("category").alias("category"),
            _build_customer_sketch(known_customer_id),
        )
        .dropna(subset="category")
        .groupBy("category")
        .agg(F.hll_union_agg("customers").alias("customers"))
        .filter(F.hll_sketch_estimate("customers") > 0)
    )
    categories = category_sketches.agg(F.collect_list("category")).scalar()
    pairs = (
        category_sketches.toDF("category_a", "a")
        .withColumn("names", categories)
        .withColumn("category_b", F.explode("names"))
        .filter(F.col("category_a") < F.col("category_b"))
        .join(category_sketches.toDF("category_b", "b"), "category_b")
    )
    count_a, count_b, union_count = map(
        F.hll_sketch_estimate, ("a", "b", F.hll_union("a", "b"))
    )
    intersection_count = F.least(count_a + count_b - union_count, count_a, count_b)
    return pairs.select(
        "category_a",
        "category_b",
        count_a.alias("customers_a"),
        count_b.alias("customers_b"),
        F.greatest(F.lit(0), intersection_count).alias("shared_customers"),
    )


def audit_sample(fact: DataFrame, sampling_interval: int = 100) -> DataFrame:
    """Return a deterministic stratified sample covering every channel and country, however small."""
    return stratified_sample(
        fact.select("sales_key", *AUDITED_COLUMNS),
        MARKET_KEY,
        ORDER_KEY,
        sampling_interval,
    )
