"""Exact, deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpoint

_BAND_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's ``n`` rows, adding ``n`` as ``stratum_rows``.

    The rows with the lowest hashes of their unique ``key`` are selected. To avoid sorting a whole
    stratum, a histogram of the hashes locates the narrow band where the sample size is reached,
    and only the order within that band matters. ``df`` is scanned twice.
    """
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), *key)).withColumn(
        "_band", F.shiftright("_ticket", 64 - _BAND_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.call_function("div", stratum_size + (one_in - 1), F.lit(one_in))
    rows_in_lower_bands = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    cutoffs = (
        hashed.groupBy(*strata, "_band")
        .count()
        .withColumns(
            {"stratum_rows": stratum_size, "_places": sample_size - rows_in_lower_bands}
        )
        .filter(F.col("_places").between(1, F.col("count")))
        .select(*strata, "stratum_rows", F.col("_band").alias("_last_band"), "_places")
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy(*strata, "_band").orderBy("_ticket", *key)
    )
    return (
        lookup_join(hashed, checkpoint(cutoffs), strata, "inner", null_safe=True)
        .filter(F.col("_band") <= F.col("_last_band"))
        .withColumn("_place", rank_in_band)
        .filter(
            (F.col("_band") < F.col("_last_band"))
            | (F.col("_place") <= F.col("_places"))
        )
        .select(*df.columns, "stratum_rows")
    )
