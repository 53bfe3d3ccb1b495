"""Global row numbers and running sums without a single-partition sort."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_small_df
from tallyhouse.sources.scratch import checkpoint


class RunningSums(NamedTuple):
    """The input rows with running sum columns added, and the grand total of each sum."""

    rows: DataFrame
    totals: Mapping[str, int | Decimal]


def compute_running_sums(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> RunningSums:
    """Add an inclusive running sum column for each named expression in ``amounts``.

    A constant amount of 1 yields row numbers. Amounts must be integers or decimals, and
    ``order_by`` must have no ties. The table is range-partitioned and the partitions are summed in
    parallel, each offset by the total of the preceding ones. Only the partition totals, one row
    per task, are collected to the driver.
    """
    # Checkpoint because the range boundaries change each time they are computed.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    sum_exprs = {
        name: F.sum(F.coalesce(amount, F.lit(0))) for name, amount in amounts.items()
    }
    partition_sums = partitioned.groupBy("_block").agg(
        *(expr.alias(f"_before_{name}") for name, expr in sum_exprs.items())
    )
    totals = dict.fromkeys(amounts, 0)
    offsets = []
    for partition_id, *values in sorted(partition_sums.collect()):
        offsets.append((partition_id, *totals.values()))
        totals = {name: totals[name] + value for name, value in zip(amounts, values)}

    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = F.broadcast(
        create_small_df(df.sparkSession, offsets, partition_sums.schema)
    )
    summed = partitioned.join(offsets_df, "_block").withColumns(
        {
            name: F.col(f"_before_{name}") + expr.over(running_window)
            for name, expr in sum_exprs.items()
        }
    )
    return RunningSums(summed.select(*df.columns, *amounts), totals)
