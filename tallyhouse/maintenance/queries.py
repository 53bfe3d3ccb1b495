"""Predefined maintenance jobs that run on a directory of Parquet extracts.

Each job builds a warehouse under ``spark.checkpoint.dir``, runs a maintenance operation on it, and
returns per-table metrics read back from storage.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.clock import timestamp_ntz_literal
from tallyhouse.functions.money import money_sum
from tallyhouse.maintenance.compaction import compact_warehouse, get_storage_usage
from tallyhouse.maintenance.erasure import erase_dormant_customers
from tallyhouse.maintenance.names import attach_warehouse, publish_names
from tallyhouse.operators.frames import create_small_df, union_by_name
from tallyhouse.plans.bronze import record_sources
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.extract import EXTRACTED_AT, UPDATED_AT, Extract, create_warehouse
from tallyhouse.plans.tables import (
    CUSTOMERS,
    DAILY_MART,
    FACT,
    MODELS,
    PRODUCTS,
    Reader,
    store_tables,
)
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.warehouse import Warehouse


def _row_and_unit_aggregates(table_name: str, units_column: str) -> list[Column]:
    units = F.coalesce(F.sum(units_column), F.lit(0))
    return [
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        units.alias("units"),
    ]


def _compute_table_totals(read_table: Reader, table_names: Iterable[str]) -> DataFrame:
    return union_by_name(
        read_table(name).agg(
            *_row_and_unit_aggregates(name, MODELS[name].units_column),
            money_sum(MODELS[name].revenue_column).alias("revenue"),
        )
        for name in table_names
    )


def _snapshot_totals(spark: SparkSession, stage: str, totals: DataFrame) -> DataFrame:
    """Collect the per-table totals eagerly, because the next stage modifies the source tables."""
    stage_totals = totals.select(F.lit(stage).alias("stage"), "*")
    return create_small_df(spark, stage_totals.collect(), stage_totals.schema)


def warehouse_publish(
    spark: SparkSession, data_dir: str, database: str = "tallyhouse"
) -> DataFrame:
    """Return the totals a separate session reads via published views before and after a rebuild."""
    extract = Extract(spark, data_dir)
    warehouse = create_warehouse(spark)
    record_sources(warehouse, extract.locations(), "parquet", extract.as_of)
    store_tables(warehouse, extract.feeds(), extract.as_of)
    publish_names(warehouse, database)
    reader_session = spark.newSession()
    attach_warehouse(reader_session, warehouse.folder)

    def read_published_totals(stage: str) -> DataFrame:
        bronze_totals = (
            reader_session.table(feed.bronze_view).agg(
                *_row_and_unit_aggregates(feed.bronze_view, feed.raw_name("quantity"))
            )
            for feed in FEEDS
        )
        return _snapshot_totals(
            spark,
            stage,
            union_by_name(
                [_compute_table_totals(reader_session.table, MODELS), *bronze_totals]
            ),
        )

    totals_before = read_published_totals("before")
    updated_extract = extract.updated()
    record_sources(
        warehouse, updated_extract.locations(), "parquet", updated_extract.as_of
    )
    build_warehouse(warehouse, updated_extract.feeds(), updated_extract.as_of)
    return totals_before.union(read_published_totals("after")).withColumnRenamed(
        "table_name", "relation_name"
    )


def dormant_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Erase customers dormant since ``cutoff`` and return per-table change counts and totals."""
    extract = Extract(spark, data_dir)
    warehouse = create_warehouse(spark)
    store_tables(warehouse, extract.feeds(), extract.as_of)
    erasure = erase_dormant_customers(warehouse, extract.table("account_links"), cutoff)
    customer_count_exprs = {
        PRODUCTS: F.lit(None).cast("long"),
        DAILY_MART: F.coalesce(F.sum("total_unique_customers"), F.lit(0)),
    }
    return union_by_name(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(erasure.changed_rows[name]).cast("long").alias("changed_rows"),
            customer_count_exprs.get(name, F.count_distinct("customer_id")).alias(
                "customers"
            ),
            money_sum(model.revenue_column).alias("revenue"),
        )
        for name, model in MODELS.items()
    )
