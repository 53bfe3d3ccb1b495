"""Compact tables fragmented by merges and streaming writes, and report storage usage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.incremental.ledger import compact_tables
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.warehouse import Warehouse


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Rewrite every table's patched and fragmented partitions, and delete the superseded files.

    The ledger and running totals are also compacted, and later merges resume from them. Rows are
    unchanged, and nothing is deleted until all tables are committed atomically, so the job is safe
    to interrupt. Do not run it concurrently with other readers or writers.

    Returns:
        Unused folders written by earlier runs, which are left for a retention job to delete.
    """
    compact_tables(warehouse)
    return warehouse.remove_own_unused_folders()


def get_storage_usage(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Count each table's ``data_files`` and ``stored_records``, including superseded ones."""

    def get_table_usage(name: str) -> DataFrame:
        table = warehouse.table(name)
        spark = warehouse.spark
        files = spark.read.load(table.root, "binaryFile", recursiveFileLookup=True)
        records = spark.read.load(
            table.root, "parquet", table.schema, recursiveFileLookup=True
        )
        return records.agg(
            F.lit(name).alias("table_name"),
            files.agg(F.count("*")).scalar().alias("data_files"),
            F.count("*").alias("stored_records"),
        )

    return union_by_name(map(get_table_usage, table_names))
