"""Stable catalog names for warehouse tables and bronze views, so readers do not need paths."""

from pyspark.sql import SparkSession

from tallyhouse.plans.bronze import register_bronze
from tallyhouse.sources.catalog import create_or_replace_view, sql_name
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse


def publish_names(warehouse: Warehouse, database: str) -> None:
    """Register the tables and bronze views in a Spark catalog database.

    The warehouse records the database, and every later commit updates its views. Each name resolves
    to the latest fully written version, whether or not that version passed its checks.
    """
    warehouse.register(database)
    register_bronze(warehouse)


def attach_warehouse(spark: SparkSession, folder: str) -> None:
    """Register the published views of the warehouse in ``folder`` without modifying any table.

    Their database becomes the session's current database. Jobs that share this session's catalog
    keep the views up to date; an application with its own catalog must reattach to refresh them.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.database is None:
        raise NotBuiltError(f"no names have been published for {folder}")
    for name in warehouse.table_names:
        create_or_replace_view(warehouse.database, name, warehouse.table(name))
    register_bronze(warehouse)
    spark.sql(f"USE {sql_name(warehouse.database)}")
