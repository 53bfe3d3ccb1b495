"""Bronze layer: the raw feeds with a load timestamp."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import to_naive_utc, timestamp_literal
from tallyhouse.sources.catalog import (
    create_database,
    external_table_name,
    create_or_replace_view,
    sql_name,
    sql_text,
)
from tallyhouse.sources.csv_files import READ_OPTIONS, read_feed_files
from tallyhouse.sources.feeds import FEEDS, Feed
from tallyhouse.sources.files import qualify_path
from tallyhouse.sources.warehouse import Warehouse, publish_view

_SOURCES_METADATA_KEY = "bronze.sources"


def to_bronze(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Append a ``_loaded_at`` column, leaving the raw rows and columns unchanged."""
    return raw.withColumn("_loaded_at", timestamp_literal(as_of))


def publish_bronze(raw: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Publish a feed as the view ``bronze_web`` or ``bronze_pos``."""
    return publish_view(to_bronze(raw, as_of), feed.bronze_view)


def record_sources(
    warehouse: Warehouse,
    paths: Mapping[Feed, Sequence[str]],
    feed_format: str,
    as_of: datetime,
) -> None:
    """Record a build's source paths so that later sessions can restore the bronze views.

    A feed without paths is read from its ingested raw table.
    """
    qualified_paths = {
        feed.name: [qualify_path(warehouse.spark, p) for p in paths[feed]]
        for feed in FEEDS
    }
    sources = {
        "paths": qualified_paths,
        "format": feed_format,
        "clock": to_naive_utc(as_of).isoformat(),
    }
    warehouse.commit({}, {_SOURCES_METADATA_KEY: sources})
    register_bronze(warehouse)


def restore_bronze(warehouse: Warehouse) -> None:
    """Publish the bronze views of the latest build in this session."""
    if sources := warehouse.notes.get(_SOURCES_METADATA_KEY):
        as_of = datetime.fromisoformat(sources["clock"])
        for feed in FEEDS:
            if paths := sources["paths"][feed.name]:
                raw = read_feed_files(warehouse.spark, feed, paths, sources["format"])
            else:
                raw = warehouse.read(feed.raw_table)
            publish_bronze(raw.select(*feed.columns), feed, as_of)


def register_bronze(warehouse: Warehouse) -> None:
    """Register the latest build's bronze views in the warehouse's database, if it has one."""
    sources = warehouse.notes.get(_SOURCES_METADATA_KEY)
    spark = warehouse.spark
    if not (sources and warehouse.database):
        return
    create_database(spark, warehouse.database, warehouse.folder)
    options = ", ".join(
        f"{name} {sql_text(str(value))}" for name, value in READ_OPTIONS.items()
    )
    for feed in FEEDS:
        tables = []
        for path in sources["paths"][feed.name]:
            # Spark caches a table's file listing per session, so each version gets its own table.
            table_identity = warehouse.folder, warehouse.version, path
            tables.append(
                external_table_name(
                    warehouse.database, feed.bronze_view, *table_identity
                )
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {tables[-1]} ({feed.schema.toDDL()}) "
                f"USING {sources['format']} OPTIONS ({options}) LOCATION {sql_text(path)}"
            )
        columns = (
            f"{', '.join(feed.columns)}, TIMESTAMP '{sources['clock']}Z' AS _loaded_at"
        )
        if not tables:
            create_or_replace_view(
                warehouse.database, feed.raw_table, warehouse.table(feed.raw_table)
            )
            tables.append(sql_name(warehouse.database, feed.raw_table))
        query = " UNION ALL ".join(f"SELECT {columns} FROM {table}" for table in tables)
        view = sql_name(warehouse.database, feed.bronze_view)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
