"""Ingest a batch of CSV files into a feed's raw table, quarantining invalid lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.bronze import publish_bronze
from tallyhouse.sources.csv_lines import validate_lines
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse


def quarantine_table_name(feed: Feed) -> str:
    """Return the name of the quarantine table for the feed's malformed and rejected lines."""
    return f"unreadable_{feed.name}_lines"


def ingest_feed(
    warehouse: Warehouse, lines: DataFrame, feed: Feed, as_of: datetime
) -> DataFrame:
    """Overwrite the feed's raw table with the valid records, and return its bronze view.

    Invalid lines overwrite the feed's quarantine table in the same commit, each with its rejection
    ``reason``. Both tables record the source file and line number of every row.
    """
    lineage_cols = ("file_name", "line_no")
    is_valid = F.col("reason").isNull()
    with Scratch(warehouse.spark) as scratch:
        validated = scratch.checkpoint(
            validate_lines(lines, feed).withColumn(
                "line", F.when(~is_valid, F.col("line"))
            )
        )
        warehouse.publish_all(
            {
                feed.raw_table: validated.filter(is_valid).select(
                    *lineage_cols, *feed.columns
                ),
                quarantine_table_name(feed): (
                    validated.filter(~is_valid).select(*lineage_cols, "reason", "line")
                ),
            }
        )
    return publish_bronze(warehouse.read(feed.raw_table), feed, as_of)
