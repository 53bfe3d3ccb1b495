"""Readers for command inputs: feeds, warehouse tables and reference tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import as_of_timestamp, to_naive_utc
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.extract import Extract
from tallyhouse.sources.csv_files import read_feed_files, stream_feed
from tallyhouse.sources.feeds import FEEDS, POS, WEB, Feed
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse
from tallyhouse.streaming.runner import read_parquet_stream

Paths = Sequence[str]


def read_feed_stream(
    spark: SparkSession, feed: Feed, folders: Paths, feed_format: str
) -> DataFrame:
    """Read a feed's files as a stream. For CSV, ``loaded_at`` is the micro-batch timestamp."""
    if feed_format == "csv":
        stream_df = union_by_name(
            stream_feed(spark, feed, folder) for folder in folders
        )
        return stream_df.withColumn("loaded_at", as_of_timestamp(None))
    return union_by_name(
        read_parquet_stream(spark, folder, feed.updates_schema) for folder in folders
    )


def open_feeds(
    warehouse: Warehouse, web_paths: Paths, pos_paths: Paths, feed_format: str
) -> dict[Feed, DataFrame]:
    """Read each feed from its files, or from its ingested raw table if no paths are given."""
    return {
        feed: (
            read_feed_files(warehouse.spark, feed, paths, feed_format)
            if paths
            else _read_raw_table(warehouse, feed)
        )
        for feed, paths in ((WEB, web_paths), (POS, pos_paths))
    }


def _read_raw_table(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return warehouse.read(feed.raw_table, *feed.columns)


@dataclass(frozen=True)
class Sources:
    """Inputs available to an analysis. Index by table name to read a warehouse table.

    Attributes:
        results: Output warehouse for the analysis result and any fitted model.
    """

    warehouse: Warehouse
    results: Warehouse
    as_of: datetime
    extract_folder: str | None

    def __getitem__(self, table: str) -> DataFrame:
        return self.warehouse.read(table)

    @property
    def today(self) -> date:
        """The UTC date of ``as_of``."""
        return to_naive_utc(self.as_of).date()

    @property
    def extract(self) -> Extract:
        """The tables stored outside the warehouse, such as the product catalogue."""
        if self.extract_folder is None:
            raise NotBuiltError(
                "this analysis needs --extract, a folder of Parquet extracts"
            )
        return Extract(self.warehouse.spark, self.extract_folder, self.as_of)

    @property
    def feeds(self) -> dict[Feed, DataFrame]:
        """The raw feeds from the extract if one is set, otherwise from the ingested raw tables."""
        if self.extract_folder is None:
            return {feed: _read_raw_table(self.warehouse, feed) for feed in FEEDS}
        return self.extract.feeds()
