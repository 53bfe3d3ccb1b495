"""Read a folder of Parquet extracts and expose the warehouse tables as lazy views over it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans import gold, silver
from tallyhouse.sources.feeds import FEEDS, Feed
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.warehouse import Warehouse

# As-of times for the built-in queries: the initial extraction and the end of the updates.
EXTRACTED_AT = datetime(2025, 6, 30, 18)
UPDATED_AT = datetime(2025, 7, 7, 18)

# Schemas of the extract's tables other than the feeds and their updates.
_AUXILIARY_TABLE_SCHEMAS = {
    "feed_csv_lines": "file_name string, line_no bigint, line string",
    "account_links": (
        "link_id bigint, customer_id string, linked_id string, link_type string, "
        "linked_at timestamp_ntz"
    ),
    "product_catalog": (
        "product_id string, web_category string, pos_department string, "
        "base_price_min decimal(10,2), base_price_max decimal(10,2)"
    ),
    "pos_stores": "store_location string, country string",
}


@dataclass(frozen=True)
class Extract:
    """The tables in ``folder``, each a Parquet file or folder named ``<table>.parquet``.

    Attributes:
        as_of: The reference time used to validate sales.
        with_updates: Whether the feeds include the updates delivered after the extraction.
    """

    spark: SparkSession
    folder: str
    as_of: datetime = EXTRACTED_AT
    with_updates: bool = False

    def updated(self, as_of: datetime = UPDATED_AT) -> "Extract":
        """Return a copy of this extract that includes all updates."""
        return replace(self, as_of=as_of, with_updates=True)

    def table(self, name: str) -> DataFrame:
        """Read an auxiliary table: raw CSV lines, account links, product catalog or stores."""
        return self._read(name, _AUXILIARY_TABLE_SCHEMAS[name])

    def updates(self, feed: Feed) -> DataFrame:
        """Read the rows of a feed delivered after the extraction, with their ``loaded_at``."""
        return self._read(feed.updates_table, feed.updates_schema)

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows, including updates if ``with_updates`` is set."""
        df = self._read(feed.raw_table, feed.schema)
        return union_by_name([df, self.updates(feed)]) if self.with_updates else df

    def feeds(self) -> dict[Feed, DataFrame]:
        """Return the raw DataFrame for each feed."""
        return {feed: self.raw(feed) for feed in FEEDS}

    def locations(self) -> dict[Feed, list[str]]:
        """Return the file or folder paths of each feed's raw data."""
        paths = {feed: [self._path(feed.raw_table)] for feed in FEEDS}
        for feed in FEEDS if self.with_updates else ():
            paths[feed].append(self._path(feed.updates_table))
        return paths

    def versions(self) -> DataFrame:
        """Union the raw rows of both feeds under the common column names."""
        return silver.union_feed_versions(self.feeds())

    def update_versions(self) -> DataFrame:
        """Union the updates of both feeds under the common column names."""
        return silver.union_feed_versions({feed: self.updates(feed) for feed in FEEDS})

    def silver(self, feed: Feed) -> DataFrame:
        """Return the cleaned sales of one feed."""
        return silver.build_silver_sales(self.raw(feed), feed, self.as_of)

    def sales(self) -> DataFrame:
        """Return the conformed sales of both feeds."""
        return silver.conformed_sales(*map(self.silver, FEEDS))

    def core_sales(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return conformed sales more cheaply by omitting time, payment, status and platform."""
        return silver.core_sales({feed: self.raw(feed) for feed in feeds}, self.as_of)

    def fact(self) -> DataFrame:
        """Return the sales fact table."""
        return gold.fct_sales(self.sales())

    def customers(self) -> DataFrame:
        """Return the customer dimension."""
        return gold.dim_customers(self.core_sales())

    def products(self) -> DataFrame:
        """Return the product dimension."""
        return gold.dim_products(self.core_sales())

    def daily(self) -> DataFrame:
        """Return the daily mart."""
        return gold.daily_channel_performance(self.core_sales())

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a new folder under ``spark.checkpoint.dir``."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))
