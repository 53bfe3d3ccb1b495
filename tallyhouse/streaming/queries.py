"""Predefined streaming jobs over a folder of Parquet extracts.

Each replays the extract's tables in three batches, stopping and restarting the job between
them, and returns the job's final stored output.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.extract import EXTRACTED_AT, UPDATED_AT, Extract
from tallyhouse.plans.silver import union_feed_versions, conform_columns
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, FACT
from tallyhouse.sources.feeds import FEEDS, POS, Feed
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import monitors

# Starts a streaming query, given the input stream and the target warehouse folder.
Job = Callable[[DataFrame, str], StreamingQuery]
