"""Read incoming files as streams and apply each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.incremental.merge import merge_rows
from tallyhouse.operators.joins import semi_join
from tallyhouse.sources.files import file_stream
from tallyhouse.sources.layouts import by_day, by_period
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# State grows with the data, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


class MicroBatch(NamedTuple):
    """A streaming micro-batch and its target warehouse.

    Attributes:
        is_first: Whether this is batch 0 of a new stream or one restarted without its checkpoint.
        notes: Metadata that must be committed atomically with the batch's writes.
    """

    warehouse: Warehouse
    rows: DataFrame
    is_first: bool
    notes: Mapping[str, Any]


BatchHandler = Callable[[MicroBatch], None]


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in ``folder`` or its subfolders."""
    return file_stream(spark).schema(schema).parquet(folder)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"5 minutes"``, or ``availableNow`` if None."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has stopped. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def start_job(
    stream: DataFrame,
    warehouse_folder: str,
    job_name: str,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a job that calls ``handler`` on each micro-batch of ``stream``.

    Spark can replay the last batch after a restart. Each batch ID is committed with the batch's
    writes, so a batch that was already applied is skipped. Batch 0 is always processed, because
    the stream may have been restarted without its checkpoint and now contain more rows.
    """
    batch_id_key = f"stream.{job_name}.batch"
    warehouse = Warehouse(stream.sparkSession, warehouse_folder)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if batch_id > 0 and warehouse.notes.get(batch_id_key) == batch_id:
            # A replayed batch must still be executed to rebuild the stream's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(
                MicroBatch(warehouse, batch_df, batch_id == 0, {batch_id_key: batch_id})
            )

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse_folder}/streams/{job_name}")
        .foreachBatch(process_batch_once)
    )
    with _QUERY_START_LOCK, _default_settings(
        stream.sparkSession, _ROCKSDB_STATE_SETTINGS
    ):
        return with_trigger(writer, interval).start()


def start_upserts(
    aggregated_df: DataFrame,
    warehouse_folder: str,
    table: str,
    key: Sequence[str],
    time_column: str,
    interval: str | None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting each batch's changed groups.

    ``time_column`` is the column in ``key`` that the table is partitioned by.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        warehouse = batch.warehouse
        with Scratch(warehouse.spark) as scratch:
            if batch.is_first:
                merged = warehouse.stage(
                    table, batch.rows, by_period(warehouse.spark, time_column)
                )
            else:
                updates_df = scratch.checkpoint(batch.rows)
                merged = merge_rows(
                    warehouse.table(table), key, delete=updates_df, insert=updates_df
                )
        warehouse.commit({table: merged}, batch.notes)

    return start_job(aggregated_df, warehouse_folder, table, upsert_batch, interval)


def start_running_totals(
    stream: DataFrame,
    warehouse_folder: str,
    table: str,
    aggregate: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Deduplicate a stream and incrementally aggregate it into a table of running totals.

    ``aggregate`` must accept its own output as input and group by ``key``, which must end in a
    time column. Duplicate rows have the same ``digest`` and therefore the same time. Digests are
    partitioned by day and committed with the totals, so each batch is deduplicated against only
    the days it covers, no matter how late it arrives.
    """
    time_column, seen_table = key[-1], f"{table}_seen"

    def initialize_tables(warehouse: Warehouse, df: DataFrame) -> dict[str, Table]:
        digests_df = df.select("digest", time_column)
        return {
            table: warehouse.stage(
                table, aggregate(df), by_period(warehouse.spark, time_column)
            ),
            seen_table: warehouse.stage(seen_table, digests_df, by_day(time_column)),
        }

    def update_tables(
        warehouse: Warehouse, df: DataFrame, scratch: Scratch
    ) -> dict[str, Table]:
        totals = warehouse.table(table)
        seen = warehouse.table(seen_table)
        duplicates_df = semi_join(seen.read(seen.labels_of(df)), df.select("digest"))
        new_df = scratch.checkpoint(df.join(duplicates_df, "digest", "anti"))
        existing_df = semi_join(
            totals.read(totals.labels_of(new_df)), new_df.select(*key)
        )
        updates_df = scratch.checkpoint(
            aggregate(existing_df.unionByName(aggregate(new_df)))
        )
        merged = merge_rows(
            totals, key, delete=updates_df.select(*key), insert=updates_df
        )
        return {table: merged, seen_table: seen.append(new_df)}

    def process_batch(batch: MicroBatch) -> None:
        warehouse = batch.warehouse
        with Scratch(warehouse.spark) as scratch:
            df = scratch.checkpoint(batch.rows.distinct())
            tables = (
                initialize_tables(warehouse, df)
                if batch.is_first
                else update_tables(warehouse, df, scratch)
            )
        warehouse.commit(tables, batch.notes)

    return start_job(stream, warehouse_folder, table, process_batch, interval)
