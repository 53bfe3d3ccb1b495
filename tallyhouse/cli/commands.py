"""CLI commands. Each reads its inputs and calls the library; reports are printed as JSON lines."""

import json
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cli.analyses import ANALYSES
from tallyhouse.cli.sources import Paths, Sources, read_feed_stream, open_feeds
from tallyhouse.functions.clock import utc_now, timestamp_ntz_literal
from tallyhouse.incremental.backfill import backfill_daily_mart
from tallyhouse.incremental.history import (
    FACT_CHANGES,
    compute_changes_between_versions,
    merge_snapshot,
)
from tallyhouse.incremental.ledger import apply_versions, load_history
from tallyhouse.incremental.maintainers import MAINTAINERS
from tallyhouse.maintenance.compaction import compact_warehouse
from tallyhouse.maintenance.erasure import erase_dormant_customers
from tallyhouse.maintenance.names import attach_warehouse, publish_names
from tallyhouse.plans.bronze import record_sources, restore_bronze
from tallyhouse.plans.build import PASSED, TableOutcome, build_warehouse, resume_build
from tallyhouse.plans.ingest import ingest_feed
from tallyhouse.plans.silver import union_feed_versions
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, PRODUCTS
from tallyhouse.quality import faults, losses
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.quality.rules import CHECKS, build_contract_report, find_failed_rows
from tallyhouse.reports import publish
from tallyhouse.reports.panels import ALL
from tallyhouse.sources.csv_files import export_feed, read_feed_files
from tallyhouse.sources.csv_lines import audit_files, read_lines
from tallyhouse.sources.feeds import FEEDS, POS, WEB
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import monitors
from tallyhouse.streaming.runner import await_all
from tallyhouse.streaming.tables import stream_bronze, stream_gold

DIMENSION_KEYS = {CUSTOMERS: "customer_id", PRODUCTS: "product_id"}
STREAM_JOBS = ("bronze", "gold", "store-hours", "registers", "fault-rates")


def _print_json(record: dict[str, object]) -> None:
    print(json.dumps(record, default=str, ensure_ascii=False))


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        _print_json(row.asDict(recursive=True))


def _raise_unless_passed(outcomes: Sequence[TableOutcome]) -> None:
    for outcome in outcomes:
        _print_json(outcome._asdict())
    if failures := [
        f"{name} {status}" for name, status, *_ in outcomes if status != PASSED
    ]:
        raise DataQualityError(f"the build did not pass: {', '.join(failures)}")


def build(
    spark: SparkSession,
    warehouse: str,
    web: Paths = (),
    pos: Paths = (),
    as_of: datetime | None = None,
    feed_format: str = "csv",
) -> None:
    """Rebuild and validate all seven tables from the feeds; fail unless every table passes."""
    target = Warehouse(spark, warehouse)
    as_of = as_of or utc_now()
    feeds = open_feeds(target, web, pos, feed_format)
    record_sources(target, {WEB: web, POS: pos}, feed_format, as_of)
    _raise_unless_passed(build_warehouse(target, feeds, as_of))


def resume(
    spark: SparkSession,
    warehouse: str,
    web: Paths = (),
    pos: Paths = (),
    feed_format: str = "csv",
) -> None:
    """Resume an interrupted build using its original as-of time."""
    target = Warehouse(spark, warehouse)
    _raise_unless_passed(
        resume_build(target, open_feeds(target, web, pos, feed_format))
    )


def check(
    spark: SparkSession,
    warehouse: str,
    only: Sequence[str] = tuple(CHECKS),
    out: str | None = None,
) -> None:
    """Run data quality checks on a warehouse without modifying it; fail if any check fails.

    With --out, write the report and the failing rows to that folder.
    """
    read_table = Warehouse(spark, warehouse).read
    report_df = checkpoint(build_contract_report(read_table, only))
    _print_rows(report_df.orderBy("table_name", "column_name", "check_name"))
    if out:
        outputs = {
            "contract_report": report_df,
            "failed_check_rows": find_failed_rows(read_table, report_df),
        }
        Warehouse(spark, out).publish_all(outputs)
    if failed_count := report_df.filter(~F.col("passed")).count():
        raise DataQualityError(f"{failed_count} of {report_df.count()} checks failed")


def dashboard(
    spark: SparkSession, warehouse: str, channel: str = ALL, country: str = ALL
) -> None:
    """Print the data points of every dashboard panel for the given channel and country."""
    _print_rows(publish.build_dashboard(Warehouse(spark, warehouse), channel, country))


def query(spark: SparkSession, warehouse: str, sql: str) -> None:
    """Print the result of a Spark SQL query over the warehouse's tables and bronze views."""
    source = Warehouse(spark, warehouse)
    source.publish_views()
    # The feed files may no longer exist, so only restore the bronze views if the query needs them.
    if any(feed.bronze_view in sql.lower() for feed in FEEDS):
        restore_bronze(source)
    _print_rows(spark.sql(sql))


def register(spark: SparkSession, warehouse: str, database: str | None = None) -> None:
    """Register the tables and bronze views in the Spark catalog, kept in sync with later commits.

    Without --database, register the warehouse's existing names in the current catalog.
    """
    if database:
        publish_names(Warehouse(spark, warehouse), database)
    else:
        attach_warehouse(spark, warehouse)


def report(spark: SparkSession, warehouse: str, out: str) -> None:
    """Write the four series of the static report."""
    publish.publish_static_report(Warehouse(spark, warehouse), out)


def audit_drop(spark: SparkSession, drop: str) -> None:
    """Print an audit result for each CSV file in the drop folder, without ingesting any."""
    _print_rows(audit_files(read_lines(spark, drop)).orderBy("file_name"))


def ingest(
    spark: SparkSession, drop: str, warehouse: str, as_of: datetime | None = None
) -> None:
    """Load delivered CSV files into the raw tables, quarantining malformed records."""
    lines_df = read_lines(spark, drop)
    target = Warehouse(spark, warehouse)
    for feed in FEEDS:
        ingest_feed(target, lines_df, feed, as_of or utc_now())


def export(
    spark: SparkSession, web: Paths, pos: Paths, out: str, feed_format: str = "parquet"
) -> None:
    """Export both feeds as CSV files with a header row."""
    for feed, paths in ((WEB, web), (POS, pos)):
        export_feed(read_feed_files(spark, feed, paths, feed_format), feed, out)


def inject_faults(
    spark: SparkSession,
    web: Paths,
    pos: Paths,
    out: str,
    web_rate: float = faults.WEB_FAULT_RATE,
    pos_rate: float = faults.POS_FAULT_RATE,
    as_of: datetime | None = None,
    feed_format: str = "csv",
) -> None:
    """Write a CSV copy of both feeds with injected anomalies, to test the cleaning jobs."""
    as_of = as_of or utc_now()
    orders_df = read_feed_files(spark, WEB, web, feed_format)
    receipts_df = read_feed_files(spark, POS, pos, feed_format)
    export_feed(faults.inject_web_anomalies(orders_df, as_of, web_rate), WEB, out)
    export_feed(faults.inject_pos_anomalies(receipts_df, as_of, pos_rate), POS, out)


def quarantine(
    spark: SparkSession,
    warehouse: str,
    web: Paths = (),
    pos: Paths = (),
    as_of: datetime | None = None,
    feed_format: str = "csv",
) -> None:
    """Quarantine every raw row rejected during cleaning, with its rejection reason."""
    target = Warehouse(spark, warehouse)
    losses.quarantine_rejected_rows(
        target, open_feeds(target, web, pos, feed_format), as_of or utc_now()
    )


def reconcile(
    spark: SparkSession,
    warehouse: str,
    as_of: datetime,
    web: Paths = (),
    pos: Paths = (),
    feed_format: str = "csv",
) -> None:
    """Reconcile feed revenue with the mart built at --as-of; fail if any month differs."""
    source = Warehouse(spark, warehouse)
    feeds = open_feeds(source, web, pos, feed_format)
    reconciliation_df = losses.reconcile_revenue(feeds, source.read(DAILY_MART), as_of)
    _print_rows(reconciliation_df.orderBy("feed", "sale_month"))


def merge(
    spark: SparkSession,
    warehouse: str,
    web: Paths = (),
    pos: Paths = (),
    history: bool = False,
    as_of: datetime | None = None,
    loaded_at: datetime | None = None,
    tables: Sequence[str] = tuple(MAINTAINERS),
    feed_format: str = "csv",
) -> None:
    """Merge a batch of new, late-arriving and corrected sales into the gold tables.

    After a full build, run this once with --history on all data received so far.
    """
    target = Warehouse(spark, warehouse)
    versions_df = union_feed_versions(open_feeds(target, web, pos, feed_format))
    if loaded_at:
        versions_df = versions_df.withColumn(
            "loaded_at", F.coalesce("loaded_at", timestamp_ntz_literal(loaded_at))
        )
    load = load_history if history else apply_versions
    load(
        target, versions_df, as_of or utc_now(), [MAINTAINERS[name] for name in tables]
    )


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact the tables by applying the patches written by merges and combining small files.

    Prints the unused folders from earlier runs, for a retention job to remove.
    """
    for folder in compact_warehouse(Warehouse(spark, warehouse)):
        print(folder)


def erase_dormant(
    spark: SparkSession, warehouse: str, links: str, cutoff: date
) -> None:
    """Erase the IDs and names of customers with no purchases since the cutoff; keep their sales.

    Fails while superseded folders from earlier runs remain, as they may still contain that data.
    """
    target = Warehouse(spark, warehouse)
    erasure = erase_dormant_customers(target, spark.read.parquet(links), cutoff)
    for name, changed_count in erasure.changed_rows.items():
        _print_json({"table_name": name, "changed_rows": changed_count})
    if erasure.folders_left:
        raise DataQualityError(
            f"{len(erasure.folders_left)} replaced folders may still hold erased shoppers; "
            "remove what unused-folders lists"
        )


def changes(spark: SparkSession, warehouse: str, since: int, out: str) -> None:
    """Write the fact table's inserts, updates and deletes since an earlier warehouse version.

    Prints the latest version included, to pass as --since on the next run.
    """
    latest = Warehouse(spark, warehouse)
    changes_df = compute_changes_between_versions(
        Warehouse(spark, warehouse, since), latest
    )
    published_df = Warehouse(spark, out).publish(FACT_CHANGES, changes_df)
    _print_json({"version": latest.version, "changes": published_df.count()})


def backfill(
    spark: SparkSession,
    warehouse: str,
    first: date,
    last: date,
    web: Paths = (),
    pos: Paths = (),
    as_of: datetime | None = None,
    feed_format: str = "csv",
) -> None:
    """Backfill a date range in the daily mart, leaving all other dates unchanged."""
    target = Warehouse(spark, warehouse)
    feeds = open_feeds(target, web, pos, feed_format)
    backfill_daily_mart(target, feeds, first, last, as_of or utc_now())


def snapshot(
    spark: SparkSession,
    warehouse: str,
    dimension: str = PRODUCTS,
    as_of: datetime | None = None,
) -> None:
    """Merge the current snapshot of a dimension into its SCD Type 2 history table."""
    target = Warehouse(spark, warehouse)
    key_cols = [DIMENSION_KEYS[dimension]]
    merge_snapshot(
        target,
        f"{dimension}_history",
        target.read(dimension),
        key_cols,
        as_of or utc_now(),
    )


def stream(
    spark: SparkSession,
    job: str,
    web: Paths,
    pos: Paths,
    warehouse: str,
    as_of: datetime | None = None,
    every: str | None = None,
    tables: Sequence[str] = tuple(MAINTAINERS),
    feed_format: str = "csv",
) -> None:
    """Run a streaming job on new files in the feed folders, resuming from its checkpoint."""
    feeds = {
        feed: read_feed_stream(spark, feed, folders, feed_format)
        for feed, folders in ((WEB, web), (POS, pos))
    }
    timing = {"as_of": as_of, "every": every}
    if job == "bronze":
        queries = [
            stream_bronze(raw_df, feed, warehouse, **timing)
            for feed, raw_df in feeds.items()
        ]
    elif job == "gold":
        versions_df = union_feed_versions(feeds)
        rereadable = feed_format != "csv"
        queries = [
            stream_gold(versions_df, warehouse, tables, **timing, rereadable=rereadable)
        ]
    elif job == "store-hours":
        queries = [monitors.stream_hourly_sales(feeds[POS], warehouse, **timing)]
    elif job == "registers":
        queries = [monitors.stream_register_slots(feeds[POS], warehouse, **timing)]
    else:
        queries = [
            monitors.stream_fault_rates(union_feed_versions(feeds), warehouse, **timing)
        ]
    await_all(queries)


def analyze(
    spark: SparkSession,
    name: str,
    warehouse: str,
    out: str | None = None,
    as_of: datetime | None = None,
    extract: str | None = None,
) -> None:
    """Run an audit, analysis or model and write its result to a table of the same name.

    Writes to the warehouse by default. Use --out if another job is writing to the warehouse.
    """
    source = Warehouse(spark, warehouse)
    target = Warehouse(spark, out) if out else source
    target.publish(
        name, ANALYSES[name](Sources(source, target, as_of or utc_now(), extract))
    )


def describe(spark: SparkSession, warehouse: str) -> None:
    """Print each table's schema, Parquet folders and patch count.

    If a table has no patches, other tools can read its folders directly.
    """
    source = Warehouse(spark, warehouse)
    for name in source.table_names:
        table = source.table(name)
        columns = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        storage_info = {"folders": table.folders(), "patches": len(table.patches)}
        _print_json(
            {
                "table": name,
                "version": source.version,
                "columns": columns,
                **storage_info,
            }
        )


def unused_folders(spark: SparkSession, warehouse: str) -> None:
    """List the table folders that the latest commit no longer references."""
    for folder in Warehouse(spark, warehouse).unused_folders():
        print(folder)
