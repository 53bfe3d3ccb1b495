"""Full refresh: write and validate every table, skipping those downstream of a failure.

Each table is committed together with the outcome of its data quality checks. The warehouse
therefore always records a build's progress, and an interrupted build can be resumed.
"""

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.clock import to_naive_utc
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.frames import create_small_df, union_by_name
from tallyhouse.plans.bronze import publish_bronze, record_sources
from tallyhouse.plans.tables import MODELS, BuildContext, Model
from tallyhouse.quality.rules import CHECKS, summarize_checks
from tallyhouse.session import background_jobs
from tallyhouse.sources.csv_files import read_feed
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_BUILD_NUMBER_METADATA_KEY = "build.number"
_LAST_WRITE_METADATA_KEY = "build.last_to_store"
_AS_OF_METADATA_KEY = "build.clock"
_ATTEMPT_METADATA_KEY = "build.attempt"


class TableOutcome(NamedTuple):
    """The build result for one table. A skipped table has no metrics."""

    table_name: str
    status: str
    attempt: int | None = None
    row_count: int | None = None
    revenue: Decimal | None = None
    failed_checks: int | None = None


def build_warehouse(
    warehouse: Warehouse,
    feeds: Mapping[Feed, DataFrame],
    as_of: datetime,
    selected_tables: Collection[str] = tuple(MODELS),
) -> list[TableOutcome]:
    """Start a full refresh from the raw feeds, and return each table's outcome.

    A table is overwritten whether its checks pass or fail. A table that is skipped because an
    upstream table did not pass keeps its existing data. With ``selected_tables``, the build stops
    after the named tables and leaves the rest to ``resume_build``.
    """
    initial_metadata = {
        _BUILD_NUMBER_METADATA_KEY: warehouse.notes.get(_BUILD_NUMBER_METADATA_KEY, 0)
        + 1,
        _AS_OF_METADATA_KEY: to_naive_utc(as_of).isoformat(),
        _ATTEMPT_METADATA_KEY: 0,
        **{_outcome_metadata_key(name): None for name in MODELS},
    }
    warehouse.commit({}, initial_metadata)
    return resume_build(warehouse, feeds, selected_tables)


def get_latest_build_id(warehouse: Warehouse) -> str | None:
    """Return the ``<build>.<attempt>`` ID of the last full refresh to write a table, if any."""
    return warehouse.notes.get(_LAST_WRITE_METADATA_KEY)


def build_from_csv(
    warehouse: Warehouse, paths: Mapping[Feed, str], as_of: datetime
) -> list[TableOutcome]:
    """Run a full refresh from each feed's CSV file or folder."""
    feeds = {
        feed: read_feed(warehouse.spark, feed, path) for feed, path in paths.items()
    }
    record_sources(
        warehouse, {feed: [path] for feed, path in paths.items()}, "csv", as_of
    )
    return build_warehouse(warehouse, feeds, as_of)


def resume_build(
    warehouse: Warehouse,
    feeds: Mapping[Feed, DataFrame],
    selected_tables: Collection[str] = tuple(MODELS),
) -> list[TableOutcome]:
    """Resume the latest build with its original as-of time, leaving completed tables unchanged."""
    if _AS_OF_METADATA_KEY not in warehouse.notes:
        raise NotBuiltError(f"no build has been started in {warehouse.folder}")
    as_of = datetime.fromisoformat(warehouse.notes[_AS_OF_METADATA_KEY])
    attempt = warehouse.notes[_ATTEMPT_METADATA_KEY] + 1
    warehouse.commit({}, {_ATTEMPT_METADATA_KEY: attempt})
    bronze = {feed: publish_bronze(raw, feed, as_of) for feed, raw in feeds.items()}
    futures: dict[str, Future[TableOutcome]] = {}

    def read_when_done(name: str) -> DataFrame:
        futures[name].result()
        return warehouse.read(name)

    def build_table(model: Model) -> TableOutcome:
        if saved_outcome := _load_outcome(warehouse, model.name):
            return saved_outcome
        upstream_statuses = [futures[name].result().status for name in model.needs]
        if model.name not in selected_tables or any(
            status != PASSED for status in upstream_statuses
        ):
            return TableOutcome(model.name, SKIPPED)
        return _write_and_validate(warehouse, model, context, attempt)

    spark = warehouse.spark
    with Scratch(spark) as scratch, background_jobs(spark, len(MODELS)) as submit:
        context = BuildContext(bronze, as_of, read_when_done, scratch)
        for name, model in MODELS.items():
            futures[name] = submit(build_table, model)
    return [future.result() for future in futures.values()]


def outcomes_to_df(spark: SparkSession, outcomes: Sequence[TableOutcome]) -> DataFrame:
    """Convert a build's table outcomes to a DataFrame."""
    schema = (
        "table_name string, status string, attempt int, row_count bigint, "
        "revenue decimal(18,2), failed_checks int"
    )
    return create_small_df(spark, outcomes, schema)


def compute_stored_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and revenue of each of the seven tables as currently committed."""
    return union_by_name(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            money_sum(model.revenue_column).alias("revenue"),
        )
        for name, model in MODELS.items()
    )


def _write_and_validate(
    warehouse: Warehouse, model: Model, context: BuildContext, attempt: int
) -> TableOutcome:
    table = model.stage(warehouse, context)
    revenue = money_sum(model.revenue_column)
    summary = summarize_checks(
        table.read(), CHECKS[model.name], context.read, revenue=revenue
    ).first()
    failed_checks = sum(result.failures > 0 for result in summary.results)
    status = FAILED if failed_checks else PASSED
    outcome = TableOutcome(
        model.name,
        status,
        attempt,
        summary.rows_checked,
        summary.revenue,
        failed_checks,
    )
    record = outcome._asdict() | {"revenue": str(outcome.revenue)}
    build_id = f"{warehouse.notes[_BUILD_NUMBER_METADATA_KEY]}.{attempt}"
    warehouse.commit(
        {model.name: table},
        {_outcome_metadata_key(model.name): record, _LAST_WRITE_METADATA_KEY: build_id},
    )
    return outcome


def _outcome_metadata_key(name: str) -> str:
    return f"build.outcome.{name}"


def _load_outcome(warehouse: Warehouse, name: str) -> TableOutcome | None:
    record = warehouse.notes[_outcome_metadata_key(name)]
    return (
        TableOutcome(**record | {"revenue": Decimal(record["revenue"])})
        if record
        else None
    )
