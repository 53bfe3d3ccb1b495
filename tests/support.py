"""Helpers for building small feeds and for comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.skew import ROWS_PER_SHARD_SETTING
from tallyhouse.plans import silver
from tallyhouse.sources.feeds import POS, WEB, Feed

AS_OF = datetime(2025, 6, 30, 18)

# Force small inputs through the large-table code paths: no broadcasts, many tasks, and hot keys.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    ROWS_PER_SHARD_SETTING: "5",
}


def data_dir(scale: str) -> str:
    """Return the directory of the shared extract for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return its total shuffle write bytes."""
    context = spark.sparkContext._jsc.sc()

    def get_total_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_bytes()
    job()
    return get_total_bytes() - before


def measure_written_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the bytes written to tables and scratch space."""

    def get_total_bytes() -> int:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesWritten() for counter in counters)

    before = get_total_bytes()
    job()
    return get_total_bytes() - before


def order(order_id: str | None, **changes: object) -> dict[str, object]:
    """Build a valid synthetic raw web order, with optional field overrides."""
    defaults = (
        order_id,
        date(2025, 6, 2),
        "C1",
        "Ann",
        "US",
        "P1",
        "Books",
        1,
        "10.00",
    )
    row = (
        dict(zip(WEB.columns, (*defaults, "Wallet", "Completed", "Browser"))) | changes
    )
    return row | {"unit_price": row["unit_price"] and Decimal(row["unit_price"])}


def receipt(receipt_no: str | None, **changes: object) -> dict[str, object]:
    """Build a valid synthetic raw POS receipt, with optional field overrides."""
    defaults = (
        receipt_no,
        datetime(2025, 6, 2, 9),
        "M1",
        "S1",
        "US",
        "P1",
        "Reading",
        1,
        "10.00",
    )
    row = dict(zip(POS.columns, (*defaults, "Cash", "TILL-1", "STAFF-1"))) | changes
    return row | {"item_price": row["item_price"] and Decimal(row["item_price"])}


def raw(
    spark: SparkSession, feed: Feed, rows: Iterable[dict[str, object]]
) -> DataFrame:
    """Build a raw feed DataFrame, using the updates schema if any row has ``loaded_at``."""
    rows = list(rows)
    schema = (
        feed.updates_schema if any("loaded_at" in row for row in rows) else feed.schema
    )
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_feeds(spark: SparkSession, *rows: dict[str, object]) -> dict[Feed, DataFrame]:
    """Split a mix of orders and receipts into raw web and POS DataFrames."""
    return {
        feed: raw(spark, feed, [row for row in rows if feed.columns[0] in row])
        for feed in (WEB, POS)
    }


def make_conformed_sales(
    spark: SparkSession, *rows: dict[str, object], as_of: datetime = AS_OF
) -> DataFrame:
    """Build conformed sales from a mix of orders and receipts."""
    feeds = make_feeds(spark, *rows)
    return silver.conformed_sales(
        *(silver.build_silver_sales(feeds[f], f, as_of) for f in feeds)
    )


def _sort_key(row: tuple[object, ...]) -> list[tuple[bool, object]]:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, str(value)) for value in floats_last]


def values(df: DataFrame, *columns: str) -> list[tuple[object, ...]]:
    """Collect rows as tuples, sorted by their string values with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return found == wanted


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("tz=")[0]) for column in table.schema
    ]


def assert_tables_equal(
    found: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (found, wanted)
    ]
    assert _column_types(tables[0]) == _column_types(tables[1])
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key) for table in tables
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        )
