"""Tests for streaming jobs: per-batch commits, late-arriving data, and failure recovery."""

import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.plans.silver import conform_columns
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.files import BATCH_SIZE_SETTING
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import monitors
from tallyhouse.streaming.runner import read_parquet_stream, await_all
from tests.support import AS_OF, order, raw, receipt, settings, values

BASE_TIME = datetime(2025, 6, 2, 9)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a helper that appends input rows, runs a job to completion, and reopens the warehouse."""

    def run_job(job, feed, *rows):
        input_dir = str(tmp_path / "inbox")
        if rows:
            raw(spark, feed, rows).write.mode("append").parquet(input_dir)
        await_all(
            [job(read_parquet_stream(spark, input_dir, feed.schema), warehouse.folder)]
        )
        return Warehouse(spark, warehouse.folder)

    return run_job


def receipt_at(minutes, receipt_no="R1", **overrides):
    return receipt(
        receipt_no, sale_datetime=BASE_TIME + timedelta(minutes=minutes), **overrides
    )


def inject_commit_failure(patch, after_commit):
    original_commit = Warehouse.commit

    def failing_commit(*args):
        if after_commit:
            original_commit(*args)
        raise ConnectionError("storage went away")

    patch.setattr(Warehouse, "commit", failing_commit)


@pytest.mark.parametrize("after", [False, True], ids=["before_commit", "after_commit"])
@pytest.mark.parametrize("running", [False, True], ids=["first_batch", "later_batch"])
def test_hourly_sales_count_rows_exactly_once_after_restart(
    deliver, monkeypatch, after, running
):
    job = monitors.stream_hourly_sales
    if running:
        deliver(job, POS, receipt_at(0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, after)
        deliver(job, POS, receipt_at(0), receipt_at(0), receipt_at(60))
    swapped_nulls = [
        receipt_at(1, cashier_id=None, register_no="x"),
        receipt_at(1, cashier_id="x", register_no=None),
    ]
    future_receipt = receipt("R9", sale_datetime=datetime(2999, 1, 1))
    warehouse = deliver(job, POS, receipt_at(0), *swapped_nulls, future_receipt)
    hourly_df = warehouse.read(monitors.STORE_HOURS, "hour_start", "sale_count")
    assert values(hourly_df) == [(BASE_TIME, 3), (BASE_TIME.replace(hour=10), 1)]


def test_deduplication_uses_daily_partitions_instead_of_state_store(deliver):
    late_receipt = receipt("R0", sale_datetime=datetime(2020, 1, 1, 9))
    for receipts in ([receipt_at(0)], [late_receipt, receipt_at(0)], [late_receipt]):
        warehouse = deliver(monitors.stream_hourly_sales, POS, *receipts)
    assert values(warehouse.read(monitors.STORE_HOURS), "sale_count") == [(1,), (1,)]
    assert warehouse.table(f"{monitors.STORE_HOURS}_seen").labels == {
        "2020-01-01",
        "2025-06-02",
    }
    assert not Path(warehouse.folder, "streams", monitors.STORE_HOURS, "state").exists()


def test_checkpoint_reset_does_not_duplicate_or_lose_rows(deliver):
    folder = deliver(monitors.stream_hourly_sales, POS, receipt_at(0)).folder
    shutil.rmtree(Path(folder, "streams"))
    warehouse = deliver(monitors.stream_hourly_sales, POS, receipt_at(1))
    assert values(warehouse.read(monitors.STORE_HOURS, "hour_start", "sale_count")) == [
        (BASE_TIME, 2)
    ]


def test_backlog_is_processed_in_bounded_batches(spark, deliver, tmp_path):
    for receipts in (
        [receipt_at(0)],
        [receipt_at(0), receipt_at(1)],
        [receipt_at(1), receipt_at(2)],
    ):
        raw(spark, POS, receipts).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
    with settings(spark, {BATCH_SIZE_SETTING: "1"}):
        warehouse = deliver(monitors.stream_hourly_sales, POS)
    assert warehouse.version == 3
    assert values(warehouse.read(monitors.STORE_HOURS, "hour_start", "sale_count")) == [
        (BASE_TIME, 3)
    ]


def test_late_receipt_merges_two_sessions(deliver):
    def ingest_and_get_sessions(*receipts):
        warehouse = deliver(monitors.stream_register_slots, POS, *receipts)
        slots_df = warehouse.read(monitors.REGISTER_SLOTS)
        sessions = values(
            monitors.build_register_sessions(slots_df), "session_start", "session_end"
        )
        return [
            [(ts - BASE_TIME).total_seconds() / 60 for ts in session]
            for session in sessions
        ]

    assert ingest_and_get_sessions(
        receipt_at(0), receipt_at(30), receipt_at(45.25)
    ) == [[0, 0], [30, 30], [45.25, 45.25]]
    assert ingest_and_get_sessions(receipt_at(15)) == [[0, 30], [45.25, 45.25]]


@pytest.mark.parametrize(("valid_rows", "alert"), [(4, False), (3, True)])
def test_alerts_only_when_invalid_rate_exceeds_20_percent(spark, valid_rows, alert):
    rows = [
        order("W1", loaded_at=BASE_TIME, quantity=quantity)
        for quantity in [None, *[1] * valid_rows]
    ]
    rates_df = monitors.compute_fault_rates(
        conform_columns(raw(spark, WEB, rows), WEB), AS_OF
    )
    expected = [(BASE_TIME.replace(hour=hour), alert) for hour in range(4, 10)]
    assert values(rates_df, "window_start", "alert") == expected
