"""Test the full refresh: gating on quality checks, retaining previous tables, and resuming."""

from datetime import date

import pytest

from tallyhouse.plans.build import build_warehouse, resume_build, compute_stored_totals
from tallyhouse.plans.tables import CONFORMED_SALES, DAILY_MART, FACT, MODELS, PRODUCTS
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse
from tests.support import AS_OF, make_feeds, order, receipt, values

VALID_ROWS = [
    order("W1"),
    order("W2", order_date=date(2025, 7, 1)),
    receipt("R1", qty=2),
]


def non_passing_statuses(outcomes):
    return {name: status for name, status, *_ in outcomes if status != "passed"}


def test_failed_table_is_stored_but_downstream_tables_keep_previous_rows(
    spark, warehouse
):
    first_run = build_warehouse(warehouse, make_feeds(spark, *VALID_ROWS), AS_OF)
    assert non_passing_statuses(first_run) == {}
    assert [outcome.revenue for outcome in first_run] == [10, 20, 30, 30, 30, 30, 30]
    assert spark.table(WEB.bronze_view).count() == 2

    invalid_order = order("W3", unit_price="0.004", product_id="P9", category=None)
    second_run = build_warehouse(
        warehouse, make_feeds(spark, *VALID_ROWS, order("W4"), invalid_order), AS_OF
    )
    assert non_passing_statuses(second_run) == {
        PRODUCTS: "failed",
        FACT: "failed",
        DAILY_MART: "skipped",
    }
    revenue = dict(values(compute_stored_totals(warehouse), "table_name", "revenue"))
    assert (revenue[FACT], revenue[PRODUCTS], revenue[DAILY_MART]) == (40, 40, 30)


def test_failed_feed_skips_all_downstream_tables(spark, warehouse):
    outcomes = build_warehouse(
        warehouse, make_feeds(spark, order(None), receipt("R1")), AS_OF
    )
    assert [outcome.status for outcome in outcomes] == [
        "failed",
        "passed",
        *["skipped"] * 5,
    ]
    assert warehouse.table_names == [POS.silver_table, WEB.silver_table]


def test_build_interrupted_before_commit_resumes_with_original_as_of(
    spark, warehouse, monkeypatch
):
    original_commit = warehouse.commit

    def fail_on_conformed_sales(tables, notes):
        if CONFORMED_SALES in tables:
            raise ConnectionError("storage went away")
        original_commit(tables, notes)

    monkeypatch.setattr(warehouse, "commit", fail_on_conformed_sales)
    with pytest.raises(ConnectionError):
        build_warehouse(warehouse, make_feeds(spark, *VALID_ROWS), AS_OF)

    reopened = Warehouse(spark, warehouse.folder)
    assert CONFORMED_SALES not in reopened
    committed_dirs = reopened.table(WEB.silver_table).folders()
    outcomes = resume_build(reopened, make_feeds(spark, *VALID_ROWS))
    assert [outcome.attempt for outcome in outcomes] == [1, 1, 2, 2, 2, 2, 2]
    assert reopened.table(WEB.silver_table).folders() == committed_dirs
    assert reopened.table_names == sorted(MODELS)
    assert values(reopened.read(FACT), "order_id") == [("R1",), ("W1",)]


def test_resume_raises_without_previous_build(spark, warehouse):
    with pytest.raises(NotBuiltError):
        resume_build(warehouse, make_feeds(spark))
