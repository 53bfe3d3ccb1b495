"""Tests for catalog registration, compaction and erasure, including their effect on data files."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli.main import main
from tallyhouse.maintenance import queries, sql
from tallyhouse.maintenance.compaction import compact_warehouse, get_storage_usage
from tallyhouse.maintenance.erasure import erase_dormant_customers
from tallyhouse.maintenance.names import attach_warehouse, publish_names
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans.build import build_from_csv
from tallyhouse.plans.silver import union_feed_versions
from tallyhouse.plans.tables import (
    CONFORMED_SALES,
    DAILY_MART,
    FACT,
    MODELS,
    store_tables,
)
from tallyhouse.sources.csv_files import export_feed
from tallyhouse.sources.tables import Layout
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse
from tests.support import AS_OF, assert_tables_equal, make_feeds, order, receipt, values

CUTOFF, EVE = date(2025, 1, 1), date(2024, 12, 31)

# These customers and their identity links are synthetic test data.
SALES = [
    order("dormant", order_date=EVE, customer_id="GONE-1", customer_name="GONE Smith"),
    order("guest", order_date=EVE, customer_id=None, customer_name="GONE Jones"),
    order("new guest", customer_id=None, customer_name="Gus"),
    order("returns", order_date=EVE, customer_id="C1"),
    order("on the cutoff", order_date=CUTOFF, customer_id="C1"),
    order("linked", order_date=EVE, customer_id="C2"),
    receipt("by a later card", loyalty_card_no="M2"),
    receipt(
        "old card",
        sale_datetime=datetime(2024, 12, 31, 23, 59),
        loyalty_card_no="GONE-2",
    ),
    receipt("walk-in", loyalty_card_no=None),
]
LINKS = [
    ("C2", "M1"),
    ("M2", "M1"),
    ("GONE-2", "WALK-IN"),
    ("C1", "CUST-GUEST"),
    (None, "GONE-1"),
]


@pytest.fixture
def links(spark):
    return create_small_df(spark, LINKS, "customer_id string, linked_id string")


def data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def contains_erased_data(directory):
    return any(
        "GONE" in str(pq.ParquetFile(f).read().to_pylist())
        for f in data_files(directory)
    )


def test_erasure_removes_pii_and_preserves_all_sales(
    spark, warehouse, links, as_at_scale
):
    store_tables(warehouse, make_feeds(spark, *SALES), AS_OF)
    schemas = {name: warehouse.read(name).dtypes for name in MODELS}
    assert contains_erased_data(warehouse.folder)

    result = erase_dormant_customers(warehouse, links, CUTOFF)
    assert values(
        warehouse.read(CONFORMED_SALES), "order_id", "customer_id", "customer_name"
    ) == [
        ("by a later card", "M2", "In-Store Customer"),
        ("dormant", "CUST-GUEST", None),
        ("guest", "CUST-GUEST", None),
        ("linked", "C2", "Ann"),
        ("new guest", "CUST-GUEST", "Gus"),
        ("old card", "WALK-IN", "In-Store Customer"),
        ("on the cutoff", "C1", "Ann"),
        ("returns", "C1", "Ann"),
        ("walk-in", "WALK-IN", "In-Store Customer"),
    ]
    assert result == (dict(zip(MODELS, [2, 1, 3, 4, 0, 2, 1])), [])
    assert {name: warehouse.read(name).dtypes for name in MODELS} == schemas
    assert not contains_erased_data(warehouse.folder)

    files_before_rerun = data_files(warehouse.folder)
    assert erase_dormant_customers(warehouse, links, CUTOFF) == (
        dict.fromkeys(MODELS, 0),
        [],
    )
    assert data_files(warehouse.folder) == files_before_rerun


def test_erasure_fails_until_files_from_previous_runs_are_deleted(
    spark, warehouse, links, tmp_path, capsys
):
    store_tables(warehouse, make_feeds(spark, *SALES), AS_OF)
    copy_dir = str(shutil.copytree(warehouse.folder, tmp_path / "inherited"))
    existing_files = data_files(copy_dir)
    links.write.parquet(str(tmp_path / "links"))
    options = [
        "--warehouse",
        copy_dir,
        "--links",
        str(tmp_path / "links"),
        "--cutoff",
        str(CUTOFF),
    ]

    assert main(["erase-dormant", *options]) == 1
    assert "unused-folders" in capsys.readouterr().err
    assert existing_files < data_files(copy_dir)
    for unused_dir in Warehouse(spark, copy_dir).unused_folders():
        shutil.rmtree(unused_dir)
    assert main(["erase-dormant", *options]) == 0
    assert not contains_erased_data(copy_dir)


@pytest.mark.parametrize(("layout", "files"), [(None, 1), (Layout("id % 2"), 2)])
def test_compaction_merges_small_files_and_is_idempotent(
    spark, warehouse, tmp_path, layout, files
):
    df = spark.range(40, numPartitions=5)
    warehouse.commit(
        {"numbers": warehouse.stage("numbers", df, layout, clustered=True)}
    )
    warehouse_copy = Warehouse(
        spark, shutil.copytree(warehouse.folder, tmp_path / "inherited")
    )

    assert compact_warehouse(warehouse) == []
    assert values(get_storage_usage(warehouse, ["numbers"])) == [("numbers", files, 40)]
    files_before_rerun = data_files(warehouse.folder)
    compact_warehouse(warehouse)
    assert data_files(warehouse.folder) == files_before_rerun

    assert len(compact_warehouse(warehouse_copy)) == 1
    assert values(get_storage_usage(warehouse_copy, ["numbers"])) == [
        ("numbers", 6 * files, 80)
    ]
    assert_tables_equal(warehouse_copy.read("numbers"), df)


def test_attach_warehouse_restores_catalog_from_directory(spark, warehouse, tmp_path):
    def export_and_build(export_name, *rows):
        feeds = make_feeds(spark, *rows).items()
        paths = {
            feed: export_feed(raw_df, feed, str(tmp_path / export_name))
            for feed, raw_df in feeds
        }
        build_from_csv(warehouse, paths, AS_OF)

    export_and_build("first", order("W1"))
    reader_session = spark.newSession()
    with pytest.raises(NotBuiltError):
        attach_warehouse(reader_session, warehouse.folder)
    publish_names(warehouse, "shop")
    spark.sql("DROP DATABASE shop CASCADE")
    export_and_build("second", order("W2", unit_price="0.004"), receipt("R2", qty=3))
    spark.sql("DROP DATABASE shop CASCADE")

    attach_warehouse(reader_session, warehouse.folder)
    assert Warehouse(spark, warehouse.folder).version == warehouse.version
    assert values(reader_session.table("bronze_pos"), "receipt_no") == [("R2",)]
    assert values(reader_session.table(FACT), "order_id") == [("R2",), ("W2",)]
    assert values(reader_session.table(DAILY_MART), "total_revenue") == [(10,)]
