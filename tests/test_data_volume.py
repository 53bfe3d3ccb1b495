"""Test that large tables are built, merged and maintained without shuffling their rows."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallyhouse.maintenance.erasure import erase_dormant_customers
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans import gold, silver
from tallyhouse.plans.build import build_from_csv
from tallyhouse.plans.tables import CUSTOMERS, DAILY_MART, FACT, store_tables
from tallyhouse.quality.rules import CHECKS, summarize_checks
from tallyhouse.sources.csv_files import export_feed
from tallyhouse.sources.feeds import POS, WEB
from tests.support import (
    AS_OF,
    assert_tables_equal,
    make_feeds,
    order,
    raw,
    receipt,
    settings,
    measure_shuffle_bytes,
)

ORDER_COUNT = 10_000
PADDING_BYTES = 512
# Bytes written by a single shuffle of a quarter of the orders.
BYTE_BUDGET = ORDER_COUNT * PADDING_BYTES // 4


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Build synthetic feeds whose orders have a ``platform`` that resists shuffle compression."""
    row_id = F.col("id")
    web_dir = str(tmp_path_factory.mktemp("orders") / "web")
    padding = (
        F.sha2(F.concat(row_id, F.lit(f"-{n}")), 512)
        for n in range(PADDING_BYTES // 128)
    )
    is_one_time_customer = row_id.between(300, 314)
    overrides = {
        "order_id": F.concat(F.lit("W"), row_id % ORDER_COUNT),
        "order_date": F.date_add(F.lit(date(2025, 5, 30)), (row_id % 3).cast("int")),
        "customer_id": F.concat(
            F.lit("C"), F.when(is_one_time_customer, row_id).otherwise(row_id % 50)
        ),
        "platform": F.concat(*padding),
    }
    defaults = {
        field.name: F.lit(order("")[field.name]).cast(field.dataType)
        for field in WEB.schema
    }
    spark.range(ORDER_COUNT + 100).withColumns(defaults | overrides).drop(
        "id"
    ).write.parquet(web_dir)
    return {WEB: spark.read.parquet(web_dir), POS: raw(spark, POS, [receipt("R1")])}


def build_conformed_sales(feeds):
    return silver.conformed_sales(
        *(silver.build_silver_sales(feeds[f], f, AS_OF) for f in feeds)
    )


def make_empty_links(spark):
    return create_small_df(spark, [], "customer_id string, linked_id string")


def test_build_and_erasure_stay_within_shuffle_budget(spark, warehouse, feeds):
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: store_tables(warehouse, feeds, AS_OF))
        < BYTE_BUDGET
    )
    assert_tables_equal(
        warehouse.read(FACT), gold.fct_sales(build_conformed_sales(feeds))
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    def erase():
        erasure = erase_dormant_customers(
            warehouse, make_empty_links(spark), date(2025, 6, 1)
        )
        assert erasure.changed_rows[FACT] == 10

    assert measure_shuffle_bytes(spark, erase) < BYTE_BUDGET


def test_erasure_counts_changed_rows_in_stale_table(spark, warehouse):
    store_tables(
        warehouse, make_feeds(spark, order("W1"), order("W2"), order("W3")), AS_OF
    )
    dormant_receipt = receipt("R1", sale_datetime=datetime(2024, 1, 1))
    updated_feeds = make_feeds(spark, order("W1"), dormant_receipt)
    store_tables(warehouse, updated_feeds, AS_OF, [WEB.silver_table, POS.silver_table])
    changed_rows = erase_dormant_customers(
        warehouse, make_empty_links(spark), date(2025, 1, 1)
    ).changed_rows
    assert [
        changed_rows[name] for name in (WEB.silver_table, POS.silver_table, FACT)
    ] == [0, 1, 2]


def test_sales_keys_are_shuffled_only_if_duplicates_exist(spark, warehouse):
    def count_failures(df):
        return (
            summarize_checks(df, CHECKS[FACT][:1], warehouse.read)
            .first()
            .results[0]
            .failures
        )

    keys_df = spark.range(ORDER_COUNT).select(F.md5(F.hex("id")).alias("sales_key"))
    nulls_df = create_small_df(spark, [(None,), (None,)], "sales_key string")
    assert (
        measure_shuffle_bytes(spark, lambda: count_failures(keys_df.union(nulls_df)))
        < ORDER_COUNT * 20
    )
    assert (
        count_failures(keys_df.union(nulls_df)),
        count_failures(keys_df.union(keys_df)),
    ) == (0, ORDER_COUNT)


def test_csv_build_stays_within_shuffle_budget_and_parses_every_value(
    spark, warehouse, feeds
):
    csv_paths = {
        feed: export_feed(feeds[feed], feed, f"{warehouse.folder}-csv")
        for feed in feeds
    }
    assert (
        measure_shuffle_bytes(
            spark, lambda: build_from_csv(warehouse, csv_paths, AS_OF)
        )
        < BYTE_BUDGET
    )

    # Inject an unparseable price into a row that cleaning would drop anyway.
    malformed_row = order("W-broken", quantity=-1) | {"unit_price": "1e3"}
    lines = (
        ",".join(map(str, fields)) + "\n"
        for fields in (malformed_row, malformed_row.values())
    )
    Path(csv_paths[WEB], "broken.csv").write_text("".join(lines))
    with pytest.raises(PySparkException, match="unreadable"):
        build_from_csv(warehouse, csv_paths, AS_OF)
