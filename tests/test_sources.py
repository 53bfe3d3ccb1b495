"""Tests for CSV input and output, warehouse commits, and scratch storage."""

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans.ingest import ingest_feed, quarantine_table_name
from tallyhouse.sources.csv_files import export_feed, read_feed, stream_feed
from tallyhouse.sources.csv_lines import read_lines
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.layouts import by_period
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Layout
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse
from tests.support import (
    AS_OF,
    assert_tables_equal,
    order,
    raw,
    receipt,
    settings,
    values,
)

JOB_FAILURE = (Py4JJavaError, PySparkException)
HEADER = ",".join(WEB.columns)
RECORD = "W1,2025-06-02,C1,Ann,US,P1,Books,1,10.00,Wallet,Completed,Browser"


def streamed(spark, folder):
    rows = []
    writer = stream_feed(spark, WEB, folder).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    ).start().awaitTermination()
    return rows


def loaded(spark, folder):
    return read_feed(spark, WEB, folder).collect()


def test_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic edge cases that CSV writers and readers often corrupt.
    texts = [
        " x ",
        "\t",
        '"',
        '""',
        'a\\"',
        "\\",
        "a\r\nb",
        "\r",
        "\n",
        ",",
        "#a",
        "null",
        "ｷ\0",
    ]
    rows = [order(text, customer_name=text, platform=text) for text in texts]
    orders_df = raw(spark, WEB, [*rows, rows[0], dict.fromkeys(WEB.columns)])
    assert_tables_equal(
        read_feed(spark, WEB, export_feed(orders_df, WEB, str(tmp_path))), orders_df
    )


def test_export_overwrites_previous_export_with_plain_text(spark, tmp_path):
    export_feed(raw(spark, POS, [receipt("old")]), POS, str(tmp_path))
    latest = receipt(
        "R1", sale_datetime=datetime(2025, 3, 9, 2, 30, 1, 999), loyalty_card_no=""
    )
    (file,) = Path(export_feed(raw(spark, POS, [latest]), POS, str(tmp_path))).glob(
        "*.csv"
    )
    assert file.read_text().splitlines() == [
        ",".join(POS.columns),
        "R1,2025-03-09 02:30:01,,S1,US,P1,Reading,1,10.0000,Cash,TILL-1,STAFF-1",
    ]


def test_failed_or_in_place_export_preserves_existing_data(spark, tmp_path):
    folder = export_feed(raw(spark, WEB, [order("W1")]), WEB, str(tmp_path))
    failing_df = read_feed(spark, WEB, folder).withColumn(
        "quantity", F.col("order_id").cast("int")
    )
    with pytest.raises(JOB_FAILURE):
        export_feed(failing_df, WEB, str(tmp_path))
    export_feed(
        read_feed(spark, WEB, folder).withColumn("quantity", F.lit(2)),
        WEB,
        str(tmp_path),
    )
    assert values(read_feed(spark, WEB, folder), "order_id", "quantity") == [("W1", 2)]


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "web.csv").write_bytes(f"\ufeff{HEADER}\r\n{RECORD}\r\n".encode())
    assert_tables_equal(
        read_feed(spark, WEB, str(tmp_path)), raw(spark, WEB, [order("W1")])
    )


# Each case deliberately corrupts a valid file.
@pytest.mark.parametrize(
    ("good", "bad"),
    [
        ("product_id,category", "category,product_id"),
        ("unit_price", "price"),
        (",1,", ",two,"),
        ("10.00", '"12,50"'),
        ("2025-06-02", "2025-06-31"),
        ("Browser", "Browser,again"),
        (",Completed,Browser", ""),
        (HEADER, HEADER.upper()),
        ("order_id", '\ufeff"Order_ID"'),
        ("10.00", "1e3"),
        ("10.00", "1.00495"),
        ("Browser", '"Browser'),
        ("Browser\n", f'"Browser\n{RECORD}\n{RECORD}'),
        ("Browser", f'"Browser\n{RECORD}'.replace("Ann", '"Ann"')),
    ],
)
@pytest.mark.parametrize("load", [loaded, streamed])
def test_load_fails_on_invalid_header_or_value(spark, tmp_path, load, good, bad):
    (tmp_path / "web.csv").write_text(f"{HEADER}\n{RECORD}\n".replace(good, bad))
    with pytest.raises(JOB_FAILURE, match="web.csv"):
        load(spark, str(tmp_path))


@pytest.mark.parametrize("load", [loaded, streamed])
def test_reads_quoted_multiline_fields(spark, tmp_path, load):
    orders_df = raw(
        spark, WEB, [order("W1", customer_name=f"A\n{RECORD}\n", platform='"a"\nb')]
    )
    assert (
        load(spark, export_feed(orders_df, WEB, str(tmp_path))) == orders_df.collect()
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "web/day 1/a+b%.csv": [f"line {n}" for n in range(500)],
        "pos/é.csv": ["x", "", "y"],
    }
    for name, lines in files.items():
        (tmp_path / "the drop" / name).parent.mkdir(parents=True)
        (tmp_path / "the drop" / name).write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = read_lines(spark, str(tmp_path / "the drop")).collect()
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    assert sorted(actual) == sorted(expected)


def test_ingest_quarantines_malformed_lines_with_reason(spark, warehouse):
    # Deliberately malformed lines, mapped to their expected quarantine reasons.
    reasons = {
        "": "blank_line",
        HEADER: "repeated_header",
        RECORD.replace("Ann", '"Ann'): "bad_quoting",
        RECORD + ",again": "wrong_field_count",
        RECORD.replace("06-02", "02-30"): "bad_order_date",
        RECORD.replace(",1,", ",1.5,"): "bad_quantity",
        RECORD.replace("10.00", "n/a"): "bad_unit_price",
    }
    rows = [
        ("web/a.csv", *line) for line in enumerate([HEADER, RECORD, *reasons], start=1)
    ]
    lines_df = create_small_df(
        spark,
        [*rows, ("web/b.csv", 1, RECORD)],
        "file_name string, line_no long, line string",
    )
    for _ in range(2):
        ingest_feed(warehouse, lines_df, WEB, AS_OF)
    assert values(spark.table(WEB.bronze_view), "file_name", "line_no") == [
        ("web/a.csv", 2)
    ]
    quarantined = values(warehouse.read(quarantine_table_name(WEB)), "line", "reason")
    assert quarantined == sorted([*reasons.items(), (RECORD, "refused_file")])


def test_readers_see_only_committed_tables(spark, warehouse):
    staged = warehouse.stage("numbers", spark.range(2))
    with pytest.raises(NotBuiltError, match="numbers"):
        Warehouse(spark, warehouse.folder).read("numbers")
    warehouse.commit({"numbers": staged}, {"why": "first"})
    reopened = Warehouse(spark, warehouse.folder)
    assert (values(reopened.read("numbers")), reopened.notes) == (
        [(0,), (1,)],
        {"why": "first"},
    )


def test_publish_all_is_atomic_on_write_failure(spark, warehouse):
    warehouse.publish("a", spark.range(1))
    failing_df = spark.range(3).select((1 / (F.col("id") - 2)).alias("id"))
    with pytest.raises(JOB_FAILURE):
        warehouse.publish_all({"a": spark.range(5), "b": failing_df})
    reopened = Warehouse(spark, warehouse.folder)
    assert (reopened.table_names, values(reopened.read("a"))) == (["a"], [(0,)])


def test_reader_keeps_snapshot_after_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.publish("numbers", spark.range(2))
    old_folders = warehouse.table("numbers").folders()
    assert (
        warehouse.publish("numbers", spark.range(3)).count(),
        snapshot_df.count(),
    ) == (3, 2)
    assert warehouse.unused_folders() == old_folders


def test_stale_writer_cannot_overwrite_newer_commit(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.folder)
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_writer.publish("numbers", spark.range(3))


def test_supports_arbitrary_partition_values(spark, warehouse):
    df = create_small_df(
        spark, [["a/b=c"], ["50%"], ["a b"], [""], [None]], "label string"
    )
    table = warehouse.stage("labels", df, Layout("label"))
    assert table.labels_of(df) == set(table.partitions)
    assert_tables_equal(table.read(), df)
    warehouse.commit({"labels": table.without(["50%"])})
    assert warehouse.unused_folders() == table.folders(["50%"])


def test_single_day_read_prunes_to_one_partition(spark, warehouse):
    days = [
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(2025, 2, 9),
        date(2025, 3, 1),
        None,
    ]
    orders_df = raw(spark, WEB, [order("W1", order_date=day) for day in days])
    warehouse.publish("orders", orders_df, by_period(spark, "order_date"))
    one_day_df = warehouse.read("orders", "order_date", days=(days[2], days[2]))
    assert values(one_day_df) == [(days[2],)]
    assert {Path(file).parent.name for file in one_day_df.inputFiles()} == {
        "part=2025-02-01"
    }
    assert warehouse.read("orders", days=(date(2024, 1, 1), days[1])).count() == 2


def test_repeated_appends_trigger_partition_compaction(spark, warehouse):
    table = warehouse.stage("numbers", spark.range(1, numPartitions=1))
    for number in range(1, 18):
        table = table.append(spark.range(number, number + 1, numPartitions=1))
    assert len(table.folders()) == 2
    assert_tables_equal(table.read(), spark.range(18))


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.checkpoint(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
