"""Test the CLI commands end to end, from input files to exit status and output."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse.cli import commands
from tallyhouse.cli.analyses import ANALYSES
from tallyhouse.cli.main import main
from tallyhouse.plans.tables import DAILY_MART, FACT
from tallyhouse.sources.csv_files import export_feed, read_feed
from tallyhouse.sources.feeds import POS, WEB
from tallyhouse.sources.warehouse import Warehouse
from tests.support import AS_OF, data_dir, make_feeds, order, receipt, values

AS_OF_ARGS = ["--as-of", str(AS_OF)]


def write_csv_feeds(spark, output_dir, *rows):
    web_path, pos_path = (
        export_feed(raw_df, feed, str(output_dir))
        for feed, raw_df in make_feeds(spark, *rows).items()
    )
    return ["--web", web_path, "--pos", pos_path]


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from a shared extract's CSV export; return its path and the feed args."""
    base_dir = tmp_path_factory.mktemp("cli")
    source_dir = data_dir("sf0.001")
    source_args = [
        f"{source_dir}/raw_web_sales.parquet",
        "--pos",
        f"{source_dir}/raw_pos_sales.parquet",
    ]
    assert main(["export", "--web", *source_args, "--out", str(base_dir)]) == 0
    feed_args = [
        "--web",
        f"{base_dir}/raw_web_sales",
        "--pos",
        f"{base_dir}/raw_pos_sales",
    ]
    assert (
        main(["build", *feed_args, "--warehouse", f"{base_dir}/warehouse", *AS_OF_ARGS])
        == 0
    )
    stream_args = [
        "stream",
        "--job",
        "registers",
        *feed_args,
        "--warehouse",
        f"{base_dir}/warehouse",
    ]
    assert main([*stream_args, *AS_OF_ARGS]) == 0
    return f"{base_dir}/warehouse", feed_args


def test_valid_warehouse_passes_checks_unmodified(spark, built, capsys):
    warehouse_dir, _ = built
    version = Warehouse(spark, warehouse_dir).version
    assert main(["check", "--warehouse", warehouse_dir]) == 0
    assert [check["passed"] for check in read_json_output(capsys)] == [True] * 39
    assert Warehouse(spark, warehouse_dir).version == version


def test_dashboard_report_and_reconciliation_agree_on_revenue(
    spark, built, capsys, tmp_path
):
    warehouse_dir, feed_args = built
    assert main(["dashboard", "--warehouse", warehouse_dir, "--channel", "POS"]) == 0
    revenue = float(read_json_output(capsys)[0]["revenue"])
    assert (
        main(["reconcile", *feed_args, "--warehouse", warehouse_dir, *AS_OF_ARGS]) == 0
    )
    monthly_revenue = [
        float(month["mart_revenue"])
        for month in read_json_output(capsys)
        if month["feed"] == "POS"
    ]
    assert main(["report", "--warehouse", warehouse_dir, "--out", str(tmp_path)]) == 0
    trend = (
        Warehouse(spark, str(tmp_path)).read("trend").filter("label = 'POS'").collect()
    )
    assert (
        sum(monthly_revenue)
        == pytest.approx(revenue)
        == float(sum(day.revenue for day in trend))
    )


def test_registered_tables_persist_across_sessions_and_reflect_rebuilds(
    spark, warehouse, tmp_path, capsys
):
    warehouse_args = ["--warehouse", warehouse.folder]
    assert (
        main(
            [
                "build",
                *write_csv_feeds(spark, tmp_path / "old", order("W1")),
                *warehouse_args,
                *AS_OF_ARGS,
            ]
        )
        == 0
    )
    assert main(["register", *warehouse_args, "--database", "retail"]) == 0
    feed_args = write_csv_feeds(
        spark, tmp_path / "new files", order("W2"), receipt("R2")
    )
    assert main(["build", *feed_args, *warehouse_args, *AS_OF_ARGS]) == 0

    new_session = spark.newSession()
    june_df = new_session.sql(
        f"SELECT order_id FROM retail.{FACT} WHERE part = DATE '2025-06-01'"
    )
    assert values(june_df) == [("R2",), ("W2",)]
    assert values(new_session.table(f"retail.{WEB.bronze_view}"), "order_id") == [
        ("W2",)
    ]
    capsys.readouterr()
    june_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*part.* = 2025-06-01", capsys.readouterr().out
    )
    commands.query(
        new_session, warehouse.folder, f"SELECT receipt_no FROM {POS.bronze_view}"
    )
    assert read_json_output(capsys) == [{"receipt_no": "R2"}]


def test_failures_return_nonzero_exit_status(spark, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.folder]
    assert main(["dashboard", *warehouse_args]) == 1
    assert f"{DAILY_MART} has not been built" in capsys.readouterr().err

    feed_args = write_csv_feeds(
        spark, tmp_path, order("W1", unit_price="0.004"), receipt("R1")
    )
    for command in ("build", "resume"):
        assert main([command, *feed_args, *warehouse_args]) == 1
        assert f"{FACT} failed, {DAILY_MART} skipped" in capsys.readouterr().err
    output_dir = str(tmp_path / "findings")
    assert (
        main(
            [
                "check",
                *warehouse_args,
                "--only",
                FACT,
                WEB.silver_table,
                "--out",
                output_dir,
            ]
        )
        == 1
    )
    assert "1 of 17 checks failed" in capsys.readouterr().err
    failed_rows = values(Warehouse(spark, output_dir).read("failed_check_rows"))
    assert failed_rows == [(FACT, "total_amount", "positive", "WEB/W1", "0.00")]


def test_unreadable_feed_fails_build_and_reports_file_name(
    spark, warehouse, tmp_path, capsys
):
    (tmp_path / "wrong.csv").write_text("order_id,oops\n1,2\n")
    _, _, *pos_args = write_csv_feeds(spark, tmp_path, receipt("R1"))
    web_args = ["--web", str(tmp_path / "wrong.csv")]
    assert main(["build", *web_args, *pos_args, "--warehouse", warehouse.folder]) == 1
    message = capsys.readouterr().err
    assert "wrong.csv" in message and "CSV header" in message
    assert Warehouse(spark, warehouse.folder).table_names == [POS.silver_table]


def test_file_drop_is_audited_ingested_built_and_queried(
    spark, warehouse, tmp_path, capsys
):
    for feed, raw_df in make_feeds(spark, order("W1"), receipt("R1")).items():
        export_feed(raw_df, feed, f"{tmp_path}/drop/{feed.name}")
    (tmp_path / "drop" / "web" / "stray.csv").write_text("not a feed\n")
    drop_args = ["--drop", f"{tmp_path}/drop"]
    assert main(["audit-drop", *drop_args]) == 0
    assert [file["verdict"] for file in read_json_output(capsys)] == [
        "clean",
        "clean",
        "refused",
    ]
    assert main(["ingest", *drop_args, "--warehouse", warehouse.folder]) == 0
    assert values(
        Warehouse(spark, warehouse.folder).read(POS.raw_table, "receipt_no")
    ) == [("R1",)]

    assert main(["build", "--warehouse", warehouse.folder]) == 0
    sql = f"SELECT count(*) AS sales FROM {FACT} JOIN dim_customers USING (customer_id)"
    assert main(["query", "--warehouse", warehouse.folder, "--sql", sql]) == 0
    assert read_json_output(capsys)[-1] == {"sales": 2}


def test_command_cleans_up_scratch_directories(spark, built):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    assert main(["analyze", "--name", "product_ranking", "--warehouse", built[0]]) == 0
    assert set(checkpoint_dir.iterdir()) <= before
    assert not Warehouse(spark, built[0]).read("product_ranking").isEmpty()


def test_faults_are_injected_at_per_feed_rates(spark, tmp_path):
    feed_args = write_csv_feeds(spark, tmp_path / "clean", order("W1"), receipt("R1"))
    rate_args = ["--web-rate", "1", "--pos-rate", "0"]
    assert main(["inject-faults", *feed_args, *rate_args, "--out", str(tmp_path)]) == 0
    (web_row,), (pos_row,) = (
        values(read_feed(spark, f, f"{tmp_path}/{f.raw_table}")) for f in (WEB, POS)
    )
    assert web_row != tuple(order("W1").values())
    assert pos_row == tuple(receipt("R1").values())


def test_batches_are_merged_and_can_be_backfilled(spark, warehouse, tmp_path, capsys):
    def read_units_sold():
        return values(
            Warehouse(spark, warehouse.folder).read(DAILY_MART, "total_units_sold")
        )

    warehouse_args = ["--warehouse", warehouse.folder]
    history_args = write_csv_feeds(
        spark, tmp_path / "history", order("W1"), order("W2", quantity=0)
    )
    update_args = write_csv_feeds(spark, tmp_path / "news", order("W1", quantity=4))
    assert main(["merge", *history_args, *warehouse_args, "--history"]) == 0
    assert (
        main(
            [
                "merge",
                *update_args,
                *warehouse_args,
                "--loaded-at",
                str(AS_OF),
                "--tables",
                DAILY_MART,
            ]
        )
        == 0
    )
    assert read_units_sold() == [(4,)]
    date_range_args = ["--first", "2025-06-02", "--last", "2025-06-02"]
    assert main(["backfill", *history_args, *warehouse_args, *date_range_args]) == 0
    assert read_units_sold() == [(1,)]

    assert main(["unused-folders", *warehouse_args]) == 0
    assert capsys.readouterr().out.count(DAILY_MART) == 2
    assert (
        main(["snapshot", *warehouse_args])
        == main(["quarantine", *history_args, *warehouse_args])
        == 0
    )
    reopened = Warehouse(spark, warehouse.folder)
    assert reopened.read("dim_products_history").count() == 1
    assert reopened.read("rejected_web_sales").count() == 1


def test_csv_stream_updates_fact_table_and_change_feed(
    spark, warehouse, tmp_path, capsys
):
    def stream_batch(batch_id, *rows):
        for feed, raw_df in make_feeds(spark, *rows).items():
            export_feed(raw_df, feed, f"{tmp_path}/{feed.name}/{batch_id}")
        feed_args = ["--web", f"{tmp_path}/web", "--pos", f"{tmp_path}/pos"]
        assert (
            main(
                [
                    "stream",
                    "--job",
                    "gold",
                    *feed_args,
                    *warehouse_args,
                    "--tables",
                    FACT,
                ]
            )
            == 0
        )

    warehouse_args = ["--warehouse", warehouse.folder]
    stream_batch(1, order("W1"), receipt("R1"))
    assert main(["describe", *warehouse_args]) == 0
    fact_metadata = next(
        table for table in read_json_output(capsys) if table["table"] == FACT
    )
    assert values(spark.read.parquet(*fact_metadata["folders"]), "order_id") == [
        ("R1",),
        ("W1",),
    ]

    stream_batch(2, order("W1", quantity=3))
    output_dir = str(tmp_path / "changes")
    assert (
        main(
            [
                "changes",
                *warehouse_args,
                "--since",
                str(fact_metadata["version"]),
                "--out",
                output_dir,
            ]
        )
        == 0
    )
    assert read_json_output(capsys) == [{"version": 2, "changes": 1}]
    changes = values(
        Warehouse(spark, output_dir).read("fct_sales_changes"),
        "order_id",
        "changed_columns",
    )
    assert changes == [("W1", "quantity,total_amount")]
    assert main(["changes", *warehouse_args, "--since", "9", "--out", output_dir]) == 1


def test_all_analyses_run_concurrently_on_stored_warehouse(spark, built, tmp_path):
    # The smallest extract has too few receipts per day for a feed outage to be detectable.
    def has_rows(name):
        extract_dir = data_dir("sf0.01" if name == "feed_outages" else "sf0.001")
        commands.analyze(
            spark, name, built[0], f"{tmp_path}/{name}", AS_OF, extract_dir
        )
        return not Warehouse(spark, f"{tmp_path}/{name}").read(name).isEmpty()

    with ThreadPoolExecutor(4) as pool:
        assert dict(zip(ANALYSES, pool.map(has_rows, ANALYSES))) == dict.fromkeys(
            ANALYSES, True
        )
