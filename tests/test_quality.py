"""Tests for data quality checks, reconciliation, completeness, profiling and fault injection."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans import gold, silver
from tallyhouse.quality import completeness, faults, losses, profiles, queries, rules
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.sources.feeds import POS, WEB
from tests.support import (
    AS_OF,
    data_dir,
    make_feeds,
    order,
    raw,
    receipt,
    make_conformed_sales,
    values,
)


def test_warehouse_defines_39_checks():
    check_counts = Counter(
        check.name for checks in rules.CHECKS.values() for check in checks
    )
    assert check_counts == dict(
        not_null=25, accepted_values=7, unique=5, relationships=1, positive=1
    )


def test_each_check_type_counts_violations(spark):
    rows = [("a", 0), ("a", 1), ("a", -1), ("b", None), (None, 1), (None, 1), ("c", 1)]
    df = create_small_df(spark, rows, "code string, amount int")
    parent_df = create_small_df(spark, [["b"], ["b"], [None]], "code string")
    expected_failures = {
        rules.unique("code"): 1,
        rules.not_null("code"): 2,
        rules.accepted_values("code", "b"): 2,
        rules.relationships("code", "parent"): 4,
        rules.positive("amount"): 2,
    }
    summary = rules.summarize_checks(
        df, list(expected_failures), {"parent": parent_df}.get
    ).first()
    assert summary.rows_checked == 7
    assert [result.failures for result in summary.results] == list(
        expected_failures.values()
    )
    violations = [
        values(check.offenders(df, {"parent": parent_df}.get), "code")
        for check in expected_failures
    ]
    assert ["".join(code or "-" for (code,) in rows) for rows in violations] == [
        "aaa",
        "--",
        "aaac",
        "aaac",
        "aa",
    ]


def test_quarantine_stores_full_raw_rows_with_first_rejection_reason(spark, warehouse):
    invalid_order = order("W2", quantity=0, unit_price="0")
    feeds = make_feeds(
        spark,
        order("W1"),
        order("W1"),
        invalid_order,
        invalid_order,
        receipt("R1", country="XX"),
    )
    losses.quarantine_rejected_rows(warehouse, feeds, AS_OF)
    assert values(warehouse.read(losses.quarantine_table(WEB))) == [
        (*order("W1").values(), "duplicate"),
        (*invalid_order.values(), "bad_quantity"),
        (*invalid_order.values(), "duplicate"),
    ]
    assert warehouse.read(losses.quarantine_table(POS)).columns == [
        *POS.columns,
        "reason",
    ]


def test_reconciliation_fails_when_sale_is_missing_from_mart(spark):
    stale_mart_df = gold.daily_channel_performance(
        make_conformed_sales(spark, order("W1"))
    )
    with pytest.raises(DataQualityError, match="WEB 2025-06-01: -10.00"):
        losses.reconcile_revenue(
            make_feeds(spark, order("W1"), order("W2")), stale_mart_df, AS_OF
        )


def test_sequence_gaps_ignore_ids_not_matching_feed_format(spark):
    orders = map(
        order, ["WEB-0", "WEB-7", "WEB-7", "WEB-8", "WEB-010", "WEB-12", "web-9", None]
    )
    receipts = map(receipt, ["POS-1", "POS-3", "WEB-11", "POS-" + "9" * 30])
    versions_df = silver.union_feed_versions(make_feeds(spark, *orders, *receipts))
    assert values(completeness.find_sequence_gaps(versions_df)) == [
        ("POS", 2, 2, 1),
        ("WEB", 9, 11, 3),
    ]


def test_detects_outages_only_where_rows_are_expected(spark):
    def make_receipts(store, days, receipts_per_day):
        timestamps = [datetime(2025, 6, day, 9) for day in days] * receipts_per_day
        return [
            receipt("R1", store_location=store, sale_datetime=ts) for ts in timestamps
        ]

    receipts = [
        *make_receipts("interrupted", [*range(1, 10), *range(12, 29)], 20),
        *make_receipts("interrupted", [10, 10, 11], 1),
        *make_receipts("stopped", [*range(1, 27), 30], 5),
        *make_receipts("small", [1, 7, 28], 1),
    ]
    versions_df = silver.union_feed_versions(make_feeds(spark, *receipts))
    stores_df = create_small_df(
        spark, [["stopped"], ["unheard"]], "store_location string"
    )
    assert values(
        completeness.detect_outages(versions_df, stores_df, date(2025, 6, 29)).drop(
            "feed"
        )
    ) == [
        ("interrupted", date(2025, 6, 10), date(2025, 6, 11), 2, 3, 40.0, False),
        ("stopped", date(2025, 6, 27), date(2025, 6, 28), 2, 0, 10.0, True),
        ("unheard", date(2025, 6, 1), date(2025, 6, 28), 28, 0, None, True),
    ]


def test_sporadic_rows_do_not_mask_outages_in_large_extract(spark):
    feed_outages_df = queries.feed_outages(spark, data_dir("sf0.1")).filter(
        "store_location IS NULL"
    )
    outages = set(values(feed_outages_df, "feed", "first_day"))
    assert {("POS", date(2025, 1, 17)), ("WEB", date(2024, 8, 15))} <= outages
    assert len(outages) < 10


def test_empty_feed_profile_includes_every_column(spark):
    profile_df = profiles.profile_columns(raw(spark, WEB, []))
    assert values(profile_df) == [
        (name, 0, 0, 0, None, None, None) for name in sorted(WEB.columns)
    ]


def test_finds_heavy_hitter_at_threshold_among_unique_values(spark):
    row_id = F.col("id")
    key = F.when(row_id % 100 == 0, "enough").when(row_id < 199, "too few")
    df = spark.range(20_000, numPartitions=7).select(
        key.otherwise(F.hex(row_id)).alias("key")
    )
    assert values(profiles.find_heavy_hitters(df, ["key"])) == [("key", "enough", 200)]


@pytest.mark.parametrize(
    ("feed", "row", "inject", "kinds"),
    [
        (WEB, order, faults.inject_web_anomalies, 6),
        (POS, receipt, faults.inject_pos_anomalies, 5),
    ],
)
def test_cleaning_removes_injected_faults(spark, feed, row, inject, kinds):
    as_of = datetime(2030, 1, 1)
    clean_df = raw(spark, feed, [row(f"id{i}") for i in range(2000)])
    corrupted_df = inject(clean_df, as_of, rate=0.3)
    fault_counts = Counter(fault for (fault,) in values(corrupted_df, "fault"))
    assert len(fault_counts) == kinds + 1
    assert fault_counts[None] == pytest.approx(1400, abs=60)
    retained_duplicate_count = 1
    expected_count = (
        fault_counts[None] + fault_counts["null_customer"] + retained_duplicate_count
    )
    assert (
        silver.build_silver_sales(corrupted_df, feed, as_of).count() == expected_count
    )
    assert set(values(inject(clean_df, as_of, rate=0), "fault")) == {(None,)}
