"""Tests for report sort order, filtering and output files."""

import pytest

from tallyhouse.plans.extract import Extract
from tallyhouse.plans.tables import DAILY_MART, PRODUCTS, store_tables
from tallyhouse.reports import panels, publish
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse
from tests.support import AS_OF, data_dir


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("gold")))
    store_tables(
        warehouse,
        Extract(spark, data_dir("sf0.001")).feeds(),
        AS_OF,
        publish.GOLD_TABLES,
    )
    return warehouse


def group_by_series(points_df):
    series = {}
    for point in points_df.collect():
        series.setdefault(point[0], []).append(point)
    return series


def assert_sorted(rows, column, falling=False):
    actual = [row[column] for row in rows]
    assert len(set(actual)) > 1
    assert actual == sorted(actual, reverse=falling)


def test_dashboard_filters_apply_only_to_kpi_and_trend_panels(built):
    unfiltered = group_by_series(publish.build_dashboard(built))
    filtered = group_by_series(publish.build_dashboard(built, "POS", "DE"))
    changed = [panel for panel in unfiltered if unfiltered[panel] != filtered[panel]]
    assert changed == ["kpi", "trend"]
    assert {(point.sales_channel, point.label) for point in filtered["trend"]} == {
        ("POS", "DE")
    }
    assert filtered["kpi"][0].revenue == sum(
        point.revenue for point in filtered["trend"]
    )


def test_dashboard_panel_rows_are_in_display_order(built):
    series = group_by_series(publish.build_dashboard(built))
    assert_sorted(series["trend"], "order_date")
    for panel in ("category", "country", "top_product"):
        assert_sorted(series[panel], "revenue", falling=True)
    assert [option.label for option in series["channel_option"]] == [
        "All",
        "POS",
        "WEB",
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_individual_reports_are_sorted(built):
    daily_df = built.read(DAILY_MART)
    products_df = built.read(PRODUCTS)
    for trend_df in (
        panels.revenue_series(daily_df),
        panels.daily_revenue_trend(daily_df),
    ):
        assert_sorted(trend_df.collect(), "order_date")
    for report in (
        panels.category_summary,
        panels.product_ranking,
        panels.top_products,
    ):
        assert_sorted(report(products_df).collect(), "total_revenue", falling=True)
    assert_sorted(
        panels.country_revenue(daily_df).collect(), "total_revenue", falling=True
    )


def test_missing_gold_table_error_includes_table_name(warehouse):
    with pytest.raises(NotBuiltError, match=DAILY_MART):
        publish.build_dashboard(warehouse)


def test_static_report_is_idempotent_and_has_consistent_totals(spark, built, tmp_path):
    first, second = (
        group_by_series(publish.publish_static_report(built, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    assert Warehouse(spark, str(tmp_path)).table_names == [
        "category",
        "country",
        "tier",
        "trend",
    ]
    totals = {
        sum(point.revenue for point in first[chart])
        for chart in first
        if chart != "tier"
    }
    assert len(totals) == 1
    assert_sorted(first["trend"], "order_date")
    assert_sorted(first["country"], "revenue", falling=True)
