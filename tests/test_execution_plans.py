"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date
from itertools import pairwise

import pytest

from tallyhouse.incremental.backfill import get_sales_between
from tallyhouse.plans import gold
from tallyhouse.plans.extract import Extract
from tallyhouse.plans.tables import DAILY_MART
from tallyhouse.quality.checks import check_unique
from tallyhouse.reports import panels
from tallyhouse.sources.feeds import FEEDS, WEB
from tests.support import AS_OF, data_dir


@pytest.fixture
def extract(spark):
    return Extract(spark, data_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_duplicate_orders_are_dropped_before_single_shuffle(extract, plan_of):
    operators = steps(plan_of(extract.silver(WEB)))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("dimension", [Extract.customers, Extract.products])
def test_dimensions_shuffle_unaggregated_sales_only_to_deduplicate(
    extract, plan_of, dimension
):
    operators = steps(plan_of(dimension(extract)))
    shuffle_inputs = [
        op for op, next_op in pairwise(operators) if next_op == "Exchange"
    ]
    assert shuffle_inputs[:2] == ["WindowGroupLimit"] * 2
    assert all(op.endswith("Aggregate") for op in shuffle_inputs[2:])


def measure_max_shuffle_rows(df):
    """Run a query and return the number of rows written by its largest shuffle."""

    def get_max_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_rows(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        child_counts = (
            get_max_rows(node.children().apply(n))
            for n in range(node.children().size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    df.collect()
    return get_max_rows(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("dimension", [gold.dim_customers, gold.dim_products])
def test_dimensions_from_stored_sales_shuffle_only_aggregates(
    spark, warehouse, dimension
):
    sales_df = warehouse.publish(
        "sales", Extract(spark, data_dir("sf0.01")).core_sales().coalesce(1)
    )
    shared_ids_df = warehouse.publish("shared", gold.find_shared_order_ids(sales_df))
    assert (
        measure_max_shuffle_rows(dimension(sales_df, shared_ids_df))
        < sales_df.count() / 3
    )


def test_summaries_prune_columns_after_price(extract, plan_of):
    read_schemas = re.findall(r"ReadSchema: .*", plan_of(extract.daily()))
    assert [schema.endswith("price:decimal(18,4)>") for schema in read_schemas] == [
        True,
        True,
    ]


def test_mart_counts_distinct_values_without_expand(extract, plan_of):
    assert "Expand" not in steps(plan_of(extract.daily()))


def test_top_products_avoids_full_sort(extract, plan_of):
    assert "TakeOrderedAndProject" in steps(
        plan_of(panels.top_products(extract.products()))
    )


def test_uniqueness_check_scans_only_checked_column(extract, plan_of):
    plan = plan_of(check_unique(extract.raw(WEB), "order_id"))
    assert "ReadSchema: struct<order_id:string>" in plan


def test_dashboard_filters_are_pushed_down(extract, warehouse, plan_of):
    mart_df = warehouse.publish(DAILY_MART, extract.daily())
    plan = plan_of(panels.executive_kpis(mart_df, "WEB", "US"))
    assert "EqualTo(sales_channel,WEB), EqualTo(country,US)" in plan


@pytest.mark.parametrize("feed", FEEDS)
def test_backfill_pushes_start_date_filter_into_both_scans(extract, plan_of, feed):
    june_df = get_sales_between(
        extract.raw(feed), feed, date(2025, 6, 1), date(2025, 6, 9), AS_OF
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan_of(june_df))
    assert len(pushed_filters) == 2
    assert all(
        re.search(r"GreaterThanOrEqual\(\w+,2025-06", filters)
        for filters in pushed_filters
    )
