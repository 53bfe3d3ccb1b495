"""Tests that approximate queries and models return complete, finite results on edge-case data."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.analytics.sql import PRODUCT_AFFINITY
from tallyhouse.models import queries as models
from tallyhouse.plans.sql import WITH_TABLES
from tests.support import assert_tables_equal, run_sql

MONTH = "date_trunc('month', order_date)::DATE AS sale_month"
CUSTOMERS_BY_QUARTER_END = (
    "SELECT DISTINCT customer_id FROM known WHERE order_date <= '2025-03-31'"
)

# Reference SQL for each query's exact columns. The remaining columns are approximate.
PARTIAL_REFERENCE_SQL = {
    analytics.anchor_product_rank: f"""
        SELECT product_id, count() AS partners
        FROM (SELECT unnest([product_a, product_b]) AS product_id FROM ({PRODUCT_AFFINITY}))
        GROUP BY ALL""",
    analytics.approx_unique_customers: f"""
        SELECT {MONTH}, channel AS sales_channel, place AS country, count() AS sale_count
        FROM fact, unnest([sales_channel, 'All']) a(channel), unnest([country, 'All']) b(place)
        GROUP BY ALL""",
    analytics.approx_order_value_quantiles: f"""
        SELECT {MONTH}, sales_channel, count() AS sale_count FROM fact GROUP BY ALL""",
    analytics.approx_category_overlap: """,
        bought AS (SELECT DISTINCT products.category FROM known JOIN products USING (product_id))
        SELECT a.category AS category_a, b.category AS category_b
        FROM bought a JOIN bought b ON a.category < b.category""",
    analytics.stratified_audit_sample: """
        SELECT sales_channel, country, count() OVER market AS stratum_rows
        FROM fact WINDOW market AS (PARTITION BY sales_channel, country)
        QUALIFY row_number() OVER market <= ceil(stratum_rows / 100)""",
    models.customer_segments: "SELECT DISTINCT customer_id FROM known",
    models.return_risk_scores: """
        SELECT order_id, order_status = 'Returned' AS returned FROM sales
        WHERE sales_channel = 'WEB' AND order_status IN ('Completed', 'Returned')
            AND order_date >= '2025-05-01'""",
    models.repurchase_propensity: CUSTOMERS_BY_QUARTER_END,
    models.customer_value_forecast: CUSTOMERS_BY_QUARTER_END,
    models.daily_revenue_forecast: """
        SELECT sales_channel, country, DATE '2025-06-02' + unnest(range(28))::INT AS order_date
        FROM (SELECT DISTINCT sales_channel, country FROM mart WHERE order_date <= '2025-06-01')""",
    # There are fewer than ten products, so every candidate is recommended.
    models.product_recommendations: """,
        early AS (FROM known WHERE order_date < '2025-05-01' AND product_id IS NOT NULL)
        SELECT buyers.customer_id, sold.product_id FROM early buyers, early sold
        EXCEPT SELECT customer_id, product_id FROM early""",
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    def run_query(query):
        return query(spark, awkward_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in PARTIAL_REFERENCE_SQL}


@pytest.mark.parametrize(
    "query", PARTIAL_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_returns_expected_rows_with_finite_non_negative_values(
    results, awkward_dir, query
):
    actual = results[query].result()
    expected = run_sql(awkward_dir, f"{WITH_TABLES} {PARTIAL_REFERENCE_SQL[query]}")
    assert_tables_equal(actual.select(expected.column_names), expected)
    for field in actual.schema:
        if field.type in ("double", "int32", "int64"):
            assert all(
                0 <= value < math.inf for value in actual[field.name].to_pylist()
            )
