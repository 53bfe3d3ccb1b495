"""DuckDB reference queries that the tests compare the report output against."""

from tallyhouse.plans.sql import WITH_TABLES, rounded_quotient_sql

_REVENUE = "sum(total_revenue)::DECIMAL(18,2)"
_AOV = rounded_quotient_sql("sum(total_revenue)", "sum(total_orders)", "DECIMAL(18,2)")
_KPIS = f"""coalesce({_REVENUE}, 0) AS total_revenue,
    coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
    coalesce(sum(total_units_sold), 0)::BIGINT AS total_units, coalesce({_AOV}, 0) AS aov"""

_WITH_PANELS = f"""{WITH_TABLES},
channels AS (SELECT sales_channel FROM mart UNION SELECT 'All'),
countries AS (SELECT country FROM mart UNION SELECT 'All'),
trend AS (SELECT order_date, sales_channel, {_REVENUE} AS daily_revenue FROM mart GROUP BY ALL),
by_country AS (SELECT country, {_REVENUE} AS total_revenue FROM mart GROUP BY ALL),
by_category AS (
    SELECT category, {_REVENUE} AS total_revenue, sum(total_units_sold)::BIGINT AS total_units_sold
    FROM products GROUP BY ALL
),
by_tier AS (
    SELECT customer_tier, count() AS customer_count,
        ((2000 * count() // (SELECT count() FROM customers) + 1) // 2 * 0.1)::DECIMAL(4,1) AS pct
    FROM customers GROUP BY customer_tier
),
ranking AS (
    SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id) AS position,
        * EXCLUDE (min_unit_price, max_unit_price)
    FROM products
)"""

FILTER_DAILY = f"{WITH_TABLES} SELECT * FROM mart WHERE sales_channel = 'WEB'"
FILTER_OPTIONS = f"""{_WITH_PANELS}
SELECT 'sales_channel' AS dimension, sales_channel AS value FROM channels
UNION ALL SELECT 'country', country FROM countries"""
EXECUTIVE_KPIS = f"{WITH_TABLES} SELECT {_KPIS} FROM mart"
REVENUE_SERIES = (
    f"{WITH_TABLES} SELECT order_date, sales_channel, country, total_revenue FROM mart"
)
DAILY_REVENUE_TREND = f"{_WITH_PANELS} SELECT * FROM trend"
COUNTRY_REVENUE = f"{_WITH_PANELS} SELECT * FROM by_country"
CATEGORY_SUMMARY = f"{_WITH_PANELS} SELECT * FROM by_category"
TIER_DISTRIBUTION = f"{_WITH_PANELS} SELECT * FROM by_tier"
PRODUCT_RANKING = f"{_WITH_PANELS} SELECT * FROM ranking"
TOP_PRODUCTS = (
    f"{_WITH_PANELS} SELECT * EXCLUDE (position) FROM ranking WHERE position <= 10"
)

TIER_CHANNEL_SUMMARY = f"""{WITH_TABLES}
SELECT customer_tier, preferred_channel, count() AS customer_count,
    sum(lifetime_spend)::DECIMAL(18,2) AS total_spend,
    {rounded_quotient_sql("sum(lifetime_spend)", "count()", "DECIMAL(18,2)")} AS avg_spend
FROM customers GROUP BY ALL"""

KPIS_BY_FILTER = f"""{_WITH_PANELS},
choices AS (
    SELECT unnest((SELECT list(sales_channel) FROM channels)) AS sales_channel, country
    FROM countries
)
SELECT c.sales_channel, c.country, {_KPIS}
FROM choices c LEFT JOIN mart m
    ON c.sales_channel IN (m.sales_channel, 'All') AND c.country IN (m.country, 'All')
GROUP BY c.sales_channel, c.country"""

DASHBOARD_REFRESH = f"""{_WITH_PANELS}
SELECT panel, order_date, sales_channel, label, revenue, orders, units, customers, aov FROM (
    SELECT 'kpi' AS panel, total_revenue AS revenue, total_orders AS orders,
        total_units AS units, aov
    FROM (SELECT {_KPIS} FROM mart WHERE sales_channel = 'WEB')
    UNION ALL BY NAME
    SELECT 'trend' AS panel, order_date, sales_channel, country AS label, total_revenue AS revenue
    FROM mart WHERE sales_channel = 'WEB'
    UNION ALL BY NAME
    SELECT 'category' AS panel, category AS label, total_revenue AS revenue,
        total_units_sold AS units
    FROM by_category WHERE category IS NOT NULL
    UNION ALL BY NAME
    SELECT 'tier' AS panel, customer_tier AS label, customer_count AS customers FROM by_tier
    UNION ALL BY NAME
    SELECT 'country' AS panel, country AS label, total_revenue AS revenue FROM by_country
    UNION ALL BY NAME
    SELECT 'top_product' AS panel, product_id AS label, total_revenue AS revenue,
        total_orders AS orders, total_units_sold AS units
    FROM ranking WHERE position <= 10
    UNION ALL BY NAME SELECT 'channel_option' AS panel, sales_channel AS label FROM channels
    UNION ALL BY NAME SELECT 'country_option' AS panel, country AS label FROM countries
)"""

STATIC_REPORT = f"""{_WITH_PANELS}
SELECT 'trend' AS chart, order_date, sales_channel AS label, daily_revenue AS revenue,
    NULL AS customers, NULL AS pct
FROM trend
UNION ALL SELECT 'category', NULL, category, total_revenue, NULL, NULL FROM by_category
UNION ALL SELECT 'tier', NULL, customer_tier, NULL, customer_count, pct FROM by_tier
UNION ALL SELECT 'country', NULL, country, total_revenue, NULL, NULL FROM by_country"""
