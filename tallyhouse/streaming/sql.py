"""DuckDB reference queries that compute each stream's expected result over its full input."""

from tallyhouse.plans.sql import (
    UPDATE_AS_OF,
    UPDATE_VERSIONS,
    WITH_TABLES,
    invalid_reason_sql,
)

CONTROL_TOTALS = f"""{WITH_TABLES}
SELECT feed, sale_time::DATE AS sale_date, count() AS row_count,
    count(DISTINCT order_id) AS distinct_ids, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
    coalesce(sum(unit_price), 0)::DECIMAL(28,4) AS price_sum
FROM judged GROUP BY ALL"""

CUSTOMER_TIERS = f"""{WITH_TABLES}
SELECT customer_id, last_order_date, total_orders, lifetime_spend, customer_tier FROM customers"""

_WITH_TAKINGS = f"""{WITH_TABLES},
takings AS (
    SELECT name_or_store AS store_location, status_or_till AS register_no,
        sale_time, quantity, amount
    FROM (SELECT DISTINCT * EXCLUDE (place) FROM judged WHERE feed = 'POS' AND fault IS NULL)
)"""

STORE_HOURLY_SALES = f"""{_WITH_TAKINGS}
SELECT store_location, date_trunc('hour', sale_time) AS hour_start, count() AS sale_count,
    sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(18,2) AS revenue
FROM takings GROUP BY ALL"""

_IN_TIME = "OVER (PARTITION BY store_location, register_no ORDER BY sale_time)"

REGISTER_SESSIONS = f"""{_WITH_TAKINGS},
pauses AS (
    SELECT *, sale_time - lag(sale_time) {_IN_TIME} AS pause
    FROM takings WHERE store_location IS NOT NULL AND register_no IS NOT NULL
),
started AS (
    SELECT *, max(if(pause <= INTERVAL 15 MINUTE, NULL, sale_time)) {_IN_TIME} AS session_start
    FROM pauses
)
SELECT store_location, register_no, session_start, max(sale_time) AS session_end,
    count() AS sale_count, sum(amount)::DECIMAL(18,2) AS revenue
FROM started GROUP BY ALL"""

FAULT_RATE_ALERTS = f"""
SELECT feed, window_start, count() AS row_count, count(fault) AS invalid_rows,
    count(fault) * 5 > count() AS alert
FROM (
    SELECT feed, {invalid_reason_sql(UPDATE_AS_OF)} AS fault,
        date_trunc('hour', loaded_at) - to_hours(unnest(range(6))) AS window_start
    FROM ({UPDATE_VERSIONS})
) GROUP BY ALL"""
