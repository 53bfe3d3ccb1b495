"""DuckDB reference queries that the tests use to verify the exact (non-approximate) analyses.

The queries favour simplicity over performance and use expensive joins, so they suit small tables only.
"""

from tallyhouse.plans.sql import WITH_TABLES, rounded_quotient_sql, customer_tier_sql

_TODAY = "DATE '2025-06-30'"
_MONTH = "date_trunc('month', order_date)::DATE"
_KNOWN_CUSTOMERS = "customers WHERE customer_tier <> 'Anonymous'"
_ORDER_BY_REVENUE = "ORDER BY total_revenue DESC, product_id NULLS LAST"


def _revenue_sql(condition: str = "true") -> str:
    return f"coalesce(sum(total_amount) FILTER ({condition}), 0)::DECIMAL(18,2)"


def _date_series_sql(start_date: str, interval_unit: str) -> str:
    return f"unnest(generate_series({start_date}, {_TODAY}, INTERVAL 1 {interval_unit}))::DATE"


CUSTOMER_TIER_HISTORY = f"""{WITH_TABLES},
closing AS (
    SELECT customer_id, order_date,
        count(DISTINCT order_id) OVER (PARTITION BY customer_id ORDER BY order_date) AS so_far,
        {customer_tier_sql("so_far")} AS customer_tier
    FROM known
)
SELECT customer_id, customer_tier, min(order_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    min(so_far) AS orders_at_entry
FROM closing GROUP BY customer_id, customer_tier"""


def _quintile_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count() OVER ())::INT"


CUSTOMER_RFM_SCORES = f"""{WITH_TABLES}
SELECT customer_id, ({_TODAY} - last_order_date)::INT AS recency_days, total_orders, lifetime_spend,
    {_quintile_sql("last_order_date")} AS r_score, {_quintile_sql("total_orders")} AS f_score,
    {_quintile_sql("lifetime_spend")} AS m_score
FROM {_KNOWN_CUSTOMERS}"""

CUSTOMER_SPEND_CONCENTRATION = f"""{WITH_TABLES}
SELECT customer_id, row_number() OVER leading_first AS position, lifetime_spend,
    (sum(lifetime_spend) OVER leading_first)::DECIMAL(18,2) AS cumulative_spend,
    cumulative_spend::DOUBLE / nullif(sum(lifetime_spend) OVER (), 0) AS cumulative_share
FROM {_KNOWN_CUSTOMERS}
WINDOW leading_first AS (ORDER BY lifetime_spend DESC, customer_id)"""

COHORT_RETENTION = f"""{WITH_TABLES},
cohorts AS (
    SELECT customer_id, date_trunc('month', first_order_date)::DATE AS cohort_month,
        count() OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {_KNOWN_CUSTOMERS}
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    {_revenue_sql()} AS revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(18,2)
        AS cumulative_revenue
FROM known JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_GROWTH_ACCOUNTING = f"""{WITH_TABLES},
histories AS (SELECT list(DISTINCT {_MONTH}) AS months FROM known GROUP BY customer_id),
states AS (
    SELECT sale_month, list_contains(months, sale_month) AS active,
        list_contains(months, (sale_month - INTERVAL 1 MONTH)::DATE) AS was_active,
        list_min(months) = sale_month AS is_new
    FROM (SELECT {_date_series_sql(f"min({_MONTH})", "MONTH")} AS sale_month FROM known)
    JOIN histories ON list_min(months) <= sale_month
)
SELECT sale_month, count() FILTER (active) AS active_customers,
    count() FILTER (is_new) AS new_customers,
    count() FILTER (active AND was_active) AS retained_customers,
    count() FILTER (active AND NOT was_active AND NOT is_new) AS returning_customers,
    count() FILTER (was_active AND NOT active) AS lapsed_customers
FROM states GROUP BY ALL"""

ROLLING_ACTIVE_CUSTOMERS = f"""{WITH_TABLES},
calendar AS (
    SELECT sales_channel, {_date_series_sql("min(order_date)", "DAY")} AS order_date
    FROM known GROUP BY sales_channel
)
SELECT c.sales_channel, c.order_date,
    count(DISTINCT customer_id) FILTER (k.order_date = c.order_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (k.order_date > c.order_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d
FROM calendar c LEFT JOIN known k
    ON k.sales_channel = c.sales_channel AND k.order_date BETWEEN c.order_date - 27 AND c.order_date
GROUP BY c.sales_channel, c.order_date"""

REPEAT_PURCHASE_GAPS = f"""{WITH_TABLES}
SELECT customer_id, len(days) AS purchase_days, gaps[1]::INT AS first_gap_days,
    list_median(gaps)::DOUBLE AS median_gap_days, list_max(gaps)::INT AS max_gap_days,
    ({_TODAY} - days[-1])::INT AS days_since_last
FROM (
    SELECT *, [days[i + 1] - days[i] FOR i IN range(1, len(days))] AS gaps
    FROM (SELECT customer_id, list_sort(list(DISTINCT order_date)) AS days FROM known GROUP BY ALL)
) WHERE len(days) > 1"""

# CTEs that map each linked customer id to its identity group (connected component).
IDENTITIES = """
arcs AS (
    SELECT customer_id AS id, linked_id AS other FROM account_links
    UNION SELECT linked_id, customer_id FROM account_links
),
reached (id, origin) AS (
    SELECT id, id FROM arcs WHERE id IS NOT NULL GROUP BY id HAVING bool_or(other < id) IS NOT TRUE
    UNION SELECT other, origin FROM reached JOIN arcs USING (id) WHERE other > origin
),
identities AS (SELECT id AS customer_id, min(origin) AS group_id FROM reached GROUP BY id)"""

CUSTOMER_IDENTITY_GROUPS = f"""WITH RECURSIVE {IDENTITIES}
SELECT *, count() OVER (PARTITION BY group_id) AS group_size FROM identities"""

CROSS_CHANNEL_CUSTOMERS = f"""{WITH_TABLES}, {IDENTITIES}
SELECT coalesce(group_id, customer_id) AS group_id, count(DISTINCT customer_id) AS buying_ids,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS total_orders, {_revenue_sql("sales_channel = 'WEB'")} AS web_spend,
    {_revenue_sql("sales_channel = 'POS'")} AS pos_spend,
    if(2 * count_if(sales_channel = 'WEB') >= count(), 'WEB', 'POS') AS preferred_channel,
    {customer_tier_sql("total_orders")} AS customer_tier
FROM known LEFT JOIN identities USING (customer_id) GROUP BY 1"""

GUEST_ORDER_ATTRIBUTION = rf"""{WITH_TABLES},
named AS (
    SELECT *,
        list_sort(regexp_extract_all(upper(replace(customer_name, 'ß', 'SS')), '[^ \t\r\n,]+'))
        AS words
    FROM sales WHERE sales_channel = 'WEB'
)
SELECT g.order_id, count(DISTINCT a.customer_id) AS candidates,
    if(candidates = 1, min(a.customer_id), NULL) AS matched_customer_id
FROM (FROM named WHERE customer_id = 'CUST-GUEST') g
LEFT JOIN (FROM named WHERE customer_id <> 'CUST-GUEST' AND len(words) > 0) a USING (words, country)
GROUP BY g.order_id"""

STAR_SCHEMA_ROLLUP = f"""{WITH_TABLES}
SELECT grouping(sale_month, category, customer_tier)::INT AS rollup_level,
    sale_month, category, customer_tier, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers, sum(quantity)::BIGINT AS total_units,
    {_revenue_sql()} AS total_revenue
FROM (
    SELECT {_MONTH} AS sale_month, p.category, customer_tier, f.* EXCLUDE (category)
    FROM fact f JOIN customers USING (customer_id)
    JOIN products p ON f.product_id IS NOT DISTINCT FROM p.product_id
) GROUP BY CUBE (sale_month, category, customer_tier) HAVING count() > 0"""

_WITH_SERIES = f"""{WITH_TABLES},
series AS (
    SELECT sales_channel, country, order_date, coalesce(total_revenue, 0) AS revenue
    FROM (
        SELECT sales_channel, country, {_date_series_sql("min(order_date)", "DAY")} AS order_date
        FROM mart GROUP BY sales_channel, country
    ) LEFT JOIN mart USING (sales_channel, country, order_date)
)"""


def _series_sum_sql(condition: str) -> str:
    return f"(sum(e.revenue) FILTER ({condition}))::DECIMAL(18,2)"


REVENUE_MOVING_TREND = f"""{_WITH_SERIES}
SELECT s.*, {_series_sum_sql("s.order_date - e.order_date < 7")} AS revenue_7d,
    {_series_sum_sql("s.order_date - e.order_date < 28")} AS revenue_28d,
    {_series_sum_sql("e.order_date >= date_trunc('month', s.order_date)")} AS month_to_date,
    revenue_7d::DOUBLE / nullif({_series_sum_sql("s.order_date - e.order_date BETWEEN 7 AND 13")}, 0)
        AS week_ratio
FROM series s JOIN series e USING (sales_channel, country)
WHERE s.order_date - e.order_date BETWEEN 0 AND 30 GROUP BY 1, 2, 3, 4"""

DAILY_REVENUE_ANOMALIES = f"""{_WITH_SERIES},
histories AS (
    SELECT *, list_sort(list(revenue) OVER (
        PARTITION BY sales_channel, country, dayofweek(order_date) ORDER BY order_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) AS history
    FROM series
),
centred AS (
    SELECT *, ((history[4] + history[5]) * 0.5)::DECIMAL(20,4) AS usual_revenue
    FROM histories WHERE len(history) = 8
)
SELECT * EXCLUDE (history, gaps), ((gaps[4] + gaps[5]) * 0.5)::DECIMAL(20,4) AS spread,
    CASE WHEN revenue - usual_revenue > 5 * spread THEN 'high'
        WHEN usual_revenue - revenue > 5 * spread THEN 'low' ELSE 'normal' END AS flag
FROM (SELECT *, list_sort([abs(x - usual_revenue) FOR x IN history]) AS gaps FROM centred)"""

NET_REVENUE_BY_CATEGORY = f"""{WITH_TABLES}
SELECT {_MONTH} AS sale_month, category, count() AS orders, {_revenue_sql()} AS gross_revenue,
    count() FILTER (order_status = 'Cancelled') AS cancelled_orders,
    {_revenue_sql("order_status = 'Cancelled'")} AS cancelled_revenue,
    count() FILTER (order_status = 'Returned') AS returned_orders,
    {_revenue_sql("order_status = 'Returned'")} AS returned_revenue,
    (gross_revenue - cancelled_revenue - returned_revenue)::DECIMAL(18,2) AS net_revenue,
    returned_orders / nullif(count() - cancelled_orders, 0) AS return_rate
FROM sales WHERE sales_channel = 'WEB' GROUP BY 1, 2"""

PAYMENT_PLATFORM_MIX = f"""{WITH_TABLES}
SELECT country, platform, payment_method, count() AS sale_count, {_revenue_sql()} AS revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY country, platform), 0) AS revenue_share
FROM fact GROUP BY 1, 2, 3"""

STORE_PERFORMANCE = f"""{WITH_TABLES},
till AS (SELECT *, {_MONTH} AS sale_month FROM sales WHERE sales_channel = 'POS'),
listed AS (
    SELECT unnest((SELECT list(DISTINCT sale_month) FROM till)) AS sale_month, store_location,
        country AS store_country
    FROM pos_stores
)
SELECT sale_month, store_location, store_country, count(quantity) AS receipts,
    coalesce(sum(quantity), 0)::BIGINT AS units, {_revenue_sql()} AS revenue,
    avg((customer_id <> 'WALK-IN')::INT) AS loyalty_share,
    if(store_country IS NULL, NULL,
        rank() OVER (PARTITION BY sale_month, store_country ORDER BY revenue DESC))::INT
        AS country_rank
FROM (FROM till FULL JOIN listed USING (sale_month, store_location)) GROUP BY 1, 2, 3"""

CASHIER_EXCEPTIONS = """
SELECT *, if(exceptions / row_count = store_rate, 0,
        (exceptions - row_count * store_rate) / sqrt(row_count * store_rate * (1 - store_rate)))
        AS z_score,
    round(z_score, 12) > 3 AS flagged
FROM (
    SELECT store_location, cashier_id, count() AS row_count,
        count() FILTER (qty < 0 OR item_price = 0) AS exceptions,
        sum(exceptions) OVER store / sum(row_count) OVER store AS store_rate
    FROM (SELECT DISTINCT * FROM raw_pos_sales)
    WHERE store_location IS NOT NULL AND cashier_id IS NOT NULL
    GROUP BY 1, 2 WINDOW store AS (PARTITION BY store_location)
)"""

POS_RETURN_MATCHING = f"""{WITH_TABLES},
refunds AS (
    SELECT *, row_number() OVER () AS refund
    FROM (SELECT DISTINCT * FROM raw_pos_sales WHERE qty < 0)
)
SELECT receipt_no, sale_datetime, loyalty_card_no, item_code, qty, order_id AS purchase_order_id,
    transaction_timestamp AS purchase_time, unit_price AS purchase_unit_price,
    (-unit_price * qty)::DECIMAL(18,2) AS refund_amount
FROM refunds LEFT JOIN (FROM sales WHERE sales_channel = 'POS')
    ON customer_id = loyalty_card_no AND product_id = item_code
    AND transaction_timestamp < sale_datetime
    AND transaction_timestamp >= sale_datetime - INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY refund ORDER BY transaction_timestamp DESC, order_id) = 1"""

TOP_PRODUCTS_BY_MARKET = f"""{WITH_TABLES}
SELECT sales_channel, country, (row_number() OVER (market {_ORDER_BY_REVENUE}))::INT AS position,
    product_id, total_revenue, total_units_sold,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER market, 0) AS market_share
FROM (
    SELECT sales_channel, country, product_id, {_revenue_sql()} AS total_revenue,
        sum(quantity)::BIGINT AS total_units_sold
    FROM fact GROUP BY ALL
) WINDOW market AS (PARTITION BY sales_channel, country) QUALIFY position <= 10"""

PRODUCT_ABC_CLASSES = f"""{WITH_TABLES}
SELECT product_id, web_category IS NOT NULL AS listed, coalesce(total_revenue, 0) AS total_revenue,
    ahead::DECIMAL(18,2) AS revenue_before,
    CASE WHEN ahead IS NULL THEN 'unsold' WHEN ahead < 0.8 * overall THEN 'A'
        WHEN ahead < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(total_revenue) OVER ({_ORDER_BY_REVENUE}) - total_revenue AS ahead,
        sum(total_revenue) OVER () AS overall
    FROM products
) FULL JOIN product_catalog USING (product_id)"""

PRODUCT_PRICE_DISTRIBUTION = f"""{WITH_TABLES}
SELECT product_id, len(prices) AS sale_count, len(list_distinct(prices)) AS distinct_prices,
    prices[ceil(0.25 * len(prices))::BIGINT] AS p25_price,
    prices[ceil(0.5 * len(prices))::BIGINT] AS median_price,
    prices[ceil(0.75 * len(prices))::BIGINT] AS p75_price, mode_price
FROM (
    SELECT product_id, list(unit_price ORDER BY unit_price) AS prices,
        first(unit_price ORDER BY times DESC, unit_price) AS mode_price
    FROM (SELECT *, count() OVER (PARTITION BY product_id, unit_price) AS times FROM sales)
    GROUP BY ALL
)"""


def _channel_mean_price_sql(channel: str) -> str:
    channel_filter = f"FILTER (sales_channel = '{channel}')"
    return rounded_quotient_sql(
        f"sum(unit_price) {channel_filter}", f"count() {channel_filter}"
    )


PRODUCT_CHANNEL_COMPARISON = f"""{WITH_TABLES}
SELECT product_id, sum(if(sales_channel = 'WEB', quantity, 0))::BIGINT AS web_units,
    sum(if(sales_channel = 'POS', quantity, 0))::BIGINT AS pos_units,
    {_revenue_sql("sales_channel = 'WEB'")} AS web_revenue,
    {_revenue_sql("sales_channel = 'POS'")} AS pos_revenue,
    {_channel_mean_price_sql("WEB")} AS web_avg_price, {_channel_mean_price_sql("POS")} AS pos_avg_price,
    (web_avg_price - pos_avg_price)::DECIMAL(10,2) AS price_gap
FROM sales GROUP BY product_id"""

PRICE_ELASTICITY = f"""{WITH_TABLES}
SELECT product_id, count() AS observations,
    if(count(DISTINCT y) = 1, 0, regr_slope(y, x)) AS elasticity, regr_intercept(y, x) AS intercept,
    if(count(DISTINCT y) = 1, NULL, regr_r2(y, x)) AS r_squared
FROM (SELECT product_id, ln(quantity) AS y, ln(unit_price) AS x FROM sales WHERE unit_price > 0)
WHERE product_id IS NOT NULL GROUP BY ALL HAVING count() >= 30 AND count(DISTINCT x) > 1"""

PRODUCT_AFFINITY = f"""{WITH_TABLES},
contents AS (
    SELECT customer_id, order_date, product_id, count() OVER (PARTITION BY product_id) AS baskets
    FROM known WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, pair_baskets * (SELECT count(DISTINCT (customer_id, order_date)) FROM contents)
    / (baskets_a * baskets_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count() AS pair_baskets,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM contents a JOIN contents b USING (customer_id, order_date)
    WHERE a.product_id < b.product_id GROUP BY ALL HAVING count() >= 3
)"""

REVENUE_BY_TIER_AT_SALE = f"""{WITH_TABLES},
opening AS (
    SELECT *, count() OVER earlier AS sales_before, count(DISTINCT order_id) OVER earlier AS orders
    FROM known
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY order_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT {_MONTH} AS sale_month,
    if(sales_before = 0, 'New Customer', {customer_tier_sql("orders")}) AS tier_at_sale,
    count(DISTINCT customer_id) AS customers, count() AS sale_count, {_revenue_sql()} AS revenue
FROM opening GROUP BY ALL"""

REVENUE_PRICE_VOLUME_BRIDGE = f"""{WITH_TABLES},
sold AS (
    SELECT {_MONTH} AS sale_month, sales_channel, [product_id] AS product,
        sum(quantity)::BIGINT AS units, {_revenue_sql()} AS amount
    FROM sales GROUP BY ALL
),
carried AS (SELECT * REPLACE ((sale_month + INTERVAL 1 MONTH)::DATE AS sale_month) FROM sold),
compared AS (
    SELECT sale_month, sales_channel, o.amount AS earlier, n.amount AS later,
        sign(n.units - o.units)
            * {rounded_quotient_sql("o.amount * abs(n.units - o.units)", "o.units", "DECIMAL(30,2)")}
            AS volume
    FROM sold n FULL JOIN carried o USING (sale_month, sales_channel, product)
),
bridge AS (
    SELECT sale_month, sales_channel, sum(earlier) AS previous_revenue,
        sum(volume) AS volume_effect, sum(later - earlier - volume) AS price_effect,
        sum(later) FILTER (earlier IS NULL) AS new_products_effect,
        -sum(earlier) FILTER (later IS NULL) AS lapsed_products_effect, sum(later) AS revenue
    FROM compared WHERE sale_month <= {_TODAY} GROUP BY ALL
)
SELECT sale_month, sales_channel, ifnull(COLUMNS('revenue|effect'), 0)::DECIMAL(18,2) FROM bridge"""

STORE_PICKUP_ORDERS = f"""{WITH_TABLES}
SELECT order_id, w.customer_id, w.order_date, p.order_date AS pickup_date,
    w.total_amount AS web_amount, p.total_amount AS pos_amount,
    if(w.product_id IS DISTINCT FROM p.product_id, 0, least(web_amount, pos_amount))::DECIMAL(18,2)
        AS counted_twice
FROM sales w JOIN sales p USING (order_id)
WHERE w.sales_channel = 'WEB' AND p.sales_channel = 'POS'"""

PRODUCT_LABEL_HISTORY = f"""{WITH_TABLES},
periods AS (
    SELECT product_id, sales_channel, category, min(order_date) AS first_sale_date,
        max(order_date) AS last_sale_date, count() AS sale_count, {_revenue_sql()} AS revenue
    FROM sales WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT *, category = first(category) OVER (
        labels ORDER BY last_sale_date DESC, first_sale_date DESC, category
    ) AS is_current,
    20 * sale_count < sum(sale_count) OVER labels
        AND first_sale_date > min(first_sale_date) OVER labels
        AND last_sale_date < max(last_sale_date) OVER labels AS is_stray
FROM periods WINDOW labels AS (PARTITION BY product_id, sales_channel)
QUALIFY count() OVER labels > 1"""
