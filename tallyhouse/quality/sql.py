"""DuckDB reference queries that provide expected results for the check and audit tests."""

from collections.abc import Iterator

from tallyhouse.plans.sql import (
    EXTRACT_AS_OF,
    POS_CSV_ROUND_TRIP,
    UPDATE_VERSIONS,
    WEB_CSV_ROUND_TRIP,
    WITH_RECORDS,
    WITH_TABLES,
    WITH_UPDATED_TABLES,
)
from tallyhouse.sources.feeds import FEEDS

_CHANNELS = "'WEB', 'POS'"
_TIERS = "'Anonymous', 'One-Time Customer', 'Repeat Customer', 'VIP / High Frequency'"

# Table name -> (source relation, revenue column, unique key, required columns, accepted values).
_TABLES = {
    "silver_web_sales": (
        "sales WHERE sales_channel = 'WEB'",
        "total_amount",
        "order_id",
        "order_id customer_id quantity unit_price total_amount",
        {"sales_channel": "'WEB'"},
    ),
    "silver_pos_sales": (
        "sales WHERE sales_channel = 'POS'",
        "total_amount",
        "order_id",
        "order_id customer_id quantity unit_price",
        {"sales_channel": "'POS'"},
    ),
    "conformed_sales": (
        "sales",
        "total_amount",
        None,
        "order_id customer_id product_id total_amount",
        {"sales_channel": _CHANNELS},
    ),
    "dim_customers": (
        "customers",
        "lifetime_spend",
        "customer_id",
        "customer_id",
        {"customer_tier": _TIERS, "preferred_channel": _CHANNELS},
    ),
    "dim_products": (
        "products",
        "total_revenue",
        "product_id",
        "product_id category total_revenue",
        {},
    ),
    "fct_sales": (
        "fact",
        "total_amount",
        "sales_key",
        "sales_key order_id customer_id product_id quantity total_amount",
        {"sales_channel": _CHANNELS},
    ),
    "daily_channel_performance": (
        "mart",
        "total_revenue",
        None,
        "order_date total_revenue",
        {"sales_channel": _CHANNELS},
    ),
}


def _iter_checks(prefix: str) -> Iterator[tuple[str, str, str, str, str]]:
    """Yield (table, column, check name, source subquery, failure predicate) for each check."""
    for name, (source, _, key, required, allowed) in _TABLES.items():
        subquery = f"(FROM {prefix}{source})"
        for column in required.split():
            yield name, column, "not_null", subquery, f"{column} IS NULL"
        for column, values in allowed.items():
            yield name, column, "accepted_values", subquery, f"{column} NOT IN ({values})"
        if key:
            duplicate_keys = (
                f"SELECT {key} FROM {subquery} GROUP BY {key} HAVING count() > 1"
            )
            yield name, key, "unique", subquery, f"{key} IN ({duplicate_keys})"
        if name == "fct_sales":
            parent_keys = (
                f"SELECT product_id FROM {prefix}products WHERE product_id IS NOT NULL"
            )
            is_orphan = f"product_id IS NOT NULL AND product_id NOT IN ({parent_keys})"
            yield name, "product_id", "relationships", subquery, is_orphan
            yield name, "total_amount", "positive", subquery, "total_amount <= 0"


def _check_results_sql(prefix: str) -> str:
    queries = []
    for name, column, check, subquery, predicate in _iter_checks(prefix):
        count_expr = (
            f"DISTINCT {column}" if check in ("unique", "accepted_values") else "*"
        )
        queries.append(
            f"""SELECT '{name}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
                (SELECT count() FROM {subquery}) AS rows_checked,
                (SELECT count({count_expr}) FROM {subquery} WHERE {predicate}) AS failures"""
        )
    return " UNION ALL ".join(queries)


def _table_totals_sql(prefix: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count() AS row_count,
            coalesce(sum({revenue_column}), 0)::DECIMAL(18,2) AS revenue FROM {prefix}{source}"""
        for name, (source, revenue_column, *_) in _TABLES.items()
    )


def _build_status_ctes(prefix: str) -> str:
    return f"""
checked AS (
    SELECT table_name, count_if(failures > 0)::INT AS failed_checks
    FROM ({_check_results_sql(prefix)}) GROUP BY ALL
),
needs (table_name, needed) AS (
    VALUES ('conformed_sales', 'silver_web_sales'), ('conformed_sales', 'silver_pos_sales'),
        ('dim_customers', 'conformed_sales'), ('dim_products', 'conformed_sales'),
        ('fct_sales', 'conformed_sales'), ('daily_channel_performance', 'fct_sales')
),
skipped AS (
    SELECT table_name FROM needs
    WHERE needed IN (SELECT table_name FROM checked WHERE failed_checks > 0)
    UNION SELECT needs.table_name FROM needs JOIN skipped ON needed = skipped.table_name
),
outcomes AS (
    SELECT table_name, if(failed_checks > 0, 'failed', 'passed') AS status, row_count, revenue,
        failed_checks
    FROM checked JOIN ({_table_totals_sql(prefix)}) USING (table_name) ANTI JOIN skipped USING (table_name)
    UNION ALL SELECT table_name, 'skipped', NULL, NULL, NULL FROM skipped
)"""


CONTRACT_REPORT = (
    f"{WITH_TABLES} SELECT *, failures = 0 AS passed FROM ({_check_results_sql('')})"
)
_BUILD = f"{WITH_TABLES}, {_build_status_ctes('')} SELECT * FROM outcomes"
WAREHOUSE_BUILD = f"""
WITH raw_web_sales AS ({WEB_CSV_ROUND_TRIP}), raw_pos_sales AS ({POS_CSV_ROUND_TRIP}) FROM ({_BUILD})"""
REFRESH_WAREHOUSE = f"SELECT table_name, status, row_count FROM ({_BUILD})"
WAREHOUSE_BUILD_RESUME = f"""
SELECT table_name, status,
    CASE WHEN status = 'skipped' THEN NULL WHEN table_name LIKE 'silver%' THEN 1 ELSE 2 END
        AS attempt,
    row_count, revenue
FROM ({_BUILD})"""
WAREHOUSE_REBUILD = f"""{WITH_UPDATED_TABLES}, {_build_status_ctes("new_")}
SELECT table_name, status, earlier.row_count AS rows_before,
    coalesce(outcomes.row_count, earlier.row_count) AS rows_after,
    coalesce(outcomes.revenue, earlier.revenue) AS revenue_after, failed_checks
FROM outcomes JOIN ({_table_totals_sql("")}) earlier USING (table_name)"""

_AUDIT_COLUMNS = (
    "order_id, sale_time, customer_id, country, product_id, quantity, unit_price"
)

CHECK_UNIQUE = f"""{WITH_TABLES}
SELECT feed, order_id AS value, count() AS n_records FROM judged
WHERE order_id IS NOT NULL GROUP BY ALL HAVING count() > 1"""

CHECK_NOT_NULL = f"""{WITH_TABLES}
FROM (
    SELECT feed, unnest([
        CASE WHEN order_id IS NULL THEN if(feed = 'WEB', 'order_id', 'receipt_no') END,
        CASE WHEN customer_id IS NULL AND feed = 'WEB' THEN 'customer_id' END,
        CASE WHEN product_id IS NULL THEN if(feed = 'WEB', 'product_id', 'item_code') END,
        CASE WHEN quantity IS NULL THEN if(feed = 'WEB', 'quantity', 'qty') END,
        CASE WHEN unit_price IS NULL THEN if(feed = 'WEB', 'unit_price', 'item_price') END
    ]) AS column_name, {_AUDIT_COLUMNS} FROM judged
) WHERE column_name IS NOT NULL"""

CHECK_ACCEPTED_VALUES = f"""{WITH_TABLES}
SELECT *, count() AS n_records FROM (
    SELECT 'WEB' AS feed, 'order_status' AS column_name, order_status AS value FROM raw_web_sales
    WHERE order_status NOT IN ('Completed', 'Cancelled', 'Returned')
    UNION ALL SELECT 'POS', 'tender_type', tender_type FROM raw_pos_sales
    WHERE tender_type NOT IN ('Card', 'Cash', 'Contactless')
    UNION ALL SELECT feed, 'country', country FROM judged ANTI JOIN pos_stores USING (country)
    WHERE country IS NOT NULL
) GROUP BY ALL"""

CHECK_RELATIONSHIPS = f"""{WITH_TABLES}
SELECT sales_key, order_id, sales_channel, order_date, product_id, total_amount
FROM fact ANTI JOIN product_catalog USING (product_id) WHERE product_id IS NOT NULL"""

CHECK_POSITIVE_AMOUNT = f"""{WITH_UPDATED_TABLES}
SELECT sales_key, order_id, sales_channel, total_amount FROM new_fact WHERE total_amount <= 0"""


def _assign_faults_sql(table: str, key: str, bucket_threshold: int, faults: str) -> str:
    fault_names = faults.split()
    return f"""(
    SELECT *, ('0x' || md5(ifnull({key}, ''))[:8])::BIGINT % 1000 AS h,
        CASE WHEN h < {bucket_threshold} THEN {fault_names}[1 + h % {len(fault_names)}] END AS fault
    FROM {table})"""


_WEB_FAULTS = "null_customer negative_quantity invalid_price future_date invalid_country duplicate_order"
_POS_FAULTS = (
    "negative_qty_return zero_price duplicate_receipt invalid_country future_timestamp"
)

INJECT_WEB_ANOMALIES = f"""
SELECT * EXCLUDE (h) REPLACE (
    if(fault = 'null_customer', NULL, customer_id) AS customer_id,
    if(fault = 'negative_quantity', -(1 + h % 5), quantity)::INT AS quantity,
    if(fault = 'invalid_price', -(10 + h % 91), unit_price)::DECIMAL(18,4) AS unit_price,
    if(fault = 'future_date', {EXTRACT_AS_OF}::DATE + (10 + h % 51)::INT, order_date) AS order_date,
    if(fault = 'invalid_country', 'UNKNOWN', country) AS country,
    if(fault = 'duplicate_order', 'WEB-10001', order_id) AS order_id
) FROM {_assign_faults_sql("raw_web_sales", "order_id", 80, _WEB_FAULTS)}"""

INJECT_POS_ANOMALIES = f"""
SELECT * EXCLUDE (h) REPLACE (
    if(fault = 'negative_qty_return', -(1 + h % 3), qty)::INT AS qty,
    if(fault = 'zero_price', 0, item_price)::DECIMAL(18,4) AS item_price,
    if(fault = 'duplicate_receipt', 'POS-50001', receipt_no) AS receipt_no,
    if(fault = 'invalid_country', 'XX', country) AS country,
    if(fault = 'future_timestamp', {EXTRACT_AS_OF} + to_days((5 + h % 26)::INT), sale_datetime)
        AS sale_datetime
) FROM {_assign_faults_sql("raw_pos_sales", "receipt_no", 60, _POS_FAULTS)}"""

REJECTED_ROWS_QUARANTINE = f"""{WITH_TABLES}
SELECT feed, if(place > 1, 'duplicate', fault) AS reason, {_AUDIT_COLUMNS}
FROM judged WHERE reason IS NOT NULL"""


def _count_and_amount_sql(name: str, condition: str) -> str:
    return f"""count() FILTER ({condition}) AS {name}_rows,
        coalesce(sum(amount) FILTER ({condition}), 0)::DECIMAL(18,2) AS {name}_amount"""


REVENUE_RECONCILIATION = f"""{WITH_TABLES}
SELECT * REPLACE (coalesce(mart_revenue, 0)::DECIMAL(18,2) AS mart_revenue) FROM (
    SELECT feed, date_trunc('month', sale_time)::DATE AS sale_month,
        {_count_and_amount_sql("raw", "true")},
        {_count_and_amount_sql("duplicate", "place > 1")},
        {_count_and_amount_sql("invalid", "place = 1 AND fault IS NOT NULL")}
    FROM judged GROUP BY ALL
) LEFT JOIN (
    SELECT sales_channel AS feed, date_trunc('month', order_date)::DATE AS sale_month,
        sum(total_revenue) AS mart_revenue
    FROM mart GROUP BY ALL
) USING (feed, sale_month)"""

LOST_ORDERS_REPORT = f"""{WITH_TABLES}
SELECT sales_channel AS feed, order_id, count() OVER same_order AS versions,
    versions - count(fault) OVER same_order AS valid_versions,
    order_date, customer_id, product_id, total_amount
FROM tidied WHERE order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY sales_channel, order_id)
QUALIFY place > 1 AND place = min(place) FILTER (fault IS NULL) OVER same_order"""

FEED_FILE_AUDIT = f"""{WITH_RECORDS}
SELECT file_name, feed,
    CASE WHEN NOT accepted THEN 'refused' WHEN count() = 1 THEN 'empty'
        WHEN bool_and(readable OR line_no = 1) THEN 'clean' ELSE 'damaged' END AS verdict,
    count() AS line_count,
    if(accepted, count() FILTER (readable), NULL) AS good_records,
    line_count - 1 - good_records AS malformed_records,
    min(line_no) FILTER (accepted AND NOT readable AND line_no <> 1) AS first_malformed_line
FROM records GROUP BY file_name, feed, accepted"""


def _column_profile_sql(channel: str, table: str, column: str) -> str:
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')"
        if column == "sale_datetime"
        else "{}::VARCHAR"
    )
    return f"""
    SELECT '{channel}' AS feed, '{column}' AS column_name, count() AS row_count,
        count() - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {cast_template.format(f"min({column})")} AS min_value,
        {cast_template.format(f"max({column})")} AS max_value,
        max(if(typeof({column}) = 'VARCHAR', length({column}::VARCHAR), NULL))::INT AS max_length
    FROM {table}"""


FEED_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(feed.channel, feed.raw_table, column)
    for feed in FEEDS
    for column in feed.columns
)

HOT_KEYS = " UNION ALL ".join(
    f"""SELECT '{feed.channel}' AS feed, '{column}' AS column_name, {column} AS value,
        count() AS estimated_rows
    FROM {feed.raw_table} WHERE value IS NOT NULL GROUP BY ALL
    HAVING count() * 100 >= (SELECT count() FROM {feed.raw_table})"""
    for feed in FEEDS
    for column in map(feed.raw_name, ("order_id", "customer_id", "product_id"))
)

LATE_ARRIVAL_REPORT = f"""{WITH_TABLES}
SELECT feed, load_date, count() AS row_count, count() FILTER (known_id) AS known_id_rows,
    count() FILTER (lag IS NULL) AS undated_rows, count() FILTER (lag < 0) AS future_rows,
    count() FILTER (lag > 0) AS late_rows, count(DISTINCT lag) FILTER (lag > 0) AS late_dates,
    (max(lag) FILTER (lag > 0))::INT AS max_lag_days
FROM (
    SELECT feed, loaded_at::DATE AS load_date, load_date - sale_time::DATE AS lag,
        EXISTS (FROM judged j WHERE j.feed = u.feed AND j.order_id = u.order_id) AS known_id
    FROM ({UPDATE_VERSIONS}) u
) GROUP BY ALL"""

PRICE_BAND_VIOLATIONS = f"""{WITH_TABLES}
SELECT sales_channel, order_id, product_id, quantity, unit_price,
    if(unit_price < base_price_min, 'below', 'above') AS side,
    if(side = 'below', base_price_min, base_price_max) AS bound,
    (quantity * abs(unit_price - bound))::DECIMAL(18,2) AS amount_outside
FROM sales JOIN product_catalog USING (product_id)
WHERE unit_price NOT BETWEEN base_price_min AND base_price_max"""

_SALE_KEY = "concat(sales_channel, '/', order_id)"
_ROW_KEYS = {
    "dim_customers": "concat(customer_id)",
    "dim_products": "concat(product_id)",
    "daily_channel_performance": "concat(order_date, '/', sales_channel, '/', country)",
}
FAILED_CHECK_ROWS = WITH_UPDATED_TABLES + " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
    {_ROW_KEYS.get(name, _SALE_KEY)} AS row_key, {column}::VARCHAR AS value
FROM {subquery} WHERE {predicate}"""
    for name, column, check, subquery, predicate in _iter_checks("new_")
)

ORDER_NUMBER_GAPS = f"""{WITH_TABLES},
numbers AS (
    SELECT DISTINCT feed, order_id[5:]::BIGINT AS number FROM judged
    WHERE regexp_full_match(order_id, '(WEB|POS)-[1-9][0-9]{{0,17}}') AND order_id[:3] = feed
)
SELECT feed, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY feed ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing_numbers
FROM numbers QUALIFY missing_numbers > 0"""

FEED_OUTAGES = f"""{WITH_TABLES},
dated AS (SELECT *, sale_time::DATE AS day FROM judged WHERE day < {EXTRACT_AS_OF}::DATE),
sent AS (
    SELECT feed, NULL::VARCHAR AS store_location, day FROM dated
    UNION ALL SELECT feed, name_or_store, day FROM dated
    WHERE feed = 'POS' AND name_or_store IS NOT NULL
),
sources AS (
    SELECT feed, store_location, list(day ORDER BY day)[count() // 100 + 1] AS opened,
        list(day ORDER BY day DESC)[count() // 100 + 1] AS closed
    FROM sent GROUP BY feed, store_location
),
calendar AS (
    SELECT *, unnest(range(opened, {EXTRACT_AS_OF}::DATE, INTERVAL 1 DAY))::DATE AS day FROM sources
),
counted AS (
    SELECT calendar.*, count(sent.day) AS sent_rows FROM calendar LEFT JOIN sent
        ON (calendar.feed, calendar.day) = (sent.feed, sent.day)
        AND calendar.store_location IS NOT DISTINCT FROM sent.store_location
    GROUP BY ALL
),
silent AS (
    SELECT *, ifnull(median(if(day <= closed, sent_rows, NULL)) OVER (
        PARTITION BY feed, store_location, dayofweek(day)
    ), 0) AS usual
    FROM counted QUALIFY 10 * sent_rows <= usual
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY feed, store_location ORDER BY day))::INT AS run
    FROM silent
),
found AS (
    SELECT feed, store_location, min(day) AS first_day, max(day) AS last_day,
        sum(sent_rows)::BIGINT AS actual_rows, sum(usual) AS expected_rows
    FROM runs GROUP BY feed, store_location, run HAVING expected_rows >= 10
    UNION ALL
    SELECT 'POS', store_location, (SELECT min(opened) FROM sources) AS first_day,
        {EXTRACT_AS_OF}::DATE - 1, 0, NULL
    FROM pos_stores ANTI JOIN sources USING (store_location)
    WHERE store_location IS NOT NULL AND EXISTS (FROM sources)
)
SELECT feed, store_location, first_day, last_day, (last_day - first_day + 1)::INT AS silent_days,
    actual_rows, expected_rows, last_day = {EXTRACT_AS_OF}::DATE - 1 AS ongoing
FROM found"""
