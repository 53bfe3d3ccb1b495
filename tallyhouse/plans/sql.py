"""DuckDB reference queries that give tests the expected results of the warehouse jobs.

Each query runs against views named after the extract's tables.
"""

EXTRACT_AS_OF = "TIMESTAMP '2025-06-30 18:00:00'"
UPDATE_AS_OF = "TIMESTAMP '2025-07-07 18:00:00'"
_LOADED_AT = "TIMESTAMPTZ '2025-06-30 18:00:00+00'"


def rounded_quotient_sql(
    total: str, count: str, result_type: str = "DECIMAL(10,2)"
) -> str:
    """Return SQL that computes ``total / count`` exactly and rounds half up to cents."""
    cents = f"((({total}) * 200)::HUGEINT + {count}) // (2 * nullif({count}, 0))"
    return f"(({cents})::DECIMAL(30,0) * 0.01)::{result_type}"


def _versions_sql(web_table: str, pos_table: str, loaded_at: str) -> str:
    return f"""
    SELECT 'WEB' AS feed, order_id, order_date::TIMESTAMP AS sale_time, {loaded_at} AS loaded_at,
        customer_id, customer_name AS name_or_store, country, product_id, category, quantity,
        unit_price, payment_method, order_status AS status_or_till, platform AS platform_or_cashier
    FROM {web_table}
    UNION ALL
    SELECT 'POS', receipt_no, sale_datetime, {loaded_at}, loyalty_card_no, store_location, country,
        item_code, department, qty, item_price, tender_type, register_no, cashier_id
    FROM {pos_table}"""


FEED_VERSIONS = _versions_sql("raw_web_sales", "raw_pos_sales", "NULL::TIMESTAMP")
UPDATE_VERSIONS = _versions_sql("web_sales_updates", "pos_sales_updates", "loaded_at")


def invalid_reason_sql(as_of: str) -> str:
    """Return SQL for the name of the first validity rule that a version fails."""
    return f"""CASE
        WHEN (sale_time <= {as_of}) IS NOT TRUE THEN 'bad_time'
        WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN (unit_price > 0) IS NOT TRUE THEN 'bad_price'
        WHEN (country <> if(feed = 'WEB', 'UNKNOWN', 'XX')) IS NOT TRUE THEN 'bad_country'
    END"""


def customer_tier_sql(order_count: str) -> str:
    """Return SQL for the tier of a non-anonymous customer."""
    return f"""CASE
        WHEN {order_count} >= 5 THEN 'VIP / High Frequency'
        WHEN {order_count} >= 2 THEN 'Repeat Customer'
        ELSE 'One-Time Customer'
    END"""


def all_table_ctes(prefix: str, versions_query: str, as_of: str) -> str:
    """Return the CTEs from order versions through to the gold tables, named with ``prefix``."""
    return f"""
{prefix}judged AS (
    SELECT *, {invalid_reason_sql(as_of)} AS fault,
        round(quantity::DECIMAL(20,0) * unit_price, 2) AS amount,
        row_number() OVER (
            PARTITION BY feed, order_id
            ORDER BY sale_time DESC NULLS FIRST, loaded_at DESC NULLS LAST, customer_id,
                name_or_store, country, product_id, category, quantity, unit_price,
                payment_method, status_or_till, platform_or_cashier
        ) AS place
    FROM ({versions_query})
),
{prefix}tidied AS (
    SELECT order_id, sale_time::DATE AS order_date, sale_time AS transaction_timestamp,
        ifnull(customer_id, if(feed = 'WEB', 'CUST-GUEST', 'WALK-IN')) AS customer_id,
        if(feed = 'WEB', trim(name_or_store, ' '), 'In-Store Customer') AS customer_name,
        upper(replace(trim(country, ' '), 'ß', 'SS')) AS country, product_id, category, quantity,
        try_cast(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
        try_cast(amount AS DECIMAL(10,2)) AS total_amount,
        if(feed = 'POS' AND payment_method = 'Card', 'Credit Card', payment_method)
            AS payment_method,
        if(feed = 'WEB', status_or_till, 'Completed') AS order_status,
        if(feed = 'WEB', platform_or_cashier, 'Physical POS') AS platform,
        name_or_store AS store_location, status_or_till AS register_no,
        platform_or_cashier AS cashier_id, feed AS sales_channel,
        {_LOADED_AT} AS _transformed_at, place, fault
    FROM {prefix}judged
),
{prefix}sales AS (
    SELECT * EXCLUDE (place, fault) FROM {prefix}tidied WHERE place = 1 AND fault IS NULL
), {gold_table_ctes(prefix)}"""


def gold_table_ctes(prefix: str) -> str:
    """Return the CTEs that build the gold tables from ``{prefix}sales``, named with ``prefix``."""
    return f"""
{prefix}fact AS (
    SELECT md5(ifnull(order_id, '') || '_' || ifnull(product_id, '') || '_' || sales_channel)
            AS sales_key,
        order_id, sales_channel, order_date, transaction_timestamp, customer_id, product_id,
        category, country, quantity, unit_price, total_amount, payment_method, order_status,
        platform
    FROM {prefix}sales
),
{prefix}customers AS (
    SELECT customer_id,
        CASE customer_id WHEN 'CUST-GUEST' THEN 'Guest Web Shopper'
            WHEN 'WALK-IN' THEN 'Anonymous Walk-in' ELSE max(customer_name) END AS customer_name,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_units_purchased,
        sum(total_amount)::DECIMAL(18,2) AS lifetime_spend,
        {rounded_quotient_sql("sum(total_amount)", "count(*)")} AS avg_order_value,
        if(2 * count_if(sales_channel = 'WEB') >= count(*), 'WEB', 'POS') AS preferred_channel,
        if(customer_id IN ('CUST-GUEST', 'WALK-IN'), 'Anonymous', {customer_tier_sql("total_orders")})
            AS customer_tier
    FROM {prefix}sales GROUP BY customer_id
),
{prefix}products AS (
    SELECT product_id, max(category) AS category, min(unit_price) AS min_unit_price,
        max(unit_price) AS max_unit_price,
        {rounded_quotient_sql("sum(unit_price)", "count(*)")} AS avg_unit_price,
        sum(quantity)::BIGINT AS total_units_sold,
        sum(total_amount)::DECIMAL(18,2) AS total_revenue, count(DISTINCT order_id) AS total_orders
    FROM {prefix}sales GROUP BY ALL
),
{prefix}mart AS (
    SELECT order_date, sales_channel, country, count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_id) AS total_unique_customers,
        sum(quantity)::BIGINT AS total_units_sold,
        sum(total_amount)::DECIMAL(18,2) AS total_revenue,
        {rounded_quotient_sql("sum(total_amount)", "count(*)")} AS avg_order_value
    FROM {prefix}fact GROUP BY ALL
)"""


# WITH clause defining the tables built from the feeds, plus the sales of non-anonymous customers.
WITH_TABLES = f"""WITH RECURSIVE {all_table_ctes("", FEED_VERSIONS, EXTRACT_AS_OF)},
known AS (SELECT * FROM sales WHERE customer_id NOT IN ('CUST-GUEST', 'WALK-IN'))"""

# Extends WITH_TABLES with the tables built from feeds and updates (new_fact, new_mart, etc.).
WITH_UPDATED_TABLES = f"""{WITH_TABLES},
{all_table_ctes("new_", f"{FEED_VERSIONS} UNION ALL {UPDATE_VERSIONS}", UPDATE_AS_OF)}"""

_SHARED_COLUMNS = "* EXCLUDE (store_location, register_no, cashier_id)"

SILVER_WEB_SALES = (
    f"{WITH_TABLES} SELECT {_SHARED_COLUMNS} FROM sales WHERE sales_channel = 'WEB'"
)
SILVER_POS_SALES = f"""{WITH_TABLES}
SELECT order_id, transaction_timestamp, * EXCLUDE (order_id, transaction_timestamp)
FROM sales WHERE sales_channel = 'POS'"""
CONFORMED_SALES = f"{WITH_TABLES} SELECT {_SHARED_COLUMNS} FROM sales"
FCT_SALES = f"{WITH_TABLES} SELECT * FROM fact"
DIM_CUSTOMERS = f"{WITH_TABLES} SELECT * FROM customers"
DIM_PRODUCTS = f"{WITH_TABLES} SELECT * FROM products"
DAILY_CHANNEL_PERFORMANCE = f"{WITH_TABLES} SELECT * FROM mart"

RAW_WEB_SALES = "SELECT * FROM raw_web_sales"
BRONZE_WEB = f"SELECT *, {_LOADED_AT} AS _loaded_at FROM raw_web_sales"
BRONZE_POS = f"SELECT *, {_LOADED_AT} AS _loaded_at FROM raw_pos_sales"


def _nullif_empty_sql(*columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


_WEB_TEXT_COLUMNS = _nullif_empty_sql(
    *"order_id customer_id customer_name country product_id category".split(),
    *"payment_method order_status platform".split(),
)
_POS_TEXT_COLUMNS = _nullif_empty_sql(
    *"receipt_no loyalty_card_no store_location country item_code department".split(),
    *"tender_type register_no cashier_id".split(),
)
WEB_CSV_ROUND_TRIP = f"SELECT * REPLACE ({_WEB_TEXT_COLUMNS}) FROM raw_web_sales"
POS_CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({_POS_TEXT_COLUMNS}, date_trunc('second', sale_datetime) AS sale_datetime)
FROM raw_pos_sales"""
FEED_CSV_EXPORT = f"""
SELECT 'WEB' AS feed, * FROM ({WEB_CSV_ROUND_TRIP})
UNION ALL BY NAME SELECT 'POS' AS feed, * FROM ({POS_CSV_ROUND_TRIP})"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_WEB_HEADER = (
    "order_id,order_date,customer_id,customer_name,country,product_id,category,"
    "quantity,unit_price,payment_method,order_status,platform"
)
_POS_HEADER = (
    "receipt_no,sale_datetime,loyalty_card_no,store_location,country,item_code,department,"
    "qty,item_price,tender_type,register_no,cashier_id"
)

# WITH clause that splits each landed CSV line into fields ``f`` and flags whether it is parseable.
WITH_RECORDS = f"""
WITH split AS (
    SELECT *,
        CASE left(file_name, 4) WHEN 'web/' THEN 'WEB' WHEN 'pos/' THEN 'POS' END AS feed,
        CASE feed WHEN 'WEB' THEN '{_WEB_HEADER}' WHEN 'POS' THEN '{_POS_HEADER}' END AS header,
        [
            nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] AS f
    FROM feed_csv_lines
),
records AS (
    SELECT *,
        coalesce(bool_or(line_no = 1 AND line IN (header, chr(65279) || header))
            OVER (PARTITION BY file_name), false) AS accepted,
        regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN},){{12}}')
            AND f[2] IS NOT DISTINCT FROM if(feed = 'WEB',
                strftime(try_strptime(f[2], '%Y-%m-%d'), '%Y-%m-%d'),
                strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'))
            AND regexp_full_match(ifnull(f[8], '0'), '-?[0-9]{{1,9}}')
            AND regexp_full_match(ifnull(f[9], '0'), '-?[0-9]{{1,9}}([.][0-9]{{1,4}})?') AS readable
    FROM split
)"""


def _ingest_sql(feed: str, header: str, time_type: str) -> str:
    types_by_position = {2: time_type, 8: "INTEGER", 9: "DECIMAL(18,4)"}
    select_list = ", ".join(
        f"f[{position}]::{types_by_position.get(position, 'VARCHAR')} AS {name}"
        for position, name in enumerate(header.split(","), start=1)
    )
    return f"""{WITH_RECORDS}
SELECT file_name, line_no, {select_list}, {_LOADED_AT} AS _loaded_at
FROM records WHERE feed = '{feed}' AND accepted AND readable"""


INGEST_WEB_FEED = _ingest_sql("WEB", _WEB_HEADER, "DATE")
INGEST_POS_FEED = _ingest_sql("POS", _POS_HEADER, "TIMESTAMP")

_WEB_VERSION_COLUMNS = """feed AS sales_channel, order_id, sale_time, customer_id,
    name_or_store AS customer_name, country, product_id, category, quantity, unit_price,
    payment_method, status_or_till AS order_status, platform_or_cashier AS platform"""
_POS_VERSION_COLUMNS = """feed AS sales_channel, order_id, sale_time, customer_id,
    name_or_store AS store_location, country, product_id, category, quantity, unit_price,
    payment_method, status_or_till AS register_no, platform_or_cashier AS cashier_id,
    'In-Store Customer' AS customer_name, 'Completed' AS order_status, 'Physical POS' AS platform"""

CONFORM_POS_COLUMNS = (
    f"{WITH_TABLES} SELECT {_POS_VERSION_COLUMNS} FROM judged WHERE feed = 'POS'"
)
DEDUP_LATEST = f"""{WITH_TABLES}
SELECT {_WEB_VERSION_COLUMNS} FROM judged WHERE feed = 'WEB' AND place = 1
UNION ALL BY NAME SELECT {_POS_VERSION_COLUMNS} FROM judged WHERE feed = 'POS' AND place = 1"""
FILTER_VALID_WEB = f"""{WITH_TABLES}
SELECT {_WEB_VERSION_COLUMNS} FROM judged WHERE feed = 'WEB' AND fault IS NULL"""
FILTER_VALID_POS = f"{CONFORM_POS_COLUMNS} AND fault IS NULL"
IMPUTE_CUSTOMER_ID = (
    f"{WITH_TABLES} SELECT sales_channel, order_id, customer_id FROM tidied"
)
NORMALIZE_TEXT = (
    f"{WITH_TABLES} SELECT sales_channel, order_id, customer_name, country FROM tidied"
)
MAP_TENDER_TYPE = f"""{WITH_TABLES}
SELECT order_id, payment_method FROM tidied WHERE sales_channel = 'POS'"""
CAST_SALE_TYPES = f"""{WITH_TABLES}
SELECT sales_channel, order_id, order_date, transaction_timestamp, quantity, unit_price,
    total_amount
FROM tidied WHERE fault IS NULL"""
LINE_TOTAL = f"""{WITH_TABLES}
SELECT sales_channel, order_id, total_amount FROM tidied WHERE fault IS NULL"""
SURROGATE_KEY = (
    f"{WITH_TABLES} SELECT sales_key, sales_channel, order_id, product_id FROM fact"
)
CUSTOMER_DISPLAY_NAME = (
    f"{WITH_TABLES} SELECT customer_id, customer_name FROM customers"
)
PREFERRED_CHANNEL = (
    f"{WITH_TABLES} SELECT customer_id, preferred_channel FROM customers"
)
CUSTOMER_TIER = f"{WITH_TABLES} SELECT customer_id, customer_tier FROM customers"
GOLD_TABLE_SCAN = f"""{WITH_TABLES}
SELECT customer_id, customer_tier, preferred_channel, lifetime_spend FROM customers"""
