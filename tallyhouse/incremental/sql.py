"""DuckDB reference queries that fully recompute the expected results of the incremental jobs."""

from tallyhouse.plans.sql import EXTRACT_AS_OF, UPDATE_AS_OF, WITH_UPDATED_TABLES

UPDATED_FCT_SALES = f"{WITH_UPDATED_TABLES} SELECT * FROM new_fact"

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN o.{column} IS DISTINCT FROM n.{column} THEN '{column}' END"
    for column in (
        "category country customer_id order_date order_status payment_method platform "
        "product_id quantity sales_key total_amount transaction_timestamp unit_price"
    ).split()
)

FCT_SALES_CHANGES = f"""{WITH_UPDATED_TABLES}
SELECT coalesce(o.sales_channel, n.sales_channel) AS sales_channel,
    coalesce(o.order_id, n.order_id) AS order_id,
    CASE WHEN o.sales_key IS NULL THEN 'insert' WHEN n.sales_key IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    CASE change_type WHEN 'update' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
    o.sales_key AS old_sales_key, n.sales_key AS new_sales_key,
    o.total_amount AS old_amount, n.total_amount AS new_amount
FROM fact o FULL JOIN new_fact n
    ON o.sales_channel = n.sales_channel AND o.order_id IS NOT DISTINCT FROM n.order_id
WHERE changed_columns IS DISTINCT FROM ''"""

DAILY_MART_INCREMENTAL = f"""{WITH_UPDATED_TABLES}
SELECT *, true AS changed FROM (FROM new_mart EXCEPT FROM mart)
UNION ALL SELECT *, false FROM (FROM new_mart INTERSECT FROM mart)"""

_BACKFILL_FILTER = "order_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-15'"

DAILY_MART_BACKFILL = f"""{WITH_UPDATED_TABLES}
SELECT * FROM new_mart WHERE {_BACKFILL_FILTER} UNION ALL SELECT * FROM mart WHERE NOT {_BACKFILL_FILTER}"""

DIM_CUSTOMERS_UPSERT = f"""{WITH_UPDATED_TABLES}
SELECT n.*, o.customer_tier AS previous_tier
FROM new_customers n LEFT JOIN customers o USING (customer_id)"""

DIM_PRODUCTS_SNAPSHOT = f"""{WITH_UPDATED_TABLES}
SELECT *, {EXTRACT_AS_OF} AS valid_from, {UPDATE_AS_OF} AS valid_to, false AS is_current
FROM (FROM products EXCEPT FROM new_products)
UNION ALL SELECT *, {EXTRACT_AS_OF}, NULL, true FROM (FROM products INTERSECT FROM new_products)
UNION ALL SELECT *, {UPDATE_AS_OF}, NULL, true FROM (FROM new_products EXCEPT FROM products)"""
