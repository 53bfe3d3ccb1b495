"""Expected results of the maintenance jobs, expressed as full recomputations in DuckDB SQL."""

from collections.abc import Iterable

from tallyhouse.analytics.sql import IDENTITIES
from tallyhouse.plans.sql import (
    FEED_VERSIONS,
    UPDATE_AS_OF,
    UPDATE_VERSIONS,
    WITH_TABLES,
    WITH_UPDATED_TABLES,
    all_table_ctes,
    gold_table_ctes,
)
from tallyhouse.quality.sql import WAREHOUSE_REBUILD

# Table name -> (source relation, units column, revenue column).
_TABLES = {
    "silver_web_sales": (
        "sales WHERE sales_channel = 'WEB'",
        "quantity",
        "total_amount",
    ),
    "silver_pos_sales": (
        "sales WHERE sales_channel = 'POS'",
        "quantity",
        "total_amount",
    ),
    "conformed_sales": ("sales", "quantity", "total_amount"),
    "fct_sales": ("fact", "quantity", "total_amount"),
    "dim_customers": ("customers", "total_units_purchased", "lifetime_spend"),
    "dim_products": ("products", "total_units_sold", "total_revenue"),
    "daily_channel_performance": ("mart", "total_units_sold", "total_revenue"),
}
_MERGED_TABLES = ("fct_sales", "dim_customers", "daily_channel_performance")


def _totals_sql(prefix: str, table_names: Iterable[str] = _TABLES) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count() AS row_count,
            coalesce(sum({units_col}), 0)::BIGINT AS units,
            coalesce(sum({revenue_col}), 0)::DECIMAL(18,2) AS revenue FROM {prefix}{source}"""
        for name, (source, units_col, revenue_col) in _TABLES.items()
        if name in table_names
    )


def _bronze_totals_sql(*table_templates: str) -> str:
    queries = []
    for feed, units_col in (("web", "quantity"), ("pos", "qty")):
        source = " UNION ALL ".join(
            f"SELECT {units_col} FROM {table.format(feed)}" for table in table_templates
        )
        aggregates = f"count(), coalesce(sum({units_col}), 0)::BIGINT, NULL"
        queries.append(f"SELECT 'bronze_{feed}', {aggregates} FROM ({source})")
    return " UNION ALL ".join(queries)


PUBLISHED_TOTALS = f"""{WITH_UPDATED_TABLES},
held_back AS (SELECT table_name FROM ({WAREHOUSE_REBUILD}) WHERE status = 'skipped')
SELECT 'before' AS stage, table_name AS relation_name, row_count, units, revenue
FROM ({_totals_sql("")} UNION ALL {_bronze_totals_sql("raw_{}_sales")})
UNION ALL SELECT 'after', * FROM ({_totals_sql("")}) SEMI JOIN held_back USING (table_name)
UNION ALL SELECT 'after', * FROM ({_totals_sql("new_")}) ANTI JOIN held_back USING (table_name)
UNION ALL SELECT 'after', * FROM ({_bronze_totals_sql("raw_{}_sales", "{}_sales_updates")})"""

_EARLY_VERSIONS = f"""{FEED_VERSIONS}
UNION ALL SELECT * FROM ({UPDATE_VERSIONS}) WHERE loaded_at < TIMESTAMP '2025-07-05'"""

# Excludes file and stored record counts, which depend on the physical layout.
TOTALS_AROUND_COMPACTION = f"""{WITH_UPDATED_TABLES},
{all_table_ctes("early_", _EARLY_VERSIONS, UPDATE_AS_OF)}
SELECT unnest(['merged', 'compacted']) AS stage, * FROM ({_totals_sql("early_", _MERGED_TABLES)})
UNION ALL SELECT 'continued', * FROM ({_totals_sql("new_", _MERGED_TABLES)})"""

_CUSTOMER_COUNTS = {
    "dim_products": "NULL",
    "daily_channel_performance": "coalesce(sum(total_unique_customers), 0)",
}
_ERASED_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count() AS row_count,
        (SELECT count() FROM (FROM {source} EXCEPT ALL FROM erased_{source})) AS changed_rows,
        {_CUSTOMER_COUNTS.get(name, "count(DISTINCT customer_id)")}::BIGINT AS customers,
        coalesce(sum({revenue_col}), 0)::DECIMAL(18,2) AS revenue FROM erased_{source}"""
    for name, (source, _, revenue_col) in _TABLES.items()
)

TOTALS_AFTER_ERASURE = f"""{WITH_TABLES}, {IDENTITIES},
active AS (
    SELECT customer_id FROM known LEFT JOIN identities USING (customer_id)
    QUALIFY max(order_date) OVER (PARTITION BY coalesce(group_id, customer_id)) >= '2025-01-01'
),
erased_sales AS (
    SELECT * EXCLUDE (dormant) REPLACE (
        if(dormant, if(sales_channel = 'WEB', 'CUST-GUEST', 'WALK-IN'), customer_id) AS customer_id,
        if(dormant AND sales_channel = 'WEB', NULL, customer_name) AS customer_name
    )
    FROM (
        SELECT *, order_date < '2025-01-01' AND customer_id NOT IN (FROM active) AS dormant
        FROM sales
    )
), {gold_table_ctes("erased_")}
{_ERASED_TOTALS}"""
