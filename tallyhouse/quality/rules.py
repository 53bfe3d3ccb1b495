"""The 39 data quality checks for the warehouse tables, and the contract report that runs them."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_small_df, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.gold import MART_KEY, TIERS
from tallyhouse.plans.silver import ORDER_KEY
from tallyhouse.plans.tables import (
    CONFORMED_SALES,
    CUSTOMERS,
    DAILY_MART,
    FACT,
    PRODUCTS,
    Reader,
)
from tallyhouse.quality.checks import check_relationships, check_unique
from tallyhouse.sources.feeds import CHANNELS, POS, WEB

# Key columns for the tables whose grain is not one row per sale.
_ROW_KEYS = {
    CUSTOMERS: ("customer_id",),
    PRODUCTS: ("product_id",),
    DAILY_MART: MART_KEY,
}


class Check(NamedTuple):
    """A column-level check. Both callables take the table and a reader for the other tables.

    Attributes:
        failures: Returns an expression that counts violations, for use in the table's ``agg``.
        offenders: Returns the rows that fail the check.
    """

    name: str
    column: str
    failures: Callable[[DataFrame, Reader], Column]
    offenders: Callable[[DataFrame, Reader], DataFrame]


def _count_subquery(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _row_check(
    name: str, column: str, is_violation: Callable[[Column], Column]
) -> Check:
    return Check(
        name,
        column,
        failures=lambda df, reader: F.count_if(is_violation(F.col(column))),
        offenders=lambda df, reader: df.filter(is_violation(F.col(column))),
    )


def not_null(column: str) -> Check:
    """Build a not-null check that counts the rows with a null value."""
    return _row_check("not_null", column, F.isnull)


def positive(column: str) -> Check:
    """Build a positive-value check that counts the rows with a zero or negative value."""
    return _row_check("positive", column, lambda value: value <= 0)


def accepted_values(column: str, *allowed: str) -> Check:
    """Build an accepted-values check that counts the distinct values not in ``allowed``."""

    def is_violation(value: Column) -> Column:
        return ~value.isin(*allowed)

    def count_failures(df: DataFrame, reader: Reader) -> Column:
        return F.count_distinct(F.when(is_violation(F.col(column)), F.col(column)))

    return _row_check("accepted_values", column, is_violation)._replace(
        failures=count_failures
    )


def unique(column: str) -> Check:
    """Build a uniqueness check that counts the distinct values occurring more than once."""

    def count_failures(df: DataFrame, reader: Reader) -> Column:
        return _count_subquery(check_unique(df, column))

    def find_violations(df: DataFrame, reader: Reader) -> DataFrame:
        duplicates = check_unique(df, column).select(F.col("value").alias(column))
        return lookup_join(df, duplicates, [column], "semi")

    return Check("unique", column, count_failures, find_violations)


def unique_by_digest(column: str) -> Check:
    """Build a ``unique`` check for long values that shuffles them only if a hash is duplicated."""
    exact_check = unique(column)

    def count_failures(df: DataFrame, reader: Reader) -> Column:
        hashes = df.select(column).dropna().select(F.xxhash64(column).alias(column))
        return exact_check.failures(
            df.filter(exact_check.failures(hashes, reader) > 0), reader
        )

    return exact_check._replace(failures=count_failures)


def relationships(column: str, parent_table: str) -> Check:
    """Build a foreign key check that counts rows with no matching ``column`` in ``parent_table``."""

    def count_failures(df: DataFrame, reader: Reader) -> Column:
        return _count_subquery(find_violations(df.select(column), reader))

    def find_violations(df: DataFrame, reader: Reader) -> DataFrame:
        return check_relationships(df, column, reader(parent_table), column)

    return Check("relationships", column, count_failures, find_violations)


# The data contract for each warehouse table.
CHECKS: dict[str, tuple[Check, ...]] = {
    WEB.silver_table: (
        unique("order_id"),
        *map(
            not_null,
            ("order_id", "customer_id", "quantity", "unit_price", "total_amount"),
        ),
        accepted_values("sales_channel", WEB.channel),
    ),
    POS.silver_table: (
        unique("order_id"),
        *map(not_null, ("order_id", "customer_id", "quantity", "unit_price")),
        accepted_values("sales_channel", POS.channel),
    ),
    CONFORMED_SALES: (
        *map(not_null, ("order_id", "customer_id", "product_id", "total_amount")),
        accepted_values("sales_channel", *CHANNELS),
    ),
    CUSTOMERS: (
        unique("customer_id"),
        not_null("customer_id"),
        accepted_values("customer_tier", *TIERS),
        accepted_values("preferred_channel", *CHANNELS),
    ),
    PRODUCTS: (
        unique("product_id"),
        *map(not_null, ("product_id", "category", "total_revenue")),
    ),
    FACT: (
        unique_by_digest("sales_key"),
        *map(not_null, ("sales_key", "order_id", "customer_id", "product_id")),
        *map(not_null, ("quantity", "total_amount")),
        relationships("product_id", PRODUCTS),
        positive("total_amount"),
        accepted_values("sales_channel", *CHANNELS),
    ),
    DAILY_MART: (
        *map(not_null, ("order_date", "total_revenue")),
        accepted_values("sales_channel", *CHANNELS),
    ),
}


def summarize_checks(
    df: DataFrame, checks: Sequence[Check], reader: Reader, **aggregates: Column
) -> DataFrame:
    """Return one row with ``rows_checked``, an array of check ``results`` and any extra aggregates.

    All checks share a single table scan, except key checks, which rescan their column.
    """
    results = (
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            check.failures(df, reader).alias("failures"),
        )
        for check in checks
    )
    return df.agg(
        F.count("*").alias("rows_checked"),
        F.array(*results).alias("results"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def build_contract_report(
    reader: Reader, table_names: Sequence[str] = tuple(CHECKS)
) -> DataFrame:
    """Run all checks on the given tables without modifying them and return one row per check."""
    summaries = union_by_name(
        summarize_checks(reader(name), CHECKS[name], reader).withColumn(
            "table_name", F.lit(name)
        )
        for name in table_names
    )
    return summaries.select("table_name", "rows_checked", F.inline("results")).select(
        "table_name",
        "column_name",
        "check_name",
        "rows_checked",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def find_failed_rows(reader: Reader, report: DataFrame) -> DataFrame:
    """Return the ``row_key`` and ``value`` of the rows that failed each check in a contract report.

    Only the tables with a failed check are read again.
    """
    id_columns = ("table_name", "column_name", "check_name")
    schema = ", ".join(
        f"{column} string" for column in (*id_columns, "row_key", "value")
    )
    failed_rows = create_small_df(report.sparkSession, [], schema)
    failed_checks = set(
        map(tuple, report.filter(~F.col("passed")).select(*id_columns).collect())
    )
    for name, checks in CHECKS.items():
        key = F.array(
            *(F.col(part).cast("string") for part in _ROW_KEYS.get(name, ORDER_KEY))
        )
        for check in checks:
            if (check_id := (name, check.column, check.name)) in failed_checks:
                details = (
                    F.array_join(key, "/", ""),
                    F.col(check.column).cast("string"),
                )
                violations = check.offenders(reader(name), reader)
                failed_rows = failed_rows.union(
                    violations.select(*map(F.lit, check_id), *details)
                )
    return failed_rows
