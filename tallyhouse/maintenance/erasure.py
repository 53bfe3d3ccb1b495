"""Erase the ids and names of dormant customers while retaining all their sales.

Erasure covers only the seven tables of a full refresh. The source feeds and any other derived data
still contain the ids, so a later build restores them and must be followed by another erasure.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.analytics.identity import resolve_identity_groups
from tallyhouse.incremental.ledger import follows_ledger
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join, build_bloom_filter
from tallyhouse.plans.gold import filter_known_customers
from tallyhouse.plans.silver import ORDER_KEY, conformed_sales
from tallyhouse.plans.tables import MODELS, stage_from_silver
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import ANONYMOUS_IDS, FEEDS, WEB, Feed
from tallyhouse.sources.scratch import checkpoint, passing_checkpoints
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import NotBuiltError, Warehouse

_BUYER_COLUMNS = (*ORDER_KEY, "customer_id", "customer_name")
_CHANGE_FLAGS = ("altered", "rebooked")


class ErasureResult(NamedTuple):
    """The result of an erasure run.

    Attributes:
        changed_rows: The number of existing rows updated or deleted in each table.
        folders_left: Superseded folders written by earlier runs. The erasure is not complete until
            a retention job has deleted them.
    """

    changed_rows: Mapping[str, int]
    folders_left: list[str]


def find_active_customers(
    sales: DataFrame, identity_groups: DataFrame, cutoff: date
) -> DataFrame:
    """Return each ``customer_id`` with a sale on or after ``cutoff``, plus its identity group's ids.

    Anonymous placeholder ids are shared by many people, so they are never active and never make a
    group active.
    """
    recent_sales = filter_known_customers(sales).filter(F.col("order_date") >= cutoff)
    recent_customers = checkpoint(recent_sales.select("customer_id").distinct())
    active_groups = checkpoint(
        identity_groups.join(recent_customers, "customer_id", "semi")
        .select("group_id")
        .distinct()
    )
    linked_customers = lookup_join(
        filter_known_customers(identity_groups), active_groups, ["group_id"], "semi"
    )
    return recent_customers.union(linked_customers.select("customer_id")).distinct()


def anonymise(
    sales: DataFrame, feed: Feed, active_customers: DataFrame, cutoff: date
) -> DataFrame:
    """Reassign sales before ``cutoff`` to the feed's anonymous id, unless the customer is active.

    Affected web orders also have ``customer_name`` set to null, including guest orders. Adds two
    flags: ``altered`` if the row changed, and ``rebooked`` if its ``customer_id`` changed. A Bloom
    filter limits the shuffle almost entirely to dormant customers' sales.
    """
    replacements = {"customer_id": F.lit(feed.anonymous_id)}
    if feed is WEB:
        replacements["customer_name"] = F.lit(None).cast("string")
    before_cutoff = F.col("order_date") < cutoff
    customer_id = F.col("customer_id")
    is_known = customer_id.isNotNull() & ~customer_id.isin(*ANONYMOUS_IDS)
    past_customers = (
        sales.filter(before_cutoff & is_known).select(customer_id).distinct()
    )
    dormant_customers = checkpoint(
        past_customers.join(active_customers, "customer_id", "anti")
    )
    is_candidate = before_cutoff & is_known & build_bloom_filter(dormant_customers)
    dormant_lookup = dormant_customers.withColumn("due", F.lit(True))
    flagged_sales = (
        sales.filter(~is_candidate)
        .withColumn("due", before_cutoff & ~is_known)
        .unionByName(
            lookup_join(sales.filter(is_candidate), dormant_lookup, ["customer_id"])
        )
    )
    should_erase = F.col("due").eqNullSafe(True)
    row_changed = should_erase & ~F.array(*replacements).eqNullSafe(
        F.array(*replacements.values())
    )
    id_changed = should_erase & ~customer_id.eqNullSafe(feed.anonymous_id)
    masked_columns = {
        name: F.when(should_erase, value).otherwise(F.col(name))
        for name, value in replacements.items()
    }
    return flagged_sales.withColumns(
        {**masked_columns, "altered": row_changed, "rebooked": id_changed}
    ).drop("due")


def erase_dormant_customers(
    warehouse: Warehouse, links: DataFrame, cutoff: date
) -> ErasureResult:
    """Anonymise the stored sales of customers with no purchases on or after ``cutoff``.

    Ids connected by ``links`` are treated as one customer. The other five tables are rebuilt from
    the two feeds' silver tables, and all seven are committed atomically; sales and revenue are
    preserved. Nothing is written if there is nothing to erase. Do not run it concurrently with
    other readers or writers.

    Raises:
        NotBuiltError: If the gold tables are maintained by incremental merges, whose sales are
            missing from the silver tables.
    """
    if follows_ledger(warehouse):
        raise NotBuiltError(
            f"{warehouse.folder} has been merged into; build it before erasing"
        )
    silver = {feed: warehouse.read(feed.silver_table) for feed in FEEDS}
    changed_rows = dict.fromkeys(MODELS, 0)
    with passing_checkpoints():
        sales = conformed_sales(*silver.values())
        active_customers = checkpoint(
            find_active_customers(sales, resolve_identity_groups(links), cutoff)
        )
        erased = {
            feed: anonymise(silver[feed], feed, active_customers, cutoff)
            for feed in FEEDS
        }
        change_counts = dict(
            zip(
                FEEDS,
                run_concurrently(warehouse.spark, _count_change_flags, erased.values()),
            )
        )
        if any(counts.altered for counts in change_counts.values()):
            anonymised_silver = {
                feed.silver_table: df.drop(*_CHANGE_FLAGS)
                for feed, df in erased.items()
            }
            staged = stage_from_silver(warehouse, anonymised_silver)
            changed_rows |= _count_changed_rows(warehouse, staged, change_counts)
            warehouse.commit(staged)
    return ErasureResult(changed_rows, warehouse.remove_own_unused_folders(MODELS))


def _count_change_flags(erased: DataFrame) -> Row:
    return erased.agg(*(F.count_if(flag).alias(flag) for flag in _CHANGE_FLAGS)).first()


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same rows in any order, by summing 64-bit row hashes."""
    row_hash = F.xxhash64(*left.columns, *map(F.isnull, left.columns))
    checksum_parts = (
        F.lit(1),
        F.shiftright(row_hash, 32),
        F.shiftright(F.shiftleft(row_hash, 32), 32),
    )
    signed_parts = union_by_name(
        df.select(
            *((sign * part).alias(f"part{i}") for i, part in enumerate(checksum_parts))
        )
        for sign, df in ((1, left), (-1, right))
    )
    return not any(signed_parts.groupBy().sum().first())


def _count_changed_rows(
    warehouse: Warehouse, staged: Mapping[str, Table], change_counts: Mapping[Feed, Row]
) -> dict[str, int]:
    """Count the existing rows of each table that are missing from its staged version.

    Erasure changes only a sale's customer columns, so a table with the same sales as the silver
    tables reuses their change counts. Only aggregate tables, and tables left stale by a failed
    check, need a row-by-row comparison.
    """
    silver_counts = {
        feed.silver_table: counts.altered for feed, counts in change_counts.items()
    }

    def count_table_changes(name: str) -> int:
        if name in silver_counts:
            return silver_counts[name]
        existing = warehouse.read(name)
        if "order_id" in existing.columns:
            existing = existing.select(
                *(column for column in _BUYER_COLUMNS if column in existing.columns)
            )
            if _have_same_rows(
                existing, conformed_sales(*map(warehouse.read, silver_counts))
            ):
                flag = "altered" if "customer_name" in existing.columns else "rebooked"
                return sum(counts[flag] for counts in change_counts.values())
        return existing.exceptAll(staged[name].read().select(*existing.columns)).count()

    table_names = [name for name in staged if name in warehouse]
    return dict(
        zip(
            table_names,
            run_concurrently(warehouse.spark, count_table_changes, table_names),
        )
    )
