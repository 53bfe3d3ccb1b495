"""Compare table snapshots to produce change data capture (CDC) feeds and SCD Type 2 history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import to_naive_utc, timestamp_ntz_literal
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.plans.gold import fct_sales
from tallyhouse.plans.silver import (
    ORDER_KEY,
    clean_sales,
    became_due,
    get_latest_versions,
)
from tallyhouse.plans.tables import FACT
from tallyhouse.sources.scratch import Scratch, checkpoint
from tallyhouse.sources.tables import Layout
from tallyhouse.sources.warehouse import Warehouse

FACT_CHANGES = "fct_sales_changes"

_CURRENT_PARTITION = "true"


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots into ``old`` and ``new`` row structs, null where unmatched."""
    sides = [
        df.select(*key_cols, F.struct(*new_df.columns).alias(name))
        for name, df in {"old": old_df, "new": new_df}.items()
    ]
    return join_null_safe(*sides, key_cols, "full")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the joined rows that differ, with their ``change_type`` and ``changed_columns``."""
    before, after = F.col("old"), F.col("new")
    columns = sorted(new_df.columns)
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in columns
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        join_snapshots(old_df, new_df, key_cols)
        .filter(~before.eqNullSafe(after))
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns",
            F.when(change_type == "update", F.concat_ws(",", *changed_cols)),
        )
    )


def compute_fact_changes(old_fact_df: DataFrame, new_fact_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the fact table."""
    return diff_snapshots(old_fact_df, new_fact_df, ORDER_KEY).select(
        *ORDER_KEY,
        "change_type",
        "changed_columns",
        F.col("old.sales_key").alias("old_sales_key"),
        F.col("new.sales_key").alias("new_sales_key"),
        F.col("old.total_amount").alias("old_amount"),
        F.col("new.total_amount").alias("new_amount"),
    )


def compute_changes_between_versions(
    old_warehouse: Warehouse, new_warehouse: Warehouse
) -> DataFrame:
    """Return the fact changes between two warehouse versions, reading only changed partitions."""
    old_table = old_warehouse.table(FACT)
    new_table = new_warehouse.table(FACT)
    partitions = old_table.labels | new_table.labels
    changed_partitions = {
        p for p in partitions if old_table.folders([p]) != new_table.folders([p])
    }
    return compute_fact_changes(
        old_table.read(changed_partitions), new_table.read(changed_partitions)
    )


def compute_changes_from_updates(
    existing_df: DataFrame,
    updates_df: DataFrame,
    refreshed_at: datetime,
    as_of: datetime,
) -> DataFrame:
    """Return the fact changes between two refreshes, without building either fact table in full.

    Only orders with an update, or with a version dated between the two refresh times, can change.

    Args:
        existing_df: Order versions available to the refresh at ``refreshed_at``.
        updates_df: Additional order versions available to the later refresh at ``as_of``.
    """
    candidates_df = union_by_name(
        [updates_df, existing_df.filter(became_due(refreshed_at, as_of))]
    )
    with Scratch(existing_df.sparkSession) as scratch:
        affected_keys_df = scratch.checkpoint(
            candidates_df.select(*ORDER_KEY).distinct()
        )
        affected_df = lookup_join(
            existing_df, affected_keys_df, ORDER_KEY, "semi", null_safe=True
        )
        before_df = checkpoint(get_latest_versions(affected_df))
    after_df = get_latest_versions(union_by_name([before_df, updates_df]))
    return compute_fact_changes(
        fct_sales(clean_sales(before_df, refreshed_at)),
        fct_sales(clean_sales(after_df, as_of)),
    )


def merge_snapshot(
    warehouse: Warehouse,
    table_name: str,
    snapshot_df: DataFrame,
    key_cols: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Merge a snapshot into the SCD Type 2 table ``table_name`` and return the full history.

    Changed or deleted rows are expired by setting ``valid_to``, and changed or new rows get a new
    version starting at ``valid_from``. Expired versions are stored in an append-only partition.

    Raises:
        ValueError: If a later snapshot has already been merged.
    """
    metadata_key = f"snapshot.{table_name}"
    snapshot_time = to_naive_utc(snapshot_time)
    if snapshot_time < datetime.fromisoformat(
        warehouse.notes.get(metadata_key, snapshot_time.isoformat())
    ):
        raise ValueError(
            f"{table_name} already holds a snapshot later than {snapshot_time}"
        )
    effective_ts = timestamp_ntz_literal(snapshot_time)
    null_ts = F.lit(None).cast("timestamp_ntz")
    incoming_df = snapshot_df.withColumns(
        {"valid_from": effective_ts, "valid_to": null_ts, "is_current": F.lit(True)}
    )
    if table_name not in warehouse:
        history = warehouse.stage(table_name, incoming_df, Layout("is_current"))
    else:
        history = warehouse.table(table_name)
        before, after = F.col("old"), F.col("new")
        is_unchanged = before.dropFields("valid_from").eqNullSafe(
            after.dropFields("valid_from")
        )
        # A rerun with the same snapshot time overwrites its versions instead of expiring them.
        expired = F.when(
            before["valid_from"] < effective_ts,
            before.withField("valid_to", effective_ts).withField(
                "is_current", F.lit(False)
            ),
        )
        versions = F.when(is_unchanged, F.array(before)).otherwise(
            F.array(expired, after)
        )
        joined_df = join_snapshots(
            history.read([_CURRENT_PARTITION]), incoming_df, key_cols
        )
        merged_df = joined_df.select(F.inline(F.array_compact(versions)))
        history = history.without([_CURRENT_PARTITION]).append(merged_df)
    warehouse.commit({table_name: history}, {metadata_key: snapshot_time.isoformat()})
    return history.read()
