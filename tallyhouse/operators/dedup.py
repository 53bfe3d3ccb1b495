"""Deduplicate rows by key and identify the rows that deduplication discards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import fits_broadcast, build_bloom_filter
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sources.scratch import Scratch, checkpoint


def _row_number_per_key(key_cols: Sequence[str], order_by: Sequence[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so even a hot key shuffles only
    ``limit`` rows per input partition.
    """
    return df.withColumn(rank_col, _row_number_per_key(key_cols, order_by)).filter(
        F.col(rank_col) <= limit
    )


def _is_parquet_backed(df: DataFrame) -> bool:
    return {path.rpartition(".")[2] for path in df.inputFiles()} == {"parquet"}


def dedup_latest(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    scratch: Scratch | None = None,
    rereadable: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Null keys form one group.

    Args:
        scratch: If provided, the keys of a large input are counted first, and only potential
            duplicates are shuffled and ranked. Parquet-backed input is read several times and must
            be deterministic; any other input is checkpointed first.
        rereadable: Whether the input is as cheap and safe to reread as Parquet files. Needed
            because a streaming micro-batch does not expose its input files.
    """
    if scratch is None or fits_broadcast(df):
        return top_per_key(df, key_cols, order_by, 1, "_place").drop("_place")
    materialized = (
        df if rereadable or _is_parquet_backed(df) else scratch.checkpoint(df)
    )
    key_counts = materialized.groupBy(*key_cols).agg(F.count("*").alias("_rows"))
    maybe_duplicate = build_bloom_filter(
        scratch.checkpoint(key_counts.filter("_rows > 1").select(*key_cols))
    )
    return materialized.filter(~maybe_duplicate).union(
        dedup_latest(materialized.filter(maybe_duplicate), key_cols, order_by)
    )


def get_discarded_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column], keep: Column
) -> DataFrame:
    """Return the rows dropped by ``dedup_latest(df, key_cols, order_by).where(keep)``.

    The added ``superseded`` column is true for rows dropped as duplicates, and false for rows that
    rank first for their key but do not satisfy ``keep``.

    Superseded rows cannot be pruned before the shuffle, so hot keys are ranked in two stages: first
    within shards, then across the top row of each shard.
    """
    is_superseded = F.col("superseded")
    is_discarded = is_superseded | ~keep.eqNullSafe(True)
    hot_keys = find_hot_keys(df, key_cols)
    if not hot_keys:
        return df.withColumn(
            "superseded", _row_number_per_key(key_cols, order_by) > 1
        ).filter(is_discarded)

    needs_rerank = ~is_superseded & (hot_keys.shard_count() > 1)
    ranked_in_shards = checkpoint(
        df.withColumn("_shard", hot_keys.shard(df))
        .withColumn(
            "superseded", _row_number_per_key([*key_cols, "_shard"], order_by) > 1
        )
        .filter(is_discarded | needs_rerank)
        .drop("_shard")
    )
    reranked = ranked_in_shards.filter(needs_rerank).withColumn(
        "superseded", _row_number_per_key(key_cols, order_by) > 1
    )
    return ranked_in_shards.filter(~needs_rerank).unionByName(
        reranked.filter(is_discarded)
    )
