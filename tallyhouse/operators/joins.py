"""Equi-joins for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import find_hot_keys

# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets in its word.
_MAX_BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, but with null-safe equality."""
    aliases = {column: f"_right_{column}" for column in key}
    join_condition = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {name: F.coalesce(name, aliases[name]) for name in key}
        )
    return joined.drop(*aliases.values())


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is the file size for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold`` by Spark's measure."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(df) <= threshold


def build_bloom_filter(keys: DataFrame) -> Column:
    """Build a bounded-size Bloom filter predicate that matches every key, with few false positives.

    ``keys`` must be materialized, and the filtered DataFrame must have its columns and types.
    """
    num_words = min(size_in_bytes(keys) // 8 + 1, _MAX_BLOOM_FILTER_WORDS)
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 32) % num_words
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    zero_words = keys.sparkSession.range(num_words, numPartitions=1).withColumn(
        "mask", one - one
    )
    bitset = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("id")
        .agg(F.bit_or("mask").alias("mask"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "mask")))["mask"])
    )
    return F.get(bitset.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that have a null-safe match in the materialized ``keys``.

    The full table is never shuffled. Spark broadcasts ``keys`` if it is small enough; otherwise
    a Bloom filter drops nearly all non-matching rows at the scan.
    """
    candidates = df if fits_broadcast(keys) else df.filter(build_bloom_filter(keys))
    return join_null_safe(candidates, keys, keys.columns, "semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, also without shuffling the full table."""
    if fits_broadcast(keys):
        return join_null_safe(df, keys, keys.columns, "anti")
    might_match = build_bloom_filter(keys)
    false_positives = join_null_safe(df.filter(might_match), keys, keys.columns, "anti")
    return df.filter(~might_match).union(false_positives)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise each hot key is salted across
    several shards, and its lookup rows are replicated to each shard. Detecting hot keys takes an
    extra scan of ``df``, so both sides should ideally be materialized.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        null_safe: Whether a null key matches a null key.
        skewed_like: A DataFrame with the same hot keys as ``df`` that is cheaper to scan.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    join = join_null_safe if null_safe else type(df).join
    skew_source = df if skewed_like is None else skewed_like
    if fits_broadcast(lookup) or not (hot_keys := find_hot_keys(skew_source, key)):
        return join(df, lookup, list(key), how)
    salted = df.withColumn("_shard", hot_keys.shard(df))
    replicated = lookup.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), hot_keys.shard_count() - 1))
    )
    return join(salted, replicated, [*key, "_shard"], how).drop("_shard")
