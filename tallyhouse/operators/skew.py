"""Hot key detection and salting for skewed data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_partitions

ROWS_PER_SHARD_SETTING = "spark.tallyhouse.rowsPerShard"
DEFAULT_ROWS_PER_SHARD = 50_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_SHARD = 100
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key, identified by hash, with the number of shards each needs."""

    key: Sequence[str]
    shards_by_digest: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.shards_by_digest)

    def shard_count(self) -> Column:
        """Return the number of shards for each row's key, or 1 if the key is not hot."""
        digest = F.xxhash64(*self.key)
        hot_digests = list(self.shards_by_digest)
        counts = F.map_from_arrays(
            F.lit(hot_digests), F.lit(list(self.shards_by_digest.values()))
        )
        return F.when(digest.isin(hot_digests), counts[digest]).otherwise(1)

    def shard(self, df: DataFrame) -> Column:
        """Return each row's shard (salt). Hashing the partition ID spreads exact duplicates."""
        return F.pmod(F.hash(F.spark_partition_id(), *df.columns), self.shard_count())


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Sample ``df`` to estimate which values of ``key`` have too many rows for one task.

    The estimate only affects partitioning, never query results.
    """
    spark = df.sparkSession
    rows_per_shard = int(
        spark.conf.get(ROWS_PER_SHARD_SETTING, str(DEFAULT_ROWS_PER_SHARD))
    )
    samples_per_shard = min(_SAMPLES_PER_SHARD, rows_per_shard)
    top_keys = (
        df.select(*key)
        .sample(samples_per_shard / rows_per_shard, seed=0)
        .groupBy(F.xxhash64(*key))
        .agg(F.count("*").alias("draws"))
        .filter(F.col("draws") > samples_per_shard)
        .orderBy(F.desc("draws"))
        .limit(_MAX_HOT_KEYS)
    )
    max_shards = _SHARDS_PER_TASK * shuffle_partitions(spark)
    shards_by_digest = {
        digest: min(math.ceil(sample_count / samples_per_shard), max_shards)
        for digest, sample_count in top_keys.collect()
    }
    return HotKeys(key, shards_by_digest)
