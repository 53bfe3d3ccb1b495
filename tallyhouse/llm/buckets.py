"""Pairwise comparison of hash bucket members, split into tiles of bounded size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, align_batches_to_groups
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions

_TILE_KEY = ("bucket", "low", "high")


class Tile(NamedTuple):
    """Row indices in a batch. Every ``left`` row is compared with every ``right`` row."""

    left: np.ndarray
    right: np.ndarray

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs in a left-by-right match matrix."""
        i, j = np.nonzero(matches)
        if self.left is self.right:
            i, j = i[i < j], j[i < j]
        return self.left[i], self.right[j]


def find_skewed_buckets(entries: DataFrame, slice_rows: int) -> DataFrame:
    """Return each ``bucket`` with more than ``slice_rows`` entries and its number of ``slices``."""
    num_slices = F.ceil(F.count("*") / slice_rows).cast("int")
    return (
        entries.groupBy("bucket")
        .agg(num_slices.alias("slices"))
        .filter(F.col("slices") > 1)
    )


def partition_into_tiles(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Repartition and sort entries by ``bucket`` and tile, as ``read_tiles`` expects.

    Skewed buckets are split into slices by the hash of ``member``, with one tile per pair of
    slices. Each pair of entries in a bucket is compared once, and a tile holds at most two slices.
    """
    num_slices = F.coalesce("slices", F.lit(1))
    sliced = lookup_join(entries, skewed_buckets, ["bucket"]).select(
        *entries.columns,
        F.pmod(F.hash("member"), num_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("met"),
    )
    return (
        sliced.withColumns(
            {"low": F.least("own", "met"), "high": F.greatest("own", "met")}
        )
        .drop("met")
        .repartition(shuffle_partitions(entries.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )


def read_tiles(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Yield each batch of partitioned entries with its tiles, skipping single-entry tiles."""
    for batch, bounds in align_batches_to_groups(batches, _TILE_KEY):
        low, high, slice_ids = (
            batch[name].to_numpy() for name in ("low", "high", "own")
        )
        tiles = []
        for tile_idx in np.flatnonzero(np.diff(bounds) > 1):
            rows = np.arange(bounds[tile_idx], bounds[tile_idx + 1])
            if low[rows[0]] == high[rows[0]]:
                tiles.append(Tile(rows, rows))
            else:
                tiles.append(
                    Tile(
                        rows[slice_ids[rows] == low[rows]],
                        rows[slice_ids[rows] == high[rows]],
                    )
                )
        yield batch, tiles
