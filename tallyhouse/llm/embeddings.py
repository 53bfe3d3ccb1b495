"""Near-duplicate vector detection by cosine similarity, using p-stable LSH (Datar et al., 2004).

For unit vectors, cosine similarity maps directly to Euclidean distance. Each hash table buckets a
vector by several Gaussian projections quantized to a fixed width, so similar vectors are likely to
collide in at least one table. Candidates within a bucket are then compared exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches, ship_library
from tallyhouse.llm.buckets import (
    Tile,
    find_skewed_buckets,
    partition_into_tiles,
    read_tiles,
)
from tallyhouse.llm.links import UnionFind, propagate_component_min
from tallyhouse.llm.staging import hash_columns, unwrap_record, workspace, wrap_record
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, checkpoint

# Bucket width as a multiple of the distance at the threshold, as the paper recommends.
_BUCKET_WIDTH_IN_RADII = 4
_MIN_RADIUS = 0.01
_MIN_PROJECTIONS = 4

_LINK_SUMMARY_SCHEMA = pa.schema(
    {"member": pa.binary(), "root": pa.binary(), "links": pa.int64()}
)


@dataclass(frozen=True)
class PStableLSH:
    """Similarity threshold and tuning parameters for the LSH search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked, in (0, 1].
        recall: Probability of finding a pair exactly at the threshold, regardless of input size.
        bucket_rows: Target number of unrelated vectors per bucket.
        slice_rows: Buckets larger than this are split across tasks. Does not affect results.
        tables_per_pass: Number of hash tables shuffled at once, each with its own copy of the
            vectors. Does not affect results.
    """

    threshold: float = 0.95
    recall: float = 0.999
    seed: int = 0
    bucket_rows: int = 512
    slice_rows: int = 1024
    tables_per_pass: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )


def _collision_probability(distance: float, bucket_width: float) -> float:
    """Return the probability that two vectors ``distance`` apart collide under one projection."""
    ratio = bucket_width / distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term


@dataclass(frozen=True)
class HashTables:
    """A set of ``count`` LSH tables, each using ``projections`` random projections."""

    count: int
    projections: int
    step: float
    seed: int

    @classmethod
    def for_size(cls, num_vectors: int, method: PStableLSH) -> "HashTables":
        """Choose enough projections to keep buckets small and enough tables to reach the recall."""
        radius = max(math.sqrt(2 - 2 * method.threshold), _MIN_RADIUS)
        bucket_width = _BUCKET_WIDTH_IN_RADII * radius
        p_unrelated = _collision_probability(math.sqrt(2), bucket_width)
        required_projections = math.log(
            method.bucket_rows / max(num_vectors, 1), p_unrelated
        )
        num_projections = max(math.ceil(required_projections), _MIN_PROJECTIONS)
        table_recall = _collision_probability(radius, bucket_width) ** num_projections
        num_tables = math.ceil(math.log(1 - method.recall, 1 - table_recall))
        return cls(num_tables, num_projections, bucket_width, method.seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector in each table.

        Both matrices are rounded to integers so that their product is exact and every task assigns
        a given vector to the same buckets.
        """
        directions, offsets, multipliers = _generate_hash_params(
            self, unit_vectors.shape[1]
        )
        projected = np.rint(unit_vectors * 2**20) @ directions / 2**30
        bins = np.floor(projected / self.step + offsets).astype(np.int64)
        return (
            ((2 * bins + 1) * multipliers)
            .reshape(-1, self.count, self.projections)
            .sum(axis=2)
        )


@lru_cache(maxsize=8)
def _generate_hash_params(tables: HashTables, dimension: int) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng([tables.seed, dimension])
    size = tables.count * tables.projections
    directions = np.rint(rng.standard_normal((dimension, size)) * 2**10)
    return directions, rng.random(size), rng.integers(-(2**63), 2**63, size)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row mask, vector matrix and norms for each distinct dimension.

    Each vector is scaled by a power of two to avoid overflow when squaring. This does not change
    cosine similarity.
    """
    lengths = vectors.value_lengths().to_numpy()
    for dimension in np.unique(lengths):
        mask = lengths == dimension
        matrix = (
            vectors.filter(mask)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, dimension)
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield mask, matrix, np.linalg.norm(matrix, axis=1)


def _hash_vectors(tables: HashTables, vectors: pa.Array) -> pa.Array:
    buckets = np.empty((len(vectors), tables.count), np.int64)
    for mask, matrix, norms in _group_by_dimension(vectors):
        buckets[mask] = tables.buckets(matrix / norms[:, None])
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * tables.count, buckets.ravel()
    )


def _find_new_links(
    batch: pa.RecordBatch, tiles: list[Tile], tables: HashTables, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's matching row pairs, excluding pairs that collided in an earlier table."""
    table_ids = batch["table"].to_numpy()
    for mask, matrix, norms in _group_by_dimension(batch["vector"]):
        matrix_idx = np.cumsum(mask) - 1
        buckets = tables.buckets(matrix / norms[:, None]).T
        for tile in tiles:
            if not (len(tile.left) and mask[tile.left[0]]):
                continue
            left = matrix_idx[tile.left]
            right = matrix_idx[tile.right]
            cosines = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            )
            src, dst = tile.pairs(cosines >= threshold)
            for prior_buckets in buckets[: table_ids[tile.left[0]]]:
                is_new = (
                    prior_buckets[matrix_idx[src]] != prior_buckets[matrix_idx[dst]]
                )
                src, dst = src[is_new], dst[is_new]
            yield src, dst


def _compare_candidates(
    tables: HashTables, threshold: float, batches: Batches
) -> Batches:
    """Yield spanning forest edges and per-member link counts instead of every matching pair."""
    for batch, tiles in read_tiles(batches):
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        forest = UnionFind(batch["member"])
        for src, dst in _find_new_links(batch, tiles, tables, threshold):
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            forest.link(src, dst)
        members, roots = forest.edges()
        yield pa.record_batch(
            [members, roots, np.zeros(len(roots), np.int64)], _LINK_SUMMARY_SCHEMA
        )
        linked = batch["member"].filter(link_counts > 0)
        yield pa.record_batch(
            [linked, linked, link_counts[link_counts > 0]], _LINK_SUMMARY_SCHEMA
        )


def _find_similar_vectors(
    distinct_df: DataFrame, method: PStableLSH, scratch: Scratch
) -> DataFrame:
    tables = HashTables.for_size(distinct_df.count(), method)
    ship_library(distinct_df.sparkSession)
    hash_vectors = F.arrow_udf(
        lambda vectors: _hash_vectors(tables, vectors), "array<long>"
    )
    entries = distinct_df.select(
        "member",
        "copies",
        "vector",
        F.posexplode(hash_vectors("vector")).alias("table", "bucket"),
    )
    skewed_buckets = scratch.checkpoint(find_skewed_buckets(entries, method.slice_rows))
    compare = partial(_compare_candidates, tables, method.threshold)
    results = []
    for start in range(0, tables.count, method.tables_per_pass):
        pass_df = entries.filter(
            F.col("table").between(start, start + method.tables_per_pass - 1)
        )
        links = map_batches(
            partition_into_tiles(pass_df, skewed_buckets), compare, _LINK_SUMMARY_SCHEMA
        )
        results.append(scratch.checkpoint(links))
    totals = (
        union_by_name(results)
        .groupBy("member", "root")
        .agg(F.sum("links").alias("links"))
    )
    return scratch.checkpoint(totals)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def flag_near_duplicate_vectors(
    df: DataFrame,
    method: PStableLSH = PStableLSH(),
    vector_col: str = "embedding",
    id_col: str = "vec_id",
) -> DataFrame:
    """Flag near-duplicate vectors by adding ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a double-precision cosine similarity at or above
    the threshold. ``component_id`` is the minimum id in the row's connected component, and is null
    only if all of its ids are null. ``kept`` is true when a row's id equals its ``component_id``.

    Identical vectors are always linked and are deduplicated before the search. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. All rows are returned, including duplicates. Other columns are preserved,
    except that output columns overwrite any with the same name.
    """
    member = F.when(_is_finite_nonzero(F.col(vector_col)), hash_columns(vector_col))
    keyed_df = wrap_record(
        df, id=F.col(id_col), member=member, vector=F.col(vector_col)
    )
    with workspace(df.sparkSession) as scratch:
        distinct_df = scratch.checkpoint(
            keyed_df.filter(F.col("member").isNotNull())
            .groupBy("member", "vector")
            .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        )
        links = _find_similar_vectors(distinct_df, method, scratch)
        counts = links.groupBy("member").agg(F.sum("links").alias("links"))
        components = propagate_component_min(distinct_df.drop("vector"), links, scratch)
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        summary = checkpoint(
            components.join(counts, "member", "left").select(
                "member", "first", n_links.alias("links")
            )
        )
    component_id = F.coalesce("first", "id")
    return unwrap_record(
        lookup_join(keyed_df.drop("vector"), summary, ["member"]),
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component_id,
        kept=F.col("id").eqNullSafe(component_id),
    )
