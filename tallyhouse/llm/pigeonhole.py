"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

The bits are split into partitions, each with a threshold of at least -1, such that
``sum(threshold + 1) == distance + 1``. Any fingerprint within that distance is then within the
threshold in at least one partition. Thresholds are chosen per fingerprint to minimize the estimated
candidate count: partitions where its value is frequent are skipped in exchange for a larger search
radius in others (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches, align_batches_to_groups
from tallyhouse.llm.links import UnionFind
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import Scratch

BITS = 64

# Maximum bits per histogram, and the cost of shuffling a probe relative to verifying a candidate.
_CELL_BITS = 11
_PROBE_COST = 16

_TILE_KEY = ("bucket", "probe_slice", "index_slice")

_COUNT_SCHEMA = pa.schema({"slot": pa.int32(), "tally": pa.int64()})
_ENTRY_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "member": pa.int64(), "probing": pa.bool_()}
)
_LINK_SCHEMA = pa.schema({"member": pa.int64(), "root": pa.int64()})


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _generate_flip_masks(bits: Sequence[int], num_flips: int) -> np.ndarray:
    """Return all masks with exactly ``num_flips`` of the given bits set."""
    masks = [
        sum(1 << int(bit) for bit in subset) for subset in combinations(bits, num_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _split_into_cells(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(np.array(bits), -(-len(bits) // _CELL_BITS))


def _cell_values(matrix: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return matrix[:, cell] @ (1 << np.arange(len(cell)))


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into cells with one histogram of all fingerprints each."""

    bits: Sequence[int]
    histograms: Sequence[np.ndarray]

    def costs(self, matrix: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the cost of each threshold from -1 to ``distance`` for each fingerprint."""
        radii = range(distance + 1)
        total = max(self.histograms[0].sum(), 1)
        candidate_counts = np.zeros((len(matrix), distance + 1))
        candidate_counts[:, 0] = total
        for cell, histogram in zip(_split_into_cells(self.bits), self.histograms):
            values = np.arange(1 << len(cell))[:, None]
            neighbor_counts = [
                histogram[values ^ _generate_flip_masks(range(len(cell)), r)].sum(
                    axis=1
                )
                for r in radii
            ]
            probs = (
                np.stack(neighbor_counts, axis=1)[_cell_values(matrix, cell)] / total
            )
            convolved = [
                (candidate_counts[:, : r + 1] * probs[:, r::-1]).sum(axis=1)
                for r in radii
            ]
            candidate_counts = np.stack(convolved, axis=1)
        probe_counts = np.array(
            [len(_generate_flip_masks(self.bits, r)) if r else 0 for r in radii]
        )
        return np.pad(
            np.cumsum(candidate_counts + _PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_groups: int
) -> list[list[int]]:
    """Split bits into ``num_groups`` balanced groups by greedily adding the most correlated bit.

    ``cooccurrence[i, j]`` counts the fingerprints, out of ``total``, with both bits i and j set.
    """
    joint_probs = cooccurrence / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_groups, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds that guarantee full recall, one row per partition.

    ``costs`` holds each partition's ``BitPartition.costs``. Uses dynamic programming, where the
    state is how much of the ``distance + 1`` budget has been allocated so far.
    """
    num_rows, num_states = costs[0].shape
    min_costs = np.full((num_rows, num_states), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((num_states, num_rows, num_states), np.inf)
        for allocated in range(num_states):
            options[allocated, :, allocated:] = (
                min_costs[:, : num_states - allocated] + cost[:, [allocated]]
            )
        choices.append(options.argmin(axis=0))
        min_costs = options.min(axis=0)
    remaining = np.full(num_rows, num_states - 1)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(num_rows), remaining]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.array(thresholds[::-1])


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the resulting fixed-size arrays."""
    totals = count_fn(np.zeros((0, BITS), np.uint8)).astype(np.int64)

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = (
            count_fn(_to_bit_matrix(batch["member"].to_numpy())) for batch in batches
        )
        sums = sum(counts, totals).astype(np.int64).ravel()
        yield pa.record_batch(
            [np.flatnonzero(sums).astype(np.int32), sums[sums != 0]], _COUNT_SCHEMA
        )

    slot_counts = (
        map_batches(fingerprints, compute_partial_counts, _COUNT_SCHEMA)
        .groupBy("slot")
        .agg(F.sum("tally"))
    )
    for slot, count in slot_counts.collect():
        totals.flat[slot] = count
    return totals


def _fit_partitions(
    fingerprints: DataFrame, distance: int, num_partitions: int | None
) -> list[BitPartition]:
    total = fingerprints.count()
    if num_partitions is None:
        max_sparse_partitions = min(BITS // (total.bit_length() + 2), distance + 2)
        num_partitions = max(max_sparse_partitions, distance // 3 + 1, 2)
    cooccurrence = _aggregate_bit_counts(
        fingerprints, lambda matrix: matrix.T.astype(float) @ matrix.astype(float)
    )
    groups = group_correlated_bits(cooccurrence, total, num_partitions)
    cells = [cell for bits in groups for cell in _split_into_cells(bits)]

    def count_values(matrix: np.ndarray) -> np.ndarray:
        values = (_cell_values(matrix, cell) for cell in cells)
        return np.stack(
            [np.bincount(value, minlength=1 << _CELL_BITS) for value in values]
        )

    histograms = iter(_aggregate_bit_counts(fingerprints, count_values))
    return [
        BitPartition(bits, [next(histograms) for _ in _split_into_cells(bits)])
        for bits in groups
    ]


def _index_and_probe(
    partitions: Sequence[BitPartition], distance: int, batches: Batches
) -> Batches:
    for batch in batches:
        fingerprints = batch["member"].to_numpy()
        matrix = _to_bit_matrix(fingerprints)
        thresholds = allocate_thresholds(
            [part.costs(matrix, distance) for part in partitions]
        )
        for partition, threshold in zip(partitions, thresholds):
            index_keys = fingerprints & _generate_flip_masks(
                partition.bits, len(partition.bits)
            )
            yield pa.record_batch(
                [index_keys, fingerprints, np.zeros(len(index_keys), bool)],
                _ENTRY_SCHEMA,
            )
            for radius in range(threshold.max(initial=0) + 1):
                masks = _generate_flip_masks(partition.bits, radius)
                should_probe = threshold >= radius
                probe_keys = (index_keys[should_probe, None] ^ masks).ravel()
                probe_fingerprints = np.repeat(fingerprints[should_probe], len(masks))
                yield pa.record_batch(
                    [probe_keys, probe_fingerprints, np.ones(len(probe_keys), bool)],
                    _ENTRY_SCHEMA,
                )


def _colocate_candidates(
    entries: DataFrame, slice_rows: int, scratch: Scratch
) -> DataFrame:
    """Co-locate each bucket's probes and indexed fingerprints, grouped by pair of slices.

    Buckets with no candidate pair of distinct fingerprints are dropped, regardless of size.
    """
    is_probe = F.col("probing")
    slice_counts = scratch.checkpoint(
        entries.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(is_probe) / slice_rows).alias("probe_slices"),
            F.ceil(F.count_if(~is_probe) / slice_rows).alias("index_slices"),
            (F.min("member") < F.max("member")).alias("mixed"),
        )
        .filter(F.col("mixed") & (F.least("probe_slices", "index_slices") > 0))
    )

    def explode_slice_ids(count_col: str, is_sliced_side: Column) -> Column:
        hashed_slice = F.array(F.pmod(F.hash("member"), count_col))
        all_slices = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(F.when(is_sliced_side, hashed_slice).otherwise(all_slices))

    return (
        lookup_join(entries, slice_counts, ["bucket"], "inner")
        .withColumn("probe_slice", explode_slice_ids("probe_slices", is_probe))
        .withColumn("index_slice", explode_slice_ids("index_slices", ~is_probe))
        .select(*_TILE_KEY, "member", "probing")
        .repartition(shuffle_partitions(entries.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )


def _verify_candidates(distance: int, batches: Batches) -> Batches:
    for batch, bounds in align_batches_to_groups(batches, _TILE_KEY):
        fingerprints = batch["member"].to_numpy().view(np.uint64)
        is_probe = batch["probing"].to_numpy(zero_copy_only=False)
        union_find = UnionFind(batch["member"])
        for start, stop in pairwise(bounds):
            rows = np.arange(start, stop)
            probe_rows = rows[is_probe[rows]]
            index_rows = rows[~is_probe[rows]]
            distances = np.bitwise_count(
                fingerprints[probe_rows, None] ^ fingerprints[index_rows]
            )
            probe_matches, index_matches = np.nonzero(
                (distances > 0) & (distances <= distance)
            )
            union_find.link(probe_rows[probe_matches], index_rows[index_matches])
        yield pa.record_batch(union_find.edges(), _LINK_SCHEMA)


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None,
    slice_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``member``-to-``root`` edges that connect fingerprints within ``distance``.

    The edges have exactly the same connected components as the graph of all matching pairs.
    ``fingerprints`` must be materialized, with distinct fingerprints in its ``member`` column.
    """
    fingerprints = fingerprints.select("member")
    probe = partial(
        _index_and_probe, _fit_partitions(fingerprints, distance, partitions), distance
    )
    entries = scratch.checkpoint(map_batches(fingerprints, probe, _ENTRY_SCHEMA))
    tiles = _colocate_candidates(entries, slice_rows, scratch)
    return scratch.checkpoint(
        map_batches(
            tiles, partial(_verify_candidates, distance), _LINK_SCHEMA
        ).distinct()
    )
