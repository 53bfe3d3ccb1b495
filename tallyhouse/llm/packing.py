"""Pack tokenized documents into few training sequences, splitting only oversized documents.

Pieces are hash-partitioned into lots of bounded size, each a random sample of the corpus. Each lot
is packed by an island-model grouping genetic algorithm, with islands distributed across Spark
tasks. Between epochs, a shuffle migrates each island's best packing to the next island in its lot.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    rows_to_batch,
    unflatten_bytes,
    iter_groups,
    map_batches,
    map_texts,
    concat_ranges,
)
from tallyhouse.llm.genetic import Island, Packing, cost
from tallyhouse.llm.staging import wrap_with_row_id, unwrap_record, wrap_record
from tallyhouse.llm.token_ids import ID_TYPE, encoder_for
from tallyhouse.session import shuffle_partitions

_SEQUENCES_PER_LOT = 1 << 24

# Each row holds either an island's population with the lot's piece sizes, or a migrant packing.
# Only the first island of each lot carries the row IDs.
_POPULATION_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "island": pa.int32(),
        "sizes": pa.list_(pa.int64()),
        "rows": pa.list_(pa.int64()),
        "packings": pa.list_(pa.list_(pa.list_(pa.int32()))),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {"row": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm.

    Attributes:
        lot_pieces: Expected number of pieces per lot. Each lot leaves one partly filled sequence.
        islands, population: Number of islands per lot and candidate packings per island.
        epochs, births: Number of epochs and crossovers per epoch. Elites migrate between epochs.
    """

    lot_pieces: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    births: int = 30
    seed: int = 0


def _tokenize_and_split(
    tokenizer_file: str, end_id: int, capacity: int, texts: pa.Array
) -> pa.Array:
    ids, bounds = encoder_for(tokenizer_file).encode(texts, end_id)
    counts = -(-np.diff(bounds) // capacity)
    starts = (
        np.repeat(bounds[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * capacity
    )
    pieces = unflatten_bytes(
        ids, np.append(starts, len(ids)) * ID_TYPE.itemsize, pa.binary()
    )
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), pieces)


def _count_tokens(tokenizer_file: str, end_id: int, texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(encoder_for(tokenizer_file).encode(texts, end_id)[1]))


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split every ``capacity`` tokens.

    The text column is replaced by ``piece`` (zero-based index), ``start`` (offset in the document),
    ``length`` and 32-bit ``ids``. Null or empty text yields one piece containing only ``end_id``.
    Duplicate rows are kept. Other columns pass through unless an output column has the same name.
    """
    encode = partial(_tokenize_and_split, tokenizer_file, end_id, capacity)
    encoded = wrap_record(
        docs, pieces=map_texts(docs, text_col, encode, "array<binary>")
    )
    return unwrap_record(
        encoded.select("record", F.posexplode("pieces").alias("piece", "ids")),
        piece=F.col("piece"),
        start=F.col("piece").cast("long") * capacity,
        length=(F.octet_length("ids") / ID_TYPE.itemsize).cast("long"),
        ids=F.col("ids"),
    ).drop(text_col)


def _iter_islands(
    capacity: int, seed: str, batches: Batches
) -> Iterator[tuple[dict, Island, list[Packing]]]:
    """Yield each island's state row, ``Island`` instance and packings, including migrants."""
    for group in iter_groups(batches, ["lot", "island"]):
        records = group.to_pylist()
        state = next(record for record in records if record["sizes"] is not None)
        island = Island(
            state["sizes"], capacity, Random(f"{seed} {state['lot']} {state['island']}")
        )
        packings = sorted(
            packing for record in records for packing in record["packings"]
        )
        yield state, island, [island.packing_of(packing) for packing in packings]


def _run_epoch(
    capacity: int, plan: EvolutionConfig, epoch: int, batches: Batches
) -> Batches:
    for state, island, population in _iter_islands(
        capacity, f"{plan.seed} {epoch}", batches
    ):
        evolved = island.evolve(population, plan.population, plan.births)
        packings = [[items for _, items in packing] for packing in evolved]
        lot, island_id, sizes, row_ids = (
            state[name] for name in ("lot", "island", "sizes", "rows")
        )
        if epoch + 1 < plan.epochs:
            migrant = (lot, (island_id + 1) % plan.islands, None, None, packings[:1])
            yield rows_to_batch(
                [(lot, island_id, sizes, row_ids, packings), migrant],
                _POPULATION_SCHEMA,
            )
        else:
            yield rows_to_batch(
                [(lot, 0, None if island_id else sizes, row_ids, packings[:1])],
                _POPULATION_SCHEMA,
            )


def _assign_placements(capacity: int, batches: Batches) -> Batches:
    for state, _, candidates in _iter_islands(capacity, "", batches):
        first_id = state["lot"] * _SEQUENCES_PER_LOT
        placements = []
        for sequence_id, (_, items) in enumerate(min(candidates, key=cost), first_id):
            offsets = accumulate((state["sizes"][item] for item in items), initial=0)
            placements += [
                (state["rows"][item], sequence_id, offset)
                for item, offset in zip(items, offsets)
            ]
        yield rows_to_batch(placements, _PLACEMENT_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int,
    plan: EvolutionConfig = EvolutionConfig(),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    No sequence exceeds ``capacity``, and an oversized piece fails the job. Null lengths count as 0.
    Every row is placed, including duplicates, and empty input yields empty output. Other columns
    are materialized and joined back, so select only those needed. Output columns overwrite input
    columns of the same name.
    """
    size = F.coalesce(F.col(length_col).cast("long"), F.lit(0))
    size_error = F.raise_error(
        F.lit(f"every {length_col} must lie between 0 and {capacity}")
    )
    rows = wrap_with_row_id(
        pieces, size=F.when(size.between(0, capacity), size).otherwise(size_error)
    )
    num_lots = max(round(rows.count() / plan.lot_pieces), 1)
    lots = rows.groupBy(F.pmod(F.xxhash64("row"), num_lots).alias("lot")).agg(
        F.sort_array(F.collect_list(F.struct("row", "size"))).alias("items")
    )
    populations = lots.withColumn(
        "island", F.explode(F.lit(list(range(plan.islands))))
    ).select(
        "lot",
        "island",
        F.col("items.size").alias("sizes"),
        F.when(F.col("island") == 0, F.col("items.row")).alias("rows"),
        F.array().cast("array<array<array<int>>>").alias("packings"),
    )
    num_partitions = min(
        num_lots * plan.islands, shuffle_partitions(pieces.sparkSession)
    )

    def partition_by_island(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "lot", "island").sortWithinPartitions(
            "lot", "island"
        )

    for epoch in range(plan.epochs):
        evolve = partial(_run_epoch, capacity, plan, epoch)
        populations = map_batches(
            partition_by_island(populations), evolve, _POPULATION_SCHEMA
        )
    placements = map_batches(
        partition_by_island(populations),
        partial(_assign_placements, capacity),
        _PLACEMENT_SCHEMA,
    )
    placed = rows.join(placements, "row")
    return unwrap_record(
        placed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    plan: EvolutionConfig = EvolutionConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Split and pack documents without materializing or shuffling their token IDs.

    Like ``split_into_pieces`` followed by ``pack``, including the ``ids`` column. Token IDs take
    more space than the text, so only lengths are packed and each text is tokenized again after
    its pieces are placed.
    """
    token_count = map_texts(
        docs, text_col, partial(_count_tokens, tokenizer_file, end_id), "long"
    )
    rows = wrap_with_row_id(docs, tokens=token_count)
    starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(capacity))
    pieces = rows.select("row", "tokens", F.explode(starts).alias("start"))
    length = F.least(F.col("tokens") - F.col("start"), F.lit(capacity))
    placements = (
        pack(pieces.withColumn("length", length), capacity, plan)
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "sequence_id", "offset"))
            ).alias("at")
        )
    )
    placed = rows.join(placements, "row").withColumn("text", F.col("record")[text_col])
    encoded = split_into_pieces(placed, tokenizer_file, end_id, capacity)
    piece_cols = {name: F.col(name) for name in ("piece", "start", "length", "ids")}
    placement = F.get("at", "piece")
    return unwrap_record(
        encoded,
        **piece_cols,
        sequence_id=placement["sequence_id"],
        offset=placement["offset"],
    ).drop(text_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``length``, ``ids`` and piece ``offsets``."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )
