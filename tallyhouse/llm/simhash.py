"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.links import propagate_component_min
from tallyhouse.llm.pigeonhole import BITS, find_hamming_links
from tallyhouse.llm.staging import (
    compute_once,
    hash_columns,
    wrap_with_row_id,
    unwrap_record,
    workspace,
    wrap_record,
)
from tallyhouse.operators.joins import lookup_join, semi_join, anti_join
from tallyhouse.sources.scratch import checkpoint

# Matches the seed of Spark's built-in ``xxhash64``.
_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Matching criteria and tuning options for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        partitions: Number of groups the bits are split into. The default is chosen so that most
            fingerprints have no bucket collisions. Does not affect results.
        slice_rows: Row count above which a bucket is split across tasks. Does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    partitions: int | None = None
    slice_rows: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS:
            raise ValueError(
                f"shingles need a word, and the distance must be below {BITS}"
            )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = (
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(b"".join(packed), np.int64))


def fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each document's full text.

    A bit is set if it is set in more than half of the shingle hashes. Text is split on ASCII
    whitespace, and only ASCII letters are lowercased. Text shorter than a shingle is treated as
    one shingle; null text or text with no words hashes to 0.
    """
    return map_texts(docs, text, partial(_compute_fingerprints, shingle_words), "long")


def _with_group_representative(
    docs: DataFrame, simhash: Column, config: SimHashConfig, doc_id: str
) -> DataFrame:
    """Wrap each document and add ``first``, the id and row id of its group's representative."""
    wrapped_df = wrap_with_row_id(docs, id=F.col(doc_id), member=simhash)
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    with workspace(docs.sparkSession) as scratch:
        fingerprints_df = scratch.checkpoint(
            wrapped_df.groupBy("member").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("copies")
            )
        )
        links_df = find_hamming_links(
            fingerprints_df,
            config.max_distance,
            config.partitions,
            config.slice_rows,
            scratch,
        )
        representatives_df = checkpoint(
            propagate_component_min(fingerprints_df, links_df, scratch).select(
                "member", "first"
            )
        )
    return lookup_join(wrapped_df, representatives_df, ["member"]).withColumn(
        "first", F.coalesce("first", sort_key)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the document's connected component. No matching pair is
    missed. Fingerprints are deduplicated before the search, and text is never persisted or
    shuffled. Null and empty texts have fingerprint 0 and are matched like any other. Every row is
    returned, including duplicates; ``component_id`` is null only if all ids in the group are null.
    Empty input gives empty output, and other columns are ignored.
    """
    fingerprints_df = docs.select(
        doc_id, fingerprint(docs, text, config.shingle_words).alias("fingerprint")
    )
    labeled_df = _with_group_representative(
        fingerprints_df, F.col("fingerprint"), config, doc_id
    )
    return unwrap_record(labeled_df, component_id=F.col("first.id"))


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep one row with the minimum id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. The documents are rescanned for filtering instead of persisted.
    """
    dedup_key = hash_columns(doc_id, text)
    simhash = fingerprint(docs, text, config.shingle_words)
    fingerprints_df = docs.select(
        F.col(doc_id).alias("id"), dedup_key.alias("key"), simhash.alias("bits")
    )
    has_representative = F.bool_or(F.col("row") == F.col("first.row"))
    duplicate_keys_df = checkpoint(
        _with_group_representative(fingerprints_df, F.col("bits"), config, "id")
        .groupBy("record.key")
        .agg(has_representative.alias("stays"), F.count("*").alias("rows"))
        .filter(~F.col("stays") | (F.col("rows") > 1))
    )
    keyed_df = wrap_record(docs, key=compute_once(dedup_key))
    deduplicated_df = semi_join(
        keyed_df, duplicate_keys_df.filter("stays").select("key")
    ).dropDuplicates(["key"])
    return unwrap_record(
        anti_join(keyed_df, duplicate_keys_df.select("key")).unionByName(
            deduplicated_df
        )
    )
