"""Exact top-k BM25 search of a corpus for many queries at once.

The corpus is indexed within its partitions into size-bounded shards, without shuffling the text.
Only document frequencies are aggregated across shards. Queries are grouped into batches that
carry these global statistics, so a document's score is independent of its shard and the per-shard
top-k results merge into the exact global result.
"""

from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    rows_to_batch,
    chunk_bounds,
    map_batches,
    sanitize_text,
)
from tallyhouse.llm.staging import workspace
from tallyhouse.llm.wand import Bm25, Searcher, Shard, TopK
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpoint

# Placeholder for null ids. As the maximum int64, it sorts last when scores tie.
_SENTINEL_ID = 2**63 - 1
_SHARD_BYTES = 8 << 20
_SHARD_ROWS = 4096
# Every query batch deserializes every shard, so batches are sized larger than shards.
_BATCH_BYTES = 20 << 20
_BATCH_ROWS = 8192

_SHARD_SCHEMA = pa.schema(
    {"shard": pa.binary(), "documents": pa.int64(), "length": pa.int64()}
)
_FREQUENCY_SCHEMA = pa.schema({"term": pa.string(), "frequency": pa.int32()})
_BATCH_TERM_SCHEMA = pa.schema(
    {"batch": pa.int64(), "position": pa.int64(), "term": pa.string()}
)
_PARTIAL_MATCH_SCHEMA = pa.schema(
    {
        "batch": pa.int64(),
        "query_ids": pa.binary(),
        "ids": pa.binary(),
        "scores": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "doc_id": pa.int64(),
        "score": pa.float64(),
    }
)


class SearchIndex(NamedTuple):
    """A corpus index: one row per shard, plus the document frequency of each ``term``."""

    shards: DataFrame
    frequencies: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load an index written by ``build_index``."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def _select_id_and_text(df: DataFrame, text: str, row_id: str) -> DataFrame:
    non_null_id = F.coalesce(F.col(row_id).cast("long"), F.lit(_SENTINEL_ID))
    return df.select(non_null_id.alias("id"), sanitize_text(text).alias("text"))


def _index_texts(
    batches: Batches, most_bytes: int = _SHARD_BYTES, most_rows: int = _SHARD_ROWS
) -> Batches:
    for batch in batches:
        for start, stop in chunk_bounds(batch["text"], most_bytes):
            for offset in range(start, stop, most_rows):
                rows = batch[offset : min(offset + most_rows, stop)]
                shard = Shard.of(rows["id"].to_numpy(), rows["text"])
                yield rows_to_batch(
                    [(shard.to_bytes(), len(rows), shard.lengths.sum())], _SHARD_SCHEMA
                )


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _deserialize_shard(row: pa.RecordBatch, column: str) -> Shard:
    return Shard.from_bytes(row[column][0].as_buffer())


def _get_batch_id(row: pa.RecordBatch) -> int:
    return row["batch"][0].as_py()


def _list_frequencies(batches: Batches) -> Batches:
    for row in _iter_single_rows(batches):
        shard = _deserialize_shard(row, "shard")
        yield pa.record_batch([shard.terms, shard.frequencies], _FREQUENCY_SCHEMA)


def build_index(
    docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id"
) -> SearchIndex:
    """Index each document's full text by integer id and write the index to a new directory.

    Null or empty text is indexed as a document with no terms. Duplicate rows and rows with a null
    id are each indexed as separate documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    with workspace(spark):
        indexed_df = map_batches(
            _select_id_and_text(docs, text, doc_id), _index_texts, _SHARD_SCHEMA
        )
        indexed_df.write.parquet(f"{path}/shards")
        shards_df = spark.read.parquet(f"{path}/shards")
        shard_freqs_df = map_batches(
            shards_df.select("shard"), _list_frequencies, _FREQUENCY_SCHEMA
        )
        global_freqs_df = shard_freqs_df.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        global_freqs_df.write.parquet(f"{path}/frequencies")
    return SearchIndex.read(spark, path)


def _list_batch_terms(batches: Batches) -> Batches:
    for row in _iter_single_rows(batches):
        terms = _deserialize_shard(row, "queries").terms
        batch_ids = np.full(len(terms), _get_batch_id(row))
        yield pa.record_batch(
            [batch_ids, np.arange(len(terms)), terms], _BATCH_TERM_SCHEMA
        )


def _build_query_batches(queries: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Batch the queries, index each batch like a shard, and attach its document frequencies."""
    with workspace(queries.sparkSession) as scratch:
        staged_df = scratch.checkpoint(queries)
        num_rows, num_bytes = staged_df.agg(
            F.count("*"), F.sum(F.octet_length("text") + 1)
        ).first()
        partitioned_df = staged_df.repartition(
            max(num_rows // _BATCH_ROWS, (num_bytes or 0) // _BATCH_BYTES) + 1
        )
        index_queries = partial(
            _index_texts, most_bytes=_BATCH_BYTES, most_rows=_BATCH_ROWS
        )
        batches_df = scratch.checkpoint(
            map_batches(partitioned_df, index_queries, _SHARD_SCHEMA).select(
                F.monotonically_increasing_id().alias("batch"),
                F.col("shard").alias("queries"),
            )
        )
        terms_df = scratch.checkpoint(
            map_batches(batches_df, _list_batch_terms, _BATCH_TERM_SCHEMA)
        )
        entry = F.struct(
            "position", F.coalesce("frequency", F.lit(0)).alias("frequency")
        )
        batch_freqs_df = (
            lookup_join(terms_df, frequencies, ["term"])
            .groupBy("batch")
            .agg(F.sort_array(F.collect_list(entry))["frequency"].alias("frequencies"))
        )
        return checkpoint(batches_df.join(batch_freqs_df, "batch"))


def _search_shards(bm25: Bm25, k: int, block_docs: int, batches: Batches) -> Batches:
    for batch_id, pairs in groupby(_iter_single_rows(batches), _get_batch_id):
        searcher = None
        for pair in pairs:
            if searcher is None:
                queries = _deserialize_shard(pair, "queries")
                frequencies = pair["frequencies"].flatten()
                searcher = Searcher(
                    queries, frequencies.to_numpy(), bm25, k, block_docs
                )
            searcher.search(_deserialize_shard(pair, "shard"))
        results = (queries.ids, searcher.best.ids, searcher.best.scores)
        yield rows_to_batch(
            [(batch_id, *(array.tobytes() for array in results))], _PARTIAL_MATCH_SCHEMA
        )


def _merge_matches(k: int, batches: Batches) -> Batches:
    for _, partial_results in groupby(_iter_single_rows(batches), _get_batch_id):
        top_k = None
        for row in partial_results:
            query_ids, doc_ids, scores = (
                np.frombuffer(row[name][0].as_buffer(), dtype)
                for name, dtype in (
                    ("query_ids", "i8"),
                    ("ids", "i8"),
                    ("scores", "f8"),
                )
            )
            top_k = top_k or TopK(len(query_ids), k)
            top_k.offer(np.repeat(np.arange(len(query_ids)), k), doc_ids, scores)
        query_idx, rank_idx = np.nonzero(top_k.scores)
        matches = [
            (rank_idx + 1).astype(np.int32),
            top_k.ids[query_idx, rank_idx],
            top_k.scores[query_idx, rank_idx],
        ]
        yield pa.record_batch([query_ids[query_idx], *matches], _MATCH_SCHEMA)


def search_top_k(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    text: str = "text",
    query_id: str = "query_id",
    k1: float = 1.2,
    b: float = 0.75,
    block_docs: int = 128,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Queries are not truncated, and each term is weighted by its count in the query. Scores have six
    decimal places, and ties are broken by ascending id, nulls last. A document must share a term
    with the query to match, so a null or empty query, or an empty corpus, returns no rows.
    Duplicate queries each get their own results. Other columns are ignored.

    Args:
        block_docs: Number of documents skipped or scored as one block. Does not affect results.
    """
    num_docs, total_length = index.shards.agg(
        F.sum("documents"), F.sum("length")
    ).first()
    bm25 = Bm25(num_docs or 0, total_length / num_docs if total_length else 1, k1, b)
    batches_df = _build_query_batches(
        _select_id_and_text(queries, text, query_id), index.frequencies
    )
    # Cross join batches and shards. Both are read from storage, with no shuffle or broadcast.
    pairs_df = batches_df.join(
        index.shards.select("shard").hint("shuffle_replicate_nl")
    )
    partial_matches_df = map_batches(
        pairs_df, partial(_search_shards, bm25, k, block_docs), _PARTIAL_MATCH_SCHEMA
    )
    partitioned_df = partial_matches_df.repartition("batch").sortWithinPartitions(
        "batch"
    )
    matches_df = map_batches(partitioned_df, partial(_merge_matches, k), _MATCH_SCHEMA)
    nullable_ids = {
        name: F.nullif(name, F.lit(_SENTINEL_ID)) for name in ("query_id", "doc_id")
    }
    return matches_df.withColumns(nullable_ids)
