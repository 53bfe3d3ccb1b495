"""Tests for the helpers that split work into size-bounded batches."""

import weakref
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    CHUNK_BYTES,
    _split_results_and_release_memory,
    chunk_bounds,
    iter_groups,
    map_batches,
)
from tallyhouse.llm.buckets import find_skewed_buckets, partition_into_tiles, read_tiles
from tallyhouse.llm.lattice import vocabulary_for
from tallyhouse.llm.links import UnionFind
from tallyhouse.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY
from tallyhouse.llm.token_ids import encoder_for
from tallyhouse.llm.words import WordCache, get_tokenizer_path
from tallyhouse.operators.frames import create_small_df
from tests.support import settings


def test_chunks_cover_all_rows_and_split_before_oversized_text():
    texts = pa.array(["", "ab", "x" * 100, "", "cd", "efg"])
    bounds = chunk_bounds(texts, 8)
    assert [row for start, stop in bounds for row in range(start, stop)] == list(
        range(6)
    )
    assert bounds[0] == (0, 2)
    assert chunk_bounds(texts[:0]) == []


def test_input_batch_size_is_bounded_unless_overridden(spark):
    texts_df = spark.range(1200, numPartitions=1).select(
        F.lpad("id", 10_000, "x").alias("text")
    )
    schema = pa.schema({"rows": pa.int64(), "bytes": pa.int64()})

    def measure_batches(batches):
        return (
            pa.record_batch([[len(batch)], [batch.nbytes]], schema) for batch in batches
        )

    row_counts, byte_sizes = zip(
        *map_batches(texts_df, measure_batches, schema).collect()
    )
    assert sum(row_counts) == 1200
    assert CHUNK_BYTES // 2 < max(byte_sizes) <= CHUNK_BYTES
    arrow_batch_stats = texts_df.mapInArrow(
        measure_batches, "rows long, bytes long"
    ).collect()
    assert max(batch.bytes for batch in arrow_batch_stats) <= CHUNK_BYTES // 8
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "32m"}):
        assert len(map_batches(texts_df, measure_batches, schema).collect()) == 1


def test_iter_groups_merges_groups_spanning_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [3, 3], [3])]
    actual = [group["key"].to_pylist() for group in iter_groups(batches, ["key"])]
    assert actual == [[1, 1, 1], [2], [3, 3, 3]]


def test_word_cache_computes_each_word_once_and_is_correct_after_eviction():
    computed_words = []

    def to_upper(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(to_upper, max_bytes=200)
    assert cache(pa.array(["a", "b", "a"])).to_pylist() == ["A", "B", "A"]
    assert cache(pa.array(["c", "a"])).to_pylist() == ["C", "A"]
    assert computed_words == ["a", "b", "c"]
    for size in (50, 30, 70):
        words = [f"w{i}" for i in range(size)]
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]


def test_large_word_cache_is_not_copied_on_insert():
    cache = WordCache(pc.utf8_reverse)
    for start in range(0, 600_000, 50_000):
        cache(pa.array(np.arange(start, start + 50_000)).cast(pa.string()))
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        actual = cache(pa.array(["599998", "new", "12", "new", "300001"])).to_pylist()
    finally:
        pa.set_memory_pool(default_pool)
        # Arrow buffers must not outlive the memory pool that allocated them.
        del cache
    assert actual == ["899995", "wen", "21", "wen", "100003"]
    assert tracking_pool.max_memory() < 4 << 20


def test_worker_evicts_unused_vocabularies():
    word_path = get_tokenizer_path(WORD_VOCABULARY)
    piece_path = get_tokenizer_path(PIECE_VOCABULARY)

    def end_task() -> None:
        list(_split_results_and_release_memory([]))

    vocabulary_ref = weakref.ref(vocabulary_for(piece_path))
    encoder_ref = weakref.ref(encoder_for(word_path))
    end_task()
    assert vocabulary_ref() is not None
    assert encoder_for(word_path) is encoder_ref()
    end_task()
    assert vocabulary_ref() is None
    assert encoder_ref() is not None
    vocabulary_for(piece_path)
    assert encoder_ref() is None


def test_large_results_are_split_into_small_batches():
    texts = pa.array([f"{i:x>10000}" for i in range(400)])
    batches = list(_split_results_and_release_memory([texts[:0], texts]))
    assert pa.concat_arrays(batches) == texts
    assert max(batch.nbytes for batch in batches) <= CHUNK_BYTES // 8


def test_union_find_merges_transitive_links_and_duplicate_members():
    union_find = UnionFind(pa.array([10, 11, 12, 13, 12, 14, 15]))
    union_find.link(np.array([2, 1, 4]), np.array([1, 0, 5]))
    members, roots = (endpoints.to_pylist() for endpoints in union_find.edges())
    assert dict(zip(members, roots)) == {11: 10, 12: 10, 14: 10}


def test_skewed_bucket_is_split_into_tiles_covering_each_pair_once(spark, as_at_scale):
    rows = [(7, member) for member in range(60)] + [(8, 60), (8, 61), (9, 62)]
    entries_df = create_small_df(spark, rows, "bucket long, member long")
    tiled_table = partition_into_tiles(
        entries_df, find_skewed_buckets(entries_df, 6)
    ).toArrow()
    pair_counts = Counter()
    for batch, tiles in read_tiles(iter(tiled_table.to_batches(17))):
        members = batch["member"].to_numpy()
        for tile in tiles:
            assert len(tile.left) + len(tile.right) <= 30
            left, right = tile.pairs(np.ones((len(tile.left), len(tile.right)), bool))
            pair_counts.update(map(frozenset, zip(members[left], members[right])))
    assert pair_counts == Counter(
        map(frozenset, [*combinations(range(60), 2), (60, 61)])
    )
