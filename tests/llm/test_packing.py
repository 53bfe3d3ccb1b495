"""Tests for sequence packing: overlaps, a best-fit decreasing baseline and token id round trips."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.genetic import Island
from tallyhouse.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
    pack_documents,
)
from tallyhouse.llm.words import get_tokenizer_path
from tallyhouse.operators.frames import create_small_df
from tests.llm import corpus
from tests.llm.test_token_files import reference_token_ids

VOCABULARY = get_tokenizer_path("word_bpe_49k.json")


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_sizes(num_bins: int) -> list[int]:
    """Generate sizes that exactly fill ``num_bins`` bins of 1000 but are hard for greedy packing."""
    rng = Random(16)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(num_bins)]
    return [
        size
        for first, second in pairs
        for size in (first, second, 1000 - first - second)
    ]


def make_lengths_df(spark, sizes: list):
    return corpus.with_colliding_columns(
        create_small_df(spark, [(size,) for size in sizes], "length long")
    )


def test_packing_preserves_all_token_ids(spark, as_at_scale):
    rng = Random(17)
    texts = [corpus.generate_text(rng, rng.randint(1, 50)) for _ in range(150)]
    rows = corpus.with_edge_case_rows(
        [*texts, "a " * 63, "a " * 64, corpus.generate_text(rng, 8_000)]
    )
    config = EvolutionConfig(lot_pieces=200)
    packed_df = pack_documents(corpus.documents(spark, rows), VOCABULARY, 1, 64, config)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    def read_token_ids(row) -> list[int]:
        return np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        ).tolist()

    assert Counter(
        (row.doc_id, row.piece, row.start, *read_token_ids(row)) for row in packed_rows
    ) == Counter(
        (row[0], start // 64, start, *token_ids[start : start + 64])
        for row, token_ids in zip(
            rows, reference_token_ids(VOCABULARY, [row[1] for row in rows], 1)
        )
        for start in range(0, len(token_ids), 64)
    )
    assert (
        count_sequences(packed_rows, 64)
        <= 1.02 * sum(row.length for row in packed_rows) / 64
    )
    corpus.assert_colliding_columns_preserved(packed_df, "start")


def test_genetic_packing_outperforms_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(60)
    greedy_bin_count = len(
        Island(sizes, 1000, Random(0)).best_fit([], range(len(sizes)))
    )
    packed_rows = pack(
        make_lengths_df(spark, sizes), 1000, EvolutionConfig(births=300)
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(sizes)
    assert 60 <= count_sequences(packed_rows, 1000) < greedy_bin_count


def test_crossover_assigns_each_item_exactly_once():
    sizes = generate_triplet_sizes(30)
    island = Island(sizes, 1000, Random(1))
    current, previous = (island.best_fit([], range(90), blur=0.5) for _ in range(2))
    for _ in range(50):
        current, previous = island.crossover(previous, current), current
        assert sorted(item for _, items in current for item in items) == list(range(90))
        assert all(
            load == sum(sizes[item] for item in items) <= 1000
            for load, items in current
        )


def test_null_duplicate_and_oversized_lengths(spark):
    assert (
        count_sequences(
            pack(make_lengths_df(spark, [None, 0, 10, *[5] * 6]), 10).collect(), 10
        )
        == 4
    )
    with pytest.raises(Exception, match="must lie between 0 and 10"):
        pack(make_lengths_df(spark, [11]), 10)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = split_into_pieces(corpus.documents(spark, []), VOCABULARY, 1, 64)
    assert assemble_sequences(pack(pieces_df, 64)).collect() == []
