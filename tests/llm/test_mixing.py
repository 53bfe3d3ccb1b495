"""Tests for min-cost flow against exhaustive search, and for source mixes against their targets."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from tallyhouse.llm.quotas import (
    PRICE_STEPS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tallyhouse.operators.frames import create_small_df
from tests.llm import corpus

MULTI_SOURCE_SCHEMA = "doc_id long, sources array<string>, words long"


def test_excess_over_cap_is_redistributed():
    weights = {"a": 5, "b": 2, None: 1, "d": 2}
    caps = {"a": 10, "b": 30, None: 99, "d": 99, "e": 9}
    assert compute_capped_targets(100, weights, caps) == {
        "a": 10,
        "b": 30,
        None: 20,
        "d": 40,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(40))
def test_solver_finds_min_cost_max_flow(seed):
    rng = Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 3
    )
    sizes = {pattern: rng.randint(0, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}

    def compute_objective(usage: Counter) -> tuple[int, int]:
        units = (
            (unit, sizes[p])
            for p, count in usage.items()
            for unit in range(1, count + 1)
        )
        return usage.total(), sum(-unit * PRICE_STEPS // size for unit, size in units)

    def list_allocations(source: str) -> list[Counter]:
        source_patterns = [pattern for pattern in patterns if source in pattern]
        candidates = product(range(quotas[source] + 1), repeat=len(source_patterns))
        return [
            Counter(dict(zip(source_patterns, amounts)))
            for amounts in candidates
            if sum(amounts) <= quotas[source]
        ]

    usages = (
        sum(assignment, Counter())
        for assignment in product(*map(list_allocations, quotas))
    )
    optimum = max(
        compute_objective(usage)
        for usage in usages
        if all(usage[p] <= 2 * sizes[p] for p in patterns)
    )
    flow = solve_min_cost_flow(sizes, quotas, 2)
    assert all(flow[source] in list_allocations(source) for source in quotas)
    assert compute_objective(sum(flow.values(), Counter())) == optimum


def test_multi_source_documents_are_assigned_to_minimize_repeats(spark, as_at_scale):
    rng = Random(18)
    source_lists = (
        [["web"]] * 400
        + [["web", "news"], ["news", "web", "web"]] * 50
        + [["news"]] * 50
    )
    rows = [
        (doc_id, sources, rng.randint(1, 19))
        for doc_id, sources in enumerate(source_lists)
    ]
    docs_df = corpus.with_colliding_columns(
        create_small_df(spark, rows, MULTI_SOURCE_SCHEMA)
    )

    def build_mix(df, seed: int):
        weights = {"web": 1, "news": 1}
        return mix_sources(df, weights, F.col("sources"), F.col("words"), seed=seed)

    mix = build_mix(docs_df, 0)
    decisions = mix.decisions().collect()
    words_by_source = Counter()
    for row in decisions:
        assert row.copies in ((0, 1) if row.sources == ["web"] else (1, 2))
        assert set(row.counts_for) <= {"news" if "news" in row.sources else "web"}
        words_by_source.update(
            {source: row.words * row.copies for source in row.counts_for}
        )
    expected_target = sum(row[2] for row in rows) / 2
    assert all(
        abs(words_by_source[source] - expected_target) <= 20
        for source in ("web", "news")
    )
    assert {row.target for row in mix.sources.collect()} == {expected_target}

    sampled_counts = corpus.row_multiset(mix.documents(), "doc_id")
    assert sampled_counts == +Counter({(row.doc_id,): row.copies for row in decisions})
    assert (
        corpus.row_multiset(build_mix(docs_df.repartition(7), 0).documents(), "doc_id")
        == sampled_counts
    )
    assert (
        corpus.row_multiset(build_mix(docs_df, 1).documents(), "doc_id")
        != sampled_counts
    )
    corpus.assert_colliding_columns_preserved(mix.documents())


def test_mix_meets_targets_with_skewed_document_lengths(spark):
    rows = [
        (doc_id, [f"s{doc_id % 4}"], 2 if doc_id >= 80 else 100)
        for doc_id in range(8_000)
    ]
    docs_df = create_small_df(spark, rows, MULTI_SOURCE_SCHEMA)
    weights = {"s0": 15, "s1": 6, "s2": 5, "s3": 14}
    mix = mix_sources(docs_df, weights, F.col("sources"), F.col("words"))
    word_totals_df = mix.documents().groupBy(F.col("sources")[0]).agg(F.sum("words"))
    targets_df = mix.sources.select("source", "target")
    assert dict(word_totals_df.collect()) == pytest.approx(
        dict(targets_df.collect()), abs=2
    )


def test_nulls_and_duplicate_rows(spark):
    rows = [(1, ["a"], 10)] * 20 + [
        (None, [None], 10),
        (2, None, 5),
        (3, [], 5),
        (4, ["a"], None),
    ]
    docs_df = create_small_df(
        spark, [*rows, (5, ["unweighted"], 10)], MULTI_SOURCE_SCHEMA
    )
    mix = mix_sources(
        docs_df, {"a": 1, None: 9}, F.col("sources"), F.col("words"), share=0.5
    )
    assert corpus.row_multiset(mix.documents(), "doc_id") in (
        {(1,): n, (None,): 3} for n in (8, 9)
    )
    assert mix.decisions().count() == 25


def test_word_count_and_cyclic_weights(spark):
    rows = [
        (None, None),
        ("é", " "),
        ("b", "one\x0btwo two\r\n3 "),
        ("B", "x " * 50_000),
    ]
    docs_df = create_small_df(spark, rows, "source string, text string")
    assert [count for (count,) in docs_df.select(word_count("text")).collect()] == [
        0,
        0,
        3,
        50_000,
    ]
    assert assign_cyclic_weights(docs_df, (5, 2, 1)) == {
        "B": 5,
        "b": 2,
        "é": 1,
        None: 5,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(
        create_small_df(spark, [], MULTI_SOURCE_SCHEMA),
        {},
        F.col("sources"),
        F.col("words"),
    )
    assert mix.decisions().collect() == mix.sources.collect() == []
