"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import pigeonhole
from tallyhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.operators.frames import create_small_df
from tallyhouse.sources.scratch import Scratch
from tests.llm import corpus


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(ids: list, fingerprints: list[int], max_distance: int) -> list:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return corpus.connected_component_ids(ids, edges)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    originals = [corpus.generate_text(rng, 900) for _ in range(6)]
    variants = [
        f"{text} {corpus.generate_text(rng, n)}"
        for text in originals
        for n in (1, 3, 9, 30)
    ]
    duplicates = [originals[2].upper()] * 25
    return corpus.with_edge_case_rows(
        [*originals, *variants, *duplicates, corpus.generate_text(rng, 70_000)]
    )


def test_groups_match_brute_force(spark, as_at_scale, rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    expected_groups = reference_groups(ids, fingerprints, 2)
    assert len(set(expected_groups)) < len(set(fingerprints)) - 5
    result_df = find_near_duplicate_groups(corpus.documents(spark, rows))
    assert corpus.row_multiset(result_df, "*") == Counter(
        zip(ids, map(signed, fingerprints), expected_groups)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = "one two three four"
    other_text = "five six seven eight"
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text),
        (None, text),
        (3, other_text),
        (None, "nine"),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.documents(spark, [*rows, (7, None), (8, " ")])
    )
    actual = Counter(
        (row.doc_id, (row.text or "").lower()) for row in deduplicated_df.collect()
    )
    assert actual == Counter([(3, text), (3, other_text), (None, "nine"), (7, "")])
    corpus.assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("distance", "partitions"), [(2, 2), (2, 4), (5, None)])
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, distance, partitions
):
    rng = Random(distance)
    fingerprints = [
        rng.getrandbits(64) & rng.choice([2**64 - 1, 2**24 - 1]) for _ in range(60)
    ]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    index_by_member = {signed(bits): i for i, bits in enumerate(fingerprints)}
    members_df = create_small_df(
        spark, [(bits,) for bits in index_by_member], "member long"
    )
    with Scratch(spark) as scratch:
        edges = pigeonhole.find_hamming_links(
            members_df, distance, partitions, 16, scratch
        ).collect()
    node_ids = list(range(len(fingerprints)))
    actual = corpus.connected_component_ids(
        node_ids, [(index_by_member[a], index_by_member[b]) for a, b in edges]
    )
    assert actual == reference_groups(node_ids, fingerprints, distance)


def test_threshold_allocation_minimizes_cost_for_required_sum():
    marginal_costs = np.random.default_rng(0).exponential(size=(3, 200, 4)) ** 3
    costs = np.pad(marginal_costs.cumsum(axis=2), ((0, 0), (0, 0), (1, 0)))
    allocations = pigeonhole.allocate_thresholds(list(costs)) + 1
    assert (allocations.sum(axis=0) == 4).all()
    splits = [split for split in product(range(5), repeat=3) if sum(split) == 4]
    for row in range(200):
        min_cost = min(costs[range(3), row, split].sum() for split in splits)
        assert costs[range(3), row, allocations[:, row]].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    latent_bits = rng.integers(0, 2, (2000, 4))
    bits = latent_bits[:, np.arange(64) % 4] ^ (rng.random((2000, 64)) < 0.2)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, 2000, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimHashConfig(shingle_words=0)
