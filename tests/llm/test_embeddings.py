"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.embeddings import (
    HashTables,
    PStableLSH,
    flag_near_duplicate_vectors,
)
from tallyhouse.operators.frames import create_small_df
from tests.llm import corpus

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows, element_type: str = "double"):
    return corpus.with_colliding_columns(
        create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def test_links_and_components_match_brute_force(spark, as_at_scale):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(120, 32))
    cluster_ids = np.concatenate([np.zeros(90, int), rng.integers(0, 120, 250)])
    noise = rng.choice([0.05, 0.22], (340, 1)) * rng.normal(size=(340, 32))
    vectors = ((centroids[cluster_ids] + noise) * rng.uniform(0.1, 9, (340, 1))).astype(
        np.float32
    )
    vectors = np.concatenate([vectors, vectors[[5] * 30 + [200]]]).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    ids = list(range(len(unit_vectors)))
    component_ids = corpus.connected_component_ids(ids, zip(*np.nonzero(adjacency)))

    lsh = PStableLSH(recall=0.999_999, slice_rows=32, tables_per_pass=16)
    result_df = flag_near_duplicate_vectors(
        make_embeddings_df(spark, zip(ids, vectors.tolist()), "float"), lsh
    )
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        component_ids,
        map(int.__eq__, ids, component_ids),
    )
    assert corpus.row_multiset(result_df, *RESULT_COLUMNS) == Counter(expected)


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (21, [1e-320, 0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (20, [-1.0, 0.0]), (None, [0.0, 1.0])]
    result_df = flag_near_duplicate_vectors(
        make_embeddings_df(spark, [*enumerate(invalid_vectors), *rows])
    )
    assert corpus.row_multiset(result_df, *RESULT_COLUMNS) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(12)),
            *[
                (20, 3, 20, True),
                (20, 3, 20, True),
                (None, 3, 20, False),
                (21, 3, 20, False),
            ],
            *[(22, 0, 22, True), (20, 0, 20, True), (None, 0, None, True)],
        ]
    )
    corpus.assert_colliding_columns_preserved(result_df)


@pytest.mark.parametrize("size", [100, 10**7])
def test_pairs_at_similarity_threshold_share_a_bucket_at_any_table_size(size):
    bases, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(3000, 64, 2)))
    left = bases[:, :, 0]
    right = bases @ [0.95, math.sqrt(1 - 0.95**2)]
    tables = HashTables.for_size(size, PStableLSH())
    assert (tables.buckets(left) == tables.buckets(right)).any(axis=1).mean() >= 0.99
    assert (
        tables.buckets(left) == tables.buckets(bases[:, :, 1])
    ).mean() * size <= 1024


def test_empty_input_returns_no_groups(spark):
    assert flag_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
