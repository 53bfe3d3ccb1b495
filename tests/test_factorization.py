"""Test that ALS solves the normal equations without shuffling the customer factors."""

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.models.factorization import (
    CONFIDENCE,
    REG_PARAM,
    RANK,
    run_als_iteration,
)
from tallyhouse.models.recommendations import recommend
from tallyhouse.operators.frames import create_small_df
from tests.support import measure_shuffle_bytes


def solve_least_squares(interactions, fixed_factors):
    def solve(row):
        weighted = fixed_factors.T * (1 + CONFIDENCE * row)
        penalty = REG_PARAM * row.sum() * np.eye(RANK)
        return np.linalg.solve(weighted @ fixed_factors + penalty, weighted @ row)

    return np.array([solve(row) for row in interactions])


def test_als_iteration_matches_solving_customer_then_product_factors(spark):
    rng = np.random.default_rng(1)
    interactions = np.array(
        [rng.permutation(150) < count for count in [*range(1, 60), 150]]
    )
    rows = [(np.flatnonzero(row).tolist(),) for row in interactions]
    initial_factors = rng.standard_normal((150, RANK))
    actual = run_als_iteration(
        create_small_df(spark, rows, "owned array<int>").repartition(3), initial_factors
    )
    expected = solve_least_squares(
        interactions.T, solve_least_squares(interactions, initial_factors)
    )
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-4)


def test_shuffles_less_than_two_factor_vectors_per_customer(spark):
    num_customers = 20_000
    history_df = spark.range(3 * num_customers).select(
        (F.col("id") % num_customers).cast("string").alias("customer_id"),
        (F.col("id") % 23).cast("string").alias("product_id"),
        F.lit(date(2025, 4, 1)).alias("first_day"),
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: recommend(history_df, before=date(2025, 5, 1))
    )
    assert 0 < shuffle_bytes < num_customers * 2 * RANK * 4
