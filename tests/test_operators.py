"""Tests that compare generic operators with brute-force implementations on skewed data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.asof import join_latest_before
from tallyhouse.operators.dedup import get_discarded_rows
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.graph import connected_components, pagerank
from tallyhouse.operators.joins import fits_broadcast, lookup_join, semi_join, anti_join
from tallyhouse.operators.running import compute_running_sums
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.operators.series import fill_calendar, find_missing_ranges
from tests.support import settings, values


def generate_skewed_rows(num_rows=300):
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", None]
    return [
        (rng.choice([*keys, f"k{rng.randrange(40)}"]), rng.randrange(9))
        for _ in range(num_rows)
    ]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_dict_lookup(spark, null_safe):
    rows = generate_skewed_rows()
    labels = {"hot": "a", None: "b", "k1": "c", "absent": "d"}
    left_df = create_small_df(spark, rows, "key string, value int")
    right_df = create_small_df(spark, labels.items(), "key string, label string")
    labelled = [
        (key, value, labels.get(key) if key or null_safe else None)
        for key, value in rows
    ]
    expected = {
        "left": labelled,
        "inner": [row for row in labelled if row[2]],
        "semi": [row[:2] for row in labelled if row[2]],
        "anti": [row[:2] for row in labelled if not row[2]],
    }
    for how, expected_rows in expected.items():
        assert Counter(
            values(lookup_join(left_df, right_df, ["key"], how, null_safe))
        ) == Counter(expected_rows)


@pytest.mark.usefixtures("as_at_scale")
def test_lookup_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        (F.col("id") * 0).alias("id")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(duplicates_df, spark.range(3), ["id"])
        partition_sizes = Counter(values(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 2000


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.usefixtures("as_at_scale")
def test_get_discarded_rows_returns_duplicates_and_filtered_rows(spark):
    rows = generate_skewed_rows()
    expected = Counter((key, value, True) for key, value in rows)
    for key, max_value in dict(sorted(rows, key=lambda row: row[1])).items():
        expected[key, max_value, True] -= 1
        expected[key, max_value, False] += max_value % 2
    df = create_small_df(spark, rows, "key string, value int")
    discarded_df = get_discarded_rows(
        df, ["key"], [F.desc("value")], keep=F.col("value") % 2 == 0
    )
    assert Counter(values(discarded_df)) == +expected


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("count", [0, 3000])
def test_running_sums_accumulate_across_partitions(spark, count):
    amounts = [None if i % 11 == 0 else i % 7 - 2 for i in range(count)]
    df = create_small_df(spark, list(enumerate(amounts))[::-1], "id int, amount int")
    result_df, totals = compute_running_sums(
        df, [F.asc("id")], {"place": F.lit(1), "sum": F.col("amount")}
    )
    expected_sums = list(accumulate(amount or 0 for amount in amounts))
    assert sorted(values(result_df, "id", "place", "sum")) == [
        (n, n + 1, expected_sums[n]) for n in range(count)
    ]
    assert totals == {"place": count, "sum": expected_sums[-1] if expected_sums else 0}


@pytest.mark.usefixtures("as_at_scale")
def test_find_missing_ranges_matches_sorted_scan(spark):
    rng = random.Random(0)
    series = {
        "dense": [rng.randrange(-200, 200) for _ in range(500)],
        "word edges": [0, 63, 64, 127, 192, 10**17],
        "whole": list(range(130)),
        None: [5, 7],
        "single": [1],
    }
    rows = [(name, number) for name in series for number in [*series[name], None]]
    gaps_df = find_missing_ranges(
        create_small_df(spark, rows, "name string, number long"), ["name"], "number"
    )
    assert Counter(map(tuple, gaps_df.collect())) == Counter(
        (name, low + 1, high - 1)
        for name, numbers in series.items()
        for low, high in pairwise(sorted(numbers))
        if high - low > 1
    )


def test_fill_calendar_fills_from_series_start_to_end_date(spark):
    rows = [
        ("a", date(2025, 1, 1), 5),
        ("a", date(2025, 3, 1), 7),
        ("b", date(2025, 5, 1), 1),
    ]
    df = create_small_df(spark, rows, "series string, month date, sold int")
    filled = values(fill_calendar(df, ["series"], "month", date(2025, 4, 15), "month"))
    assert filled == [
        ("a", date(2025, month, 1), n) for month, n in enumerate([5, 0, 7, 0], 1)
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_asof_join_matches_brute_force(spark):
    rng = random.Random(0)
    tolerance = timedelta(days=2)
    timestamps = [
        None,
        *(datetime(2025, 3, 1) + timedelta(hours=8 * step) for step in range(60)),
    ]
    events, history = (
        [
            (
                rng.choice(["hot", "hot", "hot", "rare", None]),
                rng.choice(timestamps),
                row_id,
            )
            for row_id in range(size)
        ]
        for size in (200, 50)
    )

    def find_match(key, event_time):
        candidates = [
            (event_time - t, n)
            for k, t, n in history
            if key and event_time and t and k == key
        ]
        return min(
            (c for c in candidates if timedelta(0) < c[0] <= tolerance), default=[None]
        )[-1]

    schema = "key string, time timestamp_ntz, id int"
    dfs = create_small_df(spark, events, schema), create_small_df(
        spark, history, schema
    )
    joined_df = join_latest_before(*dfs, ["key"], "time", tolerance, [F.asc("id")])
    assert sorted(values(joined_df, "id", "match.id")) == [
        (n, find_match(k, t)) for k, t, n in events
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(100)]
    edges += [("hub", f"leaf{n}") for n in range(150)]
    edges += [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(80)]
    edges += [
        ("loop", "loop"),
        ("end", None),
        (None, "other"),
        (None, None),
        ("leaf1", "hub"),
    ]
    components = {node: {node} for edge in edges for node in edge if node}
    for src, dst in filter(all, edges):
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_small_df(spark, edges, "a string, b string"), "a", "b"
    )
    assert values(result_df) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_pagerank_matches_exact_solution_on_slowly_converging_graph(spark):
    rng = random.Random(0)
    star = [(0, leaf) for leaf in range(1, 20)]
    path = [(n, n + 1) for n in range(20, 40)]
    edges = [
        (*edge, rng.randrange(1, 500)) for edge in [*star, *path, (20, 22), (41, 42)]
    ]
    weights = np.zeros((43, 43))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    expected = np.linalg.solve(
        np.eye(43) - 0.85 * weights / weights.sum(0), np.full(43, 0.15 / 43)
    )
    ranks_df = pagerank(
        create_small_df(spark, edges, "a int, b int, w long"), "a", "b", "w"
    )
    _, degrees, scores = zip(*sorted(ranks_df.collect()))
    assert list(degrees) == list((weights > 0).sum(0))
    np.testing.assert_allclose(scores, expected, rtol=1e-7)


@pytest.mark.usefixtures("as_at_scale")
def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    sizes = {"large": 60_001, "exact": 200, "single": 1, None: 101}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    df = create_small_df(
        spark, enumerate(strata), "id int, stratum string"
    ).checkpoint()
    sample = values(stratified_sample(df, ["stratum"], ["id"], one_in=100))
    assert Counter(row[1:] for row in set(sample)) == {
        (stratum, size): math.ceil(size / 100) for stratum, size in sizes.items()
    }
    quantiles = (
        np.sort([row[0] for row in sample if row[1] == "large"]) / sizes["large"]
    )
    assert np.abs(quantiles - np.linspace(0, 1, len(quantiles))).max() < 2 / math.sqrt(
        len(quantiles)
    )
    assert (
        values(stratified_sample(df.repartition(3), ["stratum"], ["id"], one_in=100))
        == sample
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("wanted", [[], [None, 3, 3, 999, 5000]])
def test_semi_and_anti_joins_are_complementary_without_broadcast(spark, wanted):
    all_ids = [None, *range(1000)]
    df, keys_df = (
        create_small_df(spark, zip(ids), "id long") for ids in (all_ids, wanted)
    )
    matched = [row.id for row in semi_join(df, keys_df).collect()]
    unmatched = [row.id for row in anti_join(df, keys_df).collect()]
    assert set(matched) == set(wanted) & set(all_ids)
    assert Counter(matched + unmatched) == Counter(all_ids)
