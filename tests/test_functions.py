"""Tests for money, timestamp and key column expressions."""

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import clock
from tallyhouse.functions.keys import normalize_name, surrogate_key
from tallyhouse.functions.money import TOTAL_TYPE, exact_quotient, money_mean, money_sum
from tallyhouse.operators.frames import create_small_df
from tests.support import values


def test_money_mean_avoids_double_rounding(spark):
    amount = F.when(F.col("id") < 10_000, Decimal("1.01")).otherwise(Decimal("1.00"))
    amounts_df = spark.range(20_001).select(
        amount.cast("decimal(10,2)").alias("amount")
    )
    assert values(amounts_df.agg(money_mean("amount"))) == [(Decimal("1.00"),)]


def test_empty_input_has_zero_sum_and_null_mean(spark):
    empty_df = create_small_df(spark, [], "amount decimal(10,2)")
    assert values(empty_df.agg(money_sum("amount"), money_mean("amount"))) == [
        (0, None)
    ]


def test_exact_quotient_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    cases = [
        (
            Decimal(rng.randrange(-(10**digits), 10**digits)) / 100,
            rng.choice([1, 2, 3, 8, 10**12]),
        )
        for digits in range(1, 18)
        for _ in range(20)
    ]
    df = create_small_df(spark, cases, "total decimal(18,2), parts long")
    quotient = exact_quotient(F.col("total"), F.col("parts"), TOTAL_TYPE)
    for total, divisor, actual in df.select("*", quotient).collect():
        assert actual == (total / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_surrogate_key_keeps_separators_around_null_column(spark):
    df = create_small_df(spark, [("W9", None, "WEB")], "a string, b string, c string")
    assert values(df.select(surrogate_key(*"abc"))) == [
        ("087a5674c10bb854389ed3f390bc77bd",)
    ]


def test_normalize_name_ignores_case_order_and_separators_but_keeps_repeated_tokens(
    spark,
):
    expected = {
        "Lee,\tann\r\n": "ANN LEE",
        "ann Ann": "ANN ANN",
        "Straße": "STRASSE",
        " ,": None,
    }
    names_df = create_small_df(spark, [[name] for name in expected], "name string")
    assert dict(values(names_df.select("name", normalize_name("name")))) == expected


def test_clock_uses_utc_regardless_of_session_time_zone(spark):
    timestamp = datetime(2025, 3, 9, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    timestamp_ntz = clock.timestamp_ntz_literal(timestamp)
    df = spark.range(1).select(
        timestamp_ntz,
        clock.to_utc_ntz(clock.timestamp_literal(timestamp)),
        clock.slot_start(timestamp_ntz, 60),
    )
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    assert values(df) == [(dst_gap_time, dst_gap_time, datetime(2025, 3, 9, 2))]
