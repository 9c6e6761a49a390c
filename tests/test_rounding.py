"""Exact rounding helpers: halves away from zero from the exact value."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.functions import mean_of_ratios, mean_rounded, pct, period_label, round_ratio


def test_round_ratio_rounds_exact_ties_away_from_zero(spark):
    rows = [(41, 40), (-41, 40), (1, 3), (2, 3), (5, 0), (None, 4), (1, 8)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(round_ratio("a", "b", 2)).collect()]
    assert got == [1.03, -1.03, 0.33, 0.67, None, None, 0.13]


def test_pct_and_whole_number_rounding(spark):
    df = spark.createDataFrame([(1, 8), (2, 7), (0, 5)], "a long, b long")
    got = [tuple(r) for r in df.select(pct("a", "b", 1), round_ratio("a", "b", 0)).collect()]
    assert got == [(12.5, 0.0), (28.6, 0.0), (0.0, 0.0)]


def test_mean_rounded_over_integers(spark):
    # Mean 1.025 exactly: a double average would round it down.
    df = spark.createDataFrame([(1,)] * 39 + [(2,)], "x int").union(
        spark.createDataFrame([(None,)], "x int")
    )
    assert df.agg(mean_rounded("x", 2)).first()[0] == 1.03


def test_mean_of_ratios_hits_exact_ties(spark):
    # 69/80 = 0.8625 exactly: the half goes away from zero.
    rows = [(69, 80), (69, 80), (5, 0), (None, 80)]
    df = spark.createDataFrame(rows, "p int, c int")
    assert df.agg(mean_of_ratios("p", "c", 3)).first()[0] == 0.863


def test_period_labels_pool_years_for_quarters(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 7, 1),), (dt.date(2025, 7, 31),), (dt.date(2025, 1, 2),), (None,)], "d date"
    )
    got = df.select(period_label("d", "quarter"), period_label("d", "month")).collect()
    assert [tuple(r) for r in got] == [
        ("Q3", "2024-07"),
        ("Q3", "2025-07"),
        ("Q1", "2025-01"),
        (None, None),
    ]


def test_unknown_grain_is_rejected():
    try:
        period_label(F.col("d"), "week")
    except ValueError:
        return
    raise AssertionError("expected ValueError")


def _exact_round(num: int, den: int, digits: int) -> float:
    """Half-away-from-zero rounding of num/den computed with exact fractions."""
    scaled = abs(Fraction(num, den)) * 10**digits
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (whole if num >= 0 else -whole) / 10**digits


def test_round_ratio_matches_exact_fractions_on_random_pairs(spark):
    pairs: list[tuple[int, int, int]] = []

    @settings(max_examples=400, derandomize=True)
    @given(
        st.integers(min_value=-(10**12), max_value=10**12),
        st.integers(min_value=1, max_value=10**7),
        st.integers(min_value=0, max_value=4),
    )
    def collect(num, den, digits):
        pairs.append((num, den, digits))

    collect()
    # Ties on purpose: halves at every precision.
    pairs += [(5 * 10**k + 10 ** (k + 1) * m, 10 ** (k + 1), k) for k in range(4) for m in range(3)]
    df = spark.createDataFrame(pairs, "num long, den long, digits int")
    exprs = [round_ratio("num", "den", k).alias(f"r{k}") for k in range(5)]
    got = df.select("num", "den", "digits", *exprs).collect()
    for row in got:
        assert row[f"r{row.digits}"] == _exact_round(row.num, row.den, row.digits)
