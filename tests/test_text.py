"""Rendering of numbers, times and chunk lines."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aurum.functions.numeric import round_half_away
from aurum.functions.text import fixed_2dp, short_decimal, strip

# Prices as they occur (4-decimal quotes) and awkward doubles around ties.
SAMPLES = [25.665, 2.675, 2.125, 0.375, 1.005, -1.0, -0.001, 0.0, 4981.0146, 52.929557,
           1e-7, 123456789.125, 0.045, 1.115, 8.345, 99.995, -2.675, 1661.395]


def _fixed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [r[0] for r in df.select(fixed_2dp(F.col("v"))).collect()]


def test_two_decimals_round_the_exact_binary_value(spark):
    assert _fixed(spark, SAMPLES) == [f"{v:.2f}" for v in SAMPLES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(min_value=-10**8, max_value=10**8).map(lambda n: n / 1000),
    st.integers(min_value=-10**8, max_value=10**8).map(lambda n: n / 10000)),
    min_size=1, max_size=30))
def test_two_decimals_property(spark, values):
    assert _fixed(spark, values) == [f"{v:.2f}" for v in values]


def test_short_decimal_is_python_repr_of_rounded_values(spark):
    values = [1.0, -1.25, 0.0, 0.001, -0.5, 12.345, 100.0, -0.04, 2.278, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(short_decimal(round_half_away(F.col("v"), 3))).collect()]
    assert got == [None if v is None else repr(v + 0.0) for v in values]


def test_round_half_away_from_zero(spark):
    values = [0.0005, -0.0005, 1.2345, -1.2345, 0.0004, -0.0004, 2.5e-4]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_away(F.col("v"), 3)).collect()]
    want = [math.copysign(math.floor(abs(v) * 1000 + 0.5) / 1000, v) + 0.0 for v in values]
    assert got == want and all(math.copysign(1, g) > 0 for g in got if g == 0)


def test_strip_removes_line_ends(spark):
    df = spark.createDataFrame([("\r\n\t x y \n",)], "s string")
    assert df.select(strip(F.col("s"))).first()[0] == "x y"


def test_zero_keeps_its_sign_and_huge_prices_their_digits(spark):
    values = [-0.0, 0.0, -0.001, 1e15, 2.0 ** 52 - 0.5, 2.0 ** 52, 1e17, -1e18, 1.2345678901234567e20, 1e23, 1e36]
    assert _fixed(spark, values) == [f"{v:.2f}" for v in values]
    assert _fixed(spark, [1e300, float("inf"), float("nan")]) == ["1.0E300", "Infinity", "NaN"]
    df = spark.createDataFrame([(v,) for v in (1e17, -1e17, 1e300, 0.0005)], "v double")
    assert [r[0] for r in df.select(round_half_away(F.col("v"), 3)).collect()] == [1e17, -1e17, 1e300, 0.001]
    assert [r[0] for r in df.select(short_decimal(F.col("v"), 3)).collect()][:3] == ["1.0E17", "-1.0E17", "1.0E300"]
