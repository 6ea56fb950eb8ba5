"""Bin assignment against brute force in exact rational arithmetic, edges included."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from ridestar.operators.distributions import histogram

# Values on a cent grid, so many of them fall exactly on bin edges.
cents = st.integers(min_value=-50_000, max_value=50_000)


def _centred_bin(x: Fraction, lo: Fraction, hi: Fraction, bins: int) -> int:
    if hi == lo:
        return 0
    width = (hi - lo) / (bins - 1)
    for i in range(bins):
        if lo + (i - Fraction(1, 2)) * width < x <= lo + (i + Fraction(1, 2)) * width:
            return i
    raise AssertionError("value outside every bin")


def _floor_bin(x: Fraction, lo: Fraction, hi: Fraction, bins: int) -> int:
    if hi == lo:
        return 0
    width = (hi - lo) / bins
    return min(int((x - lo) // width), bins - 1)


@settings(max_examples=12, deadline=None)
@given(values=st.lists(cents, min_size=1, max_size=40), bins=st.integers(min_value=2, max_value=31))
def test_histogram_matches_exact_arithmetic(spark, values, bins):
    rows = [(v / 100,) for v in values]
    got = {r["bin"]: r["n"] for r in histogram(spark.createDataFrame(rows, "x double"), "x", bins).collect()}
    xs = [Fraction(v, 100) for v in values]
    lo, hi = min(xs), max(xs)
    expected: dict[int, int] = {}
    for x in xs:
        b = _centred_bin(x, lo, hi, bins)
        expected[b] = expected.get(b, 0) + 1
    assert {b: n for b, n in got.items() if n} == expected
    assert len(got) == (1 if lo == hi else bins)
