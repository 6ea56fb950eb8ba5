"""Latest row per key against brute force: ties, NULLs, repeats and any input order."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ridestar.operators.latest import latest_per_key, merge_latest

SCHEMA = "k bigint, loaded_at bigint, source_file string, v double, note string"

row = st.tuples(
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=0, max_value=3),
    st.sampled_from(["a.csv", "b.csv"]),
    st.one_of(st.none(), st.sampled_from([1.5, 2.5, -3.0])),
    st.one_of(st.none(), st.sampled_from(["x", "y"])),
)


def _rank(r):
    return tuple((0,) if v is None else (1, v) for v in r[1:])


def _brute_force(rows):
    best = {}
    for r in rows:
        if r[0] not in best or _rank(r) > _rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values())


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(row, min_size=1, max_size=25), seed=st.integers(min_value=0, max_value=1000))
def test_latest_per_key_is_brute_force_and_order_free(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = latest_per_key(spark.createDataFrame(rows, SCHEMA), "k", ["loaded_at", "source_file"])
    b = latest_per_key(spark.createDataFrame(shuffled, SCHEMA), "k", ["loaded_at", "source_file"])
    want = _brute_force(rows)
    assert sorted(tuple(r) for r in a.collect()) == want
    assert sorted(tuple(r) for r in b.collect()) == want
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half] or rows[:1], SCHEMA)
    rest = spark.createDataFrame(rows[half:], SCHEMA)
    merged = merge_latest(latest_per_key(first, "k", ["loaded_at", "source_file"]), rest, "k", ["loaded_at", "source_file"])
    again = merge_latest(merged, rest, "k", ["loaded_at", "source_file"])
    assert sorted(tuple(r) for r in again.collect()) == want


def test_rows_are_compared_only_after_the_shuffle(spark):
    """Comparing them before it would sort, and spill, every input part."""
    rows = spark.createDataFrame([(1, 1, "a.csv", 1.5, "x"), (1, 2, "a.csv", 2.5, "y")], SCHEMA)
    plan = latest_per_key(rows, "k", ["loaded_at", "source_file"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1] and "Sort" not in plan.split("Exchange")[1]


def test_values_that_cannot_decide_are_not_shuffled(spark):
    rows = spark.createDataFrame([(1, 2, "a.csv", 1.5, "x"), (1, 2, "a.csv", 2.5, "b"), (2, 1, "a.csv", None, "y")], SCHEMA)
    found = latest_per_key(rows, "k", ["loaded_at", "source_file"], ["k", "v"])
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2.5), (2, None)]
    assert "note" not in found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
