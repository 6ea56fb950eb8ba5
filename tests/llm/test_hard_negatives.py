import numpy as np
import pytest
from pyspark.sql import functions as F

from ridestar.llm import hard_negatives as hard

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string, row string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def brute_force(rows, every, positives=5, negatives=10):
    """All scores of each anchor, sorted and cut by the windows."""
    clean = sorted((i, l, np.floor(256 * np.array(v, np.float32).astype(float))) for i, l, v in rows)
    out = set()
    for anchor, label, vector in clean:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, l) for i, l, v in clean if i != anchor)
        for positive_score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -positive_score <= 100 * -s[0] <= 90 * -positive_score]
            out |= {(anchor, positive, k, i, -positive_score, -s) for k, (s, i, _) in enumerate(fits[:negatives], 1)}
    return out


def vectors(seed, n, width, copies=0):
    """Random vectors around a few centres; a third may be copies of one."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(0, 1, (6, width))
    rows = centres[pick.integers(0, 6, n)] + pick.normal(0, 0.7, (n, width))
    rows /= np.sqrt((rows**2).sum(1))[:, None]
    rows[:copies] = rows[0]
    return [(int(i), int(pick.integers(0, 4)), row.tolist()) for i, row in zip(pick.permutation(n), rows)]


@pytest.mark.parametrize("n, width, copies", [(700, 24, 0), (700, 24, 250), (300, 3, 0), (12, 8, 0)])
@pytest.mark.parametrize("set_size, block", [(20_000, 8192), (15, 50)])
def test_same_rows_as_brute_force(spark, monkeypatch, n, width, copies, set_size, block):
    monkeypatch.setattr(hard, "SET", set_size)
    monkeypatch.setattr(hard, "ROWS", block)
    rows = vectors(n + width, n, width, copies)
    found = hard.mine(frame(spark, rows).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows, 10)


@pytest.mark.parametrize("least", [-1e9, -20.0, 0.0, 15.0, 40.0, 1e9])
def test_threshold_join_finds_all_pairs(least):
    pick = np.random.default_rng(3)
    anchors, rows = np.floor(pick.normal(0, 3, (9, 21))), np.floor(pick.normal(0, 3, (200, 21)) * pick.choice([0, 0.2, 1], (200, 1)))
    bounds = least + np.arange(9)
    found = set(zip(*(c.tolist() for c in hard.threshold_join(anchors, rows, bounds))))
    scores = anchors @ rows.T
    assert found == {(a, r, scores[a, r]) for a in range(9) for r in range(200) if scores[a, r] >= bounds[a]}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = vectors(5, 60, 4)
    odd = [(100, None, [1.0] * 4), (101, 1, None), (102, 1, [1.0, None, 1.0, 1.0]), (110, 2, [nan] * 4), (120, 2, [inf] * 4), (None, 1, [1.0] * 4)]
    short = [(130, 1, [0.5]), (140, 1, []), (141, 2, [0.4, 0.1])]
    padded = [(i, l, v + [0.0] * (4 - len(v))) for i, l, v in short]
    found = hard.mine(frame(spark, good + odd + short + good), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == brute_force(good + padded, 10) and len(found) == len(set(found))
    assert hard.mine(frame(spark, []), F.col("vec_id") % 10 == 0).count() == 0
