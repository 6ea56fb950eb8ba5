import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ridestar.llm import importance_sampling as sampling
from tests.llm.rows import ODD_TEXTS, documents, empty, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TARGET = ["The thing WAS over", "niño stion x", None, "the the the of"]
TEXTS = [*ODD_TEXTS, *[prose(k, 15 + k) for k in range(60)], prose(3, 18), prose(3, 18)]


def features(text, pairs):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), words + [" ".join(p) for p in zip(words, words[1:])] * pairs


def bucket(feature, buckets=10_000):
    return zlib.crc32(feature.encode()) % buckets


def expected(texts, target, pairs, percent):
    """Every document weighed and ranked one by one."""
    corpus, wanted = (Counter(bucket(f) for t in part for f in features(t, pairs)[1]) for part in (texts, target))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows = {}
    for doc_id, text in enumerate(texts, 1):
        n_words, own = features(text, pairs)
        weight = sum(gain(bucket(f)) for f in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((-r[3], d) for d, r in rows.items() if r[0] >= 20)
    for rank, (_, doc_id) in enumerate(long_enough[: len(long_enough) * percent // 100], 1):
        rows[doc_id][4] = rank
    return rows


@pytest.mark.parametrize("pairs", [False, True])
@pytest.mark.parametrize("frequent, held", [(100_000, 500_000), (10, 30), (1, 1)])
def test_same_draw_as_one_by_one(spark, monkeypatch, pairs, frequent, held):
    monkeypatch.setattr(sampling, "FREQUENT", frequent)
    monkeypatch.setattr(sampling, "HELD", held)
    target = documents(spark, TARGET)
    rows = sampling.resample(documents(spark, TEXTS).repartition(5), target, percent=40, pairs=pairs).collect()
    assert {r.document.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in rows} == expected(TEXTS, TARGET, pairs, 40)
    assert {r.document.value for r in rows} == {"extra"}


def test_only_frequent_features_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FREQUENT", 4)
    totals, frequent = sampling.feature_counts(documents(spark, ["a a a a b c", "a b d"]))
    assert frequent == [b"a"] and totals.sum() == 9 and totals[bucket("a")] == 5


def test_empty_tables_and_missing_ids(spark):
    assert sampling.resample(empty(spark), empty(spark)).count() == 0
    nameless = documents(spark, [prose(1, 40)] * 3).selectExpr("cast(null as bigint) doc_id", "text")
    rows = sampling.resample(nameless, empty(spark), percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and len({r.score for r in rows}) == 1
