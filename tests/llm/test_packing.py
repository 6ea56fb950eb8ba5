import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridestar.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, empty, prose


def one_by_one(lengths, capacity):
    """Number of sequences when pieces are packed best fit decreasing, looking at every sequence each time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, k) for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(60))
def test_plan_is_best_fit_decreasing(seed):
    pick = random.Random(seed)
    capacity = pick.choice([1, 2, 7, 16, 100])
    lengths = [min(capacity, 1 + int(pick.expovariate(pick.choice([0.1, 0.5])))) for _ in range(pick.randrange(300))]
    used, places = Counter(), set()
    for run in packing.plan(Counter(lengths), capacity):
        for k in range(run.stop - run.first):
            sequence, at = run.sequence + k // run.each, run.at + k % run.each * run.run_length
            assert at == used[sequence]  # runs fill sequences without gaps
            used[sequence] += run.run_length
            places.add((run.run_length, run.first + k))
    assert len(places) == len(lengths) and max(used.values(), default=0) <= capacity
    assert sorted(capacity - n for n in used.values()) == one_by_one(lengths, capacity)


def test_tightest_room():
    rooms = packing.Rooms(10)
    for room in (3, 7, 10):
        rooms.mark(room, True)
    assert [rooms.tightest(n) for n in range(11)] == [3, 3, 3, 3, 7, 7, 7, 7, 10, 10, 10]
    rooms.mark(10, False)
    assert rooms.tightest(8) is None


@pytest.mark.parametrize("most_counts", [packing.MOST_COUNTS, 0])
def test_sequences_hold_all_ids(spark, monkeypatch, most_counts):
    monkeypatch.setattr(packing, "MOST_COUNTS", most_counts)
    texts = [*ODD_TEXTS, *[prose(k, 10 + 7 * k) for k in range(40)], "one", "one"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(documents(spark, texts).repartition(5), capacity=256)
    rows = sorted(pieces.collect())
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(pieces).collect()}
    for doc_id, text in enumerate(texts, 1):
        own = [r for r in rows if r.doc_id == doc_id]
        ids = [i for r in own for i in packed[r.sequence_id][r.offset : r.offset + r.length]]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 256 for r in own[1:])
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
    assert sum(map(len, packed.values())) == sum(r.length for r in rows)
    assert len(packed) == len(one_by_one([r.length for r in rows], 256))


def test_empty_table_and_missing_ids(spark):
    assert packing.pack(empty(spark)).count() == 0
    rows = packing.pack(documents(spark, ["a", "a"]).selectExpr("cast(null as bigint) doc_id", "text")).collect()
    assert sorted((r.doc_id, r.sequence_id, r.offset) for r in rows) == [(None, 0, 0), (None, 0, 2)]
