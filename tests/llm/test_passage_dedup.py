import os
import random

import numpy as np
import pyarrow as pa

from ridestar.llm import passage_dedup
from ridestar.llm.sorted_runs import Run, front_coded, merged
from tests.llm.rows import ODD_TEXTS, documents, empty, prose


def test_merge_of_front_coded_runs():
    pick = random.Random(1)
    strings = [bytes(pick.choice(b"ab") for _ in range(pick.randrange(16, 30))) for _ in range(900)]
    for n in (1, 2, 5, 8):
        runs = [sorted(set(strings[k::n])) for k in range(n)]
        packed = [Run(front_coded(run)) for run in runs]
        rows = list(merged([run.strings(range_of(run)) for run in packed]))
        assert [row[0] for row in rows] == sorted(s for run in runs for s in run)
        assert all(runs[run][place] == string for string, _, run, place in rows)
        for (a, *_), (b, common, *_) in zip(rows, rows[1:]):
            assert common == len(os.path.commonprefix([a, b]))


def range_of(run):
    return np.arange(len(run.heads))


def brute_force(texts):
    """Removed byte positions of each text, in order of ids."""
    seen, removed = set(), []
    for text in texts:
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        removed.append({k + j for k, w in enumerate(windows) if w in seen for j in range(50)})
        seen |= set(windows)
    return removed


def check(frame, texts):
    rows = passage_dedup.remove_repeated_passages(frame).select("document.doc_id", "cut.*").collect()
    assert len(rows) == frame.count()
    expected = brute_force(texts)
    for row in rows:
        data, gone = (texts[row.doc_id - 1] or "").encode(), expected[row.doc_id - 1]
        assert bytes(row.rest) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row.n_bytes, row.n_removed) == (len(data), len(gone))
        assert row.n_spans == sum(k - 1 not in gone for k in gone)


def test_same_as_looking_up_every_string(spark):
    body = [prose(k, 120) for k in range(12)]
    passage = prose(99, 25)
    texts = [*ODD_TEXTS, *body]
    texts += [body[0], body[1][:200] + "!" + body[1][201:], body[2][13:62], body[2][13:63], body[3][40:140] + body[4][:77]]
    texts += [f"{prose(200 + k, 30)} {passage} {prose(300 + k, 30)}" for k in range(15)]
    texts += ["ab" * 90, "x" + "ab" * 60, "word " * 50, "你好世界" * 10, "好世界你" * 9]
    frame = documents(spark, texts)
    check(frame.repartition(7), texts)
    check(frame.union(frame), texts)


def test_strings_of_frequent_anchors_are_exchanged_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "HOT", 5)
    monkeypatch.setattr(passage_dedup, "SUFFIX_BUCKET_BYTES", 4000)
    passage = prose(7, 30)
    texts = [f"{prose(400 + k % 31, 12)} {passage} {prose(500 + k % 17, 12)}" for k in range(40)]
    check(documents(spark, texts).repartition(5), [*texts])


def test_missing_ids_and_empty_table(spark):
    frame = documents(spark, [prose(1, 60)] * 3).selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text")
    rows = passage_dedup.remove_repeated_passages(frame).select("document.doc_id", "cut.n_removed").collect()
    assert {r.doc_id for r in rows if r.n_removed} == {3}
    assert passage_dedup.remove_repeated_passages(empty(spark)).count() == 0


def test_long_texts_in_pieces(spark, monkeypatch):
    text = prose(5, 400).encode()
    monkeypatch.setattr(passage_dedup, "PLACE_BITS", 12)
    starts = [at + a + j for at, piece in passage_dedup._pieces(text) for a, b, *_ in zip(*passage_dedup.anchored(piece)) for j in range(b - a + 1)]
    assert starts == list(range(len(text) - 49))


def test_shared_places_travel_in_as_many_rows_as_there_are_chunks():
    passage = prose(8, 40)
    texts = [f"{prose(600 + k, 12)} {passage}" for k in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts})
    anchors = pa.Table.from_batches(passage_dedup._anchor_places(1)(iter([batch])))
    packed = passage_dedup._shared_places(10_000, 4)(anchors)
    assert packed.num_rows == 4
    rows = passage_dedup._places_by_document(packed).to_pylist()
    assert sorted(row["doc"] for row in rows) == list(range(300))
    for row in rows:
        assert row["places"] == sorted(row["places"]) and len(row["places"]) > 5


def test_later_copies_lose_all_and_send_nothing(spark):
    texts = [prose(1, 60), prose(2, 60), prose(1, 60), "short", "short", prose(1, 60), prose(1, 60) + "!"]
    frame = documents(spark, texts)
    copies = passage_dedup._later_copies(frame.union(frame)).distinct().collect()
    size = len(texts[0].encode())
    assert sorted((c.doc, c.start, c.stop) for c in copies) == [(3, 0, size), (6, 0, size)]
    check(frame, texts)
