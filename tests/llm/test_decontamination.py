import re

import pytest

from ridestar.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, empty, prose

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        needle = words(item)
        size = min(10, len(needle))
        for k in range(len(needle) - size + 1 if needle else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == needle[k : k + size]:
                    hit |= set(range(at, at + size))
                    found.add("" if item_id is None else str(item_id))
    return len(own), sorted(hit), sorted(found)


@pytest.fixture()
def corpus(spark):
    long_item, short_item = prose(1, 40), "Quite a SHORT question"
    items = [(10, long_item), (9, short_item), (9, "repeated id of an item"), (None, "item without any id"), (3, None), (4, "...")]
    passage = " ".join(long_item.split()[5:19])
    texts = [
        *ODD_TEXTS,
        prose(2, 30) + " " + passage.upper() + "! " + prose(3, 30),
        "quite, a short; question",
        "quite a short quite a short question question",
        prose(4, 20) + " item without any ID " + prose(5, 8) + " Repeated id-of an item " + prose(6, 20),
        " ".join(long_item.split()[:9]),
        prose(7, 300),
    ]
    return documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), texts, items


def check(corpus):
    frame, benchmark, texts, items = corpus
    rows = decontamination.find_passages(frame, benchmark).select("document.doc_id", "document.found", "found.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, sorted(row.hits), sorted(row["items"])) == brute_force(texts[row.doc_id - 1], items)


def test_finds_what_a_plain_search_finds(corpus):
    check(corpus)


def test_large_benchmark_in_parts(corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", 100)
    check(corpus)


def test_removal_leaves_no_window_and_clean_documents_alone(corpus):
    frame, benchmark, texts, items = corpus
    rows = {r.doc_id: r for r in decontamination.remove_passages(frame, benchmark).collect()}
    for k, text in enumerate(texts, 1):
        n_words, hits, _ = brute_force(text, items)
        if 2 * len(hits) > n_words:
            assert k not in rows
        elif hits:
            assert not brute_force(rows[k].text, items)[1]
            assert len(words(rows[k].text)) >= n_words - len(hits) - 10
        else:
            assert rows[k].text == text
        if k in rows:
            assert rows[k].found == "extra"


def test_removal_in_parts_is_the_same_as_at_once(spark, monkeypatch):
    context = " ".join(f"context{j}" for j in range(12))
    items = [f"{context} " + " ".join(f"question{k}x{j}" for j in range(6)) for k in range(8)]
    items += [" ".join(f"item{k}x{j}" for j in range(12)) for k in range(8)]
    own = lambda k, n: " ".join(f"own{k}x{j}" for j in range(n))
    texts = [f"{own(k, 30)} {items[k]} {own(k + 50, 30)}" for k in range(8)]
    texts += [f"{items[8 + k]} {own(k, 16)} {items[8 + (k + 1) % 8]}" for k in range(8)]
    texts += [f"{own(99, 30)} {items[8][:50]} {items[9]} {items[8][50:]} {own(98, 30)}".replace("  ", " "), own(97, 40), None]
    frame = documents(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    at_once = {r.doc_id: r.text for r in decontamination.remove_passages(frame, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", 600)
    in_parts = {r.doc_id: r.text for r in decontamination.remove_passages(frame, benchmark).collect()}
    assert in_parts == at_once
    assert set(at_once) == {*range(1, 9), 17, 18, 19}
    assert not any("question" in at_once[k] for k in range(1, 9))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_passages(empty(spark), nothing).count() == 0
    assert [r.found.hits for r in decontamination.find_passages(documents(spark, ["a b"]), nothing).collect()] == [[]]
    assert decontamination.remove_passages(documents(spark, ["a b"]), nothing).count() == 1
