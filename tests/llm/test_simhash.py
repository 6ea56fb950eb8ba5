import random
import re

import pytest
import xxhash

from ridestar.llm import simhash
from ridestar.llm.bk_tree import BKTree
from tests.llm.rows import ODD_TEXTS, documents, empty, prose


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values):
    label = {v: v for v in values}
    for v in values:
        for w in values:
            if (v ^ w).bit_count() <= 3 and label[v] != label[w]:
                old, new = max(label[v], label[w]), min(label[v], label[w])
                label = {k: new if x == old else x for k, x in label.items()}
    return label


def test_bk_tree_finds_all_within_the_radius():
    pick = random.Random(1)
    values = [pick.getrandbits(16) for _ in range(600)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in values[:50] + [0, 65535]:
        assert sorted(tree.within(q, 3)) == sorted({v for v in values if (v ^ q).bit_count() <= 3})


@pytest.mark.parametrize("tree_size", [1000, 7])
def test_links_connect_exactly_the_near_fingerprints(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    pick = random.Random(2)
    centres = [pick.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(7))) & (1 << 64) - 1 for c in centres for _ in range(12)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "value bigint")
    found = {r.node: r.root for r in simhash.components(simhash.near_links(frame)).collect()}
    expected = brute_components(list(values))
    groups = {}
    for v, label in expected.items():
        groups.setdefault(label, set()).add(signed(v))
    for members in groups.values():
        assert {found.get(m, m) for m in members} == {min(members)}


def test_documents(spark):
    near = prose(1, 400).split()
    texts = [*ODD_TEXTS, " ".join(near), " ".join(near[:-1]), " ".join(near), *[prose(k, 50) for k in range(20)]]
    frame = documents(spark, texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates(frame).collect()}
    expected = {k: brute_fingerprint(t) for k, t in enumerate(texts, 1)}
    assert {k: r.value % (1 << 64) for k, r in rows.items()} == expected
    labels = brute_components(list(set(expected.values())))
    for k in rows:
        assert rows[k].component_id == min(j for j in rows if labels[expected[j]] == labels[expected[k]])
    kept = simhash.one_of_each_group(frame.union(frame))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows.values()})


def test_each_group_keeps_one_row_whatever_its_ids(spark):
    texts = [prose(k, 60) for k in range(6)]
    frame = documents(spark, [*texts, texts[0], texts[4]])
    frame = frame.selectExpr("case when doc_id in (1, 2, 8) then null when doc_id in (3, 4) then 3 else doc_id end doc_id", "* except (doc_id)")
    rows = simhash.one_of_each_group(frame.union(frame)).collect()
    assert sorted(r.text for r in rows) == sorted(texts)
    assert {r.text: r.doc_id for r in rows} == dict(zip(texts, [7, None, 3, 3, 5, 6]))


def test_missing_ids_and_empty_table(spark):
    frame = documents(spark, ["a b c", "a b c", None]).selectExpr("if(doc_id = 1, null, doc_id) doc_id", "* except (doc_id)")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(frame).collect()) == [(0, 2), (2, 2), (3, 3)]
    assert simhash.near_duplicates(empty(spark)).count() == 0
