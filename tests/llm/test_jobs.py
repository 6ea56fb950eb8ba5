"""What the corpus jobs return for the stored odd rows, counted again without the operators."""

import hashlib
import os
import re
import zlib
from array import array

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ridestar.llm import jobs

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
BLANKS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def found(frame):
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_benchmark_leaks(spark, folder, texts):
    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = WORD.findall(lower(item.text or ""))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item.item_id))
    expected = {}
    for doc_id, text in texts.items():
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (own := tuple(words[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    items |= windows[own]
        expected[doc_id] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert found(jobs.benchmark_leaks(spark, folder)) == expected


def test_simhash_groups(spark, folder, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = BLANKS.findall(lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        bits = [int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) * 2 > len(hashes) for b in range(64)]
        prints[doc_id] = sum(1 << b for b, on in enumerate(bits) if on)
    group = {d: d for d in prints}
    ids = sorted(prints)
    for at, a in enumerate(ids):
        for b in ids[at + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    assert found(jobs.simhash_groups(spark, folder)) == {d: (f"{prints[d]:016x}", group[d]) for d in ids}


def test_token_positions_and_packed_pieces(spark, folder, texts):
    byte_level, start, places, pieces = library("byte_bpe_50k.json"), 0, {}, {}
    for doc_id, text in texts.items():
        ids = byte_level.encode(text, add_special_tokens=False).ids
        places[doc_id] = (start, len(ids) + 1, zlib.crc32(array("I", [*ids, 2]).tobytes()))
        start += len(ids) + 1
        ids.append(0)
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            pieces[doc_id, piece] = (a, b - a, zlib.crc32(array("I", ids[a:b]).tobytes()))
    assert found(jobs.token_positions(spark, folder)) == places
    rows = jobs.packed_pieces(spark, folder).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == pieces and len(rows) == len(pieces)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048


def test_token_digests(spark, folder, texts):
    word_level, expected = library("word_bpe_49k.json"), {}
    for doc_id, text in texts.items():
        ids = word_level.encode(text, add_special_tokens=False).ids
        expected[doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(word_level.decode(ids, skip_special_tokens=False)))
    assert found(jobs.token_digests(spark, folder)) == expected


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        own = [hash(data[k : k + 50]) for k in range(len(data) - 49)]
        covered = np.zeros(len(data), bool)
        for k, string in enumerate(own):
            if string in seen:
                covered[k : k + 50] = True
        seen.update(own)
        spans = int((np.diff(np.concatenate([[False], covered]).astype(int)) == 1).sum())
        expected[doc_id] = (len(data), int(covered.sum()), spans, sha(bytes(b for b, gone in zip(data, covered) if not gone)))
    assert found(jobs.repeated_passages(spark, folder)) == expected
