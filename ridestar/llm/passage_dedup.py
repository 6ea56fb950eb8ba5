"""Exact passage dedup: remove every byte inside a long string that an earlier document has too.

*Earlier* means a smaller ``doc_id``; a string is ``LENGTH`` bytes of the UTF-8 text.
Strings are judged on the input, and never cross documents.

A full suffix array would exchange one suffix per byte.  Here each string is assigned
to its anchor, the place inside it where ``HEAD`` bytes have the smallest hash.  Equal
strings have equal anchors, and neighbouring strings mostly share one, so one suffix
per anchor, from the anchor on and followed by what stands before it, carries about
17 strings.

1. Tasks exchange a few bytes of hash per anchor, to find those that stand in two
   documents.  Others cannot begin a repeated string and go no further.  The places found
   travel packed, in one row per bucket and group of documents.
2. Tasks sort the suffixes at shared anchors into front-coded runs, by bucket of anchors.
   Each bucket merges its runs with a loser tree that uses the known common prefixes
   (see :mod:`ridestar.llm.sorted_runs`), and the same prefixes tell which strings are equal.
3. The spans found meet the texts, in the shuffle that step 2 read them from.

A document whose whole text an earlier one has too loses all of it.  Every string of it
stands in the earliest copy, so the others need not send theirs.

A suffix that a task holds in several documents is settled there: all but the earliest
document lose it, and only that one is passed on.  At the edges of a passage the text
beside it differs, so its anchors have many different suffixes.  Anchors that stand in
more than ``HOT`` places are therefore exchanged as single strings, each in the bucket of
its own bytes, which spreads a passage of a third of all documents over all buckets.

Odd rows: a missing text is empty; texts shorter than a string lose nothing;
documents without an id lose nothing and take nothing from others; repeated rows count
as one document; rows that share an id should share their text; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.llm.common import Shared, byte_strings, stored
from ridestar.llm.sorted_runs import HEAD, Run, front_coded, merged, pack, unpack

LENGTH = 50
#: Bytes of text per bucket of anchors and of suffixes, and the largest number of buckets.
ANCHOR_BUCKET_BYTES = 64 << 20
SUFFIX_BUCKET_BYTES = 16 << 20
MOST_BUCKETS = 1 << 18
#: Anchors and suffixes that a task sorts at a time.
HELD_ANCHORS = 1_000_000
HELD_SUFFIXES = 300_000
#: Merged suffixes that are compared at a time, or one group with the same head if that has more.
HELD_ENTRIES = 30_000
#: Places from which on an anchor's strings are exchanged one by one; more in tables of
#: over 2**24 * HOT bytes, so that there are never more than a million such anchors.
HOT = 10_000
#: Stands between the two parts of a suffix; no UTF-8 text has this byte.
GAP = b"\xff"
PLACE_BITS = 28

SPANS = [np.int64, np.int32, np.int32]


def anchored(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first and last start, anchor and its hash."""
    n = len(text) - HEAD + 1
    low = np.ndarray((n,), "<u8", text, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    low ^= low >> np.uint64(29)
    low += np.ndarray((n,), "<u8", text, 8, (1,)) * np.uint64(0xC2B2AE3D27D4EB4F)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xBF58476D1CE4E5B9)
    hashed, place = low ^ (low >> np.uint64(31)), np.uint64(PLACE_BITS)
    low = (low >> place << place) | np.arange(n, dtype=np.uint64)
    width, reach = LENGTH - HEAD + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: reach - width], low[width - reach :])
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    last = np.append(first[1:], len(low)) - 1
    anchor = (low[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return first, last, anchor, hashed[anchor]


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in overlapping pieces whose places fit PLACE_BITS; together they hold every string once."""
    step = 1 << (PLACE_BITS - 4)
    for at in range(0, max(1, len(text) - LENGTH + 1), step):
        yield at, text[at : at + step + LENGTH - 1]


def _keys(hashed: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash, and 32 more of its bits: enough to tell a bucket's anchors apart."""
    size = np.uint64(buckets)
    return (hashed % size) << np.uint64(32) | (hashed // size) & np.uint64(0xFFFFFFFF)


def _steps(numbers: np.ndarray) -> bytes:
    """Differences of neighbouring numbers, lowest bytes first, which compresses well."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _summed(steps: bytes) -> np.ndarray:
    """The numbers of :func:`_steps`."""
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _among(numbers: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each number is one of some sorted ones."""
    if not len(ordered):
        return np.zeros(len(numbers), bool)
    return ordered[np.minimum(np.searchsorted(ordered, numbers), len(ordered) - 1)] == numbers


def _segments(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, size and whether it has two documents, of each key; sorted by key and document."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.append(first, len(keys)))
    return first, size, docs[first] != docs[first + size - 1]


def _anchor_places(buckets: int):
    """Keys and places of a task's anchors, by bucket.

    Of an anchor that the task finds in two documents, one place is sent with the number of
    all; the places themselves are ``known`` to be shared and spread over all rows.
    """

    def rows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys, docs, starts = (np.concatenate(column) for column in zip(*held))
        order = np.lexsort((docs, keys))
        keys, docs, starts = keys[order], docs[order], starts[order]
        first, size, shared = _segments(keys, docs)
        counts, known = np.ones(len(keys), np.int32), np.repeat(shared, size)
        counts[first[shared]] = size[shared]
        sent = ~known
        sent[first] = True
        known_docs, known_starts = docs[known], starts[known]
        keys, docs, starts, counts = keys[sent], docs[sent], starts[sent], counts[sent]
        order = np.lexsort((starts, docs, keys >> np.uint64(32)))
        keys, docs, starts, counts = keys[order], docs[order], starts[order], counts[order]
        names, begins = np.unique(keys >> np.uint64(32), return_index=True)
        for k, (name, a, b) in enumerate(zip(names.tolist(), begins, [*begins[1:], len(keys)])):
            also = slice(len(known_docs) * k // len(names), len(known_docs) * (k + 1) // len(names))
            places = pack(keys[a:b].astype(np.uint32), counts[a:b], _steps(docs[a:b]), _steps(starts[a:b]))
            known = pack(_steps(known_docs[also]), _steps(known_starts[also]))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([name], pa.int32()), "places": [places], "known": [known]})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), byte_strings(batch.column(1))):
                for at, piece in _pieces(text) if len(text) >= LENGTH else ():
                    first, _, _, hashed = anchored(piece)
                    held.append((_keys(hashed, buckets), np.full(len(first), doc, np.int64), (first + at).astype(np.int32)))
                    size += len(first)
                    if size >= HELD_ANCHORS:
                        yield from rows(held)
                        held, size = [], 0
        if held:
            yield from rows(held)

    return find


def _shared_places(hot: int, chunks: int):
    """Places of a bucket's anchors that stand in two documents, one row per chunk of documents, and the keys
    of its hot anchors."""

    def of(rows: pa.Table) -> pa.Table:
        parts = [unpack(p, [np.uint32, np.int32, bytes, bytes]) for p in rows["places"].to_pylist()]
        known = [unpack(p, [bytes, bytes]) for p in rows["known"].to_pylist()]
        keys, counts = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
        docs, starts = (np.concatenate([_summed(part[k]) for part in parts]) for k in (2, 3))
        order = np.lexsort((docs, keys))
        keys, counts, docs, starts = keys[order], counts[order], docs[order], starts[order]
        first, size, shared = _segments(keys, docs)
        shared |= np.maximum.reduceat(counts, first) > 1
        found = np.repeat(shared, size) & (counts == 1)
        docs = np.concatenate([docs[found], *(_summed(d) for d, _ in known)])
        starts = np.concatenate([starts[found], *(_summed(s) for _, s in known)])
        chunk = (docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(chunks)
        order = np.lexsort((docs, chunk))
        docs, starts = docs[order], starts[order]
        names, begins = np.unique(chunk[order], return_index=True)
        places = [pack(_steps(docs[a:b]), _steps(starts[a:b])) for a, b in zip(begins, [*begins[1:], len(docs)])]
        often = keys[first[np.add.reduceat(counts.astype(np.int64), first) > hot]].astype(np.int64)
        often |= rows["bucket"][0].as_py() << 32
        columns = {"chunk": pa.array(names.astype(np.int32)), "places": pa.array(places, pa.binary()), "hot": pa.nulls(len(names), pa.int64())}
        others = {"chunk": pa.nulls(len(often), pa.int32()), "places": pa.nulls(len(often), pa.binary()), "hot": pa.array(often)}
        return pa.concat_tables([pa.table(columns), pa.table(others)])

    return of


def _places_by_document(rows: pa.Table) -> pa.Table:
    """The places in each document of a chunk."""
    parts = [unpack(packed, [bytes, bytes]) for packed in rows["places"].to_pylist()]
    docs, starts = (np.concatenate([_summed(part[k]) for part in parts]) for k in (0, 1))
    order = np.lexsort((starts, docs))
    names, begins = np.unique(docs[order], return_index=True)
    ends = pa.array(np.append(begins, len(docs)), pa.int32())
    return pa.table({"doc": names, "places": pa.ListArray.from_arrays(ends, pa.array(starts[order].astype(np.int32)))})


def _runs(buckets: int, anchor_buckets: int, hot: Shared):
    """Front-coded runs of the suffixes at shared anchors, by bucket, with the spans settled here."""

    def run(bucket: int, entries: Iterator[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
        strings, docs, starts, sizes, spans = [], [], [], [], []
        for _, string, doc, start in entries:
            if not strings or string != strings[-1]:
                strings.append(string)
                sizes.append(0)
            elif doc != docs[-1]:
                spans.append((doc, start, start + len(string) - len(GAP)))
                continue
            sizes[-1] += 1
            docs.append(doc)
            starts.append(start)
        settled = list(zip(*spans)) or [[], [], []]
        columns = [
            pa.array([bucket], pa.int32()),
            pa.array([front_coded(strings)]),
            pa.array([pack(np.array(sizes, np.int32), np.array(docs, np.int64), np.array(starts, np.int32))]),
            pa.array([pack(*(np.array(c, kind) for c, kind in zip(settled, SPANS)))]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "suffixes", "places", "settled"])

    def rows(held: list[tuple[int, bytes, int, int]]) -> Iterator[pa.RecordBatch]:
        held.sort()
        for bucket, entries in groupby(held, itemgetter(0)):
            yield run(bucket, entries)

    def suffixes(doc: int, at: int, piece: bytes, wanted: np.ndarray) -> Iterator[tuple[int, bytes, int, int]]:
        first, last, anchor, hashed = anchored(piece)
        shared = _among(first + at, wanted)
        first, last, anchor, hashed = first[shared], last[shared], anchor[shared], hashed[shared]
        often = _among(_keys(hashed, anchor_buckets), hot.value)
        targets = (hashed % np.uint64(buckets)).tolist()
        for a, b, k, target, single in zip(first.tolist(), last.tolist(), anchor.tolist(), targets, often.tolist()):
            if single:
                for start in range(a, b + 1):
                    string = piece[start : start + LENGTH]
                    yield crc32(string) % buckets, string + GAP, doc, at + start
            else:
                yield target, piece[k : b + LENGTH] + GAP + piece[a:k], doc, at + a

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, int, int]] = []
        for batch in batches:
            texts = byte_strings(batch.column("document").field("text"))
            for doc, text, places in zip(batch.column("doc").to_pylist(), texts, batch.column("places")):
                if not places.is_valid:
                    continue
                wanted = places.values.to_numpy()
                for at, piece in _pieces(text) if len(text) >= LENGTH else ():
                    held.extend(suffixes(doc, at, piece, wanted))
                    if len(held) >= HELD_SUFFIXES:
                        yield from rows(held)
                        held = []
        yield from rows(held)

    return sort


def _settle(suffixes: list[bytes], common: np.ndarray, owner: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Documents, starts and stops of the spans to remove among sorted suffixes.

    ``common`` is the prefix that each shares with the one before, ``owner`` the suffix of each
    place.  A string that starts ``k`` bytes before the anchor has ``LENGTH - k`` bytes after it.
    Two suffixes agree on these if no prefix between them is shorter, so the place where such a
    stretch of suffixes begins stands for the bytes.  The ``k`` bytes before the anchor are told
    apart one by one, and suffixes that no other agrees with drop out.
    """
    n, width = len(suffixes), LENGTH - HEAD
    after, before = zip(*(suffix.split(GAP) for suffix in suffixes))
    size = np.array([len(part) for part in before])
    strings = size + np.array([len(part) for part in after]) - LENGTH + 1
    text = np.frombuffer(b"".join(part.rjust(width) for part in before), np.uint8).reshape(n, width)
    own = np.minimum.reduceat(docs, np.searchsorted(owner, np.arange(n)))
    earliest = np.where(np.arange(width + 1) < strings[:, None], own[:, None], np.iinfo(np.int64).max)
    rows, kin = np.arange(n), np.cumsum(common < HEAD) - 1
    for k in range(width + 1):
        if k:
            longer = size[rows] >= k
            rows = rows[longer]
            _, kin = np.unique(kin[longer] * 256 + text[rows, width - k], return_inverse=True)
        others = np.bincount(kin)[kin] > 1 if len(rows) else np.zeros(0, bool)
        rows, kin = rows[others], kin[others]
        whole = size[rows] - k < strings[rows]
        if not whole.any():
            continue
        begins = np.maximum.accumulate(np.where(common < LENGTH - k, np.arange(n), 0))
        found = rows[whole]
        alike = begins[found] * n + kin[whole]
        order = np.argsort(alike)
        found, alike = found[order], alike[order]
        first = np.flatnonzero(np.concatenate([[True], alike[1:] != alike[:-1]]))
        least = np.minimum.reduceat(own[found], first)
        earliest[found, size[found] - k] = np.repeat(least, np.diff(np.append(first, len(found))))
    edges = np.diff((earliest[owner] < docs[:, None]).astype(np.int8), axis=1, prepend=0, append=0)
    (place, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return [docs[place], starts[place] + begin, starts[place] + end - 1 + LENGTH]


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """All spans to remove that a bucket knows of."""
    runs = [Run(packed) for packed in rows["suffixes"]]
    counts, docs, starts = map(np.concatenate, zip(*(unpack(p, [np.int32, np.int64, np.int32]) for p in rows["places"])))
    offsets = np.cumsum([0, *(len(run.shared) for run in runs)]).tolist()
    ends = np.cumsum(counts, dtype=np.int64)
    heads = np.concatenate([run.heads for run in runs]).view([("a", "<u8"), ("b", "<u8")])
    sizes = np.concatenate([run.sizes for run in runs])
    # Equal numbers for different heads only mean that a group is looked at in vain.
    _, number = np.unique(heads["a"] * np.uint64(0x9E3779B97F4A7C15) + heads["b"], return_inverse=True)
    shared = (np.bincount(number, sizes) > 1)[number]
    bounds = np.cumsum([0, *(len(run.heads) for run in runs)])
    wanted = [np.flatnonzero(shared[a:b]) for a, b in zip(bounds, bounds[1:])]
    spans = [unpack(packed, SPANS) for packed in rows["settled"]]
    suffixes: list[bytes] = []
    prefixes: list[int] = []
    entries: list[int] = []
    owners: list[int] = []

    def settle() -> None:
        entry = np.array(entries)
        count = counts[entry].astype(np.int64)
        at = np.repeat(ends[entry] - np.cumsum(count), count) + np.arange(count.sum())
        spans.append(_settle(suffixes, np.array(prefixes), np.repeat(owners, count), docs[at], starts[at]))
        for held in (suffixes, prefixes, entries, owners):
            held.clear()

    for suffix, common, run, place in merged([r.strings(w) for r, w in zip(runs, wanted)]):
        if common < HEAD and len(entries) >= HELD_ENTRIES:
            settle()
        if not suffixes or suffixes[-1] != suffix:
            suffixes.append(suffix)
            prefixes.append(common if len(suffixes) > 1 else 0)
        entries.append(offsets[run] + place)
        owners.append(len(suffixes) - 1)
    if entries:
        settle()
    return pd.DataFrame({name: np.concatenate([s[k] for s in spans]).astype(kind) for k, (name, kind) in enumerate(zip(["doc", "start", "stop"], SPANS))})


def _rows_by_document(documents: DataFrame) -> DataFrame:
    """``document`` (all columns) and ``doc``; both joins read it alike, so that its shuffle is made once."""
    return documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("bigint").alias("doc"))


def _later_copies(texts: DataFrame) -> DataFrame:
    """(doc, start, stop): the whole text of each document that is a copy of an earlier one."""
    size = F.octet_length("text")
    digests = texts.where(size >= LENGTH).select(F.col("doc_id").alias("doc"), size.alias("stop"), F.sha2("text", 256).alias("digest"))
    digests = stored(digests, "text-digests")
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = digests.join(firsts, "digest").where("doc > first")
    return stored(copies.select("doc", F.lit(0).alias("start"), "stop"), "later-copies")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc, start, stop): byte ranges that stand in strings of earlier documents; they may overlap."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchor_buckets, buckets = (min(size // b + 1, MOST_BUCKETS) for b in (ANCHOR_BUCKET_BYTES, SUFFIX_BUCKET_BYTES))
    anchors = texts.mapInArrow(_anchor_places(anchor_buckets), "bucket int, places binary, known binary")
    shared = anchors.groupBy("bucket").applyInArrow(
        _shared_places(max(HOT, size >> 24), anchor_buckets), "chunk int, places binary, hot bigint"
    )
    shared = stored(shared, "shared-anchors")
    hot = shared.where("hot is not null").select("hot").toArrow()["hot"].to_numpy().astype(np.uint64)
    hot.sort()
    places = shared.where("chunk is not null").groupBy("chunk").applyInArrow(_places_by_document, "doc bigint, places array<int>")
    copies = _later_copies(texts)
    places = places.join(copies, "doc", "left_anti")
    runs = (
        _rows_by_document(documents)
        .join(places, "doc", "left")
        .select("doc", "document", "places")
        .mapInArrow(
            _runs(buckets, anchor_buckets, Shared(documents.sparkSession, hot)),
            "bucket int, suffixes binary, places binary, settled binary",
        )
    )
    return runs.groupBy("bucket").applyInPandas(_merge, "doc bigint, start int, stop int").unionAll(copies)


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, number of ranges removed, and the rest of the text."""
    kept, at, removed = [], 0, []
    for start, stop in sorted(spans):
        if removed and start <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], stop)
        else:
            removed.append([start, stop])
    for start, stop in removed:
        kept.append(text[at:start])
        at = stop
    rest = b"".join([*kept, text[at:]])
    return len(text) - len(rest), len(removed), rest


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: ``document`` (all its columns) and ``cut``.

    ``cut`` has ``n_bytes`` of the text, ``n_removed``, ``n_spans`` (ranges removed) and
    ``rest``, the remaining bytes; a cut may fall inside a character.
    """
    ranges = F.struct("start", "stop")
    spans = repeated_spans(documents).groupBy("doc").agg(F.collect_list(ranges).alias("spans"))
    rows = _rows_by_document(documents).join(spans, "doc", "left")
    kind = pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "rest": pa.binary()})

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,rest:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, ranges in zip(byte_strings(texts), spans):
            ranges = [(r["start"], r["stop"]) for r in ranges.as_py() or []]
            found.append((len(text), *_without(text, ranges)))
        return pa.array([dict(zip(["n_bytes", "n_removed", "n_spans", "rest"], row)) for row in found], kind)

    return rows.select("document", cut(F.col("document.text"), F.col("spans")).alias("cut"))
