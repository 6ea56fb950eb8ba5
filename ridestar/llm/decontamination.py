"""Benchmark decontamination: find and remove test passages in training documents.

Texts are compared by their words: runs of ASCII letters and digits and of any
other character beyond ASCII, with A-Z in lower case.  Every ten consecutive words
of a benchmark item form a window; a shorter item is one window as a whole.
A document word is *hit* when it lies inside any occurrence of a window.

The windows are broadcast as a hash set and looked up by their words, so a hash
match is verified by comparing the words themselves.  A benchmark too large for
one broadcast is worked through in parts of a bounded size, each against all
documents.  Nothing is cut before all parts have seen the text.

Odd rows: a missing text or item has no words and matches nothing; an item
without an id still marks words and is listed as empty text; items that share an
id count once; other columns are kept as they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.common import byte_strings, stored

#: In UTF-8, every byte of a character beyond ASCII is above 0x7F.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
#: Benchmark text that one broadcast holds at most (its windows take about 20 times as much memory).
BYTES_PER_PASS = 4 << 20

FINDING = "struct<n_words:bigint,hits:array<int>,items:array<string>>"

Windows = dict[int, dict[tuple[bytes, ...], set[str]]]


def windows_of(items: Iterable[tuple[object, str | None]], size: int = WINDOW) -> Windows:
    """The items' windows with the ids of the items that hold them, by number of words."""
    found: Windows = defaultdict(dict)
    for item_id, text in items:
        words = WORD.findall((text or "").encode().lower())
        length = min(size, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            window = tuple(words[start : start + length])
            found[length].setdefault(window, set()).add("" if item_id is None else str(item_id))
    return dict(found)


def hit_words(words: list[bytes], windows: Windows) -> tuple[list[int], list[str]]:
    """Positions of the words inside occurrences of the windows, and the ids of their items."""
    hits: set[int] = set()
    items: set[str] = set()
    for length, known in windows.items():
        for start, window in enumerate(zip(*(words[k:] for k in range(length)))):
            if window in known:
                hits.update(range(start, start + length))
                items |= known[window]
    return sorted(hits), sorted(items)


def without_words(text: bytes, spans: list[tuple[int, int]], hits: list[int]) -> bytes:
    """The text less every hit word and what stands between neighbouring hit words.

    ``spans`` has the place of every word, ``hits`` the sorted positions of those hit.
    """
    kept, at = [], 0
    for k, hit in enumerate(hits):
        if k == 0 or hits[k - 1] != hit - 1:
            kept.append(text[at : spans[hit][0]])
        at = spans[hit][1]
    return b"".join([*kept, text[at:]])


def without_passages(text: bytes, windows: Windows) -> bytes:
    """The text less every hit word and what stands between hit words.

    Words that a cut brings together are looked at again, until no window occurs.
    """
    while True:
        spans = [m.span() for m in WORD.finditer(text.lower())]
        hits, _ = hit_words([text[a:b].lower() for a, b in spans], windows)
        if not hits:
            return text
        text = without_words(text, spans, hits)


def _n_parts(benchmark: DataFrame) -> int:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size // BYTES_PER_PASS + 1


def _parts(benchmark: DataFrame, parts: int) -> Iterator[Windows]:
    """The benchmark's windows, in parts of a bounded size."""
    items = benchmark.select(F.col("item_id"), F.col("text"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toLocalIterator()
        yield windows_of((row[0], row[1]) for row in rows)


def _finder(documents: DataFrame, windows: Windows):
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    @F.arrow_udf(FINDING)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in byte_strings(texts):
            words = WORD.findall(text.lower())
            hits, items = hit_words(words, shared.value)
            rows.append({"n_words": len(words), "hits": hits, "items": items})
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "hits": pa.list_(pa.int32()), "items": pa.list_(pa.string())}))

    return find


def _cutter(documents: DataFrame, windows: Windows):
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    @F.arrow_udf("struct<share:double,text:string>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for text in byte_strings(texts):
            words = WORD.findall(text.lower())
            hits, _ = hit_words(words, shared.value)
            rest = without_passages(text, shared.value).decode() if hits else None
            rows.append({"share": len(hits) / max(1, len(words)), "text": rest})
        return pa.array(rows, pa.struct({"share": pa.float64(), "text": pa.string()}))

    return cut


def _joined(a: Column, b: Column) -> Column:
    return F.struct(
        a["n_words"].alias("n_words"),
        F.array_union(a["hits"], b["hits"]).alias("hits"),
        F.array_union(a["items"], b["items"]).alias("items"),
    )


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``document`` (all its columns) and ``found``.

    ``found`` has the document's number of words, the positions of the words hit
    and the ids of the items found, as strings.
    """
    rows = documents.select(F.struct("*").alias("document"))
    for part, windows in enumerate(_parts(benchmark, _n_parts(benchmark))):
        found = _finder(documents, windows)(F.col("document.text"))
        if part == 0:
            rows = rows.withColumn("found", found)
        else:
            rows = stored(rows, "passages").withColumn("more", found)
            rows = rows.select("document", _joined(F.col("found"), F.col("more")).alias("found"))
    return rows


def _without_hits(text: Column, hits: Column) -> Column:
    """The text less the words at the positions in ``hits``."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        rest = []
        for text, found in zip(byte_strings(texts), hits.to_pylist()):
            spans = [m.span() for m in WORD.finditer(text.lower())]
            rest.append(without_words(text, spans, sorted(found)).decode())
        return pa.array(rest, pa.string())

    return cut(text, hits)


def _removed_in_parts(documents: DataFrame, benchmark: DataFrame, most_share: float) -> DataFrame:
    """As :func:`remove_passages`, for a benchmark of several parts.

    The hits of all parts on the whole text decide what is dropped and cut.  Only
    texts that were cut are looked at again, for the words that a cut brought together.
    """
    done, rest = [], documents
    while True:
        n_hit = F.size("found.hits")
        rows = find_passages(rest, benchmark)
        rows = stored(rows if done else rows.where(n_hit <= most_share * F.col("found.n_words")), "passages")
        done.append(rows.where(n_hit == 0).select("document.*"))
        hit = rows.where(n_hit > 0)
        if hit.isEmpty():
            return reduce(DataFrame.unionByName, done)
        text = _without_hits(F.col("document.text"), F.col("found.hits"))
        rest = stored(hit.select(F.col("document").withField("text", text).alias("document")).select("document.*"), "cut-texts")


def remove_passages(documents: DataFrame, benchmark: DataFrame, most_share: float = 0.5) -> DataFrame:
    """The documents without benchmark passages, with the columns they came with.

    The words hit are cut out of the text.  A document of which more than
    ``most_share`` of the words are hit is a copy of the test and is dropped.
    Documents without a hit stay exactly as they are.
    """
    if _n_parts(benchmark) > 1:
        return _removed_in_parts(documents, benchmark, most_share)
    (windows,) = _parts(benchmark, 1)
    rows = documents.select(F.struct("*").alias("document")).withColumn("cut", _cutter(documents, windows)(F.col("document.text")))
    text = F.coalesce("cut.text", "document.text")
    return rows.where(F.col("cut.share") <= most_share).select(F.col("document").withField("text", text).alias("document")).select("document.*")
