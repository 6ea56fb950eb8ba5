"""SimHash near-dedup: group documents whose fingerprints differ in few bits.

A fingerprint bit is 1 when it is set in more than half of the hashes of the
document's word shingles.  Documents with equal fingerprints are collapsed first,
so groups of copies are one value from then on, however large they are.

Linking never compares all pairs.  The 64 bits are cut into ``radius + 2`` blocks;
two fingerprints within the radius agree on at least two blocks, so each
fingerprint joins one shard per pair of blocks, keyed by the bits in them.  A shard
is a BK-tree, searched along the edges within the radius.  Shards of more than
``TREE_SIZE`` fingerprints are cut into pieces and every two pieces meet in a tree
of their own, so no task holds an unbounded shard and no link is lost.  The trees
grow with the corpus, so they are built where their fingerprints are shuffled to
rather than sent through the driver.

Odd rows: a text with fewer words than a shingle is one shingle; a missing text or
one without words has fingerprint zero and is linked like any other; documents
without an id get a fingerprint and the component of their group, whose name is
the smallest id present; repeated rows share a component; other columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.bk_tree import BKTree
from ridestar.llm.common import byte_strings, stored
from ridestar.llm.components import components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE = 3
RADIUS = 3
SEED = 42
#: Fingerprints that one piece of a shard holds on average.
TREE_SIZE = 1000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text, with A-Z in lower case."""
    words = WORD.findall(text.lower())
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash column, as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in byte_strings(texts)], np.uint64).view(np.int64))

    return of(text)


def _shards(values: DataFrame, radius: int) -> DataFrame:
    """(shard, value): each fingerprint once for every two of its ``radius + 2`` blocks."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << b) - 1) & ~((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [
        F.struct(F.lit(k).alias("blocks"), F.col("value").bitwiseAND(F.lit(signed(a | b)).cast("long")).alias("bits"))
        for k, (a, b) in enumerate(combinations(masks, 2))
    ]
    return values.select(F.explode(F.array(*keys)).alias("shard"), "value").select("shard.blocks", "shard.bits", "value")


def _tree_links(radius: int):
    """Links of each tree's fingerprints, from rows sorted by tree; each fingerprint is linked to one of its group only."""

    def grouped(values: np.ndarray, sides: np.ndarray) -> Iterator[tuple[int, int]]:
        tree, parent = BKTree(), {}

        def root(value: int) -> int:
            while parent[value] != value:
                parent[value] = value = parent[parent[value]]
            return value

        mixed = sides.any()
        for value, side in zip(values.tolist(), sides.tolist()):
            parent[value] = value
            if side or not mixed:
                for other in tree.within(value, radius):
                    parent[root(other)] = root(value)
            if not side:
                tree.add(value)
        return ((v, r) for v in parent if (r := root(v)) != v)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            starts = _starts(rows)
            yield _pairs(rows, starts, grouped)
            rest = rows.iloc[starts[-1] :]
        if rest is not None:
            yield _pairs(rest, np.array([0, len(rest)]), grouped)

    return link


def _starts(rows: pd.DataFrame) -> np.ndarray:
    """Where each tree's rows begin."""
    keys = rows[["blocks", "bits", "first", "second"]].to_numpy()
    return np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1])


def _pairs(rows: pd.DataFrame, starts: np.ndarray, grouped) -> pd.DataFrame:
    """Links of the trees that lie between the first and the last of ``starts``."""
    values, sides = rows["value"].to_numpy().view(np.uint64), rows["side"].to_numpy()
    found = [pair for a, b in zip(starts, starts[1:]) if b - a > 1 for pair in grouped(values[a:b], sides[a:b])]
    return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def near_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the distinct fingerprints (``value``) reachable
    by steps of at most ``radius`` bits."""
    shards = _shards(values, radius)
    sizes = shards.groupBy("blocks", "bits").count().where("count > 1")
    pieces = F.ceil(F.col("count") / TREE_SIZE).cast("int")
    rows = shards.join(stored(sizes, "shards"), ["blocks", "bits"]).select(
        "blocks", "bits", "value", pieces.alias("pieces"), F.pmod(F.xxhash64("value"), pieces).cast("int").alias("piece")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    trees = rows.select("blocks", "bits", "value", "piece", other).select(
        "blocks",
        "bits",
        F.least("piece", "other").alias("first"),
        F.greatest("piece", "other").alias("second"),
        (F.col("piece") > F.col("other")).cast("int").alias("side"),
        "value",
    )
    tree = ["blocks", "bits", "first", "second"]
    return trees.repartition(*tree).sortWithinPartitions(*tree, "side").mapInPandas(_tree_links(radius), "a bigint, b bigint")


def _rooted(marked: DataFrame, radius: int) -> DataFrame:
    """(value, first_id, root): each fingerprint with its smallest id and the name of its group."""
    values = stored(marked.groupBy("value").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    roots = components(near_links(values.select("value"), radius))
    return values.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "first_id", F.coalesce("root", "value").alias("root")
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, value, component_id) for every document.

    ``value`` is the fingerprint as a signed integer; ``component_id`` is the
    smallest id among the documents reachable through links.
    """
    marked = stored(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("value")), "fingerprints")
    rooted = _rooted(marked, radius)
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select(F.col("value").alias("of_value"), "component_id")
    return marked.join(named, F.col("value") == F.col("of_value")).select("doc_id", "value", "component_id")


def one_of_each_group(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents without near duplicates: the one with the smallest id of each group stays.

    Documents with an id go before those without.  Rows are told apart by id and text,
    so each group keeps exactly one row, whether ids are missing or repeated.
    """
    text_key = F.xxhash64("text").alias("text_key")
    marked = stored(documents.select("doc_id", text_key, fingerprints(F.col("text"), shingle).alias("value")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    firsts = marked.groupBy("value").agg(first).join(_rooted(marked, radius), "value")
    kept = firsts.groupBy("root").agg(F.min("first").alias("first"))
    # The same plain columns tell rows apart in the join and after it, so texts are shuffled once.
    row_key = ["unnamed", "id", "text_key"]
    kept = kept.select("first.unnamed", F.coalesce("first.doc_id", F.lit(0)).alias("id"), "first.text_key")
    unnamed, row_id = F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id")
    rows = documents.select(F.struct("*").alias("document"), unnamed, row_id, text_key)
    return rows.join(kept, row_key, "left_semi").dropDuplicates(row_key).select("document.*")
