"""Importance resampling: draw the documents whose words are distributed most like a target's.

Features are the words of a text (A-Z in lower case) and, if wanted, its pairs of
neighbouring words, repeats counted.  Each falls into a bucket by its crc32.  A
bucket's gain is the log ratio of its share in the target to its share in the corpus,
and a document's weight the sum of the gains of its features.  A random amount that
depends only on the document's id is added before the highest scores are drawn, which
makes the draw a sample in proportion to the weights.

The vocabulary has a head and a tail.  Features that are frequent in any part of the
corpus are counted by name and their bucket is worked out once; all others go straight
into the count of their bucket.  Both add up to exact totals.  To weigh texts, the crc32
states of frequent words and the buckets of frequent pairs are broadcast.  There can be
no more than ``FREQUENT`` of them, whatever the corpus.  Other features are hashed where
they stand; a pair takes up the state of its first word.

Odd rows: a missing text has no features and weighs nothing; a missing id is hashed as
empty text and goes first among equal scores; repeated rows are drawn each for itself;
with an empty corpus or target all gains follow from the counts with one added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestar.llm.common import Shared, byte_strings, stored

#: In UTF-8, every byte of a character beyond ASCII is above 0x7F.  All other bytes but ASCII letters and digits part words.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
BUCKETS = 10_000
#: A feature is frequent if more than one in this many is the same.
FREQUENT = 100_000
#: Distinct features that a task counts before it passes them on.
HELD = 500_000
LEAST_WORDS = 20
SEED = "2024"


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.translate(WORD_BYTES).split()


def _counted(pairs: bool, buckets: int):
    """Uses of frequent features by name and of all others by bucket, for the texts of a task."""

    def rows(counts: Counter) -> pa.RecordBatch:
        least = counts.total() / FREQUENT
        head = {feature: n for feature, n in counts.items() if n > least}
        tail = np.zeros(buckets, np.int64)
        np.add.at(tail, [crc32(f) % buckets for f in counts if f not in head], [n for f, n in counts.items() if f not in head])
        used = np.flatnonzero(tail)
        features = pa.array([*head, *[None] * len(used)], pa.binary())
        places = pa.array([*[None] * len(head), *used.tolist()], pa.int64())
        return pa.RecordBatch.from_arrays([features, places, pa.array([*head.values(), *tail[used].tolist()], pa.int64())], ["feature", "bucket", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in byte_strings(batch.column(0)):
                words = words_of(text)
                counts.update(words)
                if pairs:
                    counts.update(map(b" ".join, zip(words, words[1:])))
                if len(counts) > HELD:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    return count


def feature_counts(texts: DataFrame, pairs: bool = False, buckets: int = BUCKETS) -> tuple[np.ndarray, list[bytes]]:
    """Uses of each bucket in the column ``text``, and the frequent features."""
    counts = texts.select("text").mapInArrow(_counted(pairs, buckets), "feature binary, bucket bigint, uses bigint")
    counts = stored(counts.groupBy("feature", "bucket").agg(F.sum("uses").alias("uses")), "feature-counts")
    bucket = F.coalesce("bucket", F.crc32("feature") % buckets).alias("bucket")
    totals = np.zeros(buckets, np.int64)
    for row in counts.groupBy(bucket).agg(F.sum("uses").alias("uses")).collect():  # one row per bucket at most
        totals[row.bucket] = row.uses
    frequent = counts.where(F.col("feature").isNotNull() & (F.col("uses") * FREQUENT > int(totals.sum())))
    return totals, [bytes(row.feature) for row in frequent.select("feature").orderBy("feature").collect()]


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return [math.floor(1000 * math.log(((t + 1.0) * of_corpus) / ((s + 1.0) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())]


class States(dict):
    """crc32 of words: known for the frequent ones, worked out for all others."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Weigher:
    """Adds up the gains of a text's features."""

    def __init__(self, parts: tuple[list[bytes], list[int], bool]):
        frequent, gains_by_bucket, self.pairs = parts
        self.gains = np.array(gains_by_bucket, np.int64)
        self.states = States({feature: crc32(feature) for feature in frequent if b" " not in feature})
        self.buckets = {feature: crc32(feature) % len(self.gains) for feature in frequent if b" " in feature}

    def _pair(self, first: bytes, second: bytes, state: int) -> int:
        bucket = self.buckets.get(first + b" " + second)
        return crc32(b" " + second, state) % len(self.gains) if bucket is None else bucket

    def weigh(self, text: bytes) -> tuple[int, int, int]:
        """Number of words, number of features, and weight."""
        words = words_of(text)
        states = [*map(self.states.__getitem__, words)]
        weight = int(self.gains[np.array(states, np.int64) % len(self.gains)].sum())
        if not self.pairs:
            return len(words), len(words), weight
        pairs = [*map(self._pair, words, words[1:], states)]
        return len(words), len(words) + len(pairs), weight + int(self.gains[pairs].sum()) if pairs else weight


def weights(documents: DataFrame, target: DataFrame, pairs: bool = False, buckets: int = BUCKETS) -> Column:
    """(n_words, n_features, weight) of the column ``text`` of ``documents``, as a struct."""
    of_corpus, frequent = feature_counts(documents, pairs, buckets)
    of_target, _ = feature_counts(target, pairs, buckets)
    shared = Shared(documents.sparkSession, (frequent, gains(of_corpus, of_target), pairs))

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        weigher = shared.made(Weigher)
        rows = np.array([weigher.weigh(text) for text in byte_strings(texts)], np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["n_words", "n_features", "weight"])

    return weigh(F.col("text"))


def with_position(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with their ``position`` in this order, from 1; they are sorted in ranges, never in one task."""
    index = F.monotonically_increasing_id()  # the partition above bit 33, the place in it below
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", index), "ordered")
    part = F.shiftrightunsigned("position", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row per partition
    place = F.col("before") + F.col("position").bitwiseAND((1 << 33) - 1) + 1
    joined = placed.join(F.broadcast(sizes.select("part", before.alias("before"))), part == F.col("part"))
    return joined.withColumn("position", place).drop("part", "before")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, pairs: bool = False, carried: Sequence[str] = ("*",), seed: str = SEED
) -> DataFrame:
    """All documents with their scores, and the ``rank`` of those drawn.

    Returns ``document`` (the columns ``carried``), ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, ... for the ``percent`` of documents with at least
    ``LEAST_WORDS`` words that score highest, else missing.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256), 1, 8), 16, 10).cast("double")
    chance = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / float(1 << 32))))
    weighed = documents.select(F.struct(*carried).alias("document"), "doc_id", chance.alias("chance"), weights(documents, target, pairs).alias("found"))
    rows = weighed.select("document", "doc_id", "found.*", (F.col("found.weight") + F.col("chance")).alias("score"))
    rows = stored(rows, "document-weights")
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = rows.where(long_enough).count() * percent // 100
    ordered = with_position(rows, [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()])
    return ordered.withColumn("rank", F.when(F.col("position") <= drawn, F.col("position"))).drop("position", "doc_id")
