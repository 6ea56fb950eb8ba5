"""Language-model scoring: log probability of whole texts under a subword lattice.

Tokens are words (A-Z in lower case) and one end per text.  A known word is reached by
an arc of its own, weighted by its discounted count in the training texts, and every
word by all its segmentations into the pieces of a public subword vocabulary, whose
scores come from the training texts as well.  The probability is the sum over all
these paths.

Words are counted per task before they are shuffled, and each distinct word is scored
once.  To score texts, words that make up more than one in ``FREQUENT`` of all tokens
are broadcast; there can be no more than ``FREQUENT`` of them, whatever the corpus.
All other words are joined, and none of them is common enough to fill a task.

Odd rows: a missing text is an empty one and has only its end; without training texts
only the subword pieces count; repeated rows and ids are scored each for themselves;
other columns are not used.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.llm.common import Shared, byte_strings, stored
from ridestar.llm.subword_lattice import Pieces

FREQUENT = 500_000
#: Taken off every count of a known word and given to the subword pieces.
DISCOUNT = 0.75
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000


def words_of(text: bytes) -> list[bytes]:
    """Words between blanks, with A-Z in lower case."""
    return text.lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, uses, trained) for the texts of a task; the end of a text is the empty word."""
    uses, trained = Counter(), Counter()

    def rows() -> Iterator[pa.RecordBatch]:
        names = list(uses)
        for at in range(0, len(names), 50_000):
            part = names[at : at + 50_000]
            columns = [pa.array(part, pa.binary()).cast(pa.string())]
            columns += [pa.array([counts[w] for w in part], pa.int64()) for counts in (uses, trained)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "uses", "trained"])

    for batch in batches:
        for text, training in zip(byte_strings(batch.column(0)), batch.column(1).to_pylist()):
            words = [*words_of(text), b""]
            uses.update(words)
            if training:
                trained.update(words)
        if len(uses) > HELD_WORDS:
            yield from rows()
            uses.clear()
            trained.clear()
    yield from rows()


def _piece_counter(model: Shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.made(Pieces).size)
        for batch in batches:
            total += model.made(Pieces).counts(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["piece", "uses"])

    return count


def word_scores(documents: DataFrame, vocabulary: str) -> tuple[DataFrame, dict[str, int]]:
    """Every distinct word with its counts and log10 probability, and the totals.

    ``documents`` has ``text`` and ``training``.  The result has ``word``, ``uses`` (in all
    texts), ``trained`` (in training texts) and ``score``; the empty word is the end of a
    text.  The totals are those of all tokens, of training tokens, and of distinct ones.
    """
    spark = documents.sparkSession
    with open(vocabulary, "rb") as file:
        model = Shared(spark, file.read())
    counted = documents.select("text", "training").mapInArrow(_counted, "word string, uses bigint, trained bigint")
    words = stored(counted.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained")), "word-counts")
    known = words.where("trained > 0")
    totals = words.agg(
        F.coalesce(F.sum("uses"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum("trained"), F.lit(0)).alias("trained"),
        F.count_if(F.col("trained") > 0).alias("distinct"),
    ).first().asDict()
    counts = np.zeros(model.made(Pieces).size)
    in_pieces = known.where("word <> ''").select("word", "trained").mapInArrow(_piece_counter(model), "piece bigint, uses bigint")
    for row in in_pieces.groupBy("piece").agg(F.sum("uses")).collect():  # one row per piece of the vocabulary at most
        counts[row[0]] = row[1]
    shared = spark.sparkContext.broadcast(counts)
    trained, left_over = max(1, totals["trained"]), DISCOUNT * totals["distinct"] / max(1, totals["trained"]) or 1.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = model.made(Pieces).lattice(shared.value, trained)
        for batch in batches:
            scores = []
            for word, count in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                pieces = math.log(left_over) + lattice.score(word)
                whole = math.log((count - DISCOUNT) / trained) if count else -math.inf
                high, low = max(whole, pieces), min(whole, pieces)
                scores.append((high + math.log1p(math.exp(low - high))) / math.log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["word", "uses", "trained", "score"])

    return stored(words.sortWithinPartitions("word").mapInArrow(score, "word string, uses bigint, trained bigint, score double"), "word-scores"), totals


def by_name(words: tuple[list[bytes], np.ndarray]) -> tuple[dict[bytes, int], np.ndarray]:
    """Row of each frequent word, and its values by row; the last row is zero, for all other words."""
    names, values = words
    return {name: k for k, name in enumerate(names)}, np.vstack([values, np.zeros(values.shape[1])])


def _scorer(words: Shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = words.made(by_name)
        for batch in batches:
            sums, rare = [], []
            for text in byte_strings(batch.column(1)):
                own = [*words_of(text), b""]
                rows = [places.get(word, -1) for word in own]
                sums.append([len(own), *values[rows].sum(0)])
                rare.append([word for word, row in zip(own, rows) if row < 0])
            sums = np.array(sums, float).reshape(-1, 4).T
            columns = [
                batch.column(0),
                *[pa.array(c.astype(np.int64)) for c in sums[:2]],
                *[pa.array(c) for c in sums[2:]],
                pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return score


def score_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each of ``documents``.

    ``documents`` has ``doc_id``, ``text`` and ``training``: whether to learn from the text.
    ``base_score`` is the log10 probability by word counts with one added, ``score`` that of
    the lattice.  ``vocabulary`` is the file of a SentencePiece model, by default the one in
    the folder named by TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    words, totals = word_scores(documents, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    base = F.log10((F.col("trained") + 1) / F.lit(float(totals["trained"] + totals["distinct"] + 1)))
    words = words.select("word", "uses", (F.col("trained") > 0).cast("bigint").alias("known"), base.alias("base"), "score")
    often = F.col("uses") * FREQUENT > totals["tokens"]
    frequent = words.where(often).drop("uses").toPandas()
    names = [word.encode() for word in frequent["word"]]
    shared = Shared(spark, (names, frequent[["known", "base", "score"]].to_numpy(float)))
    texts = stored(
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(
            _scorer(shared),
            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<string>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "text-scores",
    )
    rare = (
        texts.select("row", F.explode("rare").alias("word"))
        .join(words.where(~often), "word")
        .groupBy("row")
        .agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"))
    )
    more = lambda column: F.coalesce(F.col(column), F.lit(0))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(totals["trained"]).cast("long").alias("train_tokens"),
        (F.col("base_score") + more("more_base")).alias("base_score"),
        (F.col("score") + more("more_score")).alias("score"),
    )
