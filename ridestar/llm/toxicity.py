"""Toxicity: a linear softmax over averaged subword embeddings.

A word is the mean of the vectors of its character n-grams, a document the mean of
its words.  Vectors and softmax weights are trained together with numpy on a bounded
sample of labelled texts.  A misspelling that was never seen shares most n-grams
with the word it disguises, and so most of its vector.

With the weights fixed, each n-gram adds a fixed amount to the score, so scoring
looks up one number per word.

Odd rows: a missing text has no words and gets the score of an empty one; missing
labels are left out; without both kinds of label every score is 0.5; repeated rows
are scored alike; other columns are kept.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.common import Memo, Shared, strings

WORD = re.compile(r"\w+")
BUCKETS = 1 << 17
DIMENSIONS = 4
STEPS = 300
BATCH = 64
RATE = 0.1
#: Share by which each step draws all vectors and weights towards zero.
DECAY = 0.002
#: An n-gram counts when it stands in at least this many of the learned texts.
LEAST_TEXTS = 5
SEED = 11
#: Labelled texts that are learned from at most, by label.
EXAMPLES = {0: 3600, 1: 1200}


def grams(word: str) -> list[int]:
    """Buckets of the word and of its character n-grams of 3 to 5, ends marked."""
    marked = f"<{word}>".encode()
    parts = {marked[k : k + n] for n in (3, 4, 5) for k in range(len(marked) - n + 1)} | {marked}
    return [zlib.crc32(part) % BUCKETS for part in parts]


@dataclass
class Model:
    """Amount that each n-gram bucket adds to the logit, and the logit of an empty text."""

    amounts: np.ndarray
    bias: float

    def word(self, word: str) -> float:
        buckets = grams(word)
        return float(self.amounts[buckets].sum()) / len(buckets)


def _bag(text: str, known: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words and their weights in its mean."""
    words = WORD.findall(text.lower())
    buckets = [known[word] for word in words] or [[0]]
    weights = np.repeat([1 / (len(b) * len(buckets)) for b in buckets], [len(b) for b in buckets])
    ids, places = np.unique(np.concatenate(buckets).astype(np.int32), return_inverse=True)
    return ids, np.bincount(places, weights * bool(words)).astype(np.float32)


def train(texts: list[str], labels: list[int]) -> Model:
    """Model fitted by Adam on the cross-entropy of the softmax."""
    labels = np.array(labels)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS), 0.0)
    pick = np.random.default_rng(SEED)
    known = Memo(grams)
    bags = [_bag(text, known) for text in texts]
    frequent = np.bincount(np.concatenate([ids for ids, _ in bags]), minlength=BUCKETS) >= LEAST_TEXTS
    bags = [(ids, weights * frequent[ids]) for ids, weights in bags]
    vectors = pick.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = pick.normal(0, 1, (DIMENSIONS + 1, 2)).astype(np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax)]
    step = 0
    while step < STEPS:
        for rows in np.array_split(pick.permutation(len(texts)), -(-len(texts) // BATCH)):
            step += 1
            ids = np.concatenate([bags[k][0] for k in rows])
            weights = np.concatenate([bags[k][1] for k in rows])
            sizes = np.array([len(bags[k][0]) for k in rows])
            means = np.add.reduceat(vectors[ids] * weights[:, None], np.cumsum(sizes) - sizes)
            inputs = np.column_stack([means, np.ones(len(rows), np.float32)])
            logits = inputs @ softmax
            shares = np.exp(logits - logits.max(1, keepdims=True))
            shares /= shares.sum(1, keepdims=True)
            shares[np.arange(len(rows)), labels[rows]] -= 1
            errors = shares / len(rows)
            back = np.repeat(errors @ softmax[:-1].T, sizes, axis=0) * weights[:, None]
            slopes = np.column_stack([np.bincount(ids, back[:, d], BUCKETS) for d in range(DIMENSIONS)])
            for values, slope, (mean, square) in zip((vectors, softmax), (slopes, inputs.T @ errors), moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                values *= 1 - DECAY
                values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    towards = softmax[:, 1] - softmax[:, 0]
    return Model((vectors @ towards[:-1]).astype(np.float64) * frequent, float(towards[-1]))


def word_amounts(model: Model) -> Memo:
    """Amount of each word, looked up or worked out."""
    return Memo(model.word)


def scored_by(model: Model, text: Column, spark) -> Column:
    """Probability that a text is toxic."""
    shared = Shared(spark, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        amounts, logits = shared.made(word_amounts), []
        for text in strings(texts):
            words = WORD.findall(text.lower())
            logits.append(shared.value.bias + sum(map(amounts.__getitem__, words)) / max(1, len(words)))
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))), pa.float64())

    return score(text)


def fit(documents: DataFrame, examples: DataFrame, most: dict[int, int] = EXAMPLES) -> Model:
    """Model for ``documents`` given ``examples`` (``doc_id``, ``label`` 0 or 1).

    Learns from at most ``most[label]`` texts of each label, picked by a hash of their ids.
    """
    order = F.xxhash64("doc_id")
    of_label = lambda label: examples.where(F.col("label") == label).distinct()
    picked = [of_label(label).orderBy(order, "doc_id").limit(most[label]) for label in (0, 1)]
    sample = picked[0].union(picked[1]).select(F.col("doc_id").alias("labelled_id"), "label")
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "label", "text")
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.label, r.text or ""))
    return train([r.text or "" for r in rows], [r.label for r in rows])
