"""Quality classifier: kernel ridge regression on document statistics, calibrated.

A document is described by a few statistics of its form.  Random Fourier features
approximate a Gaussian kernel over them, so a linear fit can follow curved borders.
The ridge scores come from normal equations that every partition sums for its own
rows; the sums are merged in two steps, and only their small total reaches the
driver.  Isotonic regression on rows kept out of the fit turns scores into
probabilities.

Odd rows: a missing text counts as empty and gets a score like any other; several
labels of one document are averaged; missing labels are left out; without any label
every score is 0.5; repeated rows are scored alike; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ridestar.llm.common import byte_strings

FEATURES = 256
RIDGE = 1e-3
#: Width of the Gaussian kernel, in standard deviations of the statistics.
WIDTH = 3.0
SEED = 7
#: Of this many parts of the labelled rows, one calibrates and the others fit.
CALIBRATION_PARTS = 5
#: Scores are calibrated on a grid of this many steps per unit.
GRID = 500

BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", bytes(range(128, 256)), b"\n"]
N_STATISTICS = len(BYTE_GROUPS) + 4


def document_statistics(text: bytes) -> list[float]:
    """Length, word form, variety and shares of kinds of characters."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    size, n_words = max(1, len(text)), max(1, len(words))
    shares = [counts[list(group)].sum() / size for group in BYTE_GROUPS]
    return [np.log1p(len(words)), len(text) / n_words, len(set(words)) / n_words**0.9, len(set(lines)) / len(lines), *np.sqrt(shares)]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """Column of the statistics of a text."""
    return pa.array([document_statistics(text) for text in byte_strings(texts)], pa.list_(pa.float64()))


@dataclass
class Features:
    """Standardised statistics, then random Fourier features and a constant."""

    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        pick = np.random.default_rng(SEED)
        directions = pick.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES))
        shifts = pick.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.spread, -10, 10)
        return np.hstack([np.cos(scaled @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])


@dataclass
class Model:
    """Ridge weights over the features, and the calibrated probability by score."""

    features: Features
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.scores, self.probabilities)


def _matrix(lists: pd.Series) -> np.ndarray:
    return np.array(lists.to_list(), float).reshape(len(lists), N_STATISTICS)


def _equations(features: Features):
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = features(_matrix(batch["statistics"]))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"total": [total.tobytes()]})

    return summed


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for batch in batches:
        for part in batch["total"]:
            total += np.frombuffer(part)
    yield pd.DataFrame({"total": [total.tobytes()]})


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def scored_by(model: Model, column: Column, raw: bool = False) -> Column:
    """Probability (or ridge score) of a column of statistics."""

    @F.arrow_udf("double")
    def score(lists: pa.Array) -> pa.Array:
        rows = np.asarray(lists.flatten(), float).reshape(len(lists), N_STATISTICS)
        return pa.array(model.raw(rows) if raw else model(rows))

    return score(column)


def fit(examples: DataFrame) -> Model:
    """Model for ``examples`` with columns ``doc_id``, ``statistics`` and ``label`` (0 to 1)."""
    columns = [F.col("statistics")[k] for k in range(N_STATISTICS)]
    moments = examples.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if moments[0] is None:
        flat = Features(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
        return Model(flat, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    features = Features(np.array(moments[:N_STATISTICS]), np.maximum(1e-3, moments[N_STATISTICS:]))
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_PARTS)) == 0
    partial = examples.where(~held_back).mapInPandas(_equations(features), "total binary")
    totals = partial.repartition(8).mapInPandas(_merged, "total binary").collect()
    equations = sum(np.frombuffer(row.total) for row in totals).reshape(FEATURES + 1, FEATURES + 2)
    left, right = equations[:, :-1], equations[:, -1]
    weights = np.linalg.solve(left + RIDGE * max(1.0, left[-1, -1]) * np.eye(len(left)), right)
    model = Model(features, weights, np.zeros(1), np.full(1, 0.5))
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), scored_by(model, F.col("statistics"), raw=True))) * GRID)
    grid = examples.where(held_back).groupBy(step.alias("step")).agg(F.avg("label"), F.count("*")).orderBy("step").collect()
    if grid:
        steps, labels, counts = np.array(grid, float).T
        model.scores, model.probabilities = steps / GRID, isotonic(labels, counts)
    return model


def classify(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """``document`` (all columns) and its ``score`` from 0 to 1, given ``examples`` (``doc_id``, ``label``).

    ``documents`` has the columns ``doc_id`` and ``statistics``; store it first, since
    fitting and scoring both read it.
    """
    labels = examples.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.avg("label").alias("label")).where("label is not null")
    known = documents.select("doc_id", "statistics").join(labels, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "statistics", "label")
    return documents.select(F.struct("*").alias("document"), scored_by(fit(known), F.col("statistics")).alias("score"))

