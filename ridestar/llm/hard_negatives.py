"""Hard negatives: for an anchor and a positive, rows of other labels that are nearly as close.

Rows are vectors with a label.  Components are scaled and rounded down to whole numbers,
so that inner products are exact and do not depend on the order of addition.  An anchor's
positives are its closest rows of the same label.  Its hard negatives for a positive are
the closest rows of other labels whose score lies in a window below that of the positive.

Both searches are threshold joins of a block of anchors with the rows of a task:

* the rows are indexed by component, without the last components of a row where their
  norm is so small that they alone cannot lift any anchor over its threshold;
* partial scores are added up from the index, and a row is dropped where the norms of
  what is left cannot lift the sum to the threshold;
* thresholds start high and are lowered until the windows are full.  A full window's
  threshold is its last score, so later rows are mostly dropped early.

Anchors are a stated query set.  They are broadcast in sets of at most about ``SET``, and
each set meets all rows where these lie; only the best rows per task and window are
shuffled.

Odd rows: rows without id, label or vector, or with a missing or non-finite component,
take no part; of rows that share an id the one with the least label, then vector, counts;
ties go to the smaller id; shorter vectors are filled up with zeros; an anchor without
positives or without rows in its window gives no row; other columns are not used.
Scores are exact while vectors are shorter than 2**26 after scaling.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestar.llm.common import stored

SET = 20_000
#: Anchors, and rows, that are compared at once.
ANCHORS, ROWS = 256, 8192
#: Components that are added up between two looks at the norms.
STEP = 8
#: How far thresholds are lowered at a time, as shares of the way to where nothing is left out.
LOWERED = (0.25, 0.5, 1.0)


def remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's components from 0, STEP, 2 * STEP, ... on; the last column is zero."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], STEP), axis=1)
    sums = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([sums, np.zeros(len(vectors))]))


def threshold_join(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (anchor, row, score) whose score is at least that anchor's ``least``."""
    order = np.argsort(-(rows**2).sum(0), kind="stable")  # components that matter little come last, where they may be left out
    anchors, rows = anchors[:, order], rows[:, order]
    of_anchors, of_rows = remaining_norms(anchors), remaining_norms(rows)
    lengths = np.maximum(of_anchors[:, 0], 1e-9)
    indexed = (of_rows >= (least / lengths).min() - 1e-6)[:, :-1].sum(1)
    by_indexed = np.argsort(-indexed, kind="stable")
    rows, of_rows, indexed = rows[by_indexed], of_rows[by_indexed], indexed[by_indexed]
    steps = range(of_rows.shape[1] - 1)
    listed = [int(np.searchsorted(-indexed, -step)) for step in steps]  # rows whose components of this step are indexed
    part = lambda step: slice(step * STEP, (step + 1) * STEP)

    scores = np.zeros((len(anchors), listed[0]))
    for step in steps:
        scores[:, : listed[step]] += anchors[:, part(step)] @ rows[: listed[step], part(step)].T
    left = indexed[: listed[0]]
    reachable = scores + of_anchors[:, left] * of_rows[np.arange(listed[0]), left] >= least[:, None] - 0.5
    kept = np.flatnonzero(reachable.any(0))
    scores = scores[:, kept]
    for step in steps:
        begin = int(np.searchsorted(kept, listed[step]))
        if begin < len(kept):
            scores[:, begin:] += anchors[:, part(step)] @ rows[kept[begin:], part(step)].T
    anchor, place = np.nonzero(scores >= least[:, None])
    return anchor, by_indexed[kept[place]], scores[anchor, place]


class Best:
    """The best ``size`` rows in each window of each anchor, among those seen so far.

    ``low`` and ``high`` hold the bounds of the windows by anchor.  ``same`` tells whether
    rows of the anchor's label are wanted or those of all others.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, same: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.size, self.same = low, high, size, same
        self.window, self.score, self.row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def needed(self) -> tuple[np.ndarray, np.ndarray]:
        """By anchor, the least score that can still enter one of its windows, and whether all of them are full."""
        counts = np.bincount(self.window, minlength=self.low.size)
        last = np.cumsum(counts) - 1
        full = counts == self.size
        needed = np.where(self.low > self.high, np.inf, self.low).ravel()
        needed[full] = self.score[last[full]]
        closed = full.reshape(self.low.shape) | (self.low > self.high)
        return needed.reshape(self.low.shape).min(1), closed.all(1)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take in the rows that enter a window."""
        longest = np.sqrt((vectors**2).sum(1).max())
        reach = np.sqrt((self.vectors**2).sum(1)) * longest + 1
        top = np.clip(self.high.max(1), -reach, reach)
        above = np.full(len(self.ids), np.inf)
        for share in LOWERED:
            needed, full = self.needed()
            needed = np.maximum(needed, -reach)
            least = np.maximum(needed, np.where(full, needed, np.ceil(top - share * (top - needed))))
            open_ = np.flatnonzero(needed < np.minimum(above, top + 1))
            if not len(open_):
                return
            anchor, row, score = threshold_join(self.vectors[open_], vectors, least[open_])
            anchor = open_[anchor]
            fits = (score < above[anchor]) & (ids[row] != self.ids[anchor]) & ((labels[row] == self.labels[anchor]) == self.same)
            self._enter(anchor[fits], ids[row[fits]], score[fits])
            above[open_] = least[open_]

    def _enter(self, anchor: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        place, column = np.nonzero((score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor]))
        window = np.concatenate([self.window, anchor[place] * self.low.shape[1] + column])
        score, row = np.concatenate([self.score, score[place]]), np.concatenate([self.row, row[place]])
        order = np.lexsort((row, -score, window))
        window = window[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        order = order[rank < self.size]
        self.window, self.score, self.row = window[rank < self.size], score[order], row[order]


def matrix(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """The vectors as rows of whole numbers, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    return filled


def _searcher(anchors, size: int, same: bool, scale: float):
    """Finds the best rows of a task for all broadcast anchors: (anchor, window, id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = anchors.value
        blocks = [Best(*(c[at : at + ANCHORS] for c in columns), size, same) for at in range(0, len(columns[0]), ANCHORS)]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                ids, labels, vectors = batch.slice(at, ROWS).columns
                rows = ids.to_numpy(), labels.to_numpy(), matrix(vectors, columns[2].shape[1], scale)
                for block in blocks:
                    block.add(*rows)
        for block in blocks:
            anchor, window = np.divmod(block.window, block.low.shape[1])
            found = [block.ids[anchor], window, block.row, block.score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["anchor_id", "window", "id", "score"])

    return search


def _best(rows: DataFrame, anchors: tuple, size: int, same: bool, scale: float) -> DataFrame:
    """The best rows of all tasks: (anchor_id, window, id, score, rank)."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    found = rows.mapInArrow(_searcher(shared, size, same, scale), "anchor_id bigint, window bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256
) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``.  Returns (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score): for each of an anchor's
    ``positives`` closest rows of its label, the ``negatives`` closest rows of other labels
    with a score of ``window`` per cent of the positive's, from the first to the second.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    one = whole.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("row"))
    rows = stored(one.select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    sets = anchors.count() // SET + 1
    results = []
    for number in range(sets):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == number).toArrow()
        ids, labels, vectors = (column.combine_chunks() for column in chosen.columns)
        own = ids.to_numpy(), labels.to_numpy(), matrix(vectors, width, scale)
        wide = np.full((len(ids), 1), np.inf)
        closest = stored(_best(rows, (*own, -wide, wide), positives, True, scale), "positives")
        scores = np.full((len(ids), positives), np.nan)
        at = np.argsort(own[0])
        anchor, rank, score = (column.to_numpy() for column in closest.select("anchor_id", "rank", "score").toArrow().columns)
        scores[at[np.searchsorted(own[0], anchor, sorter=at)], rank - 1] = score
        low, high = np.ceil(scores * window[0] / 100), np.floor(scores * window[1] / 100)
        bounds = np.nan_to_num(low, nan=np.inf), np.nan_to_num(high, nan=-np.inf)
        hard = _best(rows, (*own, *bounds), negatives, False, scale).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        closest = closest.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(stored(hard.join(closest, ["anchor_id", "window"]), "hard-negatives"))
    return reduce(DataFrame.union, results).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
