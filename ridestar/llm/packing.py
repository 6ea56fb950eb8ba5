"""Best-fit packing: texts as token ids in as few sequences of a fixed size as possible.

Every text is encoded, closed by an end id, and cut only if it is longer than a
sequence.  Pieces are then packed best fit decreasing: longest first, each into the open
sequence with the least room that still holds it.

Pieces of one length are interchangeable, so the plan needs only their number by length,
which is bounded by the size of a sequence and not by the corpus.  A segment tree over
the room that is left finds the tightest open sequences in logarithmic time, and a run
of equal pieces fills equal sequences at once.  The tasks that encoded the texts then
look up the place of each piece; no task and no driver holds the pieces themselves.
The sequences are those that packing all pieces one after another would give.

Odd rows: a missing text is empty and has only its end id; repeated rows are packed each
for itself; a missing id is kept; other columns are not used.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.llm.bpe import tokenizer_file
from ridestar.llm.common import Shared, stored, strings
from ridestar.llm.token_files import SpacedEncoder
from ridestar.operators.joins import broadcast_if_small

CAPACITY = 2048
END_ID = 0
#: Counts by task and length that are broadcast; beyond that they are joined.
MOST_COUNTS = 500_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, place bigint"


class Rooms:
    """Segment tree over the room left in open sequences, from 0 to ``most``."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.any_open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        """Note whether a sequence with just this room is open."""
        node = self.leaves + room
        self.any_open[node] = is_open
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that holds ``length``."""
        node = self.leaves + length
        while not self.any_open[node]:
            while node % 2:  # nothing lies to the right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        return node - self.leaves


class Run(NamedTuple):
    """Equal pieces in neighbouring sequences: ``each`` of them in a sequence, from ``at`` on."""

    run_length: int
    first: int
    stop: int
    each: int
    sequence: int
    at: int


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Where best fit decreasing puts the pieces, given their number by length."""
    rooms, runs, opened = Rooms(capacity), [], 0
    groups: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: first sequence and number of them

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            groups[room].append((first, number))
            rooms.mark(room, True)

    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            left = counts[length] - done
            room = rooms.tightest(length)
            if room is None:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            else:
                first, number = groups[room].pop()
                rooms.mark(room, bool(groups[room]))
            each = room // length
            placed = min(left, number * each)
            full, rest = divmod(placed, each)
            runs.append(Run(length, done, done + placed, each, first, capacity - room))
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, int(rest > 0))
            leave(room, first + full + (rest > 0), number - full - (rest > 0))
            done += placed
    return runs


def _cutter(content: Shared, capacity: int, end_id: int):
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get().partitionId(), content.made(SpacedEncoder)
        seen: Counter = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
                ids = encoder.encode(text) + end
                size = len(ids) // 4
                starts = [0, *range(size % capacity or capacity, size, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], size])):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop], task, seen[stop - start]))
                    seen[stop - start] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "task", "place"])

    return cut


def pack(documents: DataFrame, tokenizer: str = "byte_bpe_50k.json", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece with its ids and its place: (doc_id, piece, start, length, ids, sequence_id, offset).

    ``start`` is the number of ids of the document before the piece, ``ids`` are
    little-endian unsigned 32-bit integers, ``offset`` is the place in the sequence.
    """
    spark = documents.sparkSession
    content = Shared(spark, tokenizer_file(tokenizer))
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    pieces = stored(texts.mapInArrow(_cutter(content, capacity, end_id), PIECES), "pieces")
    of_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("number")), "piece-counts")
    counts = {row.length: row.number for row in of_task.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    runs = spark.createDataFrame(plan(counts, capacity), ", ".join(f"{name} bigint" for name in Run._fields))
    before = F.sum("number").over(Window.partitionBy("length").orderBy("task")) - F.col("number")
    earlier = broadcast_if_small(of_task.select("task", "length", before.alias("before")), MOST_COUNTS)
    ranked = pieces.join(earlier, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    own_run = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop"))
    within = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(runs), own_run).select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("at") + within % F.col("each") * F.col("length")).alias("offset"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: (sequence_id, ids), from the pieces and their places."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))
