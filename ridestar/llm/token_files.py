"""Token-id files: a corpus as compressed blocks of token ids in order of document id.

``write_tokens`` encodes texts with a public tokenizer, appends an end id to each
document and writes the ids as Parquet rows, one per *segment*: a run of
consecutive documents with its own frequency table and a list of blocks coded with
it (see :mod:`ridestar.llm.rans`).  A segment is closed when it holds
``SEGMENT`` ids, so a task never holds more than that and one document.

``read_tokens`` decodes blocks in parallel.  Blocks hold whole documents, and a
document's place in the whole corpus follows from the number of ids per part.

Odd rows: a missing text is encoded as empty text and has only its end id; rows
without an id come first; rows that share an id stand in the order of their texts;
other columns are not written.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridestar.llm.bpe import tokenizer_file
from ridestar.llm.common import Memo, Shared, byte_characters, strings
from ridestar.llm.rans import Coder, frequency_table

END_ID = 2
SEGMENT = 1 << 22
BLOCK = 1 << 19

#: The tokenizer's own split, for texts of Latin characters, common punctuation and plain white space.
LATIN = re.compile("[\t\n\r -~¡-ɏ‐-‧‰-⁞]*")
LATIN_PARTS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-ɏ]+| ?[0-9²³¹¼½¾]+| ?[^\sA-Za-zªµºÀ-ÖØ-öø-ɏ0-9²³¹¼½¾]+|\s+(?!\S)|\s+"
)

SEGMENTS = (
    "part int, segment int, n_ids bigint, table binary, "
    "blocks array<struct<first bigint, doc_ids array<bigint>, lengths array<int>, ids binary>>"
)
ARROW_BLOCK = pa.struct(
    {"first": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "ids": pa.binary()}
)
ARROW_SEGMENTS = pa.schema(
    {"part": pa.int32(), "segment": pa.int32(), "n_ids": pa.int64(), "table": pa.binary(), "blocks": pa.list_(ARROW_BLOCK)}
)


class SpacedEncoder:
    """Ids of whole texts from the tokenizers library, asking it only once for each part in sight.

    The tokenizer splits a text into parts that it encodes apart: a word with the blank
    before it, a number, punctuation.  The parts of Latin texts are remembered.  In other
    texts what stands between single blanks is, unless it begins or ends with white space.
    A text with the string of a special token is encoded as a whole.
    """

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.model = self.library.model
        self.parts = Memo(self._part)
        self.words = Memo(self._word)

    def _part(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(byte_characters(part))]).tobytes()

    def _word(self, word: str) -> bytes | None:
        """Ids of a word that follows a blank; None if it can only be encoded with its text."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if LATIN.fullmatch(word):
            return b"".join(map(self.parts.__getitem__, LATIN_PARTS.findall(" " + word)))
        return self._ids(" " + word)

    def _ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        if any(s in text for s in self.special):
            return self._ids(text)
        if LATIN.fullmatch(text):
            return b"".join(map(self.parts.__getitem__, LATIN_PARTS.findall(text)))
        first, *words = text.split(" ")
        ids = list(map(self.words.__getitem__, words))
        if None in ids or first[-1:].isspace():
            return self._ids(text)
        return b"".join([self._ids(first), *ids])


def _segment(part: int, number: int, first: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    """One row with these documents, the first of which begins ``first`` ids into the part."""
    ids = np.frombuffer(b"".join(texts), np.uint32)
    lengths = np.array([len(t) // 4 for t in texts])
    table = frequency_table(ids)
    coder, blocks, at = Coder(table), [], 0
    ends = np.cumsum(lengths)
    while at < len(texts):
        begin = ends[at] - lengths[at]
        stop = max(at + 1, int(np.searchsorted(ends, begin + BLOCK, "right")))
        coded = coder.encode(ids[begin : ends[stop - 1]])
        blocks.append({"first": first + begin, "doc_ids": doc_ids[at:stop], "lengths": lengths[at:stop], "ids": coded})
        at = stop
    row = {"part": part, "segment": number, "n_ids": len(ids), "table": zlib.compress(table.tobytes()), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], ARROW_SEGMENTS)


def _writer(content: Shared, end_id: int):
    end = np.uint32(end_id).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list = []
        texts: list[bytes] = []
        encoder = content.made(SpacedEncoder)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text) + end)
                held += len(texts[-1]) // 4
                if held >= SEGMENT:
                    yield _segment(part, number, first, doc_ids, texts)
                    number, first, held, doc_ids, texts = number + 1, first + held, 0, [], []
        if texts:
            yield _segment(part, number, first, doc_ids, texts)

    return write


def write_tokens(documents: DataFrame, path: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = END_ID) -> None:
    """Write the token ids of all texts under ``path``, a new folder that all executors share."""
    content = Shared(documents.sparkSession, tokenizer_file(tokenizer))
    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_writer(content, end_id), SEGMENTS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document under ``path``.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row per written part
    blocks = segments.select("part", "table", F.explode("blocks").alias("block")).join(
        F.broadcast(parts.select("part", before.alias("before"))), "part"
    )
    rows = blocks.select((F.col("before") + F.col("block.first")).alias("first"), "table", "block.doc_ids", "block.lengths", "block.ids")
    return rows.mapInArrow(_read_blocks, "doc_id bigint, start bigint, ids binary")


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: bytes | None = None
    for batch in batches:
        for k in range(batch.num_rows):
            first, table, doc_ids, lengths, coded = (column[k].as_py() for column in batch.columns)
            if table != known:
                known, coder = table, Coder(np.frombuffer(zlib.decompress(table), np.uint32))
            ids = coder.decode(coded).astype("<u4").tobytes()
            starts = np.concatenate([[0], np.cumsum(lengths)])
            texts = [ids[4 * a : 4 * b] for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(first + starts[:-1], pa.int64()), pa.array(texts, pa.binary())],
                ["doc_id", "start", "ids"],
            )
