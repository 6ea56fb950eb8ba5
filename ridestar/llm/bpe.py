"""BPE encoding and decoding with a tokenization automaton.

A public tokenizer file gives the vocabulary, the merges and the rules by which
texts are normalised and split into words.  Words are encoded by a
:class:`~ridestar.llm.merge_automaton.MergeAutomaton` compiled from the merges;
decoding emits the labels of the arcs that the ids name, joined by blanks as the
file's missing decoder step defines.  The file is read once and broadcast; its size
does not depend on the data.

Odd rows: a missing or blank text has no tokens and decodes to empty text; the
strings of special tokens become those tokens; texts are never shortened; repeated
rows are encoded alike.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridestar.llm.common import Memo, Shared, byte_characters
from ridestar.llm.merge_automaton import MergeAutomaton

#: str.split() also splits at these, which are no white space to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")
#: The tokenizer's own split, for lower-case texts of Latin characters and blanks.
LATIN = re.compile("[\t-\r -~\x85\xa0-ɏ]*")
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ɏ]+|[0-9²³¹¼½¾]|[^\sa-zªµºß-öø-ɏ0-9²³¹¼½¾]+")
#: Words, and parts of other texts, whose ids a worker remembers.
REMEMBERED = 340_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordCodec:
    """Encodes and decodes texts by the rules of a tokenizer file with word-end marks."""

    def __init__(self, content: str):
        rules = json.loads(content)
        model = rules["model"]
        splitter = Tokenizer.from_str(content)  # not kept, since it holds the vocabulary and merges once more
        self.normalizer, self.pre_tokenizer = splitter.normalizer, splitter.pre_tokenizer
        self.special = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.labels = {i: token for token, i in [*model["vocab"].items(), *self.special.items()]}
        self.automaton = MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.words = Memo(self._word, REMEMBERED)
        self.chunks = Memo(self._chunk, REMEMBERED)

    def _word(self, word: str) -> bytes:
        """Ids of a lower-case word."""
        return array("i", self.automaton.tokens(byte_characters(word))).tobytes()

    def _latin(self, lower: str) -> bytes:
        """Ids of a lower-case text of Latin characters."""
        return b"".join(map(self.words.__getitem__, LATIN_WORDS.findall(lower)))

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space."""
        lower = chunk.lower()
        if LATIN.fullmatch(lower):
            return self._latin(lower)
        words = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(chunk))
        return array("i", chain.from_iterable(self.automaton.tokens(word) for word, _ in words)).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids as 32-bit integers."""
        if self.at_special and "<" in text:
            parts = self.at_special.split(text)
            if len(parts) > 1:
                own = lambda part: np.int32(self.special[part]).tobytes()
                return b"".join(own(p) if k % 2 else self.encode(p) for k, p in enumerate(parts))
        lower = text.lower()
        if LATIN.fullmatch(lower):
            return self._latin(lower)
        chunks = filter(None, BLANKS.split(text)) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def decode(self, ids: list[int]) -> str:
        """The labels of the ids."""
        return " ".join(map(self.labels.__getitem__, ids))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a missing text has none."""
        ids, ends = bytearray(), [0]
        for text in texts:
            ids += self.encode(text.as_py() or "")
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(ids, np.int32))

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for."""
        ends = np.cumsum([0, *(len(ids) if ids.is_valid else 0 for ids in lists)])
        flat = lists.flatten().to_numpy()
        text, stops = bytearray(), [0]  # one piece of memory, which is given back, unlike that of many strings
        for a, b in zip(ends, ends[1:]):
            text += self.decode(flat[a:b].tolist()).encode()
            stops.append(len(text))
        return pa.StringArray.from_buffers(len(lists), pa.array(stops, pa.int32()).buffers()[1], pa.py_buffer(text))


class BpeColumns:
    """Column functions for one tokenizer file."""

    def __init__(self, spark: SparkSession, name: str = "word_bpe_49k.json", folder: str | None = None):
        self.content = Shared(spark, tokenizer_file(name, folder))

    def _column(self, kind: str, convert: Callable[[WordCodec, pa.Array], pa.Array], values: Column) -> Column:
        content = self.content

        @F.arrow_udf(kind)
        def converted(batch: pa.Array) -> pa.Array:
            pa.default_memory_pool().release_unused()  # of the last batch; workers share their machine's memory
            return convert(content.made(WordCodec), batch)

        return converted(values)

    def ids(self, text: Column) -> Column:
        """Token ids of a text, as an array of integers."""
        return self._column("array<int>", WordCodec.encode_all, text)

    def text(self, ids: Column) -> Column:
        """The text that token ids stand for."""
        return self._column("string", WordCodec.decode_all, ids)

    def ids_and_text(self, text: Column) -> Column:
        """``ids`` of a text and the text ``decoded`` from them.

        Spark would encode every text twice if ``text`` were applied to the column of ``ids``.
        """

        def both(codec: WordCodec, texts: pa.Array) -> pa.Array:
            ids = codec.encode_all(texts)
            return pa.StructArray.from_arrays([ids, codec.decode_all(ids)], ["ids", "decoded"])

        return self._column("struct<ids: array<int>, decoded: string>", both, text)
