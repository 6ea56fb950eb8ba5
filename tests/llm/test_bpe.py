import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridestar.llm.bpe import BpeColumns, WordCodec, tokenizer_file
from ridestar.llm.jobs import encoded
from ridestar.llm.merge_automaton import MergeAutomaton
from tests.llm.rows import ODD_TEXTS, documents, empty, prose

TEXTS = [t or "" for t in ODD_TEXTS] + [
    "It's we'll THEY'VE 12345 a--b??!! ... x_y",
    "start <|endoftext|> middle<|startoftext|>end <|endofte",
    "aaaaaaaaaaaaaaaaaaa haaaahaha 0000000 ======== ",
    "tab\tnbsp\xa0thin ideographic　gs\x1dus\x1f.",
    "é ́x ﬁ Å ſ ẞ",
    prose(1, 500),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def merged(word, order):
    """Plain merging: the first pair in the order, leftmost first, until none is left."""
    parts = list(word)
    while pairs := [(order[p], k) for k, p in enumerate(zip(parts, parts[1:])) if p in order]:
        k = min(pairs)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts


def test_automaton_reads_what_merging_makes():
    pick = random.Random(5)
    for _ in range(40):
        tokens, merges = list("abc"), []
        for _ in range(12):
            pair = (pick.choice(tokens), pick.choice(tokens))
            if "".join(pair) not in tokens and "".join(merged("".join(pair), {p: k for k, p in enumerate(merges)})) and merged(
                "".join(pair), {p: k for k, p in enumerate(merges)}
            ) == list(pair):
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = MergeAutomaton({t: k for k, t in enumerate(tokens)}, merges)
        order = {p: k for k, p in enumerate(merges)}
        for _ in range(200):
            word = "".join(pick.choice("aab" if pick.random() < 0.5 else "abc") for _ in range(pick.randrange(1, 14)))
            assert [tokens[t] for t in automaton.tokens(word)] == merged(word, order)


def test_words_are_read_once_whatever_stands_around_them(library):
    codec = WordCodec(tokenizer_file("word_bpe_49k.json"))
    text = "Rivoneth rivoneth, RIVONETH. (rivoneth)\tit's\n\xa0rivoneth's"  # an invented word
    read, tokens = [], codec.automaton.tokens
    codec.automaton.tokens = lambda word: read.append(word) or tokens(word)
    assert list(memoryview(codec.encode(text)).cast("i")) == library.encode(text, add_special_tokens=False).ids
    assert read.count("rivoneth") == 1 and len(read) == len(set(read))


def test_same_ids_and_texts_as_the_library(spark, library):
    pick = random.Random(6)
    words = ["".join(pick.choice("aeinorst'lé-1") for _ in range(pick.randrange(1, 20))) for _ in range(5000)]
    codec = WordCodec(tokenizer_file("word_bpe_49k.json"))
    assert list(memoryview(codec.encode(" ".join(words))).cast("i")) == library.encode(" ".join(words), add_special_tokens=False).ids
    bpe = BpeColumns(spark)
    frame = documents(spark, TEXTS).withColumn("ids", bpe.ids(F.col("text"))).withColumn("decoded", bpe.text(F.col("ids")))
    for row in frame.collect():
        expected = library.encode(TEXTS[row.doc_id - 1], add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert empty(spark).select(bpe.text(bpe.ids(F.col("text")))).count() == 0


def test_each_text_is_encoded_once(spark):
    rows = encoded(spark, documents(spark, TEXTS))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\w+\(text#\d+\)#", plan)) == 1
    bpe = BpeColumns(spark)
    apart = documents(spark, TEXTS).select("doc_id", bpe.ids(F.col("text")).alias("ids")).withColumn("decoded", bpe.text(F.col("ids")))
    assert sorted(rows.select("document.doc_id", "ids", "decoded").collect()) == sorted(apart.collect())


def test_stored_documents(spark, library):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = frame.select("text", BpeColumns(spark).ids(F.col("text")).alias("ids")).collect()
    for row, expected in zip(rows, library.encode_batch([r.text for r in rows], add_special_tokens=False)):
        assert row.ids == expected.ids
