"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, value string, found string"

WORDS = "the of and to in Was thing över niño ouwh edre stion hently blear inor THAN he.re 42 x,y".split()

#: Missing, empty, blank, repeated, very short and very long texts, and characters that need care.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    "two words",
    "\x00a\x1fb\x7fc\x0bd\x0ce",
    "a a a a a a a a a a a a",
    "Ünïcode 你好 世界 👩‍👩‍👧 é İstanbul ΣΑΣ",
    "line\n\nline\r\nline\n",
    "word " * 30_000,
]


def prose(seed: int, n: int) -> str:
    """``n`` random words in lines."""
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice(["\n", *" " * 11]) for _ in range(n)).strip()


def documents(spark, texts, first_id: int = 1, sources: int = 3):
    """A documents table with these texts, and extra columns whose names clash with results."""
    rows = [
        (first_id + k, text, "en", None if k % 7 == 6 else f"s{k % sources}", len(text or ""), "extra", "extra", "extra")
        for k, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
