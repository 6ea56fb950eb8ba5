"""Helpers that several corpus operators share."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.session import run_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, by any path that Spark can open."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The files outlive any executor, so later steps neither repeat the work
    nor depend on the executors that did it.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_bucket(column: str, buckets: int) -> Column:
    """crc32 of a column as text, modulo ``buckets``; a missing value counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets


def byte_strings(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text has none."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def strings(texts: pa.Array) -> list[str]:
    """Each text as a string; a missing text is empty."""
    return [t or "" for t in texts.to_pylist()]


#: Byte-level tokenizers write each byte as one visible character: visible Latin-1
#: characters stand for themselves, all other bytes for those from 256 on, in order.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


def byte_characters(text: str) -> str:
    """The text's UTF-8 bytes as byte-level tokenizers write them."""
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)


class Memo(dict):
    """Results of a function by argument, forgotten all at once when there are ``limit`` of them.

    Results for texts of over ``LONGEST`` characters are not kept, which bounds the memory.
    """

    LONGEST = 64

    def __init__(self, function: Callable, limit: int = 500_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if isinstance(key, str) and len(key) > self.LONGEST:
            return value
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


#: What this Python process last made of shared values: digest and result by function.
MADE: dict[Callable, tuple[str, Any]] = {}


class Shared:
    """A value of bounded size that is broadcast to all tasks.

    A Python worker serves many queries.  For each function it keeps only what it made
    last, and finds it by the value's content, so that a query that sends the same file
    again makes nothing new, and one that sends another file frees the old result.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self.digest = hashlib.sha256(pickle.dumps(value)).hexdigest()
        self.broadcast = spark.sparkContext.broadcast(value)

    @property
    def value(self) -> Any:
        return self.broadcast.value

    def made(self, make: Callable) -> Any:
        """``make(value)``, kept until the process makes it of another value."""
        if make not in MADE or MADE[make][0] != self.digest:
            MADE.pop(make, None)
            MADE[make] = self.digest, make(self.value)
        return MADE[make][1]
