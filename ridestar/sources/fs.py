"""Small file-system operations through Hadoop's FileSystem, so any cluster URI works.

Used only for commit records and pointers: tiny text files written to a
temporary name and renamed into place, which is atomic on HDFS and local
disks.  Data itself is always written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (a file or a folder); 0 if it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty if it does not exist."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> bool:
    """Writes ``text`` to ``path`` by renaming a temporary file; False if ``path`` already exists."""
    final, fs = _path(spark, path)
    if fs.exists(final):
        return False
    tmp, _ = _path(spark, f"{final.getParent().toString()}/.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final):
        fs.delete(tmp, False)
        return False
    return bool(fs.rename(tmp, final))
