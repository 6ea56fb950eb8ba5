"""Versioned tables: atomic replace and repeatable upsert over plain Parquet folders.

A store lives in a root folder.  Spark writes each version's rows into new
folders ``data/<version>-<id>/<table>``; only then is a commit record
``_log/<version>.json`` created by an atomic rename.  Readers take the highest
committed version, so a stopped or failed write leaves the previous version
readable, and a rerun replaces the tables instead of appending.  One version
may hold several tables, which become visible together.  Commit records carry
metadata such as the last stream batch applied.

An upsert reads the last version, adds the new rows, keeps the latest row per
key and writes the result as the next version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridestar.operators.latest import latest_per_key
from ridestar.sources import fs

DEFAULT_TABLE = "rows"


class VersionedTable:
    """A folder of atomically committed versions of one or more tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> str:
        return f"{self.root}/_log"

    def versions(self) -> list[int]:
        names = fs.list_names(self.spark, self._log())
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def record(self, version: int | None = None) -> dict | None:
        """The commit record of ``version`` (default: the current one), or None if there is none."""
        versions = self.versions()
        if not versions:
            return None
        v = versions[-1] if version is None else version
        if v not in versions:
            return None
        return json.loads(fs.read_text(self.spark, f"{self._log()}/{v}.json"))

    def current(self) -> dict | None:
        return self.record()

    def read(self, table: str = DEFAULT_TABLE, version: int | None = None) -> DataFrame | None:
        """The rows of ``table`` at ``version`` (default: current), or None before the first commit."""
        rec = self.record(version)
        return None if rec is None else self.open(rec["tables"][table])

    def open(self, entry: Mapping[str, str]) -> DataFrame:
        """The rows of one table of a version, published or not."""
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        return self.spark.read.schema(schema).parquet(entry["path"])

    def new_folder(self, version: int) -> str:
        """A folder that no other write uses, for the tables of ``version``."""
        return f"{self.root}/data/{version:010d}-{uuid.uuid4().hex[:8]}"

    def write(self, folder: str, table: str, rows: DataFrame) -> dict[str, str]:
        """Writes one table, not yet visible to readers; returns its entry for ``publish``."""
        rows.write.mode("errorifexists").parquet(f"{folder}/{table}")
        return {"path": f"{folder}/{table}", "schema": rows.schema.json()}

    def publish(self, version: int, entries: Mapping[str, dict], meta: dict | None = None) -> dict:
        """Makes written tables the given version, all at once.

        ``version`` follows the one that the tables were made from.  If another
        writer has published it meanwhile, nothing changes and an error is raised.
        """
        rec = {"version": version, "tables": dict(entries), "meta": meta or {}}
        if not fs.write_text_atomic(self.spark, f"{self._log()}/{version}.json", json.dumps(rec)):
            raise RuntimeError(f"another writer committed version {version} of {self.root} first")
        return rec

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def commit_tables(self, tables: Mapping[str, DataFrame], meta: dict | None = None) -> dict:
        """Writes every table in order as the next version, then publishes them together."""
        version = self.next_version()
        folder = self.new_folder(version)
        return self.publish(version, {name: self.write(folder, name, df) for name, df in tables.items()}, meta)

    def commit(self, df: DataFrame, meta: dict | None = None) -> dict:
        return self.commit_tables({DEFAULT_TABLE: df}, meta)

    def upsert_latest(self, incoming: DataFrame, key: str, order: Sequence[str], meta: dict | None = None) -> dict:
        """Merges ``incoming`` so the table keeps the latest row per ``key``; returns the commit record."""
        version = self.next_version()
        kept = self.read(version=version - 1)
        rows = incoming if kept is None else kept.unionByName(incoming.select(*kept.columns))
        folder = self.new_folder(version)
        return self.publish(version, {DEFAULT_TABLE: self.write(folder, DEFAULT_TABLE, latest_per_key(rows, key, order))}, meta)
