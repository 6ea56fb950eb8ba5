"""Jobs that write: staging tables, the validated warehouse, quarantine, upserts and the incremental fact.

``build_star_schema`` validates every declared key first (a scan of key
columns only, thanks to column pruning), and only if every count is zero
writes the five warehouse tables and publishes them in one atomic commit;
the view ``v_rides_analytics`` is then registered over the published tables.

The upserts keep one current row per key in a ``VersionedTable``: the row
with the latest ``loaded_at``, then the greatest ``source_file``.  Merging is
idempotent and order-independent, so re-merging a file changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators.latest import latest_per_key
from ridestar.operators.quality import check_rows, not_null_violations, primary_key_violations
from ridestar.plans import cleaning, warehouse
from ridestar.sources.landed import typed_drivers, typed_rides
from ridestar.sources.table_store import DEFAULT_TABLE, VersionedTable

log = logging.getLogger(__name__)

# Order that decides which landed line of a key is current.
LATEST_ORDER = ["loaded_at", "source_file"]


def rejected_rides(landed: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per landed ride line and broken fact rule: ``ride_id, reason, source_file, loaded_at, raw_date``.

    Repeated ids are found by one aggregate on ``ride_id``; unknown drivers
    by a join to the distinct roster ids, which the planner broadcasts when
    small.  A line with several faults gives several rows.
    """
    lines = typed_rides(landed, keep=["source_file", "loaded_at", ("Date", "raw_date")])
    clean = cleaning.clean_rides(lines)
    repeated = (
        clean.groupBy("ride_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(F.col("ride_id").alias("_dup"))
    )
    known = drivers.select(F.col("driver_id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    flagged = clean.join(repeated, F.col("ride_id") == F.col("_dup"), "left").join(
        known, F.col("driver_id") == F.col("_known"), "left"
    )
    reasons = F.array(
        F.when(F.col("_dup").isNotNull(), F.lit("repeated_ride_id")),
        F.when(F.col("driver_id").isNull(), F.lit("missing_driver_id")),
        F.when(F.col("driver_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_driver")),
        F.when(F.col("city").isNull(), F.lit("missing_city")),
        F.when(F.col("date").isNull(), F.lit("missing_date")),
    )
    return flagged.select(
        "ride_id",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        "source_file",
        "loaded_at",
        "raw_date",
    )


def load_staging(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed staging table (``rides`` or ``drivers``) from a cleaned CSV export folder.

    The file is read with its declared schema, ``NA`` as missing, failing on
    any malformed line; measures become ``decimal(18,6)`` as in the warehouse.
    """
    if kind == "rides":
        return warehouse.staged_rides(cleaning.read_csv_export(spark, path, cleaning.CLEAN_RIDES_SCHEMA))
    return warehouse.staged_drivers(cleaning.read_csv_export(spark, path, cleaning.CLEAN_DRIVERS_SCHEMA))


def write_staging(spark: SparkSession, staged: DataFrame, path: str, key: str, required: Sequence[str] = ()) -> DataFrame:
    """Writes a staging table to the new folder ``path`` and returns it read back.

    Staging declares its key and required columns without enforcing them.  How many
    rows break each is counted in the written table, logged, and stored beside it
    under ``<path>_key_report``: ``check_name, column_name, n_violations``.
    """
    staged.write.parquet(path)
    written = spark.read.schema(staged.schema).parquet(path)
    report = check_rows(
        [({"check_name": "primary_key", "column_name": key}, primary_key_violations(written, key))]
        + [({"check_name": "not_null", "column_name": c}, not_null_violations(written, c)) for c in required]
    )
    report.coalesce(1).write.parquet(f"{path}_key_report")  # one row per declared constraint
    for row in spark.read.parquet(f"{path}_key_report").where("n_violations > 0").collect():
        log.warning("%s: %d rows break %s on %s", path, row["n_violations"], row["check_name"], row["column_name"])
    return written


def build_star_schema(spark: SparkSession, star: warehouse.StarSchema, root: str) -> DataFrame:
    """Validates, writes and publishes the warehouse under ``root``; returns the 17 constraint checks.

    If any check fails nothing is written and the previously published
    tables stay current.  Tables are written dimensions first, then the
    fact, and become visible together in one commit; a rerun publishes a new
    version instead of appending.
    """
    checks = warehouse.constraint_checks(star)
    rows = checks.collect()
    result = spark.createDataFrame(rows, checks.schema)
    if all(r["n_violations"] == 0 for r in rows):
        store = VersionedTable(spark, root)
        version = store.next_version()
        folder = store.new_folder(version)
        tables = {"drivers_df": star.drivers_df, "rides_df": star.rides_df, **star.tables()}
        publish_warehouse(store, version, {name: store.write(folder, name, df) for name, df in tables.items()})
    return result


def publish_warehouse(store: VersionedTable, version: int, entries: Mapping[str, dict]) -> None:
    """Publishes written warehouse tables with the definition of the dashboard view over them."""
    view = warehouse.analytics_view_sql({name: entry["path"] for name, entry in entries.items()})
    store.publish(version, entries, meta={"views": {warehouse.VIEW_NAME: view}})
    open_views(store.spark, store.root)


def open_views(spark: SparkSession, root: str) -> list[str]:
    """Registers the views of the warehouse under ``root`` in this session; returns their names.

    Their definitions are stored with the tables, so every new session can open them.  Where
    the session's catalog is a metastore, the views are created there for all sessions.
    """
    record = VersionedTable(spark, root).current()
    if record is None:
        raise RuntimeError(f"no warehouse is published under {root}")
    lasting = spark.conf.get("spark.sql.catalogImplementation") == "hive"
    for name, query in record["meta"]["views"].items():
        spark.sql(f"CREATE OR REPLACE {'' if lasting else 'TEMPORARY '}VIEW {name} AS {query}")
    return list(record["meta"]["views"])


def current_rides_table(spark: SparkSession, root: str) -> VersionedTable:
    """The store that keeps one current row per key under ``root``."""
    return VersionedTable(spark, root)


def ride_lines(landed: DataFrame) -> DataFrame:
    """Clean ride lines with their ``source_file`` and ``loaded_at``."""
    return cleaning.clean_rides(typed_rides(landed, keep=LATEST_ORDER[::-1]))


def upsert_ride_lines(table: VersionedTable, landed: DataFrame, meta: dict | None = None) -> dict:
    """Merges landed ride lines into the current-rides table by ``ride_id``."""
    return table.upsert_latest(ride_lines(landed), "ride_id", LATEST_ORDER, meta)


def upsert_driver_lines(table: VersionedTable, landed: DataFrame, meta: dict | None = None) -> dict:
    """Merges driver snapshot lines into the current-drivers table by ``driver_id``."""
    lines = typed_drivers(landed, keep=LATEST_ORDER[::-1])
    return table.upsert_latest(lines, "driver_id", LATEST_ORDER, meta)


def current_drivers(table: VersionedTable) -> DataFrame:
    """The current driver records with the ``loaded_at`` of their kept line."""
    return table.read().drop("source_file")


def merge_into_fact(table: VersionedTable, landed: DataFrame, rules: DataFrame, meta: dict | None = None) -> dict:
    """Merges landed ride lines into the stored fact by ``ride_id``.

    Fact measures depend only on their own line (and the small rules
    table), so only lines that become current are measured, after the shuffle
    that finds them; rides that no line replaces keep their stored measures.
    The ordering columns are stored with the fact so later merges can compare
    against them.
    """
    version = table.next_version()
    kept = table.read(version=version - 1)
    columns = [c for c in warehouse.FACT_COLUMNS if c not in warehouse.FACT_MEASURES] + LATEST_ORDER
    lines = warehouse.staged_rides(ride_lines(landed)).select(*columns)
    if kept is None:
        fact = warehouse.fact_rides(latest_per_key(lines, "ride_id", LATEST_ORDER), rules, keep=LATEST_ORDER)
    else:
        stored = kept.select(*columns, F.struct(*warehouse.FACT_MEASURES).alias("stored"))
        current = latest_per_key(stored.unionByName(lines, allowMissingColumns=True), "ride_id", LATEST_ORDER)
        fact = warehouse.fact_rides(current, rules, keep=[*LATEST_ORDER, "stored"])
        measured = {m: F.when(F.col("stored").isNull(), F.col(m)).otherwise(F.col(f"stored.{m}")) for m in warehouse.FACT_MEASURES}
        fact = fact.withColumns(measured).drop("stored")
    return table.publish(version, {DEFAULT_TABLE: table.write(table.new_folder(version), DEFAULT_TABLE, fact)}, meta)


def read_fact(table: VersionedTable) -> DataFrame:
    """The stored fact in its declared columns."""
    return table.read().select(*warehouse.FACT_COLUMNS)
