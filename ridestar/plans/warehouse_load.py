"""Regular warehouse load: newly landed files are merged, whatever state they are in.

Landed data always holds records that no warehouse accepts, such as rides of unknown
drivers.  The load keeps the current version of every driver and ride, but publishes only
those that satisfy every declared key and required column.  The others are *set aside* in
tables of their own, with the reasons.  Each load judges them again, so a ride set aside
is published as soon as its driver arrives or a correction repairs it.

Published and set-aside records together are the current version of every key.  New lines
are merged into both, the latest ``loaded_at`` and then the greatest ``source_file``
winning.  The tables therefore do not depend on the order in which files are loaded, and
loading a file again changes nothing.

Tables: ``drivers``, ``dim_city``, ``dim_promo``, ``dim_date`` and ``rides``, and beside them
``drivers_set_aside`` and ``rides_set_aside``.  All become visible in one commit, after a check
of every key, together with the definition of the dashboard view.  A load that stops leaves
the previous tables readable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestar.operators.latest import latest_per_key
from ridestar.plans import warehouse
from ridestar.plans.incremental import LATEST_ORDER, publish_warehouse, ride_lines
from ridestar.session import run_folder
from ridestar.sources import fs
from ridestar.sources.landed import DRIVER_FIELDS, RIDE_FIELDS, Field, typed_drivers
from ridestar.sources.table_store import VersionedTable

TABLES = ["drivers", "dim_city", "dim_promo", "dim_date", "rides"]


def _versions(store: VersionedTable, table: str, lines: DataFrame | None, fields: Sequence[Field]) -> DataFrame:
    """Stored records and new ``lines`` together."""
    kept = [] if store.current() is None else [store.read(table), store.read(f"{table}_set_aside")]
    columns = [f.name for f in fields] + LATEST_ORDER
    return reduce(DataFrame.unionAll, [rows.select(*columns) for rows in [*kept, lines] if rows is not None])


def _unknown_drivers(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Driver ids (``unknown_id``) of ``rides`` that ``drivers`` lacks.

    They are the exception, however many drivers there are.  So they are found from the ids alone
    and stored: once their size is known, they are broadcast, and the rides need not be shuffled by driver.
    """
    known = drivers.select(F.col("driver_id").alias("known_id"))
    ids = rides.select(F.col("driver_id").alias("unknown_id")).where("unknown_id IS NOT NULL").distinct()
    unknown = ids.join(known, F.col("unknown_id") == F.col("known_id"), "left_anti")
    path = run_folder(rides.sparkSession, "unknown_drivers")
    unknown.write.parquet(path)
    return rides.sparkSession.read.schema(unknown.schema).parquet(path)


def _reasons(faults: Mapping[str, Column]) -> Column:
    """Names of the faults that a record has."""
    return F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()]))


def _write_judged(store: VersionedTable, folder: str, table: str, records: DataFrame) -> dict[str, dict]:
    """Writes records in one pass: those without ``reasons`` to ``table``, the others to its set-aside table."""
    path = f"{folder}/{table}_judged"
    records.withColumn("set_aside", F.size("reasons") > 0).write.partitionBy("set_aside").parquet(path)
    published = T.StructType([f for f in records.schema if f.name != "reasons"])
    entries = {}
    for name, flag, schema in ((table, "false", published), (f"{table}_set_aside", "true", records.schema)):
        part = f"{path}/set_aside={flag}"
        if fs.exists(store.spark, part):
            entries[name] = {"path": part, "schema": schema.json()}
        else:
            entries[name] = store.write(folder, name, store.spark.createDataFrame([], schema))
    return entries


def load(
    spark: SparkSession, root: str, rules: DataFrame, regions: DataFrame,
    ride_files: DataFrame | None = None, driver_files: DataFrame | None = None,
) -> DataFrame:
    """Merges landed ride and driver files into the warehouse under ``root``; returns ``load_report``.

    Either kind of file may be absent, except in the first load.
    """
    store = VersionedTable(spark, root)
    version = store.next_version()
    if version == 1 and (ride_files is None or driver_files is None):
        raise ValueError("the first load needs ride files and driver files")
    folder = store.new_folder(version)

    lines = None if driver_files is None else warehouse.staged_drivers(typed_drivers(driver_files, keep=LATEST_ORDER))
    faults = {"missing_driver_id": F.col("driver_id").isNull(), "missing_name": F.col("name").isNull()}
    drivers = latest_per_key(_versions(store, "drivers", lines, DRIVER_FIELDS), "driver_id", LATEST_ORDER)
    drivers = drivers.withColumn("reasons", _reasons(faults))
    entries = _write_judged(store, folder, "drivers", drivers)

    lines = None if ride_files is None else warehouse.staged_rides(ride_lines(ride_files))
    versions = _versions(store, "rides", lines, RIDE_FIELDS)
    unknown = _unknown_drivers(versions, store.open(entries["drivers"]))
    faults = {
        "missing_ride_id": F.col("ride_id").isNull(),
        "missing_driver_id": F.col("driver_id").isNull(),
        "unknown_driver": F.col("unknown_id").isNotNull(),
        "missing_city": F.col("city").isNull(),
        "missing_date": F.col("date").isNull(),
    }
    rides = latest_per_key(versions, "ride_id", LATEST_ORDER).join(unknown, F.col("driver_id") == F.col("unknown_id"), "left")
    rides = warehouse.fact_rides(rides.withColumn("reasons", _reasons(faults)), rules, keep=[*LATEST_ORDER, "reasons"])
    entries |= _write_judged(store, folder, "rides", rides)

    loaded = {name: store.open(entries[name]) for name in ("drivers", "rides")}
    keys = warehouse.key_summary(loaded["rides"])
    for name, dimension in warehouse.ride_dimensions(keys, rules, regions).items():
        entries[name] = store.write(folder, name, dimension)
    tables = {name: store.open(entries[name]) for name in TABLES}
    star = warehouse.StarSchema(rides_df=loaded["rides"], drivers_df=loaded["drivers"], ride_keys=keys, **tables)
    broken = warehouse.constraint_checks(star).where("n_violations > 0").collect()
    if broken:
        raise RuntimeError(f"nothing was published, since keys are broken: {broken}")
    publish_warehouse(store, version, entries)
    return load_report(store)


def load_report(store: VersionedTable) -> DataFrame:
    """One row per published table: ``table_name, n_rows, n_set_aside``."""
    entries = store.current()["tables"]
    counts = {name: store.open(entry).count() for name, entry in entries.items()}  # from the files' footers
    rows = [(name, counts[name], counts.get(f"{name}_set_aside", 0)) for name in TABLES]
    return store.spark.createDataFrame(rows, "table_name string, n_rows bigint, n_set_aside bigint")
