"""The regular warehouse load: what is published, what is set aside and why, and in which order files may come."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from ridestar import jobs
from ridestar.plans import incremental, warehouse, warehouse_load
from ridestar.sources.landed import DRIVER_FIELDS, RIDE_FIELDS, landed_schema, read_table
from ridestar.sources.table_store import VersionedTable
from tests.conftest import data_dir

DAY = "2024-06-{:02d} 00:00:00"


def rides(spark, *lines):
    """Landed ride lines, made up: (ride, driver, city, date, fare, day of loading)."""
    rows = [(r, d, city, date, 12.0, 30.0, fare, 4.0, None, f"rides_{day}", DAY.format(day)) for r, d, city, date, fare, day in lines]
    return _landed(spark, rows, RIDE_FIELDS)


def drivers(spark, *lines):
    """Landed driver lines, made up: (driver, name, day of loading)."""
    return _landed(spark, [(d, name, 30.0, "Chicago", 3.0, 4.5, "Active", f"drivers_{day}", DAY.format(day)) for d, name, day in lines], DRIVER_FIELDS)


def _landed(spark, rows, fields):
    schema = landed_schema(fields)
    text = ", ".join(f"{f.name} {'string' if f.name == 'loaded_at' else f.dataType.simpleString()}" for f in schema)
    return spark.createDataFrame(rows, text).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


@pytest.fixture(scope="module")
def lookups(spark):
    return read_table(spark, data_dir("sf0.001"), "promo_rules"), read_table(spark, data_dir("sf0.001"), "city_regions")


def state(spark, root):
    """Every table of the warehouse as sorted rows."""
    store = VersionedTable(spark, root)
    return {name: sorted(map(str, store.read(name).collect())) for name in store.current()["tables"]}


def aside(spark, root, table, key):
    return {r[key]: r["reasons"] for r in VersionedTable(spark, root).read(f"{table}_set_aside").collect()}


def test_records_are_set_aside_until_they_are_repaired(spark, scratch, lookups):
    first = rides(
        spark,
        (1, 7, "Chicago", "6/1/2024", 30.0, 2),
        (2, 8, "Chicago", "6/1/2024", 30.0, 2),
        (3, 7, " ", "2/30/2024", 30.0, 2),
        (4, None, "Miami", "6/1/2024", 30.0, 2),
        (5, 9, "Miami", "6/1/2024", 30.0, 2),
    )
    report = warehouse_load.load(spark, scratch, *lookups, first, drivers(spark, (7, "Ann", 1), (9, None, 1)))
    assert {tuple(r) for r in report.collect()} == {("drivers", 1, 1), ("dim_city", 1, 0), ("dim_promo", 1, 0), ("dim_date", 1, 0), ("rides", 1, 4)}
    assert aside(spark, scratch, "drivers", "driver_id") == {9: ["missing_name"]}
    assert aside(spark, scratch, "rides", "ride_id") == {
        2: ["unknown_driver"], 3: ["missing_city", "missing_date"], 4: ["missing_driver_id"], 5: ["unknown_driver"],
    }
    warehouse_load.load(spark, scratch, *lookups, driver_files=drivers(spark, (8, "Bo", 3), (9, "Cy", 3)))
    assert set(aside(spark, scratch, "rides", "ride_id")) == {3, 4}
    fix = rides(spark, (3, 7, "Boston", "6/3/2024", 31.0, 4), (1, 7, None, "6/1/2024", 30.0, 4))
    warehouse_load.load(spark, scratch, *lookups, ride_files=fix)
    assert aside(spark, scratch, "rides", "ride_id") == {1: ["missing_city"], 4: ["missing_driver_id"]}
    view = spark.table(warehouse.VIEW_NAME)
    assert {(r.ride_id, r.driver_name, r.ride_city, r.region) for r in view.collect()} == {
        (2, "Bo", "Chicago", "Midwest"), (3, "Ann", "Boston", None), (5, "Cy", "Miami", "East Coast"),
    }


def test_any_order_of_files_gives_the_same_tables(spark, scratch, lookups):
    ride_files = [
        rides(spark, (1, 7, "Chicago", "6/1/2024", 30.0, 2), (2, 8, "Miami", "6/1/2024", 9.0, 2), (2, 8, "Miami", "6/1/2024", 9.0, 2)),
        rides(spark, (1, 7, None, "6/1/2024", 30.0, 3), (2, 7, "Miami", "6/2/2024", 8.0, 3)),
        rides(spark, (1, 7, "Chicago", "6/1/2024", 33.0, 5), (3, 9, "Miami", "6/4/2024", 7.0, 5)),
    ]
    driver_files = [drivers(spark, (7, "Ann", 1), (8, None, 1)), drivers(spark, (7, None, 2), (8, "Bo", 2)), drivers(spark, (7, "Ann B", 4))]
    together = f"{scratch}/together"
    all_rides, all_drivers = ride_files[0].union(ride_files[1]).union(ride_files[2]), driver_files[0].union(driver_files[1]).union(driver_files[2])
    warehouse_load.load(spark, together, *lookups, all_rides, all_drivers)
    expected = state(spark, together)
    for number, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 0, 2, 1)]):
        root = f"{scratch}/order-{number}"
        for k, j in zip(order, itertools.cycle([2, 0, 1])):
            warehouse_load.load(spark, root, *lookups, ride_files[k], driver_files[j])
        if len(set(order[:3])) == 3:
            assert state(spark, root) == expected


def test_stored_tables_hold_the_laws(spark, scratch):
    folder = data_dir("odd")
    report = {r.table_name: r for r in jobs.load_warehouse(spark, folder, root=scratch).collect()}
    store = VersionedTable(spark, scratch)
    current = jobs.ride_upsert_latest(spark, folder)
    assert report["rides"].n_rows + report["rides"].n_set_aside == current.count()
    loaded = current.where("city IS NOT NULL AND date IS NOT NULL").join(store.read("drivers").select("driver_id"), "driver_id", "left_semi")
    fact = warehouse.fact_rides(warehouse.staged_rides(loaded.select(*[f.name for f in RIDE_FIELDS])), read_table(spark, folder, "promo_rules"))
    stored = store.read("rides").select(*fact.columns)
    assert stored.exceptAll(fact).count() == 0 and fact.exceptAll(stored).count() == 0
    tables = {name: store.read(name) for name in warehouse_load.TABLES}
    star = warehouse.StarSchema(rides_df=tables["rides"], drivers_df=tables["drivers"], **tables)
    assert warehouse.constraint_checks(star).where("n_violations > 0").count() == 0
    view = spark.table(warehouse.VIEW_NAME)
    direct = warehouse.rides_analytics_view(star)
    assert view.columns == direct.columns and view.exceptAll(direct).count() == 0 and view.count() == stored.count()
    before = state(spark, scratch)
    jobs.load_warehouse(spark, folder, root=scratch)
    assert state(spark, scratch) == before


def test_stopped_load_leaves_the_tables_and_the_view(spark, scratch, lookups, monkeypatch):
    warehouse_load.load(spark, scratch, *lookups, rides(spark, (1, 7, "Chicago", "6/1/2024", 30.0, 2)), drivers(spark, (7, "Ann", 1)))
    before = state(spark, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(warehouse_load, "publish_warehouse", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse_load.load(spark, scratch, *lookups, ride_files=rides(spark, (2, 7, "Chicago", "6/1/2024", 30.0, 3)))
    assert state(spark, scratch) == before and spark.table(warehouse.VIEW_NAME).count() == 1
    with pytest.raises(ValueError, match="first load"):
        warehouse_load.load(spark, f"{scratch}/new", *lookups, ride_files=rides(spark))


def test_new_session_opens_the_view(spark, scratch, lookups):
    warehouse_load.load(spark, scratch, *lookups, rides(spark, (1, 7, "Chicago", "6/1/2024", 30.0, 2)), drivers(spark, (7, "Ann", 1)))
    other = spark.newSession()
    assert not other.catalog.tableExists(warehouse.VIEW_NAME)
    assert incremental.open_views(other, scratch) == [warehouse.VIEW_NAME]
    assert other.table(warehouse.VIEW_NAME).first().driver_name == "Ann"


def test_only_unknown_driver_ids_meet_the_rides(spark):
    rides = spark.createDataFrame([(1, 7), (2, 8), (3, 8), (4, None)], "ride_id bigint, driver_id bigint")
    known = spark.createDataFrame([(7,), (9,)], "driver_id bigint")
    unknown = warehouse_load._unknown_drivers(rides, known)
    assert [tuple(r) for r in unknown.collect()] == [(8,)]
    plan = rides.join(unknown, F.col("driver_id") == F.col("unknown_id"), "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
