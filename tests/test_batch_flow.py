"""The batch flow end to end on the hand-made fixture of test_golden."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridestar.plans import batch_flow, warehouse
from ridestar.session import checkpoint_root
from ridestar.sources.table_store import VersionedTable
from tests.test_golden import DRIVERS_CSV, RIDES_CSV, _csv, _regions, _rules


def test_flow_from_landed_csv_to_published_warehouse(spark, scratch):
    checkpoint_root(spark)
    rides_csv = _csv(scratch, "rides", RIDES_CSV)
    drivers_csv = _csv(scratch, "drivers", DRIVERS_CSV)
    files = batch_flow.cleaning_step(spark, rides_csv, drivers_csv, f"{scratch}/clean")
    checks = batch_flow.warehouse_step(spark, files, _rules(spark), _regions(spark), f"{scratch}/warehouse")
    assert checks.count() == 17 and checks.agg(F.sum("n_violations")).collect()[0][0] == 0
    store = VersionedTable(spark, f"{scratch}/warehouse")
    assert store.read("rides").count() == 8 and store.read("drivers").count() == 5
    assert spark.table(warehouse.VIEW_NAME).count() == 8
    report = batch_flow.exploration_step(spark, files)
    chicago = report.where("section = 'city_summary' AND item = 'Chicago' AND measure = 'n_rides'").collect()
    assert chicago[0]["value"] == 3.0


def test_flow_publishes_nothing_when_a_key_breaks(spark, scratch):
    checkpoint_root(spark)
    # A made-up ride whose driver is not on the roster.
    rides_csv = _csv(scratch, "rides", RIDES_CSV + "9,999,Chicago,11/5/2024,5,10,9,4,\n")
    drivers_csv = _csv(scratch, "drivers", DRIVERS_CSV)
    files = batch_flow.cleaning_step(spark, rides_csv, drivers_csv, f"{scratch}/clean")
    checks = batch_flow.warehouse_step(spark, files, _rules(spark), _regions(spark), f"{scratch}/warehouse")
    broken = {(r["check_name"], r["column_name"]): r["n_violations"] for r in checks.where("n_violations > 0").collect()}
    assert broken == {("foreign_key", "driver_id"): 1}
    assert VersionedTable(spark, f"{scratch}/warehouse").versions() == []
