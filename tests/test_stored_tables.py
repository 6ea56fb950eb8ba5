"""Jobs that keep their tables between runs, staging key reports, exports, and what each job reads."""

from __future__ import annotations

import os

import pytest

from ridestar import jobs
from ridestar.__main__ import main
from ridestar.plans import cleaning, incremental, warehouse
from ridestar.sources.table_store import VersionedTable
from tests.conftest import data_dir


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "job", [jobs.ride_upsert_latest, jobs.driver_roster_upsert, jobs.fact_rides_incremental, jobs.ride_stream_ingest, jobs.city_daily_stream]
)
def test_second_run_on_the_same_root_changes_nothing(spark, scratch, job):
    first = job(spark, data_dir("sf0.001"), root=f"{scratch}/kept").collect()
    again = job(spark, data_dir("sf0.001"), root=f"{scratch}/kept").collect()
    assert len(first) > 0 and sorted(map(str, first)) == sorted(map(str, again))


def test_failed_rebuild_leaves_the_published_warehouse(spark, scratch):
    # Made-up rows: one valid ride, then the same ride twice.
    ride = (1, 7, "Chicago", None, 10.0, 20.0, 30.0, 5.0, "NO_PROMO")
    rides = spark.createDataFrame([ride], cleaning.CLEAN_RIDES_SCHEMA).selectExpr("* except (date)", "date'2024-05-01' as date")
    drivers = spark.createDataFrame([(7, "Alex", 30.0, "Chicago", 3.0, 4.5, "Active")], cleaning.CLEAN_DRIVERS_SCHEMA)
    rules = jobs.read_table(spark, data_dir("sf0.001"), "promo_rules")
    regions = jobs.read_table(spark, data_dir("sf0.001"), "city_regions")
    root = f"{scratch}/warehouse"
    incremental.build_star_schema(spark, warehouse.star_schema(rides, drivers, rules, regions), root)
    checks = incremental.build_star_schema(spark, warehouse.star_schema(rides.union(rides), drivers, rules, regions), root)
    assert checks.where("n_violations > 0").count() > 0
    assert VersionedTable(spark, root).versions() == [1]
    assert [r["ride_id"] for r in spark.table(warehouse.VIEW_NAME).collect()] == [1]


def test_staging_reports_broken_keys(spark, scratch):
    # Made-up keys: ride 1 twice, one missing ride id, two missing driver ids.
    rows = spark.createDataFrame([(1, 7), (1, None), (None, None), (2, 7)], "ride_id bigint, driver_id bigint")
    written = incremental.write_staging(spark, rows, f"{scratch}/rides_df", "ride_id", ["driver_id"])
    assert _same(written, rows)
    report = spark.read.parquet(f"{scratch}/rides_df_key_report").collect()
    assert {(r["check_name"], r["column_name"]): r["n_violations"] for r in report} == {
        ("primary_key", "ride_id"): 2,
        ("not_null", "driver_id"): 2,
    }


@pytest.mark.parametrize(
    "job, tables",
    [
        (jobs.staged_rides, ["trip_log"]),
        (jobs.staged_drivers, ["driver_roster"]),
        (jobs.dim_drivers, ["driver_roster"]),
        (jobs.dim_city, ["trip_log", "city_regions"]),
        (jobs.dim_promo, ["trip_log", "promo_rules"]),
        (jobs.dim_date, ["trip_log"]),
        (jobs.fact_rides, ["trip_log", "promo_rules"]),
        (jobs.weekly_rides, ["trip_log"]),
        (jobs.not_null_checks, ["trip_log", "driver_roster"]),
    ],
)
def test_jobs_need_only_their_own_tables(spark, scratch, job, tables):
    for name in tables:
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() > 0


def test_line_breaks_survive_the_export(spark, scratch):
    # Made-up names with line breaks, quotes and commas.
    names = ["Two\nlines", 'Quote "x", comma', "Windows\r\nbreak", None]
    rows = spark.createDataFrame(
        [(k, name, 30.0, "Chicago", 3.0, 4.5, "Active") for k, name in enumerate(names)], cleaning.CLEAN_DRIVERS_SCHEMA
    )
    cleaning.write_csv_export(rows, f"{scratch}/drivers")
    assert _same(cleaning.read_csv_export(spark, f"{scratch}/drivers", cleaning.CLEAN_DRIVERS_SCHEMA), rows)


def test_reports_with_nested_columns_are_written_as_csv(spark, scratch):
    assert main(["drivers_numeric_profile", data_dir("sf0.001"), f"{scratch}/profile", "--format", "csv"]) == 0
    written = spark.read.option("header", "true").option("escape", '"').csv(f"{scratch}/profile")
    assert all(row["hist"].startswith("[") for row in written.collect())


def test_reports_can_be_written_largest_first(spark, scratch):
    assert main(["rides_by_city", data_dir("sf0.001"), f"{scratch}/cities", "--format", "csv", "--sort", "n_rides"]) == 0
    counts = [r.n_rides for r in spark.read.csv(f"{scratch}/cities", header=True, inferSchema=True).collect()]
    assert len(counts) > 3 and counts == sorted(counts, reverse=True)


def test_view_shuffles_rides_only_to_meet_their_drivers(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        view = jobs.rides_analytics_view(spark, data_dir("sf0.1"))
        plan = view._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(joins) == 1 and "driver_id" in joins[0]
    assert plan.count("trip_log.parquet") == 1
