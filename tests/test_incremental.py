"""Upserts, streams and the validated warehouse publish.

The landed rides of sf0.01 are split into four landing files by their
``source_file`` (as a loader would land them); results are compared with a
brute-force "latest line per ride" computed with pandas.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridestar import jobs
from ridestar.operators.latest import latest_per_key
from ridestar.plans import incremental, warehouse
from ridestar.sources.landed import read_table, typed_drivers
from ridestar.sources.table_store import VersionedTable
from ridestar.streaming import city_daily, ride_ingest
from tests.conftest import data_dir

RIDE_COLS = ["ride_id", "driver_id", "city", "date", "distance_km", "duration_min", "fare", "rating", "promo_code"]


@pytest.fixture(scope="module")
def landed(spark):
    return read_table(spark, data_dir("sf0.01"), "trip_log")


@pytest.fixture(scope="module")
def chunks(spark, landed):
    files = sorted(r[0] for r in landed.select("source_file").distinct().collect())
    return [landed.where(F.col("source_file").isin(files[i::4])) for i in range(4)]


@pytest.fixture(scope="module")
def landing_files(spark, chunks):
    """Each chunk written as one Parquet file, as files land."""
    staging = tempfile.mkdtemp(prefix="landing-staging-")
    out = []
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{staging}/c{i}")
        part = glob.glob(f"{staging}/c{i}/part-*.parquet")[0]
        out.append(part)
    return out


@pytest.fixture(scope="module")
def expected_latest(landed):
    lines = incremental.ride_lines(landed).toPandas()
    lines = lines.sort_values(["ride_id", "loaded_at", "source_file"])
    return lines.groupby("ride_id").tail(1).set_index("ride_id")


def _as_frame(df):
    return df.toPandas().set_index("ride_id").sort_index()


def _assert_latest(got: pd.DataFrame, expected: pd.DataFrame):
    expected = expected.sort_index()
    assert list(got.index) == list(expected.index)
    pd.testing.assert_series_equal(got["loaded_at"], expected["loaded_at"], check_names=False)
    pd.testing.assert_series_equal(got["source_file"], expected["source_file"], check_names=False)


def test_upsert_is_order_independent_and_idempotent(spark, chunks, expected_latest, scratch):
    a = VersionedTable(spark, f"{scratch}/a")
    for c in chunks:
        incremental.upsert_ride_lines(a, c)
    b = VersionedTable(spark, f"{scratch}/b")
    for i in (3, 1, 0, 2, 1):
        incremental.upsert_ride_lines(b, chunks[i])
    ga, gb = _as_frame(a.read()), _as_frame(b.read())
    _assert_latest(ga, expected_latest)
    pd.testing.assert_frame_equal(ga, gb[ga.columns])
    assert a.versions() == [1, 2, 3, 4] and b.versions() == [1, 2, 3, 4, 5]
    first = a.read(version=1).count()
    assert first == chunks[0].select("Ride_ID").distinct().count()


def test_small_increment_wins(spark, landed, scratch, expected_latest):
    table = VersionedTable(spark, f"{scratch}/c")
    incremental.upsert_ride_lines(table, landed)
    one_file = landed.select("source_file").orderBy("source_file").first()[0]
    # A made-up correction: the lines of one file restated a day later with a new fare.
    fix = landed.where(F.col("source_file") == one_file).withColumns(
        {"Fare": F.lit(1234.5), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 400 DAYS")}
    )
    incremental.upsert_ride_lines(table, fix)
    incremental.upsert_ride_lines(table, fix)
    got = _as_frame(table.read())
    fixed_ids = {r[0] for r in fix.select("Ride_ID").distinct().collect()}
    assert len(got) == len(expected_latest)
    assert (got.loc[sorted(fixed_ids), "fare"] == 1234.5).all()
    untouched = expected_latest.drop(index=sorted(fixed_ids)).sort_index()
    assert (got.drop(index=sorted(fixed_ids))["source_file"] == untouched["source_file"]).all()


def test_ride_upsert_job_matches_brute_force(spark, expected_latest):
    got = _as_frame(jobs.ride_upsert_latest(spark, data_dir("sf0.01")))
    _assert_latest(got, expected_latest)
    assert list(got.columns) == RIDE_COLS[1:] + ["source_file", "loaded_at"]


def test_driver_upsert_matches_brute_force(spark):
    landed = read_table(spark, data_dir("sf0.01"), "driver_roster")
    lines = typed_drivers(landed, keep=["source_file", "loaded_at"]).toPandas()
    expected = lines.sort_values(["driver_id", "loaded_at", "source_file"]).groupby("driver_id").tail(1)
    got = jobs.driver_roster_upsert(spark, data_dir("sf0.01")).toPandas()
    assert sorted(got["driver_id"]) == sorted(expected["driver_id"])
    merged = got.merge(expected, on="driver_id", suffixes=("", "_e"))
    assert (merged["loaded_at"] == merged["loaded_at_e"]).all()
    assert "source_file" not in got.columns


def test_stream_resumes_after_restart(spark, landing_files, expected_latest):
    landing = tempfile.mkdtemp(prefix="landing-")
    folder = tempfile.mkdtemp(prefix="ingest-")
    for f in landing_files[:2]:
        shutil.copy(f, os.path.join(landing, os.path.basename(os.path.dirname(f)) + ".parquet"))
    first = ride_ingest.run_until_caught_up(spark, landing, folder, files_per_batch=1)
    assert first.count() < len(expected_latest)
    for f in landing_files[2:]:
        shutil.copy(f, os.path.join(landing, os.path.basename(os.path.dirname(f)) + ".parquet"))
    final = ride_ingest.run_until_caught_up(spark, landing, folder, files_per_batch=1)
    _assert_latest(_as_frame(final), expected_latest)
    table = VersionedTable(spark, f"{folder}/table")
    ride_ingest.apply_ride_batch(table, spark.read.parquet(landing_files[0]), 0)
    _assert_latest(_as_frame(table.read()), expected_latest)


@pytest.mark.parametrize("stream", [ride_ingest, city_daily])
def test_lines_landed_after_progress_was_lost_are_not_skipped(spark, landing_files, expected_latest, stream):
    landing, lost, kept = (tempfile.mkdtemp(prefix=f"{name}-") for name in ("landing", "lost", "kept"))
    land = lambda files: [shutil.copy(f, os.path.join(landing, os.path.basename(os.path.dirname(f)) + ".parquet")) for f in files]
    land(landing_files[:2])
    stream.run_until_caught_up(spark, landing, lost, files_per_batch=1)
    for table in set(os.listdir(lost)) - {"progress"}:
        shutil.copytree(f"{lost}/{table}", f"{kept}/{table}")
    land(landing_files[2:])
    rows = stream.run_until_caught_up(spark, landing, kept, files_per_batch=100)
    if stream is ride_ingest:
        _assert_latest(_as_frame(rows), expected_latest)
    else:
        assert {(r.city, r.date): r.n_rides for r in rows.collect()} == {k: v[0] for k, v in _batch_totals(expected_latest).items()}


def _batch_totals(latest: pd.DataFrame) -> dict:
    out = {}
    for (city, date), g in latest.reset_index().groupby(["city", "date"], dropna=False):
        fares = g["fare"].dropna()
        out[(None if pd.isna(city) else city, None if pd.isna(date) else date)] = (
            len(g),
            float(fares.sum()) if len(fares) else None,
        )
    return out


def test_city_daily_stream_equals_batch_and_recovers(spark, landing_files, expected_latest):
    landing = tempfile.mkdtemp(prefix="landing-")
    folder = tempfile.mkdtemp(prefix="daily-")
    for f in landing_files[:3]:
        shutil.copy(f, os.path.join(landing, os.path.basename(os.path.dirname(f)) + ".parquet"))
    city_daily.run_until_caught_up(spark, landing, folder, files_per_batch=1)
    # A run that stops after updating the rides but before the totals: the replay must fix the totals once.
    rides = VersionedTable(spark, f"{folder}/rides")
    totals = VersionedTable(spark, f"{folder}/totals")
    last = landing_files[3]
    next_batch = int(rides.current()["meta"]["batch_id"]) + 1
    batch = spark.read.parquet(last)
    rides.upsert_latest(incremental.ride_lines(batch), "ride_id", incremental.LATEST_ORDER, meta={"batch_id": next_batch})
    city_daily.apply_batch(rides, totals, batch, next_batch)
    city_daily.apply_batch(rides, totals, batch, next_batch)
    got = {
        (r["city"], r["date"]): (r["n_rides"], r["total_fare"])
        for r in city_daily.city_daily_totals(totals).collect()
    }
    want = _batch_totals(expected_latest)
    assert set(got) == set(want)
    for k, (n, fare) in want.items():
        assert got[k][0] == n
        if fare is None:
            assert got[k][1] is None
        else:
            assert got[k][1] == pytest.approx(fare, rel=1e-9, abs=1e-6)


def test_fact_incremental_equals_fact_of_latest(spark, chunks, scratch, expected_latest):
    rules = read_table(spark, data_dir("sf0.01"), "promo_rules")
    table = VersionedTable(spark, f"{scratch}/fact")
    for i in (2, 0, 3, 1, 2):
        incremental.merge_into_fact(table, chunks[i], rules)
    got = incremental.read_fact(table)
    latest = jobs.ride_upsert_latest(spark, data_dir("sf0.01")).drop("source_file", "loaded_at")
    want = warehouse.fact_rides(warehouse.staged_rides(latest), rules)
    assert got.columns == want.columns
    assert got.count() == len(expected_latest)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rides_are_measured_after_the_merge(spark, chunks, scratch, monkeypatch):
    """Measures are not shuffled, and those of rides that no line replaces stay as stored."""
    compared = []

    def latest(lines, key, order):
        compared.append(lines.columns)
        return latest_per_key(lines, key, order)

    monkeypatch.setattr(incremental, "latest_per_key", latest, raising=False)
    rules = read_table(spark, data_dir("sf0.01"), "promo_rules")
    table = VersionedTable(spark, f"{scratch}/measured")
    incremental.merge_into_fact(table, chunks[0], rules)
    before = table.read()
    incremental.merge_into_fact(table, chunks[0], rules.where("false"))
    assert before.exceptAll(table.read()).count() == 0 and before.count() == table.read().count()
    assert len(compared) == 2 and not set(compared[0]) & set(warehouse.FACT_MEASURES)


def test_star_schema_not_written_when_checks_fail(spark, scratch):
    star = jobs._star(spark, data_dir("sf0.01"))
    root = f"{scratch}/warehouse"
    checks = incremental.build_star_schema(spark, star, root)
    assert checks.count() == 17
    assert checks.agg(F.sum("n_violations")).collect()[0][0] > 0
    assert VersionedTable(spark, root).versions() == []


def test_star_schema_published_when_clean(spark, scratch):
    landed = read_table(spark, data_dir("sf0.01"), "trip_log")
    clean = incremental.ride_lines(landed).drop("source_file", "loaded_at")
    roster = read_table(spark, data_dir("sf0.01"), "driver_roster")
    drivers = typed_drivers(roster)
    known = drivers.groupBy("driver_id").count().where("count = 1").select("driver_id")
    drivers = drivers.join(known, "driver_id").where(F.col("name").isNotNull())
    rides = (
        clean.dropDuplicates(["ride_id"])
        .join(drivers.select("driver_id"), "driver_id", "left_semi")
        .where(F.col("city").isNotNull() & F.col("date").isNotNull())
        .select(*RIDE_COLS)
    )
    star = warehouse.star_schema(
        rides, drivers, read_table(spark, data_dir("sf0.01"), "promo_rules"),
        read_table(spark, data_dir("sf0.01"), "city_regions"),
    )
    root = f"{scratch}/warehouse"
    checks = incremental.build_star_schema(spark, star, root)
    assert checks.agg(F.sum("n_violations")).collect()[0][0] == 0
    store = VersionedTable(spark, root)
    assert store.versions() == [1]
    assert spark.table(warehouse.VIEW_NAME).count() == store.read("rides").count()
    incremental.build_star_schema(spark, star, root)
    assert store.versions() == [1, 2]
    assert store.read("rides").count() == rides.count()


@pytest.mark.parametrize("stream, table", [(ride_ingest, "table"), (city_daily, "rides")])
def test_all_landed_files_are_merged_at_once(spark, landed, stream, table, scratch):
    """Every merge rewrites the table, so their number must not grow with the number of files."""
    landed.limit(240).repartition(120).write.parquet(f"{scratch}/landing")
    assert len(glob.glob(f"{scratch}/landing/part-*.parquet")) > 100
    stream.run_until_caught_up(spark, f"{scratch}/landing", f"{scratch}/run")
    assert VersionedTable(spark, f"{scratch}/run/{table}").versions() == [1]


def test_daily_changes_shuffle_sums_only(spark):
    rides = "ride_id bigint, city string, date date, fare double"
    before = spark.createDataFrame([(1, "A", None, 5.0), (2, "A", None, 7.5), (3, "B", None, None)], rides)
    after = spark.createDataFrame([(1, "A", None, 5.0), (2, "B", None, 8.0), (3, "B", None, None), (4, "C", None, 1.0)], rides)
    changes = city_daily.group_changes(before, after)
    got = {r.city: (r.n_rides, r.n_fares, float(r.fare_sum)) for r in changes.collect()}
    assert got == {"A": (-1, -1, -7.5), "B": (1, 1, 8.0), "C": (1, 1, 1.0)}
    assert "ride_id" not in city_daily.group_changes(before, after)._jdf.queryExecution().executedPlan().toString().split("Scan")[0]
