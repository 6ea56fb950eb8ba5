"""Reports without exact independent SQL: approximate quantiles, CSV round trips, the report bundle, plans."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from ridestar import jobs
from ridestar.operators.quantiles import exact_quantiles
from ridestar.plans import cleaning
from tests.conftest import data_dir


def _rank_ok(sorted_values, q, p):
    """A sketch answer is right if it is a data value within 1% rank error of p."""
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, q)
    at_or_below = bisect.bisect_right(sorted_values, q)
    return at_or_below > below and below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_summary_stats_within_rank_error(spark, scale):
    folder = data_dir(scale)
    typed = jobs._typed_rides(spark, folder).toPandas()
    got = {r["column_name"]: r for r in jobs.rides_summary_stats_approx(spark, folder).collect()}
    exact = {r["column_name"]: r for r in jobs.rides_summary_stats(spark, folder).collect()}
    for label, col in jobs.RIDE_NUMERIC.items():
        values = sorted(v for v in typed[col].dropna().tolist() if not math.isnan(v))
        row = got[label]
        assert row["min"] == exact[label]["min"] and row["max"] == exact[label]["max"]
        assert row["n_na"] == exact[label]["n_na"]
        assert row["mean"] == pytest.approx(exact[label]["mean"], rel=1e-9)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(values, row[name], p), (label, name)


def test_fare_quantiles_by_city_within_rank_error(spark):
    folder = data_dir("sf0.01")
    clean = jobs._clean_rides(spark, folder).select("city", "fare").toPandas()
    for row in jobs.fare_quantiles_by_city_approx(spark, folder).collect():
        group = clean[clean["city"].isna()] if row["city"] is None else clean[clean["city"] == row["city"]]
        fares = sorted(group["fare"].dropna().tolist())
        assert row["n_fares"] == len(fares)
        if not fares:
            assert row["p50"] is None
            continue
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(fares, row[name], p), (row["city"], name)


def test_exact_quantiles_match_brute_force_on_tiny_groups(spark):
    # Made-up values, including repeats, a NaN, a NULL and a one-value group.
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("c", 2.0), ("c", 2.0),
            ("c", float("nan")), ("c", None), ("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got[("a", 0.25)] == pytest.approx(1.75)
    assert got[("a", 0.5)] == pytest.approx(2.5)
    assert got[("b", 0.25)] == 5.0
    assert got[("c", 0.5)] == 2.0 and got[("c", 1.0)] == 7.0 and got[("c", 0.0)] == 2.0


def test_clean_exports_round_trip(spark):
    folder = data_dir("odd")
    drivers = jobs.clean_drivers_export(spark, folder)
    original = jobs._typed_drivers(spark, folder)
    assert drivers.exceptAll(original).count() == 0 and original.exceptAll(drivers).count() == 0
    assert original.where(F.col("name").contains(",") | F.col("name").contains('"')).count() > 0
    rides = jobs.clean_rides_export(spark, folder)
    clean = jobs._clean_rides(spark, folder)
    assert rides.exceptAll(clean).count() == 0 and clean.exceptAll(rides).count() == 0


def test_report_bundle_agrees_with_reports(spark):
    folder = data_dir("sf0.01")
    report = jobs.eda_report(spark, folder)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert {"city_summary", "promo_summary", "top_drivers_by_fare", "distance_histogram",
            "fare_distance_trend", "experience_rating_trend", "city_metric_ranking"} <= sections
    fares = {
        r["item"]: r["value"]
        for r in report.where("section = 'city_summary' AND measure = 'avg_fare'").collect()
    }
    for row in jobs.city_summary(spark, folder).collect():
        key = "NULL" if row["city_ride"] is None else row["city_ride"]
        if row["avg_fare"] is None:
            assert fares[key] is None
        else:
            assert fares[key] == pytest.approx(row["avg_fare"], rel=1e-12)
    bins = report.where("section = 'distance_histogram' AND measure = 'n'").agg(F.sum("value")).collect()[0][0]
    kept = jobs.enriched_rides(spark, folder).where(
        F.col("distance_km").isNotNull() & ~F.isnan("distance_km")
    ).count()
    assert bins == kept


@pytest.mark.parametrize(
    "name", ["city_summary", "fact_rides", "rides_analytics_view", "rejected_rides", "rides_numeric_profile"]
)
def test_plans_have_no_python_udf(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_a_distributed_take_and_small_dimensions_broadcast(spark):
    folder = data_dir("sf0.01")
    top = jobs.top_drivers_by_fare(spark, folder)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    view = jobs.rides_analytics_view(spark, folder)
    view.write.format("noop").mode("overwrite").save()
    final = view._jdf.queryExecution().executedPlan().toString()
    assert final.count("BroadcastHashJoin") >= 4


def test_filters_and_pruning_reach_the_scan(spark):
    enriched = cleaning.enriched_rides(jobs._clean_rides(spark, data_dir("sf0.01")), jobs._typed_drivers(spark, data_dir("sf0.01")))
    query = enriched.where(F.col("ride_id") > 40000000100).select("ride_id", "fare")
    plan = query._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(Ride_ID,40000000100)" in plan
    assert "ReadSchema: struct<Ride_ID:bigint,Driver_ID:bigint,Fare:double>" in plan


def test_clean_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Ride_ID` int, `Distance (km)` int, `rideID` int, `ride id` int")
    from ridestar.functions.text import clean_names

    assert clean_names(df).columns == ["ride_id", "distance_km", "ride_id_2", "ride_id_3"]


def test_staging_loaded_from_export_equals_direct_staging(spark, scratch):
    from ridestar.plans import incremental, warehouse

    folder = data_dir("odd")
    clean = jobs._clean_rides(spark, folder)
    cleaning.write_csv_export(clean, f"{scratch}/rides_csv")
    loaded = incremental.load_staging(spark, f"{scratch}/rides_csv", "rides")
    direct = warehouse.staged_rides(clean)
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert loaded.exceptAll(direct).count() == 0 and direct.exceptAll(loaded).count() == 0
    drivers = jobs._typed_drivers(spark, folder)
    cleaning.write_csv_export(drivers, f"{scratch}/drivers_csv")
    loaded = incremental.load_staging(spark, f"{scratch}/drivers_csv", "drivers")
    direct = warehouse.staged_drivers(drivers)
    assert loaded.exceptAll(direct).count() == 0 and direct.exceptAll(loaded).count() == 0


def test_command_line_writes_a_report(spark, scratch):
    from ridestar.__main__ import main, reports

    assert {"city_summary", "typed_rides", "build_star_schema"} <= set(reports())
    folder = data_dir("sf0.001")
    assert main(["rides_by_city", folder, f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    expected = jobs.rides_by_city(spark, folder)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
