"""Reports over current rides on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridestar.operators import quantiles
from ridestar.plans import current_rides

RIDE = "ride_id bigint, driver_id bigint, city string, date string, distance_km double, duration_min double, fare double, rating double, promo_code string, source_file string, loaded_at string"
DRIVER = "driver_id bigint, name string, age double, city string, experience_years double, average_rating double, active_status string, source_file string, loaded_at string"


def day(text):
    return dt.date.fromisoformat(text)


def ride_lines(spark, *lines):
    """(ride, driver, city, date, fare, loaded at)"""
    rows = [(r, d, city, date, 10.0, 20.0, fare, 4.0, "NO_PROMO", "file", loaded) for r, d, city, date, fare, loaded in lines]
    frame = spark.createDataFrame(rows, RIDE)
    return frame.withColumns({"date": F.col("date").cast("date"), "loaded_at": F.col("loaded_at").cast("timestamp")})


def driver_lines(spark, *lines):
    """(driver, status, source file, loaded at)"""
    rows = [(d, "Ann", 30.0, "Miami", 3.0, 4.5, status, source, loaded) for d, status, source, loaded in lines]
    return spark.createDataFrame(rows, DRIVER).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def test_rides_keep_the_record_of_their_day(spark):
    drivers = [
        (7, "new", "a", "2024-03-01 23:59:59"),
        (7, "old file", "a", "2024-03-05 08:00:00"),
        (7, "later file", "b", "2024-03-05 08:00:00"),
        (7, "later file", "b", "2024-03-05 08:00:00"),
        (7, "gone", "a", "2024-04-01 00:00:00"),
        (None, "nobody", "a", "2024-01-01 00:00:00"),
    ]
    dates = ["2024-02-29", "2024-03-01", "2024-03-04", "2024-03-05", "2024-03-31", "2024-04-01", None]
    rides = ride_lines(spark, *[(k, 7, "Miami", d, 1.0, "2025-01-01") for k, d in enumerate(dates)], (8, None, None, dates[1], 1.0, "2025-01-01"), (9, 1, "x", dates[1], 1.0, "2025-01-01"))
    found = {r.ride_id: r.active_status for r in current_rides.with_driver_as_of(rides, driver_lines(spark, *drivers)).collect()}
    assert found == {0: None, 1: "new", 2: "new", 3: "later file", 4: "later file", 5: "gone", 6: None, 8: None, 9: None}


def test_driver_with_a_large_share_is_spread_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(0, 400_000, 1, 16)
        driver = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000)
        rides = ids.select(
            F.col("id").alias("ride_id"), driver.alias("driver_id"), F.lit("Miami").alias("city"), F.lit("2024-05-01").cast("date").alias("date"),
            *[F.rand(k).alias(c) for k, c in enumerate(("distance_km", "duration_min", "fare", "rating"))], F.lit("NO_PROMO").alias("promo_code"),
        )
        drivers = driver_lines(spark, *[(d, "Active", "a", "2024-01-01") for d in range(5000)])
        joined = current_rides.with_driver_as_of(rides, drivers)
        sums = [F.sum(c) for c in ("distance_km", "duration_min", "fare", "rating")]
        shares = [F.count_if(F.col("driver_id") == 7).alias("hot"), F.count("active_status").alias("matched"), *sums]
        tasks = joined.withColumn("task", F.spark_partition_id()).groupBy("task").agg(*shares).collect()
        assert sum(t.matched for t in tasks) == 400_000
        assert sum(t.hot > 0 for t in tasks) > 3 and max(t.hot for t in tasks) < 100_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_books_follow_corrections_by_the_month_they_were_loaded_in(spark):
    lines = [
        (1, 7, "Miami", "2024-01-05", 10.0, "2024-01-31 23:59:59"),
        (1, 7, "Miami", "2024-01-05", 11.0, "2024-01-31 23:59:59.5"),  # replaced within the month
        (1, 7, "Miami", "2024-02-05", 12.5, "2024-03-01 00:00:00"),  # moves to another ride month
        (2, 7, "Miami", "2024-01-09", None, "2024-01-10 00:00:00"),
        (2, 7, "Miami", "2024-01-09", None, "2024-01-10 00:00:00"),
        (3, 7, "Miami", None, 0.1, "2024-03-02 00:00:00"),
        (4, 7, "Miami", None, 0.2, "2024-05-02 00:00:00"),
    ]
    rows = current_rides.revenue_at_month_close(ride_lines(spark, *lines)).collect()
    january, february, march, may = (day(f"2024-0{m}-01") for m in (1, 2, 3, 5))
    assert {(r.closing_month, r.ride_month): (r.n_rides, r.total_fare and float(r.total_fare)) for r in rows} == {
        (january, january): (2, 11.0),
        (march, january): (1, None),
        (march, february): (1, 12.5),
        (march, None): (1, 0.1),
        (may, january): (1, None),
        (may, february): (1, 12.5),
        (may, None): (2, 0.3),
    }


def test_values_on_a_fence_are_usual(spark):
    # The quartiles of the first and last city are 2 and 4, their fences -1 and 7.  The second city has no spread.
    speeds = {"Miami": [2, 2, 4, 4, 7, None], "Oslo": [5, 5, 5, 5], None: [2, 2, 4, 4, 7.01]}
    rows = [(k, city, v and float(v), 1.0) for city, values in speeds.items() for k, v in enumerate(values)]
    fact = spark.createDataFrame(rows, "ride_id bigint, city string, speed_kmh double, revenue_per_min double")
    result = lambda frame: {tuple(map(str, r)) for r in current_rides.unusual_rides(frame).collect()}
    beyond = ("4", "None", "speed_kmh", "7.0100", "-1.0000000", "7.0000000")
    assert result(fact) == {beyond}
    wider = fact.union(spark.createDataFrame([(9, "Oslo", 5.01, 1.0)], fact.schema))
    assert result(wider) == {beyond, ("9", "Oslo", "speed_kmh", "5.0100", "5.0000000", "5.0000000")}


def test_retention_by_cohort(spark):
    dates = {1: ["2023-12-31", "2023-12-01", "2024-02-01"], 2: ["2023-12-15"], 3: ["2024-02-29", "2024-03-01", None], None: ["2024-01-01"]}
    rides = ride_lines(spark, *[(k, d, "Miami", date, 1.0, "2025-01-01") for d, own in dates.items() for k, date in enumerate(own)])
    assert sorted(map(tuple, current_rides.driver_retention(rides).collect())) == [
        (day("2023-12-01"), 0, 2, 2, 1.0),
        (day("2023-12-01"), 2, 2, 1, 0.5),
        (day("2024-02-01"), 0, 1, 1, 1.0),
        (day("2024-02-01"), 1, 1, 1, 1.0),
    ]


@pytest.mark.parametrize(
    "clock, hour",
    [("7:05", 7), (" 07:05\t", 7), ("23:59", 23), ("0:00", 0), ("24:10", None), ("12:60", None), ("7:5", None), ("7:05:00", None), ("", None), ("NA", None), (None, None), ("007:05", None)],
)
def test_only_the_latest_start_time_counts(spark, clock, hour):
    starts = spark.createDataFrame(
        [(1, "9:00", "z", "2024-01-01"), (1, clock, "a", "2024-01-02"), (5, "9:00", "a", "2024-01-02")],
        "ride_id bigint, start_time string, source_file string, loaded_at string",
    )
    rides = ride_lines(spark, (1, 7, "Miami", "2024-06-03", 3.0, "2025-01-01"), (2, 7, "Miami", None, None, "2025-01-01"))
    rows = {tuple(r) for r in current_rides.demand_by_hour(rides, starts).collect()}
    assert rows == {("Miami", "Mon", hour, 1, 3.0), ("Miami", None, None, 1, None)}


@pytest.mark.parametrize("probs", [(0.25, 0.5, 0.75), (0.0, 0.5, 1.0), (0.001, 0.0015)])
def test_quantiles_of_large_groups_rank_few_values(spark, monkeypatch, probs):
    monkeypatch.setattr(quantiles, "SMALL_GROUP", 40_000)
    pick = np.random.default_rng(4)
    groups = {"a": pick.normal(0, 1, 60_000), "b": pick.integers(0, 50, 50_000).astype(float), "c": pick.normal(0, 1, 9), None: np.full(45_000, 2.5)}
    frame = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double").repartition(7)
    found = {(r.g, r.p): r.quantile for r in quantiles.exact_quantiles(frame, ["g"], "v", probs).collect()}
    assert found == {(g, p): pytest.approx(np.quantile(values, p), rel=1e-12) for g, values in groups.items() for p in probs}
    ranked = quantiles._near_wanted(frame.withColumnRenamed("v", "_v"), ["g"], probs).where("g = 'a'").distinct().count()
    assert ranked < 1_000
