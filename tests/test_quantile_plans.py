"""Quantiles and fences of groups that hold most of a table: right values, and no group sent to one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridestar.operators import quantiles
from ridestar.plans import current_rides


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_values_are_not_dealt_by_group(spark, monkeypatch, large_tables):
    monkeypatch.setattr(quantiles, "SMALL_GROUP", 1000)
    values = spark.range(1, 5002).select(F.when(F.col("id") <= 5000, "large").otherwise("small").alias("g"), F.col("id").cast("double").alias("_v"))
    near = quantiles._near_wanted(values, ["g"], (0.0, 0.5, 1.0))
    assert "SortMergeJoin" not in near._jdf.queryExecution().executedPlan().toString()
    rows = quantiles.exact_quantiles(values, ["g"], "_v", (0.0, 0.5, 1.0)).collect()
    assert {(r.g, r.p): (r.n, r.quantile) for r in rows} == {
        ("large", 0.0): (5000, 1.0), ("large", 0.5): (5000, 2500.5), ("large", 1.0): (5000, 5000.0),
        ("small", 0.0): (1, 5001.0), ("small", 0.5): (1, 5001.0), ("small", 1.0): (1, 5001.0),
    }


def test_rides_meet_the_fences_of_their_city_where_they_lie(spark, large_tables):
    fact = spark.range(1, 22).selectExpr("id ride_id", "'A' city", "if(id = 21, 900, id) speed_kmh", "1 revenue_per_min")
    found = current_rides.unusual_rides(fact)
    assert [(r.ride_id, r.measure) for r in found.collect()] == [(21, "speed_kmh")]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
