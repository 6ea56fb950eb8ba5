"""Hand-computed results on a small fixture read from CSV, plus one-change edge cases.

The rides and drivers below are invented for the test.  Expected values come
from exact arithmetic on the documented formulas.
"""

from __future__ import annotations

import decimal
import math

import pytest

from ridestar.operators.distributions import histogram, linear_trend
from ridestar.plans import cleaning, exploration, warehouse
from ridestar.sources.landed import read_landed_csv, typed_drivers, typed_rides

RIDES_CSV = """Ride_ID,Driver_ID,City,Date,Distance_km,Duration_min,Fare,Rating,Promo_Code
1,101,Chicago,11/1/2024,10,20,18,4,DISCOUNT10
2,101,Chicago,11/02/2024,40,60,10.02,5,SAVE20
3,102,Miami,11/3/2024,40.1,45,60,4.5,WELCOME5
4,102,Chicago,12/30/2024,5,10,12,3.5,
5,103,New York,1/3/2021,25,50,36,4,NA
6,103,Los Angeles,2/29/2024,48,90,36,2,MYSTERY
7,104,San Francisco,11/1/2024,12.5,32,20.01,5,SAVE20
8,104,Boston,11/4/2024,3,7,8,3,DISCOUNT10
"""

DRIVERS_CSV = """Driver_ID,Name,Age,City,Experience_Years,Average_Rating,Active_Status
101,Alex Reed,34,Chicago,2,4.5,Active
102,Sam Cole,45,Miami,10,4.8,Active
103,Alex Reed,29,New York,4,3.9,Inactive
104,"Lee, Jo",51,Seattle,20,4.1,Inactive
105,Kim Park,38,Miami,7,4.0,Active
"""

PROMO_RULES = [
    ("DISCOUNT10", "PERCENTAGE", decimal.Decimal("0.1000"), decimal.Decimal("0.00")),
    ("SAVE20", "PERCENTAGE", decimal.Decimal("0.2000"), decimal.Decimal("0.00")),
    ("WELCOME5", "FIXED", decimal.Decimal("0.0000"), decimal.Decimal("5.00")),
    ("NO_PROMO", "NONE", decimal.Decimal("0.0000"), decimal.Decimal("0.00")),
]
RULES_SCHEMA = "promo_code string, promo_type string, discount_percent decimal(5,4), discount_fixed_amount decimal(10,2)"


def _csv(scratch, name, text):
    path = f"{scratch}/{name}.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def fixture_frames(spark, scratch):
    def build(rides_text=RIDES_CSV, drivers_text=DRIVERS_CSV):
        rides = typed_rides(read_landed_csv(spark, _csv(scratch, "rides", rides_text)))
        drivers = typed_drivers(read_landed_csv(spark, _csv(scratch, "drivers", drivers_text)))
        return cleaning.clean_rides(rides), drivers

    return build


def _rules(spark):
    return spark.createDataFrame(PROMO_RULES, RULES_SCHEMA)


def _regions(spark):
    from ridestar.functions.rules import CITY_GEOGRAPHY

    return spark.createDataFrame(
        [(c, s, "United States", r) for c, s, r in CITY_GEOGRAPHY], "city string, state string, country string, region string"
    )


def test_fact_measures_and_dates(spark, fixture_frames):
    clean, drivers = fixture_frames()
    star = warehouse.star_schema(clean, drivers, _rules(spark), _regions(spark))
    fact = {r["ride_id"]: r for r in star.rides.collect()}
    expected = {
        1: ("30.00", "0.9000", False, "2.00"),
        2: ("40.00", "0.1670", False, "2.51"),
        3: ("53.47", "1.3333", True, "5.00"),
        4: ("30.00", "1.2000", False, "0.00"),
        5: ("30.00", "0.7200", False, "0.00"),
        6: ("32.00", "0.4000", True, "0.00"),
        7: ("23.44", "0.6253", False, "5.00"),
        8: ("25.71", "1.1429", False, "0.89"),
    }
    for ride, (speed, rev, long_, disc) in expected.items():
        row = fact[ride]
        assert row["speed_kmh"] == decimal.Decimal(speed)
        assert row["revenue_per_min"] == decimal.Decimal(rev)
        assert row["long_ride"] is long_
        assert row["discount_amount"] == decimal.Decimal(disc), ride
    dates = {r["date"].isoformat(): r for r in star.dim_date.collect()}
    assert dates["2024-11-02"]["weekday_name"] == "Sat" and dates["2024-11-02"]["is_weekend"] is True
    assert dates["2024-12-30"]["week_number"] == 1 and dates["2024-12-30"]["year"] == 2024
    assert dates["2021-01-03"]["week_number"] == 53
    assert dates["2024-02-29"]["weekday_name"] == "Thu"
    assert star.dim_city.count() == 6 and star.dim_promo.count() == 5 and star.dim_date.count() == 7
    boston = star.dim_city.where("city = 'Boston'").collect()[0]
    assert boston["state"] is None and boston["region"] is None and boston["country"] == "United States"
    view = warehouse.rides_analytics_view(star)
    assert len(view.columns) == 33 and view.count() == 8


def test_exploratory_summaries(spark, fixture_frames):
    clean, drivers = fixture_frames()
    enriched = cleaning.enriched_rides(clean, drivers)
    chicago = exploration.city_summary(enriched).where("city_ride = 'Chicago'").collect()[0]
    assert chicago["n_rides"] == 3
    assert chicago["avg_distance"] == pytest.approx(18.333333, abs=1e-6)
    assert chicago["avg_fare"] == pytest.approx(13.34, abs=1e-9)
    assert chicago["avg_speed"] == pytest.approx(33.333333, abs=1e-6)
    assert chicago["avg_rev_per_min"] == pytest.approx(0.755667, abs=1e-6)
    assert chicago["long_ride_share"] == 0.0
    promo = {r["promo_code"]: r["total_discount"] for r in exploration.promo_summary(enriched).collect()}
    assert promo["DISCOUNT10"] == pytest.approx(2.888889, abs=1e-6)
    assert promo["SAVE20"] == pytest.approx(7.5075, abs=1e-9)
    assert promo["WELCOME5"] == 5.0 and promo["NO_PROMO"] == 0.0 and promo["MYSTERY"] == 0.0
    top = exploration.top_drivers_by_fare(exploration.driver_summary(enriched)).orderBy("rank").collect()
    assert [r["driver_id"] for r in top] == [102, 103, 101, 104]
    assert [r["rank"] for r in top] == [1, 2, 3, 4]
    one = exploration.top_drivers_by_fare(exploration.driver_summary(enriched), n=1).collect()
    assert [r["driver_id"] for r in one] == [102]
    assert [r["driver_id"] for r in exploration.driver_summary(enriched).collect()].count(105) == 0


def test_histogram_edges_and_trends(spark, fixture_frames):
    clean, drivers = fixture_frames()
    enriched = cleaning.enriched_rides(clean, drivers)
    bins = histogram(enriched, "distance_km", 4).orderBy("bin").collect()
    assert [r["lower"] for r in bins] == pytest.approx([-4.5, 10.5, 25.5, 40.5])
    assert [r["upper"] for r in bins] == pytest.approx([10.5, 25.5, 40.5, 55.5])
    assert [r["n"] for r in bins] == [3, 2, 2, 1]
    line = linear_trend(enriched, "distance_km", "fare").collect()[0]
    assert line["slope"] == pytest.approx(0.613576, abs=1e-6)
    assert line["intercept"] == pytest.approx(10.922180, abs=1e-6)
    line = linear_trend(enriched, "duration_min", "fare").collect()[0]
    assert (line["slope"], line["intercept"]) == pytest.approx((0.304438, 13.054551), abs=1e-6)
    by_status = {
        r["active_status"]: (r["slope"], r["intercept"])
        for r in exploration.experience_rating_trend(exploration.driver_summary(enriched)).collect()
    }
    assert by_status["Active"] == pytest.approx((-0.0625, 4.625))
    assert by_status["Inactive"] == pytest.approx((0.0625, 2.75))


def _change(text, ride, column, value):
    lines = text.strip().split("\n")
    header = lines[0].split(",")
    out = [lines[0]]
    for line in lines[1:]:
        cells = line.split(",")
        if cells[0] == str(ride):
            cells[header.index(column)] = value
        out.append(",".join(cells))
    return "\n".join(out) + "\n"


def test_zero_duration(spark, fixture_frames):
    clean, drivers = fixture_frames(_change(RIDES_CSV, 1, "Duration_min", "0"))
    enriched = cleaning.enriched_rides(clean, drivers)
    ride = enriched.where("ride_id = 1").collect()[0]
    assert math.isinf(ride["speed_kmh"]) and math.isinf(ride["revenue_per_min"])
    chicago = exploration.city_summary(enriched).where("city_ride = 'Chicago'").collect()[0]
    assert math.isinf(chicago["avg_speed"])
    fact = warehouse.fact_rides(warehouse.staged_rides(clean), _rules(spark)).where("ride_id = 1").collect()[0]
    assert fact["speed_kmh"] is None and fact["revenue_per_min"] is None


def test_zero_distance_and_duration_gives_nan(spark, fixture_frames):
    text = _change(_change(RIDES_CSV, 1, "Duration_min", "0"), 1, "Distance_km", "0")
    clean, drivers = fixture_frames(text)
    ride = cleaning.enriched_rides(clean, drivers).where("ride_id = 1").collect()[0]
    assert math.isnan(ride["speed_kmh"])


def test_missing_distance(spark, fixture_frames):
    clean, drivers = fixture_frames(_change(RIDES_CSV, 1, "Distance_km", ""))
    enriched = cleaning.enriched_rides(clean, drivers)
    assert enriched.where("ride_id = 1").collect()[0]["long_ride"] is None
    chicago = exploration.city_summary(enriched).where("city_ride = 'Chicago'").collect()[0]
    assert chicago["long_ride_share"] is None and chicago["avg_distance"] is None
    skip = exploration.city_summary(enriched, skip_nulls=True).where("city_ride = 'Chicago'").collect()[0]
    assert skip["avg_distance"] == pytest.approx(22.5)
    fact = warehouse.fact_rides(warehouse.staged_rides(clean), _rules(spark)).where("ride_id = 1").collect()[0]
    assert fact["long_ride"] is False


def test_bad_fare_text(spark, fixture_frames):
    clean, drivers = fixture_frames(_change(RIDES_CSV, 1, "Fare", "abc"))
    enriched = cleaning.enriched_rides(clean, drivers)
    ride = enriched.where("ride_id = 1").collect()[0]
    assert ride["fare"] is None and ride["discount_amount"] is None
    top = exploration.top_drivers_by_fare(exploration.driver_summary(enriched)).orderBy("rank").collect()
    assert top[-1]["driver_id"] == 101 and top[-1]["avg_fare"] is None
    fact = warehouse.fact_rides(warehouse.staged_rides(clean), _rules(spark)).where("ride_id = 1").collect()[0]
    assert fact["discount_amount"] is None


def test_fixed_discount_without_fare(spark, fixture_frames):
    clean, drivers = fixture_frames(_change(RIDES_CSV, 3, "Fare", ""))
    ride = cleaning.enriched_rides(clean, drivers).where("ride_id = 3").collect()[0]
    assert ride["discount_amount"] == 5.0
    fact = warehouse.fact_rides(warehouse.staged_rides(clean), _rules(spark)).where("ride_id = 3").collect()[0]
    assert fact["discount_amount"] == decimal.Decimal("5.00")


def test_impossible_date_and_violations(spark, fixture_frames):
    clean, drivers = fixture_frames(_change(RIDES_CSV, 1, "Date", "2/30/2024"))
    assert clean.where("ride_id = 1").collect()[0]["date"] is None
    star = warehouse.star_schema(clean, drivers, _rules(spark), _regions(spark))
    checks = {(r["table_name"], r["column_name"]): r["n_violations"] for r in warehouse.not_null_checks(star.rides_df, star.drivers).collect()}
    assert checks[("rides", "date")] == 1


def test_overflow_fails_the_fact(spark, fixture_frames):
    clean, drivers = fixture_frames(_change(RIDES_CSV, 1, "Distance_km", "100000000"))
    fact = warehouse.fact_rides(warehouse.staged_rides(clean), _rules(spark))
    with pytest.raises(Exception):
        fact.collect()


def test_columns_bind_by_name(spark, scratch):
    lines = RIDES_CSV.strip().split("\n")
    order = [8, 0, 3, 1, 2, 4, 5, 6, 7]
    shuffled = "\n".join(",".join(line.split(",")[i] for i in order) for line in lines) + "\n"
    a = typed_rides(read_landed_csv(spark, _csv(scratch, "a", RIDES_CSV)))
    b = typed_rides(read_landed_csv(spark, _csv(scratch, "b", shuffled)))
    assert a.columns == b.columns
    assert sorted(a.collect()) == sorted(b.collect())


def test_csv_readers_sort_and_view_registration(spark, scratch):
    from ridestar.operators.ranking import sort_desc
    from ridestar.sources.landed import read_drivers_csv, read_rides_csv

    rides = read_rides_csv(spark, _csv(scratch, "r", RIDES_CSV))
    drivers = read_drivers_csv(spark, _csv(scratch, "d", DRIVERS_CSV))
    assert rides.count() == 8 and drivers.where("driver_id = 104").collect()[0]["name"] == "Lee, Jo"
    clean = cleaning.clean_rides(rides)
    assert clean.where("promo_code = 'NO_PROMO'").count() == 2
    summary = exploration.driver_summary(cleaning.enriched_rides(clean, drivers))
    assert [r["driver_id"] for r in sort_desc(summary, "avg_fare", ["driver_id"]).collect()] == [102, 103, 101, 104]
    star = warehouse.star_schema(clean, drivers, _rules(spark), _regions(spark))
    view = warehouse.register_analytics_view(warehouse.rides_analytics_view(star))
    assert spark.sql(f"SELECT count(*) FROM {warehouse.VIEW_NAME}").collect()[0][0] == 8
    assert view.columns[:3] == ["ride_id", "driver_id", "driver_name"]
