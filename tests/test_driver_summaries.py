"""Summaries per driver, with hand-computed values for a restated driver."""

from datetime import date

from ridestar.plans import cleaning, exploration

RIDES = [
    (1, 7, "A", date(2024, 1, 5), 2.0, 10.0, 10.0, 4.0, "NO_PROMO"),
    (2, 7, "A", date(2024, 1, 5), 4.0, 10.0, 20.0, 5.0, "NO_PROMO"),
    (3, 7, "B", date(2024, 2, 1), 6.0, 10.0, None, 3.0, "NO_PROMO"),
    (4, 8, "B", date(2024, 2, 1), 1.0, 10.0, 5.0, None, "NO_PROMO"),
    (5, None, "B", None, 1.0, 10.0, 5.0, 1.0, "NO_PROMO"),
]
DRIVERS = [
    (7, "Ann", 30.0, "A", 3.0, 4.5, "Active"),
    (7, "Ann", 30.0, "A", 3.0, 4.5, "Active"),
    (7, "Ann", 30.0, "A", 3.0, 4.1, "Inactive"),
    (9, "Bo", 40.0, "B", 9.0, 4.0, "Active"),
]


def frames(spark):
    return spark.createDataFrame(RIDES, cleaning.CLEAN_RIDES_SCHEMA), spark.createDataFrame(DRIVERS, cleaning.CLEAN_DRIVERS_SCHEMA)


def test_monthly_activity_counts_each_ride_once(spark):
    rides, _ = frames(spark)
    rows = {tuple(r) for r in exploration.driver_monthly_activity(rides).collect()}
    assert rows == {(7, 2024, 1, 2, 30.0, 1), (7, 2024, 2, 1, None, 1), (8, 2024, 2, 1, 5.0, 1)}


def test_record_summary(spark):
    rides, drivers = frames(spark)
    columns = ["driver_id", "active_status", "n_rides", "avg_fare", "avg_rating_rides", "avg_distance"]
    rows = {tuple(r) for r in exploration.driver_record_summary(rides, drivers).select(*columns).collect()}
    assert rows == {
        (7, "Active", 6, None, 4.0, 4.0),
        (7, "Inactive", 3, None, 4.0, 4.0),
        (8, None, 1, 5.0, None, 1.0),
        (None, None, 1, 5.0, 1.0, 1.0),
    }
    joined = exploration.driver_summary(cleaning.enriched_rides(rides, drivers)).select(*columns)
    assert {tuple(r) for r in joined.collect()} == rows
