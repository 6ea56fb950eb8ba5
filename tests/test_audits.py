"""Audits with hand-computed values."""

from datetime import date, datetime

from ridestar.plans import audits

DAYS = [datetime(2024, 1, day) for day in range(1, 6)]


def test_record_changes(spark):
    def line(day, status, rating, driver=7, file="f"):
        return driver, "Ann", 30.0, None, 3.0, rating, status, file, DAYS[day]

    lines = [line(0, "Active", 4.0), line(1, "Active", 4.0), line(2, "active", 4.0), line(2, "active", 4.0)]
    lines += [line(3, None, 4.5), line(4, "active", 4.0), line(4, "x", 1.0, None), line(0, "Active", 4.0, 8)]
    schema = "driver_id bigint, name string, age double, city string, experience_years double, average_rating double, active_status string, source_file string, loaded_at timestamp"
    rows = audits.driver_record_changes(spark.createDataFrame(lines, schema)).orderBy("loaded_at").collect()
    assert [(r.loaded_at.day, r.changed_columns, r.active_status, r.prev_active_status, r.prev_average_rating) for r in rows] == [
        (3, ["active_status"], "active", "Active", 4.0),
        (4, ["average_rating", "active_status"], None, "active", 4.0),
        (5, ["average_rating", "active_status"], "active", None, 4.5),
    ]


def test_promo_uplift(spark):
    rides = [
        (date(2024, 1, 3), "A", 10.0),
        (date(2024, 1, 9), "A", None),
        (date(2024, 1, 9), "NO_PROMO", 4.0),
        (date(2024, 1, 9), "B", 6.0),
        (date(2024, 2, 1), "A", None),
        (None, "C", 1.0),
    ]
    rows = audits.promo_uplift_by_month(spark.createDataFrame(rides, "date date, promo_code string, fare double")).collect()
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    assert {tuple(r) for r in rows} == {
        (january, "A", 2, 2, 10.0, 5.0),
        (january, "B", 1, 3, 6.0, 7.0),
        (february, "A", 1, 0, None, None),
        (february, "B", 0, 1, None, None),
    }
