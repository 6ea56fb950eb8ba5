"""Exploration job: summaries, rankings, distributions and trends over enriched rows.

Each function takes enriched rows (or a summary built from them) and
returns a small table: one row per city, promotion code, driver record,
rating value, bin or metric.  Groups compare text exactly, NULL forming its
own group.  Means follow the report's rule that one missing value makes the
mean missing, unless the function says it skips missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.functions import dates
from ridestar.functions.rules import NO_PROMO
from ridestar.operators.aggregates import present_avg, strict_avg, strict_sum
from ridestar.operators.distributions import histogram, linear_trend, scatter_points
from ridestar.operators.quantiles import APPROX_ACCURACY
from ridestar.operators.ranking import metric_ranking, nan_last_desc, top_k

DRIVER_KEYS = ["driver_id", "name", "age", "city_driver", "experience_years", "average_rating", "active_status"]

CITY_MEASURES = {
    "avg_distance": "distance_km",
    "avg_duration": "duration_min",
    "avg_fare": "fare",
    "avg_rating": "rating",
    "avg_speed": "speed_kmh",
    "avg_rev_per_min": "revenue_per_min",
}

CITY_RANKED_METRICS = ["avg_fare", "avg_rating", "avg_speed", "avg_rev_per_min", "long_ride_share"]
PROMO_RANKED_METRICS = ["n_rides", "avg_fare", "avg_rating", "total_discount"]


def rides_by_city(enriched: DataFrame) -> DataFrame:
    """``city_ride, n_rides``: enriched rows per ride city."""
    return enriched.groupBy("city_ride").agg(F.count(F.lit(1)).alias("n_rides"))


def city_summary(enriched: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Counts and mean measures per ride city.

    Speed and revenue are means of per-ride ratios.  ``long_ride_share`` is
    the mean of ``long_ride`` as 1 or 0.  With ``skip_nulls`` every mean
    ignores NULL and NaN values (infinities stay) instead of turning NULL.
    """
    mean = present_avg if skip_nulls else strict_avg
    share = F.col("long_ride").cast("double")
    return enriched.groupBy("city_ride").agg(
        F.count(F.lit(1)).alias("n_rides"),
        *[mean(F.col(src)).alias(name) for name, src in CITY_MEASURES.items()],
        mean(share).alias("long_ride_share"),
    )


def promo_summary(enriched: DataFrame) -> DataFrame:
    """Rides, mean distance, fare and rating, and total estimated discount per promotion code."""
    return enriched.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("n_rides"),
        strict_avg(F.col("distance_km")).alias("avg_distance"),
        strict_avg(F.col("fare")).alias("avg_fare"),
        strict_avg(F.col("rating")).alias("avg_rating"),
        strict_sum(F.col("discount_amount")).alias("total_discount"),
    )


def driver_summary(enriched: DataFrame) -> DataFrame:
    """Rides, mean fare, mean ride rating and mean distance per driver record.

    A record is a distinct combination of the seven driver columns, so each
    version of a restated driver is its own row; rides without a known
    driver group under their id with NULL attributes.
    """
    return enriched.groupBy(*DRIVER_KEYS).agg(
        F.count(F.lit(1)).alias("n_rides"),
        strict_avg(F.col("fare")).alias("avg_fare"),
        strict_avg(F.col("rating")).alias("avg_rating_rides"),
        strict_avg(F.col("distance_km")).alias("avg_distance"),
    )


def driver_record_summary(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """``driver_summary`` of clean rides and typed driver lines, without joining single rides.

    Rides are aggregated per driver id first, so an id that drives a large share of
    all rides is one row in the join, and all versions of a driver have the very same
    means.  A record that repeats on several lines counts its rides once per line.
    """
    by_driver = rides.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"),
        strict_avg(F.col("fare")).alias("avg_fare"),
        strict_avg(F.col("rating")).alias("avg_rating_rides"),
        strict_avg(F.col("distance_km")).alias("avg_distance"),
    )
    records = drivers.withColumnRenamed("city", "city_driver").groupBy(*DRIVER_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    n_rides = F.col("rides") * F.coalesce(F.col("lines"), F.lit(1))
    return by_driver.join(records, "driver_id", "left").select(
        *DRIVER_KEYS, n_rides.alias("n_rides"), "avg_fare", "avg_rating_rides", "avg_distance"
    )


def rating_distribution(enriched: DataFrame) -> DataFrame:
    """``rating, n_rides`` per exact rating value; NULL is its own row."""
    return enriched.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rides"))


def city_metric_ranking(summary: DataFrame) -> DataFrame:
    """Cities in ascending order of each city metric; ties by city, NULL city last."""
    return metric_ranking(summary, CITY_RANKED_METRICS, "city_ride", [F.col("city_ride").asc_nulls_last()])


def promo_metric_ranking(summary: DataFrame) -> DataFrame:
    """Codes in ascending order of each promotion metric; ties by code with ``NO_PROMO`` last."""
    ties = [(F.col("promo_code") == NO_PROMO).asc_nulls_last(), F.col("promo_code").asc_nulls_last()]
    return metric_ranking(summary, PROMO_RANKED_METRICS, "promo_code", ties)


def top_drivers_by_fare(drivers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` driver records with the highest mean fare: ``rank, driver_id, name, avg_fare, n_rides``."""
    order = [
        nan_last_desc(F.col("avg_fare")),
        F.col("driver_id").asc_nulls_last(),
        F.col("average_rating").asc_nulls_last(),
        F.col("active_status").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("age").asc_nulls_last(),
        F.col("city_driver").asc_nulls_last(),
        F.col("experience_years").asc_nulls_last(),
    ]
    return top_k(drivers, order, n, ["driver_id", "name", "avg_fare", "n_rides"])


def status_summary(drivers: DataFrame) -> DataFrame:
    """Per active status: driver records, their rides, and the mean of their mean fares."""
    return drivers.groupBy("active_status").agg(
        F.count(F.lit(1)).alias("n_driver_records"),
        F.sum("n_rides").cast("bigint").alias("n_rides"),
        present_avg(F.col("avg_fare")).alias("avg_of_avg_fare"),
    )


def away_rides_by_driver_city(enriched: DataFrame) -> DataFrame:
    """Per driver home city: rides, rides in another city, and their share."""
    both = enriched.where(F.col("city_ride").isNotNull() & F.col("city_driver").isNotNull())
    agg = both.groupBy("city_driver").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.count_if(F.col("city_ride") != F.col("city_driver")).alias("n_away"),
    )
    return agg.select(
        "city_driver",
        F.col("n_rides").cast("bigint"),
        F.col("n_away").cast("bigint"),
        (F.col("n_away") / F.col("n_rides")).alias("away_share"),
    )


def city_pair_flows(enriched: DataFrame) -> DataFrame:
    """Rides per (driver home city, ride city) pair, both known: the detail behind away rides."""
    both = enriched.where(F.col("city_ride").isNotNull() & F.col("city_driver").isNotNull())
    return both.groupBy("city_driver", "city_ride").agg(F.count(F.lit(1)).alias("n_rides"))


def driver_monthly_activity(rides: DataFrame) -> DataFrame:
    """Per driver id and calendar month of the ride: clean ride lines, fare total and active days.

    Rides without a date are left out; ``total_fare`` skips missing fares and
    is NULL when all are missing; ``active_days`` counts distinct ride dates.
    """
    dated = rides.where(F.col("date").isNotNull())
    return dated.groupBy(
        "driver_id",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("fare").alias("total_fare"),
        F.count_distinct("date").alias("active_days"),
    )


# Delay buckets of a landed line: days between ride date and load date, as (label, lowest day, highest day).
DELAY_BUCKETS = (
    ("same_day", None, 0),
    ("next_day", 1, 1),
    ("2_to_7_days", 2, 7),
    ("8_to_30_days", 8, 30),
    ("31_to_365_days", 31, 365),
    ("over_a_year", 366, None),
)


def late_line_report(lines: DataFrame) -> DataFrame:
    """Landed ride lines by delay between the ride date and the load date (UTC).

    ``lines`` are clean ride lines with ``loaded_at``.  Lines without a ride
    date form the bucket ``no_ride_date``; a line loaded before its ride date
    counts as ``same_day``.  Sizes the correction window the streams must
    accept.
    """
    days = F.datediff(dates.utc_date(F.col("loaded_at")), F.col("date"))
    bucket = F.when(F.col("date").isNull(), F.lit("no_ride_date"))
    for label, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        bucket = bucket.when(cond, F.lit(label))
    return lines.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(days).alias("max_delay_days"),
    )


def fare_quantiles_by_city(clean: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per city, with the exact count of fares.

    One aggregate pass; each city's sketch has bounded memory, so a city with
    a large share of all rides costs no more than any other.
    """
    agg = clean.groupBy("city").agg(
        F.count("fare").alias("n_fares"),
        F.percentile_approx(F.col("fare"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "city",
        "n_fares",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def distance_histogram(enriched: DataFrame) -> DataFrame:
    return histogram(enriched, "distance_km", 30)


def duration_histogram(enriched: DataFrame) -> DataFrame:
    return histogram(enriched, "duration_min", 30)


def fare_histogram(enriched: DataFrame) -> DataFrame:
    return histogram(enriched, "fare", 30)


def city_distance_histograms(enriched: DataFrame) -> DataFrame:
    return histogram(enriched, "distance_km", 30, by=["city_ride"])


def rides_per_driver_histogram(drivers: DataFrame) -> DataFrame:
    return histogram(drivers, "n_rides", 15)


def fare_distance_trend(enriched: DataFrame) -> DataFrame:
    return linear_trend(enriched, "distance_km", "fare")


def fare_duration_trend(enriched: DataFrame) -> DataFrame:
    return linear_trend(enriched, "duration_min", "fare")


def fare_distance_trend_by_city(enriched: DataFrame) -> DataFrame:
    return linear_trend(enriched, "distance_km", "fare", by=["city_ride"])


def experience_rating_trend(drivers: DataFrame) -> DataFrame:
    """One line per active status, one unweighted point per driver record."""
    return linear_trend(drivers, "experience_years", "avg_rating_rides", by=["active_status"])


def distance_fare_points(enriched: DataFrame) -> DataFrame:
    return scatter_points(enriched, "distance_km", "fare")


def duration_fare_points(enriched: DataFrame) -> DataFrame:
    return scatter_points(enriched, "duration_min", "fare")


def experience_rating_points(drivers: DataFrame) -> DataFrame:
    return scatter_points(drivers, "experience_years", "avg_rating_rides", by=["active_status"])


def eda_report(enriched: DataFrame) -> DataFrame:
    """Every number of the exploratory report as one long table.

    Columns: ``section`` (which chart or table), ``item`` (the row within it,
    such as a city, code, bin or rank), ``measure`` and ``value``.  The
    enriched rows should be persisted or checkpointed by the caller, since
    every section reads them.
    """
    drivers = driver_summary(enriched)
    city = city_summary(enriched)
    promo = promo_summary(enriched)
    parts = []

    def add(section: str, df: DataFrame, item, measures) -> None:
        item_col = F.coalesce(item.cast("string"), F.lit("NULL"))
        cols = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        parts.append(
            df.select(F.lit(section).alias("section"), item_col.alias("item"), F.explode(F.array(*cols)).alias("_m"))
            .select("section", "item", "_m.measure", "_m.value")
        )

    add("rides_by_city", rides_by_city(enriched), F.col("city_ride"), ["n_rides"])
    add("city_summary", city, F.col("city_ride"), ["n_rides", *CITY_MEASURES, "long_ride_share"])
    add("promo_summary", promo, F.col("promo_code"), ["n_rides", "avg_distance", "avg_fare", "avg_rating", "total_discount"])
    add(
        "driver_summary",
        drivers,
        F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in DRIVER_KEYS]),
        ["n_rides", "avg_fare", "avg_rating_rides", "avg_distance"],
    )
    add("rating_distribution", rating_distribution(enriched), F.col("rating"), ["n_rides"])
    add("city_metric_ranking", city_metric_ranking(city), F.concat_ws(":", "metric", "rank", "city_ride"), ["value"])
    add("promo_metric_ranking", promo_metric_ranking(promo), F.concat_ws(":", "metric", "rank", "promo_code"), ["value"])
    add("top_drivers_by_fare", top_drivers_by_fare(drivers), F.concat_ws(":", "rank", "driver_id"), ["avg_fare", "n_rides"])
    for name, hist in (
        ("distance_histogram", distance_histogram(enriched)),
        ("duration_histogram", duration_histogram(enriched)),
        ("fare_histogram", fare_histogram(enriched)),
        ("rides_per_driver_histogram", rides_per_driver_histogram(drivers)),
    ):
        add(name, hist, F.col("bin"), ["lower", "upper", "n"])
    for name, trend, key in (
        ("fare_distance_trend", fare_distance_trend(enriched), F.lit("all")),
        ("fare_duration_trend", fare_duration_trend(enriched), F.lit("all")),
        ("experience_rating_trend", experience_rating_trend(drivers), F.col("active_status")),
    ):
        add(name, trend, key, ["n", "slope", "intercept", "x_min", "x_max", "y_at_min", "y_at_max"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
