"""Cleaning job: typed rides and drivers, clean rides, enriched rides, CSV exports.

*Clean rides* are the typed ride lines with the date parsed and a missing
promotion code filled with ``NO_PROMO``; no line is dropped or merged.
*Enriched rows* join clean rides to the typed driver lines and add the six
exploratory measures every summary, histogram and trend reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.functions import dates, measures
from ridestar.functions.rules import NO_PROMO
from ridestar.sources.landed import RIDE_FIELDS

RIDE_COLUMNS = [f.name for f in RIDE_FIELDS]

ENRICHED_COLUMNS = [
    "ride_id", "driver_id", "city_ride", "date", "distance_km", "duration_min", "fare", "rating", "promo_code",
    "name", "age", "city_driver", "experience_years", "average_rating", "active_status",
    "speed_kmh", "revenue_per_min", "long_ride", "discount_amount", "weekday", "week_number",
]

# Most rows of one exported file.  A text may hold line breaks, so a file is read as a whole by one task.
EXPORT_FILE_ROWS = 1_000_000

# Options of the cleaned CSV exports: header row, RFC quoting, NA for missing.
EXPORT_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "NA", "encoding": "UTF-8"}


def clean_rides(typed: DataFrame) -> DataFrame:
    """Typed ride lines with ``date`` parsed and missing ``promo_code`` as ``NO_PROMO``."""
    return fill_promo_code(typed.withColumn("date", dates.parse_ride_date(F.col("date"))))


def fill_promo_code(rides: DataFrame, code: str = NO_PROMO) -> DataFrame:
    """A missing promotion code becomes ``code``; every other code stays as it is."""
    return rides.withColumn("promo_code", F.coalesce(F.col("promo_code"), F.lit(code)))


def bad_ride_dates(typed: DataFrame) -> DataFrame:
    """Present date texts that do not parse, with how many lines carry each: ``date_text, n_lines``."""
    text = F.col("date")
    return (
        typed.where(text.isNotNull() & dates.parse_ride_date(text).isNull())
        .groupBy(text.alias("date_text"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def with_ride_measures(df: DataFrame, city: str = "city_ride") -> DataFrame:
    """Adds the exploratory measures to clean ride rows."""
    return df.withColumns(
        {
            "speed_kmh": measures.speed_kmh(F.col("distance_km"), F.col("duration_min")),
            "revenue_per_min": measures.revenue_per_min(F.col("fare"), F.col("duration_min")),
            "long_ride": measures.long_ride(F.col("distance_km")),
            "discount_amount": measures.discount_amount(F.col("promo_code"), F.col("fare")),
            "weekday": dates.weekday_abbrev(F.col("date")),
            "week_number": dates.iso_week(F.col("date")).cast("int"),
        }
    )


def enriched_rides(clean: DataFrame, drivers: DataFrame) -> DataFrame:
    """Clean rides left-joined to typed driver lines on equal ``driver_id``, with the six measures.

    A ride gets one row per driver line with its id; a NULL or unknown id
    keeps the ride with NULL driver columns.  The driver side is left to the
    planner: it is broadcast when small, and otherwise a sort-merge join whose
    skewed partitions (a fleet account driving many rides) adaptive execution
    splits.
    """
    rides = clean.withColumnRenamed("city", "city_ride")
    drv = drivers.withColumnRenamed("city", "city_driver")
    joined = rides.join(drv, on="driver_id", how="left")
    return with_ride_measures(joined).select(*ENRICHED_COLUMNS)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a CSV folder with a header row; missing values as ``NA``; ``path`` is new."""
    df.write.options(**EXPORT_CSV_OPTIONS).option("maxRecordsPerFile", EXPORT_FILE_ROWS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a folder written by ``write_csv_export`` back with its declared schema."""
    return (
        spark.read.schema(schema)
        .options(**EXPORT_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


CLEAN_RIDES_SCHEMA = (
    "ride_id bigint, driver_id bigint, city string, date date, distance_km double, duration_min double, "
    "fare double, rating double, promo_code string"
)
CLEAN_DRIVERS_SCHEMA = (
    "driver_id bigint, name string, age double, city string, experience_years double, "
    "average_rating double, active_status string"
)
