"""Entry points: one function per report or job, each taking ``(spark, data_dir)``.

``data_dir`` holds the landed tables as Parquet: ``trip_log`` (ride lines),
``driver_roster`` (driver snapshot lines), ``ride_starts`` (start times),
``promo_rules`` and ``city_regions``.  Each function reads what it needs, applies the library,
and returns a DataFrame; nothing is collected.  Jobs whose purpose is to
write (exports, staging, quarantine, warehouse, upserts) write into a new
folder under the session's checkpoint folder and return what they wrote,
read back.  Jobs with a ``root`` argument keep their tables and stream
progress there instead, so that the next run replaces, merges or resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.operators import profiling, quality
from ridestar.operators.latest import latest_per_key
from ridestar.plans import audits, cleaning, current_rides, dashboard, exploration, incremental, warehouse, warehouse_load
from ridestar.session import run_folder
from ridestar.sources.landed import DRIVER_FIELDS, RIDE_FIELDS, START_FIELDS, read_table, typed, typed_drivers, typed_rides
from ridestar.streaming import city_daily, ride_ingest

RIDE_NUMERIC = {f.header: f.name for f in RIDE_FIELDS if f.dtype != "string"}
DRIVER_NUMERIC = {f.header: f.name for f in DRIVER_FIELDS if f.dtype != "string"}
RIDE_TEXT = {f.header: f.name for f in RIDE_FIELDS if f.dtype == "string"}
DRIVER_TEXT = {f.header: f.name for f in DRIVER_FIELDS if f.dtype == "string"}


# Shared readings -----------------------------------------------------------


def _typed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_rides(read_table(spark, data_dir, "trip_log"))


def _typed_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_drivers(read_table(spark, data_dir, "driver_roster"))


def _clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_rides(_typed_rides(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enriched_rides(_clean_rides(spark, data_dir), _typed_drivers(spark, data_dir))


def _driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.driver_record_summary(_clean_rides(spark, data_dir), _typed_drivers(spark, data_dir))


def _star(spark: SparkSession, data_dir: str) -> warehouse.StarSchema:
    return warehouse.star_schema(
        _clean_rides(spark, data_dir),
        _typed_drivers(spark, data_dir),
        read_table(spark, data_dir, "promo_rules"),
        read_table(spark, data_dir, "city_regions"),
    )


def _staged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.staged_rides(_clean_rides(spark, data_dir))


def _staged_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.staged_drivers(_typed_drivers(spark, data_dir))


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.unpublished_analytics_view(
        fact_rides(spark, data_dir),
        dim_drivers(spark, data_dir),
        read_table(spark, data_dir, "promo_rules"),
        read_table(spark, data_dir, "city_regions"),
    )


# Typed reading and profiles ------------------------------------------------


def typed_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ride lines under the declared schema and clean names."""
    return _typed_rides(spark, data_dir)


def typed_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed driver lines under the declared schema and clean names."""
    return _typed_drivers(spark, data_dir)


def rides_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.overview(_typed_rides(spark, data_dir), [(f.header, f.name) for f in RIDE_FIELDS])


def drivers_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.overview(_typed_drivers(spark, data_dir), [(f.header, f.name) for f in DRIVER_FIELDS])


def rides_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_stats(_typed_rides(spark, data_dir), RIDE_NUMERIC)


def drivers_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_stats(_typed_drivers(spark, data_dir), DRIVER_NUMERIC)


def rides_summary_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_stats(_typed_rides(spark, data_dir), RIDE_NUMERIC, exact=False)


def rides_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile(_typed_rides(spark, data_dir), RIDE_NUMERIC)


def drivers_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile(_typed_drivers(spark, data_dir), DRIVER_NUMERIC)


def rides_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_profile(_typed_rides(spark, data_dir), RIDE_TEXT)


def drivers_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_profile(_typed_drivers(spark, data_dir), DRIVER_TEXT)


def rides_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_typed_rides(spark, data_dir), [f.name for f in RIDE_FIELDS])


def drivers_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_typed_drivers(spark, data_dir), [f.name for f in DRIVER_FIELDS])


def fare_quantiles_by_city_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.fare_quantiles_by_city(_clean_rides(spark, data_dir))


# Key checks ----------------------------------------------------------------


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = _typed_rides(spark, data_dir)
    return quality.duplicate_keys(rides, "ride_id", rides.columns)


def duplicate_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers = _typed_drivers(spark, data_dir)
    return quality.duplicate_keys(drivers, "driver_id", drivers.columns)


def orphan_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_difference(_typed_rides(spark, data_dir), _typed_drivers(spark, data_dir), "driver_id")


def idle_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_difference(_typed_drivers(spark, data_dir), _typed_rides(spark, data_dir), "driver_id")


def unmatched_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = _enriched(spark, data_dir)
    return enriched.agg(F.count_if(F.col("name").isNull()).cast("bigint").alias("n_unmatched"))


def bad_ride_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.bad_ride_dates(_typed_rides(spark, data_dir))


def rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines every ride line that breaks a fact rule, written to its own table."""
    landed = read_table(spark, data_dir, "trip_log")
    report = incremental.rejected_rides(landed, _typed_drivers(spark, data_dir))
    path = run_folder(spark, "rejected_rides")
    report.write.parquet(path)
    return spark.read.parquet(path)


# Cleaning exports ----------------------------------------------------------


def clean_rides_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean rides as a CSV folder and returns the file read back."""
    path = run_folder(spark, "clean_rides_csv")
    cleaning.write_csv_export(_clean_rides(spark, data_dir), path)
    return cleaning.read_csv_export(spark, path, cleaning.CLEAN_RIDES_SCHEMA)


def clean_drivers_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes typed drivers as a CSV folder and returns the file read back."""
    path = run_folder(spark, "clean_drivers_csv")
    cleaning.write_csv_export(_typed_drivers(spark, data_dir), path)
    return cleaning.read_csv_export(spark, path, cleaning.CLEAN_DRIVERS_SCHEMA)


def enriched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


# Exploration ---------------------------------------------------------------


def rides_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.rides_by_city(_enriched(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.city_summary(_enriched(spark, data_dir))


def city_summary_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.city_summary(_enriched(spark, data_dir), skip_nulls=True)


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.promo_summary(_enriched(spark, data_dir))


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driver_summary(spark, data_dir)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.rating_distribution(_enriched(spark, data_dir))


def top_drivers_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.top_drivers_by_fare(_driver_summary(spark, data_dir))


def city_metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.city_metric_ranking(exploration.city_summary(_enriched(spark, data_dir)))


def promo_metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.promo_metric_ranking(exploration.promo_summary(_enriched(spark, data_dir)))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.status_summary(_driver_summary(spark, data_dir))


def away_rides_by_driver_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.away_rides_by_driver_city(_enriched(spark, data_dir))


def city_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.city_pair_flows(_enriched(spark, data_dir))


def driver_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.driver_monthly_activity(_clean_rides(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_table(spark, data_dir, "trip_log")
    return exploration.late_line_report(incremental.ride_lines(landed))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.distance_histogram(_enriched(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.duration_histogram(_enriched(spark, data_dir))


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.fare_histogram(_enriched(spark, data_dir))


def city_distance_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.city_distance_histograms(_enriched(spark, data_dir))


def rides_per_driver_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.rides_per_driver_histogram(_driver_summary(spark, data_dir))


def fare_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.fare_distance_trend(_enriched(spark, data_dir))


def fare_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.fare_duration_trend(_enriched(spark, data_dir))


def fare_distance_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.fare_distance_trend_by_city(_enriched(spark, data_dir))


def experience_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.experience_rating_trend(_driver_summary(spark, data_dir))


def distance_fare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.distance_fare_points(_enriched(spark, data_dir))


def duration_fare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.duration_fare_points(_enriched(spark, data_dir))


def experience_rating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.experience_rating_points(_driver_summary(spark, data_dir))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory report; enriched rows are checkpointed once and shared by every section."""
    run_folder(spark, "eda_report")
    enriched = _enriched(spark, data_dir).checkpoint(eager=True)
    return exploration.eda_report(enriched)


# Warehouse -----------------------------------------------------------------


def staged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the staging table rides_df with a report on its keys, and returns it read back."""
    path = run_folder(spark, "rides_df")
    return incremental.write_staging(spark, _staged_rides(spark, data_dir), path, "ride_id", ["driver_id"])


def staged_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the staging table drivers_df with a report on its key, and returns it read back."""
    return incremental.write_staging(spark, _staged_drivers(spark, data_dir), run_folder(spark, "drivers_df"), "driver_id")


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_drivers(_staged_drivers(spark, data_dir))


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_city(_clean_rides(spark, data_dir), read_table(spark, data_dir, "city_regions"))


def dim_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_promo(_clean_rides(spark, data_dir), read_table(spark, data_dir, "promo_rules"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_date(_clean_rides(spark, data_dir))


def fact_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.fact_rides(_staged_rides(spark, data_dir), read_table(spark, data_dir, "promo_rules"))


def rides_analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view, also published as the temporary view ``v_rides_analytics``."""
    return warehouse.register_analytics_view(_view(spark, data_dir))


def primary_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.primary_key_checks(_star(spark, data_dir))


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.not_null_checks(_staged_rides(spark, data_dir), dim_drivers(spark, data_dir))


def foreign_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.foreign_key_checks(_star(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds, validates and publishes the warehouse under ``root``; returns the 17 checks."""
    return incremental.build_star_schema(spark, _star(spark, data_dir), root or run_folder(spark, "warehouse"))


def load_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merges the landed files into the warehouse under ``root``, setting aside what breaks a key.

    Returns the rows published and set aside per table.  With the same ``root``, ``data_dir``
    may hold only the files that landed since the last load.
    """
    return warehouse_load.load(
        spark,
        root or run_folder(spark, "warehouse"),
        read_table(spark, data_dir, "promo_rules"),
        read_table(spark, data_dir, "city_regions"),
        ride_files=read_table(spark, data_dir, "trip_log"),
        driver_files=read_table(spark, data_dir, "driver_roster"),
    )


# Dashboard panels and reconciliations ---------------------------------------


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_revenue_by_region(_view(spark, data_dir))


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weekday_summary(_view(spark, data_dir))


def weekly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weekly_rides(_staged_rides(spark, data_dir))


def promo_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.promo_share_by_city(_view(spark, data_dir))


def measure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.measure_reconciliation(_clean_rides(spark, data_dir), read_table(spark, data_dir, "promo_rules"))


def view_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.view_fact_reconciliation(
        fact_rides(spark, data_dir), dim_drivers(spark, data_dir), _view(spark, data_dir)
    )


# Upserts and streams ---------------------------------------------------------


def ride_upsert_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merges all landed ride lines into a current-rides table and returns it."""
    table = incremental.current_rides_table(spark, root or run_folder(spark, "current_rides"))
    incremental.upsert_ride_lines(table, read_table(spark, data_dir, "trip_log"))
    return table.read()


def driver_roster_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merges all driver snapshot lines into a current-drivers table and returns it."""
    table = incremental.current_rides_table(spark, root or run_folder(spark, "current_drivers"))
    incremental.upsert_driver_lines(table, read_table(spark, data_dir, "driver_roster"))
    return incremental.current_drivers(table)


def fact_rides_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merges the landed ride files into the stored fact and returns it."""
    table = incremental.current_rides_table(spark, root or run_folder(spark, "fact_rides"))
    incremental.merge_into_fact(table, read_table(spark, data_dir, "trip_log"), read_table(spark, data_dir, "promo_rules"))
    return incremental.read_fact(table)


def ride_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the landed ride lines into a current-rides table until all are processed."""
    return ride_ingest.run_until_caught_up(spark, f"{data_dir.rstrip('/')}/trip_log.parquet", root or run_folder(spark, "ride_stream"))


def city_daily_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the landed ride lines into the per-city, per-day totals until all are processed."""
    return city_daily.run_until_caught_up(spark, f"{data_dir.rstrip('/')}/trip_log.parquet", root or run_folder(spark, "city_daily"))


# Current rides and their history -----------------------------------------------


def _current_rides(spark: SparkSession, data_dir: str, wanted: list[str] | None = None) -> DataFrame:
    lines = incremental.ride_lines(read_table(spark, data_dir, "trip_log"))
    return latest_per_key(lines, "ride_id", incremental.LATEST_ORDER, wanted)


def rides_with_driver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers = typed_drivers(read_table(spark, data_dir, "driver_roster"), keep=incremental.LATEST_ORDER)
    return current_rides.with_driver_as_of(_current_rides(spark, data_dir), drivers)


def revenue_at_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rides.revenue_at_month_close(incremental.ride_lines(read_table(spark, data_dir, "trip_log")))


def unusual_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with a speed or revenue per minute far outside their city's usual range; the measured rides are stored once."""
    staged = warehouse.staged_rides(_current_rides(spark, data_dir))
    fact = warehouse.fact_rides(staged, read_table(spark, data_dir, "promo_rules"))
    path = run_folder(spark, "measured_rides")
    measured = fact.select("ride_id", "city", "speed_kmh", "revenue_per_min")
    measured.write.parquet(path)
    return current_rides.unusual_rides(spark.read.schema(measured.schema).parquet(path))


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rides.driver_retention(_current_rides(spark, data_dir, ["driver_id", "date"]))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = typed(read_table(spark, data_dir, "ride_starts"), START_FIELDS, keep=incremental.LATEST_ORDER)
    return current_rides.demand_by_hour(_current_rides(spark, data_dir, ["ride_id", "city", "date", "fare"]), starts)


def driver_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = typed_drivers(read_table(spark, data_dir, "driver_roster"), keep=incremental.LATEST_ORDER)
    return audits.driver_record_changes(lines)


def promo_uplift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.promo_uplift_by_month(_current_rides(spark, data_dir))
