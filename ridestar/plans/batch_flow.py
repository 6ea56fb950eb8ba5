"""The batch flow end to end: landed CSV exports to cleaned files, warehouse and report.

1. ``cleaning_step`` reads landed ride and driver CSV files by header name,
   cleans them and writes the cleaned CSV exports.
2. ``warehouse_step`` loads those exports into typed staging tables, builds
   the dimensions and the fact, validates every declared key and publishes
   the tables and the dashboard view only if all checks pass.
3. ``exploration_step`` joins the cleaned rides to their drivers and builds
   the exploratory report.

Each step reads what the previous one wrote, so they can run as separate
jobs on a schedule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridestar.plans import cleaning, exploration, incremental, warehouse
from ridestar.sources.landed import read_landed_csv, typed_drivers, typed_rides


@dataclass(frozen=True)
class CleanedFiles:
    """Folders of the cleaned CSV exports."""

    rides: str
    drivers: str


def cleaning_step(spark: SparkSession, rides_csv: str, drivers_csv: str, out_dir: str) -> CleanedFiles:
    """Cleans landed CSV files and writes ``<out_dir>/rides_df`` and ``<out_dir>/drivers_df``."""
    rides = cleaning.clean_rides(typed_rides(read_landed_csv(spark, rides_csv)))
    drivers = typed_drivers(read_landed_csv(spark, drivers_csv))
    files = CleanedFiles(rides=f"{out_dir}/rides_df", drivers=f"{out_dir}/drivers_df")
    cleaning.write_csv_export(rides, files.rides)
    cleaning.write_csv_export(drivers, files.drivers)
    return files


def warehouse_step(
    spark: SparkSession, files: CleanedFiles, rules: DataFrame, regions: DataFrame, root: str
) -> DataFrame:
    """Loads the cleaned files, then validates and publishes the warehouse under ``root``; returns the checks."""
    rides = incremental.load_staging(spark, files.rides, "rides")
    drivers = incremental.load_staging(spark, files.drivers, "drivers")
    star = warehouse.star_schema(rides, drivers, rules, regions)
    return incremental.build_star_schema(spark, star, root)


def exploration_step(spark: SparkSession, files: CleanedFiles) -> DataFrame:
    """The exploratory report over the cleaned files, enriched rows checkpointed once."""
    rides = cleaning.read_csv_export(spark, files.rides, cleaning.CLEAN_RIDES_SCHEMA)
    drivers = cleaning.read_csv_export(spark, files.drivers, cleaning.CLEAN_DRIVERS_SCHEMA)
    enriched = cleaning.enriched_rides(rides, drivers).checkpoint(eager=True)
    return exploration.eda_report(enriched)
