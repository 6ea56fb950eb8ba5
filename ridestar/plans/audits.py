"""Audits over time: how driver records changed, and whether promotions move demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.functions.rules import NO_PROMO

RECORD_COLUMNS = ["name", "age", "city", "experience_years", "average_rating", "active_status"]
SNAPSHOT = ["driver_id", "loaded_at", "source_file"]


def driver_record_changes(lines: DataFrame) -> DataFrame:
    """Each driver snapshot that differs from the one before it, with old and new values.

    ``lines`` are typed driver lines with ``loaded_at`` and ``source_file``.  Lines equal in
    both are one snapshot; where they differ, the greatest values stand for it.  Lines
    without a driver id belong to no record and are left out.
    """
    record = F.struct(*RECORD_COLUMNS)
    snapshots = lines.where("driver_id IS NOT NULL").groupBy(*SNAPSHOT).agg(F.max(record).alias("new"))
    in_order = Window.partitionBy("driver_id").orderBy("loaded_at", "source_file")
    pairs = snapshots.withColumn("old", F.lag("new").over(in_order)).where("old IS NOT NULL")
    changed = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in RECORD_COLUMNS]
    return pairs.select(
        *SNAPSHOT,
        F.array_compact(F.array(*changed)).alias("changed_columns"),
        "new.*",
        *[F.col(f"old.{c}").alias(f"prev_{c}") for c in RECORD_COLUMNS],
    ).where(F.size("changed_columns") > 0)


def promo_uplift_by_month(rides: DataFrame) -> DataFrame:
    """Per month and promotion code: rides and mean fare with the code, and of all other rides.

    ``rides`` holds one clean row per ride.  Every code gets a row in every month that
    has dated rides.  Rides are aggregated per month and code before anything is joined;
    the months are few (one per calendar month), so each code carries their list.
    """
    fare = F.col("fare").try_cast("decimal(18,6)")  # exact, so that parts can be taken off a sum
    used = (
        rides.where("date IS NOT NULL")
        .groupBy(F.trunc("date", "month").alias("month"), "promo_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(fare).alias("fares"), F.count(fare).alias("n_fares"))
    )
    months = used.groupBy("month").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "fares", "n_fares")])
    every = F.array_agg(F.struct("month", "all_n", "all_fares", "all_n_fares")).alias("months")
    codes = used.where(F.col("promo_code") != NO_PROMO).select("promo_code").distinct().withColumn("one", F.lit(1))
    rows = codes.join(F.broadcast(months.groupBy(F.lit(1).alias("one")).agg(every)), "one")
    rows = rows.select("promo_code", F.inline("months")).join(used, ["month", "promo_code"], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    others = F.col("all_n_fares") - zero("n_fares")
    return rows.select(
        "month",
        "promo_code",
        zero("n").cast("bigint").alias("n_with"),
        (F.col("all_n") - zero("n")).cast("bigint").alias("n_without"),
        F.try_divide(F.col("fares").cast("double"), "n_fares").alias("avg_fare_with"),
        F.try_divide((zero("all_fares") - zero("fares")).cast("double"), others).alias("avg_fare_without"),
    )
