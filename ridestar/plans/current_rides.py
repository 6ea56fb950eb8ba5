"""Reports over current rides: one row per ride, its latest landed line.

``current`` rides are clean rides with ``source_file`` and ``loaded_at``, as an upsert keeps
them.  Reports on history start from all landed lines instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.functions import dates
from ridestar.operators.asof import as_of_join
from ridestar.operators.joins import broadcast_if_small
from ridestar.operators.latest import latest_per_key, version
from ridestar.operators.quantiles import order_statistics
from ridestar.plans import warehouse
from ridestar.plans.incremental import LATEST_ORDER

# Values further than this many interquartile ranges from the quartiles are unusual.
FENCE_RANGES = 1.5


def with_driver_as_of(current: DataFrame, driver_lines: DataFrame) -> DataFrame:
    """Each current ride with its driver's record as it stood on the ride's date.

    ``driver_lines`` are typed driver lines with ``source_file`` and ``loaded_at``; a line
    counts from its load date (UTC).  A ride without date, driver or earlier line keeps NULLs.
    """
    since = dates.utc_date(F.col("loaded_at"))
    joined = as_of_join(current.withColumnRenamed("city", "city_ride"), driver_lines, "driver_id", "date", since, LATEST_ORDER)
    record = lambda name: F.col(f"record.{name}")
    return joined.select(
        "ride_id", "driver_id", "city_ride", "date", "distance_km", "duration_min", "fare", "rating", "promo_code",
        record("name"), record("age"), record("city").alias("city_driver"), record("experience_years"),
        record("average_rating"), record("active_status"), record("loaded_at").alias("record_loaded_at"),
    )


def revenue_at_month_close(lines: DataFrame) -> DataFrame:
    """Rides and revenue per ride month as known at the end of each month in which lines were loaded.

    A line is current from the month it was loaded in until the month of the next line of its
    ride.  It adds its ride and fare to the books in the first month and takes them out in the
    second, so no ride is repeated per month, and the books of a month are the sum of all
    changes up to it.  After the first aggregation there is one row per pair of months.
    """
    loaded = F.trunc(dates.utc_date(F.col("loaded_at")), "month")
    history = Window.partitionBy("ride_id").orderBy(version(lines, "ride_id", LATEST_ORDER))
    spans = lines.select(
        loaded.alias("first"),
        F.lead(loaded).over(history).alias("replaced"),
        F.trunc("date", "month").alias("ride_month"),
        F.col("fare").cast(warehouse.STAGED_DECIMAL).alias("fare"),
    ).where("replaced IS NULL OR replaced > first")
    moves = F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign"))
    )
    moved = spans.select("ride_month", "fare", F.inline(moves)).where("month IS NOT NULL")
    changes = moved.groupBy("month", "ride_month").agg(
        F.sum("sign").alias("rides"),
        F.sum(F.col("sign") * F.col("fare")).alias("fares"),
        F.sum(F.when(F.col("fare").isNotNull(), F.col("sign"))).alias("n_fares"),
    )
    # From here on tables are as small as the calendar.
    by_month = Window.partitionBy("ride_month").orderBy("month")
    books = changes.select(
        "ride_month",
        F.col("month").alias("since"),
        F.lead("month").over(by_month).alias("until"),
        *[F.sum(c).over(by_month).alias(c) for c in ("rides", "fares", "n_fares")],
    )
    closes = changes.select(F.col("month").alias("closing_month")).distinct()
    open_then = (F.col("closing_month") >= F.col("since")) & (F.col("until").isNull() | (F.col("closing_month") < F.col("until")))
    return books.where("rides > 0").join(F.broadcast(closes), open_then).select(
        "closing_month",
        "ride_month",
        F.col("rides").cast("bigint").alias("n_rides"),
        F.when(F.col("n_fares") > 0, F.col("fares")).cast("decimal(28,6)").alias("total_fare"),
    )


def unusual_rides(fact: DataFrame, measures: tuple[str, ...] = ("speed_kmh", "revenue_per_min")) -> DataFrame:
    """Rides whose measures lie beyond the fences of their city, with the fences.

    ``fact`` holds current rides with their stored measures and is read several times.  The
    fences lie ``FENCE_RANGES`` interquartile ranges outside the quartiles, in exact decimals; a
    value on a fence is usual.
    """
    values = fact.select("ride_id", "city", *[F.col(m).cast("decimal(12,4)").alias(m) for m in measures])
    long = values.unpivot(["ride_id", "city"], list(measures), "measure", "value").where("value IS NOT NULL")
    ranks = order_statistics(long, ["city", "measure"], "value", (0.25, 0.75))
    exact = lambda name, kind="decimal(12,4)": F.col(name).cast(kind)
    quartile = exact("low") + exact("share", "decimal(3,2)") * (exact("high") - exact("low"))
    of = lambda p: F.max(F.when(F.col("p") == p, quartile.cast("decimal(18,6)")))
    quartiles = ranks.groupBy("city", "measure").agg(of(0.25).alias("q1"), of(0.75).alias("q3"))
    reach = F.lit(FENCE_RANGES).cast("decimal(2,1)") * (F.col("q3") - F.col("q1"))
    fences = quartiles.select(
        F.col("city").alias("_city"),
        F.col("measure").alias("_measure"),
        (F.col("q1") - reach).cast("decimal(20,7)").alias("lower_fence"),
        (F.col("q3") + reach).cast("decimal(20,7)").alias("upper_fence"),
    )
    of_city = F.col("city").eqNullSafe(F.col("_city")) & (F.col("measure") == F.col("_measure"))
    beyond = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return long.join(broadcast_if_small(fences), of_city & beyond).select("ride_id", "city", "measure", "value", "lower_fence", "upper_fence")


def driver_retention(current: DataFrame) -> DataFrame:
    """Of the drivers who started in a month, how many still drive in each later month.

    Rides are reduced to distinct pairs of driver and month before anything else.
    """
    ridden = current.where("driver_id IS NOT NULL AND date IS NOT NULL")
    active = ridden.select("driver_id", F.trunc("date", "month").alias("month")).distinct()
    started = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("driver_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = started.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select("cohort_month", "months_since", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def demand_by_hour(current: DataFrame, start_lines: DataFrame) -> DataFrame:
    """Current rides and mean fare per ride city, weekday and hour of the day.

    ``start_lines`` are landed start times (``ride_id, start_time, source_file, loaded_at``).
    Only a ride's latest line counts, valid or not.  Both tables are reduced to one row per
    ride by the same key, so they meet without another shuffle.
    """
    starts = latest_per_key(start_lines, "ride_id", LATEST_ORDER).select("ride_id", dates.clock_hour(F.col("start_time")).alias("hour"))
    rides = current.select("ride_id", "city", dates.weekday_abbrev(F.col("date")).alias("weekday_name"), "fare")
    return (
        rides.join(starts, "ride_id", "left")
        .groupBy("city", "weekday_name", "hour")
        .agg(F.count(F.lit(1)).alias("n_rides"), F.avg("fare").alias("avg_fare"))
    )
