"""Dashboard panels over the warehouse, and reconciliations between its parts.

The panels read the wide view (or the fact) and aggregate exact decimals, so
money totals are to the cent.  The reconciliations check that the two
definitions of the ride measures agree and that the view neither loses nor
repeats fact rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.functions import dates, measures
from ridestar.operators.aggregates import count_true
from ridestar.operators.joins import broadcast_if_small
from ridestar.plans.warehouse import RIDE_MEASURE_COLUMNS, STAGED_DECIMAL


def monthly_revenue_by_region(view: DataFrame) -> DataFrame:
    """Rides, fare and promotion cost per calendar month and sales region (NULL region a group)."""
    agg = view.groupBy("year", "month", "region").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("fare").alias("total_fare"),
        F.sum("discount_amount").alias("total_discount"),
        F.count("fare").alias("_n_fare"),
    )
    return agg.select(
        "year",
        "month",
        "region",
        "n_rides",
        F.col("total_fare").cast("decimal(28,6)"),
        F.col("total_discount").cast("decimal(20,2)"),
        (F.col("total_fare").cast("double") / F.col("_n_fare")).alias("avg_fare"),
    )


def weekday_summary(view: DataFrame) -> DataFrame:
    """Rides, long rides, mean fare and mean speed per day of the week."""
    return view.groupBy("weekday_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("n_rides"),
        count_true(F.col("long_ride")).cast("bigint").alias("n_long_rides"),
        F.avg(F.col("fare").cast("double")).alias("avg_fare"),
        F.avg(F.col("speed_kmh").cast("double")).alias("avg_speed"),
    )


def weekly_rides(fact: DataFrame) -> DataFrame:
    """Rides and fare per ISO week, labelled by ISO week-numbering year."""
    dated = fact.where(F.col("date").isNotNull())
    return dated.groupBy(
        dates.iso_year(F.col("date")).cast("int").alias("iso_year"),
        dates.iso_week(F.col("date")).cast("int").alias("iso_week"),
    ).agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("fare").cast("decimal(28,6)").alias("total_fare"),
    )


def promo_share_by_city(view: DataFrame) -> DataFrame:
    """How each ride city's rides split across promotion types, with the exact discount total."""
    agg = view.groupBy("ride_city", "promo_type").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.sum("discount_amount").cast("decimal(20,2)").alias("total_discount"),
    )
    city_total = F.sum("n_rides").over(Window.partitionBy("ride_city"))
    return agg.select("ride_city", "promo_type", "n_rides", (F.col("n_rides") / city_total).alias("share"), "total_discount")


# Half a unit of the stored scale of each fact measure, plus a small float slack.
TOLERANCE = {"speed_kmh": 0.005 + 1e-9, "revenue_per_min": 0.00005 + 1e-9, "discount_amount": 0.005 + 1e-9}


def measure_reconciliation(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Compares the exploratory and warehouse forms of the four measures on every clean ride line.

    Both forms are computed on the same row, so no join by ride is needed;
    one aggregate pass counts, per measure, lines where both are NULL, where
    both agree within rounding, and where they disagree.
    """
    rule = broadcast_if_small(
        rules.select(
            F.col("promo_code").alias("_r_code"),
            F.col("promo_type").alias("_r_type"),
            F.col("discount_percent").alias("_r_percent"),
            F.col("discount_fixed_amount").alias("_r_fixed"),
        )
    )
    rows = clean.join(rule, F.col("promo_code") == F.col("_r_code"), "left")
    dec = {c: F.col(c).cast(STAGED_DECIMAL) for c in RIDE_MEASURE_COLUMNS}
    pairs = {
        "speed_kmh": (
            measures.speed_kmh(F.col("distance_km"), F.col("duration_min")),
            measures.fact_speed_kmh(dec["distance_km"], dec["duration_min"]).cast("double"),
        ),
        "revenue_per_min": (
            measures.revenue_per_min(F.col("fare"), F.col("duration_min")),
            measures.fact_revenue_per_min(dec["fare"], dec["duration_min"]).cast("double"),
        ),
        "long_ride": (
            measures.long_ride(F.col("distance_km")),
            measures.fact_long_ride(dec["distance_km"]),
        ),
        "discount_amount": (
            measures.discount_amount(F.col("promo_code"), F.col("fare")),
            measures.fact_discount_amount(dec["fare"], F.col("_r_type"), F.col("_r_percent"), F.col("_r_fixed")).cast(
                "double"
            ),
        ),
    }
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, (expl, fact) in pairs.items():
        both_null = expl.isNull() & fact.isNull()
        if name == "long_ride":
            agree = expl.isNotNull() & fact.isNotNull() & (expl == fact)
        else:
            agree = expl.isNotNull() & fact.isNotNull() & (F.abs(expl - fact) <= TOLERANCE[name])
        aggs += [F.count_if(both_null).alias(f"{name}__null"), F.count_if(agree).alias(f"{name}__agree")]
    counts = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"{name}__null").alias("n_both_null"),
            F.col(f"{name}__agree").alias("n_agree"),
            (F.col("n_rows") - F.col(f"{name}__null") - F.col(f"{name}__agree")).alias("n_disagree"),
        )
        for name in pairs
    ]
    return counts.select(F.inline(F.array(*entries))).select(
        "measure", *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_both_null", "n_agree", "n_disagree")]
    )


def view_fact_reconciliation(fact: DataFrame, drivers: DataFrame, view: DataFrame) -> DataFrame:
    """Fact rows, view rows, fact rows the view loses, and view rows added by repeated drivers.

    The view can only keep rides with a city, a promotion code, a date and a known driver.
    """
    known = drivers.select(F.col("driver_id").alias("_known")).distinct()
    keyed = fact.dropna(subset=["city", "promo_code", "date"])
    kept = keyed.join(known, F.col("driver_id") == F.col("_known"), "left_semi")
    tagged = (
        fact.select(F.lit("fact").alias("_src"))
        .unionByName(view.select(F.lit("view").alias("_src")))
        .unionByName(kept.select(F.lit("kept").alias("_src")))
    )
    counts = tagged.agg(
        F.count_if(F.col("_src") == "fact").alias("n_fact_rows"),
        F.count_if(F.col("_src") == "view").alias("n_view_rows"),
        F.count_if(F.col("_src") == "kept").alias("_n_kept"),
    )
    return counts.select(
        F.col("n_fact_rows").cast("bigint"),
        F.col("n_view_rows").cast("bigint"),
        (F.col("n_fact_rows") - F.col("_n_kept")).cast("bigint").alias("n_fact_rows_lost"),
        (F.col("n_view_rows") - F.col("_n_kept")).cast("bigint").alias("n_extra_view_rows"),
    )
