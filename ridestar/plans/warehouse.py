"""Warehouse job: staging tables, four dimensions, the ride fact and the dashboard view.

Money and measures are exact decimals in the warehouse.  Staging turns each
double into the decimal of its shortest printed form, rounded half away
from zero to 6 places (``decimal(18,6)``); the fact's measures are computed
in decimal arithmetic and rounded half away from zero to their stored
scale.  Dimensions hold the distinct keys seen in the rides, decorated from
the small rule and geography tables.

Keys are declared, not enforced, so ``constraint_checks`` counts their
violations and ``build_star_schema`` publishes nothing unless all are zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.functions import dates, measures
from ridestar.functions.rules import COUNTRY
from ridestar.operators.joins import broadcast_if_small
from ridestar.operators.quality import (
    check_rows,
    foreign_key_violations,
    not_null_violations,
    primary_key_violations,
)
from ridestar.session import checkpoint_root

STAGED_DECIMAL = "decimal(18,6)"
RIDE_MEASURE_COLUMNS = ["distance_km", "duration_min", "fare", "rating"]
DRIVER_MEASURE_COLUMNS = ["age", "experience_years", "average_rating"]

# Measures that the fact adds to a staged ride.
FACT_MEASURES = ["speed_kmh", "revenue_per_min", "long_ride", "discount_amount"]
FACT_COLUMNS = [
    "ride_id", "driver_id", "city", "promo_code", "date", "distance_km", "duration_min", "fare", "rating", *FACT_MEASURES,
]

VIEW_NAME = "v_rides_analytics"

# Key columns of the rides: their own, then those that refer to a dimension.
RIDE_KEYS = ["ride_id", "driver_id", "city", "promo_code", "date"]
FACT_FOREIGN_KEYS = RIDE_KEYS[1:]

# Columns of the dashboard view in order, by the table that they come from.
VIEW_COLUMNS = (
    ("rides", ["ride_id", "driver_id"]),
    ("drivers", [
        "name AS driver_name", "age AS driver_age", "city AS driver_city", "experience_years",
        "average_rating AS driver_avg_rating", "active_status",
    ]),
    ("rides", ["city AS ride_city"]),
    ("dim_city", ["state", "country", "region"]),
    ("rides", ["promo_code"]),
    ("dim_promo", ["promo_type", "discount_percent", "discount_fixed_amount"]),
    ("rides", ["date"]),
    ("dim_date", ["day", "month", "month_name", "year", "quarter", "week_number", "weekday_name", "is_weekend"]),
    ("rides", [
        "distance_km", "duration_min", "fare", "rating AS ride_rating",
        "speed_kmh", "revenue_per_min", "long_ride", "discount_amount",
    ]),
)


def staged_rides(clean: DataFrame) -> DataFrame:
    """Clean rides with the four measures as ``decimal(18,6)``; nothing dropped."""
    return clean.withColumns({c: F.col(c).cast(STAGED_DECIMAL) for c in RIDE_MEASURE_COLUMNS})


def staged_drivers(drivers: DataFrame) -> DataFrame:
    """Typed drivers with age, experience and rating as ``decimal(18,6)``; nothing dropped."""
    return drivers.withColumns({c: F.col(c).cast(STAGED_DECIMAL) for c in DRIVER_MEASURE_COLUMNS})


def dim_drivers(staged: DataFrame) -> DataFrame:
    """Distinct staged driver rows over all seven columns; a restated driver keeps each version."""
    return staged.distinct()


def dim_city(rides: DataFrame, regions: DataFrame) -> DataFrame:
    """Each non-NULL ride city with state and region from ``regions`` (exact match), country constant."""
    cities = rides.select("city").where(F.col("city").isNotNull()).distinct()
    return with_geography(cities, regions).select("city", "state", "country", "region")


def with_geography(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Adds state, country and region of ``city``."""
    geo = broadcast_if_small(regions.select(F.col("city").alias("_g_city"), "state", "region"))
    found = rows.join(geo, F.col("city") == F.col("_g_city"), "left").drop("_g_city")
    return found.withColumn("country", F.lit(COUNTRY))


def dim_promo(rides: DataFrame, rules: DataFrame) -> DataFrame:
    """Each promotion code of the rides with its rule; a code without a rule gets NONE, 0 and 0."""
    return with_promo_rule(rides.select("promo_code").distinct(), rules)


def with_promo_rule(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds type, rate and fixed amount of ``promo_code``."""
    rule = broadcast_if_small(
        rules.select(
            F.col("promo_code").alias("_r_code"), "promo_type", "discount_percent", "discount_fixed_amount"
        )
    )
    found = rows.join(rule, F.col("promo_code") == F.col("_r_code"), "left").drop("_r_code")
    or_zero = lambda column, kind: F.coalesce(F.col(column).cast(kind), F.lit(0).cast(kind))
    return found.withColumns(
        {
            "promo_type": F.coalesce(F.col("promo_type"), F.lit("NONE")),
            "discount_percent": or_zero("discount_percent", "decimal(5,4)"),
            "discount_fixed_amount": or_zero("discount_fixed_amount", STAGED_DECIMAL),
        }
    )


def dim_date(rides: DataFrame) -> DataFrame:
    """Each non-NULL ride date with calendar attributes; not a gap-free calendar."""
    return with_calendar(rides.select("date").where(F.col("date").isNotNull()).distinct())


def with_calendar(rows: DataFrame) -> DataFrame:
    """Adds the calendar attributes of ``date``."""
    d = F.col("date")
    return rows.withColumns(
        {
            "day": F.dayofmonth(d).cast("smallint"),
            "month": F.month(d).cast("smallint"),
            "month_name": dates.month_abbrev(d),
            "year": F.year(d).cast("int"),
            "quarter": F.quarter(d).cast("smallint"),
            "week_number": dates.iso_week(d).cast("smallint"),
            "weekday_name": dates.weekday_abbrev(d),
            "is_weekend": dates.is_weekend(d),
        }
    )


def fact_rides(staged: DataFrame, rules: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every staged ride with the four stored measures; no filter and no de-duplication.

    The promotion rule is looked up by exact code in the broadcast rules
    table; a code without a rule gets a 0.00 discount.  ``keep`` names extra
    columns of ``staged`` to carry along after the declared ones.
    """
    rule = broadcast_if_small(
        rules.select(
            F.col("promo_code").alias("_r_code"),
            F.col("promo_type").alias("_r_type"),
            F.col("discount_percent").alias("_r_percent"),
            F.col("discount_fixed_amount").alias("_r_fixed"),
        )
    )
    joined = staged.join(rule, F.col("promo_code") == F.col("_r_code"), "left")
    return joined.select(
        "ride_id", "driver_id", "city", "promo_code", "date", *RIDE_MEASURE_COLUMNS,
        measures.fact_speed_kmh(F.col("distance_km"), F.col("duration_min")).alias("speed_kmh"),
        measures.fact_revenue_per_min(F.col("fare"), F.col("duration_min")).alias("revenue_per_min"),
        measures.fact_long_ride(F.col("distance_km")).alias("long_ride"),
        measures.fact_discount_amount(
            F.col("fare"), F.col("_r_type"), F.col("_r_percent"), F.col("_r_fixed")
        ).alias("discount_amount"),
        *keep,
    )


@dataclass
class StarSchema:
    """The five warehouse tables and the two staging tables they come from."""

    rides_df: DataFrame
    drivers_df: DataFrame
    drivers: DataFrame
    dim_city: DataFrame
    dim_promo: DataFrame
    dim_date: DataFrame
    rides: DataFrame
    ride_keys: DataFrame | None = None

    def keys(self) -> DataFrame:
        """The keys of the rides, see ``key_summary``."""
        if self.ride_keys is None:
            self.ride_keys = key_summary(self.rides_df)
        return self.ride_keys

    def tables(self) -> dict[str, DataFrame]:
        """Warehouse tables in write order: dimensions first, then the fact."""
        return {
            "drivers": self.drivers,
            "dim_city": self.dim_city,
            "dim_promo": self.dim_promo,
            "dim_date": self.dim_date,
            "rides": self.rides,
        }


def star_schema(clean_rides: DataFrame, typed_drivers: DataFrame, rules: DataFrame, regions: DataFrame) -> StarSchema:
    """Builds the staging tables, four dimensions and the fact.

    One scan of the rides stores a summary of their keys.  The city, promotion and
    date dimensions and all constraint checks come from it; everything else is lazy.
    """
    rides_df = staged_rides(clean_rides)
    drivers_df = staged_drivers(typed_drivers)
    keys = key_summary(rides_df)
    return StarSchema(
        rides_df=rides_df,
        drivers_df=drivers_df,
        drivers=dim_drivers(drivers_df),
        **ride_dimensions(keys, rules, regions),
        rides=fact_rides(rides_df, rules),
        ride_keys=keys,
    )


def ride_dimensions(keys: DataFrame, rules: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    """City, promotion and date dimension of the rides with these ``keys``."""
    of = lambda key: keys.where(F.col("key") == key)
    return {
        "dim_city": dim_city(of("city"), regions),
        "dim_promo": dim_promo(of("promo_code"), rules),
        "dim_date": dim_date(of("date")),
    }


def key_summary(rides: DataFrame) -> DataFrame:
    """The keys of staged or fact rides: ``key, driver_id, city, promo_code, date, n_rows, n_ids``.

    One row for each distinct driver, city, code and date, missing ones included, with the
    number of rides that carry it; and one row for all ride ids, with the number of distinct
    ones.  ``key`` names the column that a row is about.  One scan makes all of them, and the
    result, as small as the dimensions, is stored for the checks and dimensions that read it.
    """
    checkpoint_root(rides.sparkSession)
    grouped = rides.groupingSets([[F.col(k)] for k in RIDE_KEYS], *RIDE_KEYS)
    about = F.coalesce(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in RIDE_KEYS])
    counted = grouped.agg(about.alias("key"), F.count(F.lit(1)).alias("n"))
    summary = counted.groupBy("key", *FACT_FOREIGN_KEYS).agg(F.sum("n").alias("n_rows"), F.count("ride_id").alias("n_ids"))
    return summary.checkpoint(eager=True)


def rides_analytics_view(star: StarSchema) -> DataFrame:
    """The wide dashboard view over stored tables: each fact ride with its driver, city, promotion and date.

    Inner joins, so rides with a NULL or unknown driver, city or date are
    absent and a driver with two versions doubles the ride.
    """
    c = star.dim_city.withColumnRenamed("city", "_c_city")
    p = star.dim_promo.withColumnRenamed("promo_code", "_p_code")
    dd = star.dim_date.withColumnRenamed("date", "_d_date")
    described = (
        star.rides.join(c, F.col("city") == F.col("_c_city"))
        .join(p, F.col("promo_code") == F.col("_p_code"))
        .join(dd, F.col("date") == F.col("_d_date"))
    )
    return _with_drivers(described, star.drivers)


def unpublished_analytics_view(fact: DataFrame, drivers: DataFrame, rules: DataFrame, regions: DataFrame) -> DataFrame:
    """The same rows as ``rides_analytics_view`` before any dimension is stored.

    City, promotion and date dimensions would hold exactly the keys of these
    rides, so their attributes are looked up in the small source tables or
    computed in place: one scan of the rides, shuffled only to meet the drivers.
    """
    keyed = fact.where(F.col("city").isNotNull() & F.col("promo_code").isNotNull() & F.col("date").isNotNull())
    return _with_drivers(with_calendar(with_promo_rule(with_geography(keyed, regions), rules)), drivers)


def _with_drivers(described: DataFrame, drivers: DataFrame) -> DataFrame:
    d = drivers.select(
        F.col("driver_id").alias("_d_id"),
        F.col("name").alias("driver_name"),
        F.col("age").alias("driver_age"),
        F.col("city").alias("driver_city"),
        "experience_years",
        F.col("average_rating").alias("driver_avg_rating"),
        "active_status",
    )
    return described.join(d, F.col("driver_id") == F.col("_d_id")).select(
        "ride_id", "driver_id", "driver_name", "driver_age", "driver_city", "experience_years",
        "driver_avg_rating", "active_status",
        F.col("city").alias("ride_city"), "state", "country", "region",
        "promo_code", "promo_type", "discount_percent", "discount_fixed_amount",
        "date", "day", "month", "month_name", "year", "quarter", "week_number", "weekday_name", "is_weekend",
        "distance_km", "duration_min", "fare", F.col("rating").alias("ride_rating"),
        "speed_kmh", "revenue_per_min", "long_ride", "discount_amount",
    )


def analytics_view_sql(paths: Mapping[str, str]) -> str:
    """The same view as a query over stored tables, given their folders by name.

    Any Spark session can run it, or create a view from it, without this library.
    """
    columns = ", ".join(f"{table}.{column}" for table, names in VIEW_COLUMNS for column in names)
    source = lambda table: f"parquet.`{paths[table]}` AS {table}"
    keys = {"drivers": "driver_id", "dim_city": "city", "dim_promo": "promo_code", "dim_date": "date"}
    joins = " ".join(f"JOIN {source(table)} ON rides.{key} = {table}.{key}" for table, key in keys.items())
    return f"SELECT {columns} FROM {source('rides')} {joins}"


def register_analytics_view(view: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Publishes the wide view under ``name`` (replacing it) and returns it; queries inline it."""
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def primary_key_checks(star: StarSchema) -> DataFrame:
    """Seven rows ``table_name, column_name, n_violations``: rows minus distinct non-NULL keys.

    The fact holds the staged rides row for row with the same ``ride_id``, so
    one count answers both ride tables.
    """
    all_ids = star.keys().where("key = 'ride_id'")
    ride_ids = all_ids.agg(F.coalesce(F.sum(F.col("n_rows") - F.col("n_ids")), F.lit(0)).alias("n_violations"))
    checks = [
        ("drivers_df", "driver_id", primary_key_violations(star.drivers_df, "driver_id")),
        ("rides_df", "ride_id", ride_ids),
        ("drivers", "driver_id", primary_key_violations(star.drivers, "driver_id")),
        ("dim_city", "city", primary_key_violations(star.dim_city, "city")),
        ("dim_promo", "promo_code", primary_key_violations(star.dim_promo, "promo_code")),
        ("dim_date", "date", primary_key_violations(star.dim_date, "date")),
        ("rides", "ride_id", ride_ids),
    ]
    return check_rows([({"table_name": t, "column_name": c}, df) for t, c, df in checks])


def not_null_checks(rides_df: DataFrame, drivers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Six rows: staged driver id, driver name, and the fact's four foreign keys.

    The fact's key columns are the staged ride columns unchanged, so ``keys``, the
    summary of the staged keys, answers for both.
    """
    keys = key_summary(rides_df) if keys is None else keys
    missing = {
        c: keys.where((F.col("key") == c) & F.col(c).isNull()).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_violations"))
        for c in FACT_FOREIGN_KEYS
    }
    rows = [
        ("rides_df", "driver_id", missing["driver_id"]),
        ("drivers", "name", not_null_violations(drivers, "name")),
        *[("rides", c, missing[c]) for c in FACT_FOREIGN_KEYS],
    ]
    return check_rows([({"table_name": t, "column_name": c}, df) for t, c, df in rows])


def foreign_key_checks(star: StarSchema) -> DataFrame:
    """Four rows: non-NULL fact keys that match no dimension key.

    The summary of the keys has one row per key, so no anti join shuffles single rides.
    """
    dimensions = {"driver_id": star.drivers, "city": star.dim_city, "promo_code": star.dim_promo, "date": star.dim_date}
    used = lambda key: star.keys().where(F.col("key") == key)
    return check_rows(
        [
            ({"table_name": "rides", "column_name": c}, foreign_key_violations(used(c), c, dim, c, weight="n_rows"))
            for c, dim in dimensions.items()
        ]
    )


def constraint_checks(star: StarSchema) -> DataFrame:
    """All 17 declared constraints: ``table_name, check_name, column_name, n_violations``."""
    parts = [
        ("primary_key", primary_key_checks(star)),
        ("not_null", not_null_checks(star.rides_df, star.drivers, star.keys())),
        ("foreign_key", foreign_key_checks(star)),
    ]
    out = None
    for name, df in parts:
        tagged = df.select("table_name", F.lit(name).alias("check_name"), "column_name", "n_violations")
        out = tagged if out is None else out.unionByName(tagged)
    return out
