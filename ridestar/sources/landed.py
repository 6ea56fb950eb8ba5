"""Landed ride and driver files, and their typed reading.

Rides and drivers land as daily exports.  Every job sees them through the
same *typed* reading: columns are bound by header name (never by position),
ids become 64-bit integers and measures doubles, NaN becomes NULL, and text
is trimmed with empty text and ``NA`` turned into NULL.  The reading works on
Parquet tables, whose columns are already typed, and on raw CSV files, whose
columns are all text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestar.functions.text import clean_names, clean_text, nan_to_null, snake_case


@dataclass(frozen=True)
class Field:
    """A declared column: its landed header, its clean name and its type."""

    header: str
    name: str
    dtype: str


# Declared columns of a landed ride line, in export order.
RIDE_FIELDS = (
    Field("Ride_ID", "ride_id", "bigint"),
    Field("Driver_ID", "driver_id", "bigint"),
    Field("City", "city", "string"),
    Field("Date", "date", "string"),
    Field("Distance_km", "distance_km", "double"),
    Field("Duration_min", "duration_min", "double"),
    Field("Fare", "fare", "double"),
    Field("Rating", "rating", "double"),
    Field("Promo_Code", "promo_code", "string"),
)

# Declared columns of a landed driver line, in export order.
DRIVER_FIELDS = (
    Field("Driver_ID", "driver_id", "bigint"),
    Field("Name", "name", "string"),
    Field("Age", "age", "double"),
    Field("City", "city", "string"),
    Field("Experience_Years", "experience_years", "double"),
    Field("Average_Rating", "average_rating", "double"),
    Field("Active_Status", "active_status", "string"),
)

# Declared columns of a landed start-time line, in export order.
START_FIELDS = (
    Field("Ride_ID", "ride_id", "bigint"),
    Field("Start_Time", "start_time", "string"),
)

# Columns the loader adds to every landed line.
LINEAGE_FIELDS = (
    Field("source_file", "source_file", "string"),
    Field("loaded_at", "loaded_at", "timestamp"),
)


def landed_schema(fields: Sequence[Field], with_lineage: bool = True) -> T.StructType:
    """Spark schema of a landed table, as stored in Parquet."""
    cols = list(fields) + (list(LINEAGE_FIELDS) if with_lineage else [])
    return T.StructType([T.StructField(f.header, T._parse_datatype_string(f.dtype)) for f in cols])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def typed_column(df: DataFrame, field: Field) -> Column:
    """One declared column of ``df``, which has clean names, typed and cleaned."""
    src = F.col(field.name)
    if field.dtype == "string":
        value = clean_text(src.cast("string"))
    else:
        if isinstance(df.schema[field.name].dataType, T.StringType):
            value = clean_text(src).try_cast(field.dtype)
        else:
            value = src.cast(field.dtype)
        if field.dtype == "double":
            value = nan_to_null(value)
    return value.alias(field.name)


def typed(df: DataFrame, fields: Sequence[Field], keep: Sequence[str | tuple[str, str]] = ()) -> DataFrame:
    """The typed reading of a landed table.

    Headers are compared by their clean names, so ``Ride_ID``, ``RideID`` and ``ride id``
    are one.  ``keep`` passes extra landed columns through unchanged: a name, or a
    ``(landed name, new name)`` pair to keep a raw copy of a declared column.
    """
    named = clean_names(df)
    pairs = [k if isinstance(k, tuple) else (k, k) for k in keep]
    missing = {f.header for f in fields if f.name not in named.columns} | {k for k, _ in pairs if snake_case(k) not in named.columns}
    if missing:
        raise ValueError(f"landed data has no column {', '.join(sorted(missing))}; it has {df.columns}")
    extras = [F.col(snake_case(source)).alias(name) for source, name in pairs]
    return named.select(*[typed_column(named, f) for f in fields], *extras)


def typed_rides(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed ride lines: ``ride_id, driver_id, city, date`` (still text), measures, ``promo_code``."""
    return typed(landed, RIDE_FIELDS, keep)


def typed_drivers(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed driver lines: ``driver_id, name, age, city, experience_years, average_rating, active_status``."""
    return typed(landed, DRIVER_FIELDS, keep)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed CSV export read as text, quotes doubled RFC-style, header kept as names.

    Pass the result to ``typed_rides`` or ``typed_drivers``; they bind the
    columns by name, so the column order of the file does not matter.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_rides_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed ride CSV files under ``path`` in the typed reading."""
    return typed_rides(read_landed_csv(spark, path))


def read_drivers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed driver CSV files under ``path`` in the typed reading."""
    return typed_drivers(read_landed_csv(spark, path))


__all__ = [
    "DRIVER_FIELDS",
    "RIDE_FIELDS",
    "START_FIELDS",
    "Field",
    "landed_schema",
    "read_drivers_csv",
    "read_rides_csv",
    "read_landed_csv",
    "read_table",
    "typed",
    "typed_drivers",
    "typed_rides",
]
