"""Calendar expressions: parsing ride dates and naming their parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestar.functions.text import trim_space

# A ride date as landed: month and day of one or two digits, a four-digit year.
RIDE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_ride_date(text: Column) -> Column:
    """Month/day/year text to a date; anything else, or an impossible day, is NULL.

    The pattern rejects ISO dates, two-digit years and trailing text; the
    strict parser then rejects dates that do not exist, such as 2/30/2024.
    """
    return F.when(text.rlike(RIDE_DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))


# A local clock time: one or two digits of an hour up to 23, a colon, and two digits of a minute.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"


def clock_hour(text: Column) -> Column:
    """Hour of a 24-hour clock time such as ``7:05``; anything else is NULL."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(CLOCK_PATTERN), F.split_part(trimmed, F.lit(":"), F.lit(1)).cast("int"))


def utc_date(time: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def weekday_abbrev(d: Column) -> Column:
    """English three-letter day name, ``Mon`` to ``Sun``."""
    return F.date_format(d, "EEE")


def month_abbrev(d: Column) -> Column:
    """English three-letter month name, ``Jan`` to ``Dec``."""
    return F.date_format(d, "MMM")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), d)


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)
