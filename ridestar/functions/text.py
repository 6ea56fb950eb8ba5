"""Text and number cleaning applied when landed values are typed."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markers a landed text field uses for "no value", after trimming.
MISSING_TEXT = ("", "NA")

# White space stripped from both ends of landed text: space, tab, line feed,
# carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space; inner spaces stay."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_text(col: Column) -> Column:
    """Trimmed text, with empty text and the exact text ``NA`` as NULL."""
    trimmed = trim_space(col)
    return F.when(~trimmed.isin(*MISSING_TEXT), trimmed)


def snake_case(name: str) -> str:
    """A column name in snake_case: ``Ride_ID`` -> ``ride_id``, ``Distance (km)`` -> ``distance_km``."""
    spaced = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    spaced = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", spaced)
    return re.sub(r"[^0-9a-zA-Z]+", "_", spaced).strip("_").lower() or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """``df`` with snake_case column names; a name that repeats gets ``_2``, ``_3``, ... in order."""
    seen: dict[str, int] = {}
    names = []
    for col in df.columns:
        base = snake_case(col)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def nan_to_null(col: Column) -> Column:
    """The number itself, with NaN turned into NULL."""
    return F.nanvl(col, F.lit(None).cast("double"))


def is_finite(col: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
