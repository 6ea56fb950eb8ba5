"""Rankings of summary tables and top-k selection.

Sorting in Spark is not stable, so every ordering here ends in explicit
tie-breakers and the rank is a column, never the row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def metric_ranking(summary: DataFrame, metrics: Sequence[str], key: str, ties: Sequence[Column]) -> DataFrame:
    """For each metric, every row of ``summary`` ranked by ascending value.

    Order: -Infinity first, +Infinity after the finite values, then NaN, then
    NULL; equal values fall back to ``ties``.  Returns ``metric, rank, key,
    value`` with value as double.  The summary is small (one row per city or
    code), so the per-metric window is cheap.
    """
    wide = summary.select(key, *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot([key], list(metrics), "metric", "value")
    order = Window.partitionBy("metric").orderBy(F.col("value").asc_nulls_last(), *ties)
    return long.select("metric", F.row_number().over(order).cast("int").alias("rank"), key, "value")


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its own best ``k`` rows, so nothing but ``k`` rows per task is shuffled.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def sort_desc(df: DataFrame, metric: str, ties: Sequence[str]) -> DataFrame:
    """``df`` largest ``metric`` first, NaN and NULL last, equal values in ``ties`` order.

    For small report tables (one row per city, code or driver record); the
    explicit tie-breakers make the order reproducible.
    """
    return df.orderBy(nan_last_desc(F.col(metric)), *[F.col(t).asc_nulls_last() for t in ties])


def nan_last_desc(col: Column) -> Column:
    """Descending order key that puts NaN together with NULL, last."""
    return F.when(~F.isnan(col), col).desc_nulls_last()
