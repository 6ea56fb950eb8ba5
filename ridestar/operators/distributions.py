"""Distributions and trends: the numbers behind histograms and scatter plots.

``histogram`` returns ``(bin, lower, upper, n)`` with empty bins included;
``linear_trend`` the least-squares line ``(n, slope, intercept, x_min, x_max,
y_at_min, y_at_max)``; ``scatter_points`` the distinct points with a count.
All take an optional list of group columns and keep a NULL group as a group.

Bin membership is decided in exact decimal arithmetic: a double estimate of
the bin is corrected by at most one using exact comparisons against the bin
edges, so values that sit exactly on an edge land in the right bin.  The
decimal comparison runs only for values whose estimate lies within 1e-6 of
an edge; every other row stays on plain double arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.functions.text import is_finite

# Exact type for bin arithmetic: values up to 1e14 with 10 decimals.
EXACT = "decimal(24,10)"


def _exact(col: Column) -> Column:
    return col.try_cast(EXACT)


def exact_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``x`` among ``bins`` bins of width ``(hi - lo) / (bins - 1)`` centred on ``lo`` .. ``hi``.

    Bin ``i`` holds ``lo + (i - 0.5)w < x <= lo + (i + 0.5)w``.  With
    ``t = 2(bins - 1)(x - lo)`` and ``r = hi - lo`` that is
    ``(2i - 1)r < t <= (2i + 1)r``, checked exactly in decimals.
    """
    width = (hi - lo) / (bins - 1)
    position = (x - lo) / width - 0.5
    estimate = F.least(F.greatest(F.ceil(position), F.lit(0)), F.lit(bins - 1)).cast("int")
    near_edge = F.abs(position - F.round(position)) < 1e-6
    r = _exact(hi) - _exact(lo)
    t = (_exact(x) - _exact(lo)) * F.lit(2 * (bins - 1)).cast("decimal(6,0)")
    edge_above = (estimate * 2 + 1).cast("decimal(8,0)") * r
    edge_below = (estimate * 2 - 1).cast("decimal(8,0)") * r
    corrected = (
        F.when(~near_edge, estimate)
        .when(t.isNull() | r.isNull(), estimate)
        .when(t > edge_above, estimate + 1)
        .when(t <= edge_below, estimate - 1)
        .otherwise(estimate)
    )
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(corrected, F.lit(0)), F.lit(bins - 1)))


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of ``value`` in ``bins`` bins, per group of ``by``.

    Bin 0 is centred on the group's minimum and the last bin on its maximum,
    width ``(max - min) / (bins - 1)``; bins close on the right.  NULL, NaN
    and infinite values are dropped.  A group whose values are all equal
    gets one bin; a group with no kept value gets no rows.

    Rows are first reduced to distinct values with their counts, so a group
    that holds most rows is no larger than its number of different values.
    """
    by = list(by)
    values = (
        df.select(*by, F.col(value).cast("double").alias("_x"))
        .where(is_finite(F.col("_x")))
        .groupBy(*by, "_x")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stats = values.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.sum("_n").alias("_c")).where("_c > 0")
    if by:
        cond = F.lit(True)
        for k in by:
            cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        binned = values.join(stats.withColumnsRenamed({k: f"_s_{k}" for k in by}), cond)
    else:
        binned = values.withColumns({edge: stats.select(edge).scalar() for edge in ("_lo", "_hi")})
    counted = (
        binned.withColumn("bin", exact_bin(F.col("_x"), F.col("_lo"), F.col("_hi"), bins))
        .groupBy(*by, "bin")
        .agg(F.sum("_n").alias("n"))
    )
    last = F.when(F.col("_hi") == F.col("_lo"), 0).otherwise(bins - 1)
    grid = stats.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), last)).alias("bin"))
    counted = counted.withColumnsRenamed({k: f"_c_{k}" for k in [*by, "bin"]})
    cond = F.col("bin") == F.col("_c_bin")
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    width = (F.col("_hi") - F.col("_lo")) / (bins - 1)
    same = F.col("_hi") == F.col("_lo")
    return grid.join(counted, cond, "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        F.when(same, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 0.5) * width).alias("lower"),
        F.when(same, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") + 0.5) * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x``, per group of ``by``.

    Points where either coordinate is NULL, NaN or infinite are dropped.
    With fewer than two distinct x the line is undefined: slope, intercept
    and both end values are NULL.  A group with no point has ``n`` 0.
    """
    by = list(by)
    ok = is_finite(F.col(x)) & is_finite(F.col(y))
    px = F.when(ok, F.col(x).cast("double"))
    py = F.when(ok, F.col(y).cast("double"))
    fit = df.groupBy(*by).agg(
        F.count(px).alias("n"),
        F.regr_slope(py, px).alias("_slope"),
        F.regr_intercept(py, px).alias("_intercept"),
        F.min(px).alias("x_min"),
        F.max(px).alias("x_max"),
    )
    defined = F.col("x_max") > F.col("x_min")
    slope = F.when(defined, F.col("_slope"))
    intercept = F.when(defined, F.col("_intercept"))
    return fit.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        "x_min",
        "x_max",
        (intercept + slope * F.col("x_min")).alias("y_at_min"),
        (intercept + slope * F.col("x_max")).alias("y_at_max"),
    )


def scatter_points(df: DataFrame, x: str, y: str, by: Sequence[str] = (), count_name: str = "n_points") -> DataFrame:
    """Distinct finite ``(by..., x, y)`` points with how many rows fall on each."""
    ok = is_finite(F.col(x)) & is_finite(F.col(y))
    return df.where(ok).groupBy(*by, x, y).agg(F.count(F.lit(1)).alias(count_name))
