"""Quantiles of one value column per group, exact or approximate.

Exact quantiles use linear interpolation between order statistics: for the
sorted non-missing values ``x1..xn`` of a group, quantile ``p`` sits at
position ``1 + (n - 1)p``.  Finding order statistics needs global ranks, and
a group here can be a whole column of a very large table, so no group may be
sorted in one task.  Nor need all values be sorted.  A quantile sketch, built
where the values lie, gives a narrow interval around each wanted order statistic.
Values between the intervals move to the next interval's edge, which leaves the
wanted order statistics where they are and few distinct values to rank.  The
operator then works as a distributed prefix sum:

1. collapse repeated values into ``(value, weight)`` (map-side combined);
2. range-partition those by ``(group, value)`` and write them to the
   checkpoint folder, which fixes the partitioning for the next steps;
3. sum each partition's weights per group (a table of partitions x groups),
   and turn those sums into per-partition offsets;
4. add a running sum within each partition, plus its offset, to get each
   value's global rank interval, and pick the values at the wanted ranks
   with an equi-join on the group against the small table of targets.

The approximate variant uses Spark's ``percentile_approx`` sketch, whose
memory per group is bounded by its accuracy, for inputs too large to rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestar.session import checkpoint_root

# Rank error of the approximate sketch is about 1 / APPROX_ACCURACY of the count.
APPROX_ACCURACY = 10_000

# Half the width of an interval around a wanted order statistic, as a share of all values: four
# times the sketch's error.  Groups of fewer values than SMALL_GROUP are ranked as they are.
INTERVAL = 4 / APPROX_ACCURACY
SMALL_GROUP = 100_000


def _range_parts(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def _prefixed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """``df`` with ``cols`` renamed to ``<prefix>_<col>``, so a join against it is unambiguous."""
    return df.withColumnsRenamed({c: f"{prefix}_{c}" for c in cols})


def _on(cols: Sequence[str], prefix: str):
    """Null-safe equality of ``cols`` with their prefixed copies, then the copies are dropped by select."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}_{c}"))
    return cond


def _near_wanted(values: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``values`` (``keys``, ``_v``) with those between the intervals of ``probs`` moved to an interval's edge.

    The move keeps the order of values and does not touch those inside the intervals, so
    the order statistics there stay the same.
    """
    edges = [min(max(p + side, 0.0), 1.0) for p in sorted(probs) for side in (-INTERVAL, INTERVAL)]
    sketch = F.when(F.count(F.lit(1)) >= SMALL_GROUP, F.percentile_approx("_v", edges, APPROX_ACCURACY))
    sketches = values.groupBy(*keys).agg(sketch.alias("_edges")).where(F.col("_edges").isNotNull())
    intervals = F.broadcast(_prefixed(sketches, keys, "_i"))  # at most one per SMALL_GROUP values
    v, edge = F.col("_v"), lambda k: F.element_at("_edges", k + 1)
    moved = F.when(F.col("_edges").isNull(), v)
    for k in range(0, len(edges), 2):
        if edges[k] > 0:
            moved = moved.when(v < edge(k), edge(max(k - 1, 0)))
        moved = moved.when(v <= edge(k + 1), v) if edges[k + 1] < 1 else moved.when(F.lit(True), v)
    return values.join(intervals, _on(keys, "_i"), "left").select(*keys, moved.otherwise(edge(len(edges) - 1)).alias("_v"))


def order_statistics(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """The values that exact quantiles lie between: ``keys..., p, n, low, high, share``.

    Quantile ``p`` of the ``n`` non-missing values of a group is ``low + share * (high - low)``.
    Groups without any have no row.  ``df`` is read twice.
    """
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    v = F.col(value)
    values = df.select(*[F.col(k) for k in keys], v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    freq = _near_wanted(values, keys, probs).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w"))
    ranged = (
        freq.repartitionByRange(_range_parts(df), *[F.col(k).asc_nulls_last() for k in keys], F.col("_v"))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    totals = ranged.groupBy("_part", *keys).agg(F.sum("_w").alias("_pw"))
    before = Window.partitionBy(*keys).orderBy("_part")
    offsets = totals.select(
        "_part", *keys, (F.sum("_pw").over(before) - F.col("_pw")).alias("_offset")
    )
    counts = totals.groupBy(*keys).agg(F.sum("_pw").alias("n"))

    running = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("_w").over(running))
    offsets = _prefixed(offsets, ["_part", *keys], "_o")
    ranked = local.join(offsets, _on(["_part", *keys], "_o")).select(
        *keys,
        "_v",
        (F.col("_offset") + F.col("_cum") - F.col("_w")).alias("_start"),
        (F.col("_offset") + F.col("_cum")).alias("_end"),
    )

    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        counts.select(*keys, "n", F.explode(prob_array).alias("p"))
        .withColumn("_pos", F.lit(1.0) + (F.col("n") - 1).cast("double") * F.col("p"))
        .withColumn("_lo", F.floor("_pos"))
        .withColumn("_hi", F.ceil("_pos"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
        .select(*keys, "n", "p", "_frac", F.explode(F.array(
            F.struct(F.lit("lo").alias("_side"), F.col("_lo").alias("_rank")),
            F.struct(F.lit("hi").alias("_side"), F.col("_hi").alias("_rank")),
        )).alias("_t"))
        .select(*keys, "n", "p", "_frac", "_t._side", "_t._rank")
    )
    targets = _prefixed(targets, keys, "_t")
    cond = _on(keys, "_t") & (F.col("_start") < F.col("_rank")) & (F.col("_rank") <= F.col("_end"))
    picked = ranked.join(targets, cond).select(*keys, "n", "p", "_frac", "_side", "_v")
    lo = F.max(F.when(F.col("_side") == "lo", F.col("_v")))
    hi = F.max(F.when(F.col("_side") == "hi", F.col("_v")))
    result = picked.groupBy(*keys, "n", "p").agg(lo.alias("low"), hi.alias("high"), F.first("_frac").alias("share"))
    # Groups x probabilities rows: saved once so callers that read it twice do not rank again.
    return result.select(*keys, "p", "n", "low", "high", "share").checkpoint(eager=True)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns ``keys..., p, n, quantile`` with one row per group that has at
    least one non-missing value and per probability.  NULL and NaN values are
    ignored.
    """
    between = F.col("low") + F.col("share") * (F.col("high") - F.col("low"))
    quantile = F.when(F.col("share") == 0, F.col("low")).otherwise(between)
    return order_statistics(df, keys, value, probs).select(*keys, "p", "n", quantile.alias("quantile"))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Approximate quantiles per group: ``keys..., p, quantile``; each is a value of the data."""
    v = F.col(value).cast("double")
    kept = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    sketch = kept.groupBy(*keys).agg(
        F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q")
    )
    return sketch.select(
        *keys,
        F.posexplode(F.col("_q")).alias("_i", "quantile"),
    ).select(*keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "quantile")
