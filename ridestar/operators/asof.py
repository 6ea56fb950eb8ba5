"""As-of join: each row beside the version of a record that was current on its date.

Versions are reduced to the last one per key and day, and each gets the day on which the
next one replaces it.  The join is then an equi-join on the key with a range of days, and a
row matches at most one version, however often a record was restated.  A version loaded
after a row's date never touches the row.

The versions, a few per key, are the small side, and are stored before the join.  Where they
are not small enough to be broadcast, the join shuffles both sides by key, and adaptive
execution splits the partition of a key that holds a large share of the rows over several
tasks.  It could not if the versions were still being worked out between shuffle and join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestar.operators.latest import version
from ridestar.session import checkpoint_root


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, date: str, since: Column, order: Sequence[str]
) -> DataFrame:
    """``rows`` with ``record``: the version of ``key`` that was current on ``date``, or NULL.

    ``since`` is the day from which a version counts.  Of the versions of one day the one
    with the greatest ``order`` counts, as in ``latest_per_key``.
    """
    of_day = versions.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), since.alias("_from"))
    last = of_day.agg(F.max(version(versions, key, order)).alias("record"))
    following = F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
    current = (F.col(date) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(date) < F.col("_until")))
    checkpoint_root(rows.sparkSession)
    spans = last.withColumn("_until", following).checkpoint()
    return rows.join(spans, (F.col(key) == F.col("_key")) & current, "left").drop("_key", "_from", "_until")
