"""Current version per key.

Landed files restate rows: a ride comes back with a corrected fare, a driver
with a new status.  The current version of a key is the row with the latest
``order`` columns (for example ``loaded_at`` then ``source_file``).  Rows that
tie on those columns are ordered by all their other values, so the choice is
deterministic: the result depends neither on row order nor on how often the
same rows are merged.  This makes an upsert idempotent.

The selection is one grouped ``max`` over a struct led by the order
columns.  Rows are dealt by key first and compared where they arrive.  Comparing
them before that as well would sort every input part, which spills once a part
outgrows its task's memory, and saves little: versions of a key rarely lie together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version(df: DataFrame, key: str, order: Sequence[str]) -> Column:
    """A row's values but its key, as a struct that compares by age: the greatest is current."""
    return F.struct(*order, *[c for c in df.columns if c != key and c not in order])


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], wanted: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``key``: the row with the greatest ``order`` values.

    With ``wanted``, only these columns are returned, of the same rows.  Values are compared in
    the order of the columns, so those after the last one wanted are not even shuffled.
    """
    if wanted is not None:
        values = [c for c in df.columns if c != key and c not in order]
        last = max((values.index(c) for c in wanted if c in values), default=-1)
        return latest_per_key(df.select(key, *order, *values[: last + 1]), key, order).select(*wanted)
    best = df.repartition(key).groupBy(key).agg(F.max(version(df, key, order)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def merge_latest(current: DataFrame, incoming: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current``: the current version per key over both."""
    return latest_per_key(current.unionByName(incoming), key, order)
