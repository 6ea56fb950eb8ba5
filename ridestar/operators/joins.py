"""Join helpers.

A broadcast join avoids shuffling the large side, but only a side of known,
small size may be broadcast: a side that grows with the data would overflow
executor memory at scale.  ``broadcast_if_small`` checks the size first by
counting at most ``max_rows + 1`` rows, and otherwise leaves the choice to
Spark's planner (sort-merge join, revised by adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast without asking the planner.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
