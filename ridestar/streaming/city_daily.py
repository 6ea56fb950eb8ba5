"""Continuously maintained rides and fare per ride city and ride date.

The totals equal a batch aggregate over the current version of every ride,
but are maintained from changes: for each micro-batch the current-rides
table is upserted, and rides contribute their old version with sign -1 and
their new version with sign +1 to the sums per (city, date).  A correction
therefore moves its ride's old values out and new values in, whatever the
delay of the line.

Both tables are ``VersionedTable`` stores whose commits record the batch: its id
and that of the streaming query, which changes when progress is lost and ids start
again.  A batch that is read anew finds its rides unchanged and adds nothing.
If a run stops after the rides commit but before the totals commit, the
replayed batch finds the rides already applied.  The old versions come from
the previous, still readable, rides version, so the totals are fixed exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.plans.incremental import LATEST_ORDER, ride_lines
from ridestar.streaming.ride_ingest import landed_ride_stream
from ridestar.sources.table_store import VersionedTable

GROUP = ["city", "date"]
INFINITE = float("inf")

# Sums that are kept per group, and their types.  Infinite fares are counted apart, so that a
# correction can take them out again.
SUMS = {"n_rides": "bigint", "n_fares": "bigint", "fare_sum": "decimal(38,6)", "n_above": "bigint", "n_below": "bigint"}


def _of_ride() -> dict[str, Column]:
    """What one ride adds to each sum."""
    fare = F.col("fare")
    return {
        "n_rides": F.lit(1),
        "n_fares": fare.isNotNull().cast("int"),
        "fare_sum": F.coalesce(fare.try_cast("decimal(28,6)"), F.lit(0)),
        "n_above": fare.eqNullSafe(INFINITE).cast("int"),
        "n_below": fare.eqNullSafe(-INFINITE).cast("int"),
    }


def group_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Change of each sum per (city, date) between two versions of the current rides.

    Every ride leaves its group as it was and enters one as it is, so unchanged rides cancel
    out.  Both versions are summed where they lie; no ride is looked up by its id.
    """
    signed = [(after, 1)] if before is None else [(after, 1), (before, -1)]
    parts = [rides.select(*GROUP, *[(F.lit(sign) * value).alias(name) for name, value in _of_ride().items()]) for rides, sign in signed]
    return _summed(reduce(DataFrame.unionByName, parts))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])


def add_changes(totals: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Totals with the changes added; groups left with no ride disappear."""
    rows = changes if totals is None else totals.unionByName(changes)
    return _summed(rows).where(F.col("n_rides") != 0)


def batch_meta(batch: DataFrame, batch_id: int) -> dict:
    """What commits record of a micro-batch: its id, and that of its streaming query if there is one."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return {"batch_id": batch_id, "query": query}


def is_recorded(table: VersionedTable, meta: dict) -> bool:
    """Whether the table's last commit is that of this batch."""
    record = table.current()
    return record is not None and all(record["meta"].get(k) == v for k, v in meta.items())


def apply_batch(rides: VersionedTable, totals: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Applies one micro-batch to the current rides and to the totals, each exactly once."""
    meta = batch_meta(batch, batch_id)
    if is_recorded(totals, meta):
        return
    if not is_recorded(rides, meta):
        rides.upsert_latest(ride_lines(batch), "ride_id", LATEST_ORDER, meta=meta)
    version = rides.current()["version"]
    changes = group_changes(rides.read(version=version - 1), rides.read(version=version))
    totals.commit(add_changes(totals.read(), changes), meta=meta)


def city_daily_totals(totals: VersionedTable) -> DataFrame:
    """The maintained totals as ``city, date, n_rides, total_fare``."""
    infinite = F.when(F.col("n_above") > 0, F.lit(INFINITE)).otherwise(0.0) + F.when(F.col("n_below") > 0, F.lit(-INFINITE)).otherwise(0.0)
    total = F.when(F.col("n_fares") > 0, F.col("fare_sum").cast("double") + infinite)
    return totals.read().select(*GROUP, "n_rides", total.alias("total_fare"))


def run_until_caught_up(
    spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Processes everything landed so far into ``folder`` and returns the totals."""
    rides = VersionedTable(spark, f"{folder}/rides")
    totals = VersionedTable(spark, f"{folder}/totals")
    query = (
        landed_ride_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda df, i: apply_batch(rides, totals, df, i))
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return city_daily_totals(totals)
