"""Continuous ingest of landed ride files into the current-rides table.

The landed folder is read as a file stream with the declared ride schema.
Each micro-batch is cleaned and upserted by ``ride_id`` into a
``VersionedTable``.  Spark's checkpoint makes a restarted query resume at the
first batch not yet marked done.  Applying a batch again changes nothing, so
no line is lost or counted twice, even if the progress folder is lost and all
files are read anew.  A merge rewrites the table, so a micro-batch takes every file
that has landed since the last one, unless a number of files is given.  There is no lateness cutoff: a
line loaded months after its ride still updates that ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestar.plans.incremental import LATEST_ORDER, ride_lines
from ridestar.sources import fs
from ridestar.sources.landed import RIDE_FIELDS, landed_schema
from ridestar.sources.table_store import VersionedTable


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, a glob, or a single file as a glob."""
    if fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def landed_ride_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed ride lines under ``path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(landed_schema(RIDE_FIELDS))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(spark, path))


def apply_ride_batch(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Upserts one micro-batch; its id is only recorded."""
    table.upsert_latest(ride_lines(batch), "ride_id", LATEST_ORDER, meta={"batch_id": batch_id})


def start(
    spark: SparkSession, source: str, folder: str, available_now: bool = True, files_per_batch: int | None = None
):
    """Starts the ingest query; the table lives in ``folder/table``, progress in ``folder/progress``."""
    table = VersionedTable(spark, f"{folder}/table")
    writer = (
        landed_ride_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda df, i: apply_ride_batch(table, df, i))
        .option("checkpointLocation", f"{folder}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), table


def run_until_caught_up(
    spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Processes everything landed so far, then returns the current-rides table."""
    query, table = start(spark, source, folder, files_per_batch=files_per_batch)
    query.awaitTermination()
    return table.read()
