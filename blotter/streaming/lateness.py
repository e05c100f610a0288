"""Flagging incident records that arrive long after their occurrence.

The event time at an incident's arrival is the latest occurrence time of any
incident that arrived strictly earlier. An incident is late when it occurred
more than ``allowed_days`` before that event time, as a watermark of that
delay would drop it from windowed counts.

Arrivals may be delivered in any order, so one read later can change the event
time of those read before it. The stream therefore keeps every arrival, and
event times are worked out over all of them. The running maximum is taken
within each day, over one row per arrival time, and across days, over one row
per day, so no task sees more than a day's arrival times or the list of days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import incident_time
from blotter.operators.joins import small_side
from blotter.operators.versions import current_versions
from blotter.session import job_folder
from blotter.sources.tables import ARRIVAL_SCHEMA
from blotter.streaming.files import path_exists, stream_parquet

ALLOWED_DAYS = 30


def run_arrival_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Add every arrival now available at ``source`` to those kept in ``root``, each once."""
    query = (
        stream_parquet(spark, source, ARRIVAL_SCHEMA, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", os.path.join(root, "arrivals"))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def event_times(arrived: DataFrame) -> DataFrame:
    """For each ``arrived_at``, the latest ``ts`` among strictly earlier ones; NULL for the first."""
    times = arrived.groupBy("arrived_at").agg(F.max("ts").alias("_latest")).withColumn("_day", F.to_date("arrived_at"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("_day").agg(F.max("_latest").alias("_latest"))
    days = days.select("_day", F.max("_latest").over(before.orderBy("_day")).alias("_earlier_days"))
    same_day = F.max("_latest").over(before.partitionBy("_day").orderBy("arrived_at"))
    return times.withColumn("_same_day", same_day).join(days, "_day").select(
        "arrived_at", F.greatest("_earlier_days", "_same_day").alias("event_time")
    )


def late_records(spark: SparkSession, root: str, incidents: DataFrame, allowed_days: int = ALLOWED_DAYS) -> DataFrame:
    """The late ones of the arrivals in ``root``: id, ts, arrived_at and event_time.

    An id's ``ts`` is that of its current version in ``incidents``; ids without
    one are left out and don't move the event time.
    """
    path = os.path.join(root, "arrivals")
    if path_exists(spark, path):
        arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(path)
    else:
        arrivals = spark.createDataFrame([], ARRIVAL_SCHEMA)
    current = current_versions(incidents).select("id", incident_time("date").alias("ts")).where("ts IS NOT NULL")
    folder = job_folder(spark, "arrived")
    current.join(arrivals, "id").select("id", "ts", "arrived_at").write.parquet(folder)
    arrived = spark.read.parquet(folder)
    timed = arrived.join(small_side(event_times(arrived)), "arrived_at")
    late = F.col("ts") < F.col("event_time") - F.make_dt_interval(F.lit(allowed_days))
    return timed.where(late).select("id", "ts", "arrived_at", "event_time")
