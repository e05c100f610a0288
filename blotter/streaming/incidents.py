"""Keeping incident views current as records and corrections stream in.

One Structured Streaming query reads incident records and, per micro-batch
(``foreachBatch``), does the work a merge into a keyed table does:

1. reduce the batch to its best version per id (only repeated ids are merged);
2. look up each of those ids' stored current version in the change log
   (a semi-join on id against earlier batches only, reading just the parts of
   the log that the batch's ids fall in);
3. keep the batch versions that beat the stored ones (later ``updated_on``,
   ties to the greater row), append them to the change log beside the versions
   they replace, and read signed deltas back from there: +1 for the new
   version, -1 for the one it replaces;
4. fold the deltas into small per-batch partial aggregates for each derived
   view (arrest profile, weekly beat counts, block counts, block-hour counts).

Every output of batch N is written to its own ``batch=N`` folder with
overwrite, and step 2 reads only batches before N, so replaying a batch
after a failure rewrites identical files: the stream checkpoint plus these
idempotent writes give each batch exactly one effect. A view is read by
summing its partials per key, a small aggregate over already reduced rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.calendar import hour_start, iso_week, iso_year, weekday_monday0
from blotter.functions.parsing import exact_flag, incident_time, year_number
from blotter.operators.incident_table import IDS_PER_PART, id_part
from blotter.operators.joins import merge_repeated
from blotter.operators.versions import current_versions, version_order_key
from blotter.session import with_setting
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.streaming.files import path_exists, stream_parquet

MOST_TASKS = 8  # over which a range of ids may be spread, on average, for rows to be written where they are
SPLIT_BYTES = str(32 << 20)  # of a file for one task, which sorts its rows in memory; they take ten times as much there

VIEWS = ("arrest_profile", "weekly_beat_counts", "block_counts", "block_hours")


def _version_columns(v: str = "_v") -> list[Column]:
    return [F.col(f"{v}.{c}").alias(c) if c != "id" else F.col("id") for c in INCIDENT_COLUMNS]


def _deltas_views(deltas: DataFrame) -> dict[str, DataFrame]:
    """Per-batch partial aggregates of the signed deltas, one per view."""
    ts = incident_time("date")
    rows = deltas.select(
        "sign",
        "block",
        "beat",
        ts.alias("ts"),
        exact_flag("arrest").alias("arrested"),
        year_number("year").alias("year_num"),
    )
    timed = rows.where(F.col("ts").isNotNull())
    dims = F.array(
        F.struct(F.lit("month").alias("dimension"), F.month("ts").alias("bucket")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("ts").alias("bucket")),
        F.struct(F.lit("weekday").alias("dimension"), weekday_monday0("ts").alias("bucket")),
    )
    profile = (
        timed.where("arrested")
        .select("sign", F.inline(dims))
        .groupBy("dimension", "bucket")
        .agg(F.sum("sign").alias("n"))
    )
    weekly = timed.groupBy(
        "beat", iso_year("ts").cast("int").alias("iso_year"), iso_week("ts").cast("int").alias("week")
    ).agg(F.sum("sign").alias("n"))
    blocks = rows.where(F.col("year_num") > 2011).groupBy("block").agg(F.sum("sign").alias("n"))
    hours = timed.groupBy("block", hour_start("ts").alias("window_start")).agg(F.sum("sign").alias("n"))
    return {"arrest_profile": profile, "weekly_beat_counts": weekly, "block_counts": blocks, "block_hours": hours}


def in_id_order(rows: DataFrame) -> bool:
    """Whether rows with ids close together mostly lie in the same few partitions, as in an export written in id order."""
    places = rows.select(F.floor(F.col("id") / IDS_PER_PART).alias("ids"), F.spark_partition_id().alias("task")).distinct()
    return (places.groupBy("ids").count().agg(F.avg("count")).first()[0] or 0) <= MOST_TASKS


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every version kept so far: ``id``, ``_v``, and the ``batch`` and ``part`` that its file lies in.

    With its schema given, a log left empty by a failed first write reads as empty.
    """
    incidents = spark.createDataFrame([], INCIDENT_SCHEMA)
    version = incidents.select(version_order_key(incidents)[0].alias("_v")).schema["_v"].dataType
    kept = StructType().add("id", "long").add("_v", version).add("batch", "integer").add("part", "integer")
    return spark.read.schema(kept).parquet(os.path.join(root, "changelog"))


class IncidentMerge:
    """The per-batch merge of a stream of incident records into ``root``."""

    def __init__(self, root: str):
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = not path_exists(spark, self.path("changelog"))
        # Merged rows dealt by hash would lie in every partition, and make a first batch in id order look scattered.
        best = current_versions(batch.select(*INCIDENT_COLUMNS), by_range=first)
        new, _ = version_order_key(best)
        version = best.select(new.alias("_v")).schema["_v"].dataType
        if not first:
            parts = [r.part for r in best.select(id_part().alias("part")).distinct().collect()]  # at most PARTS
            earlier = change_log(spark, self.root).where((F.col("batch") < batch_id) & F.col("part").isin(parts))
            stored = (
                earlier.join(best.select("id"), "id", "left_semi").groupBy("id").agg(F.max("_v").alias("_old"))
            )
            winners = best.join(stored, "id", "left").where(F.col("_old").isNull() | (new > F.col("_old")))
        else:
            winners = best.withColumn("_old", F.lit(None).cast(version))
        # Plain rows are shuffled, at most once; what orders versions is added after that.
        if not first or not in_id_order(best):
            winners = winners.repartitionByRange("id")
        changes = winners.select("id", new.alias("_v"), "_old", id_part().alias("part"))
        folder = self.path("changelog", f"batch={batch_id}")
        changes.write.mode("overwrite").option("compression", "zstd").partitionBy("part").parquet(folder)

        kept = StructType().add("id", "long").add("_v", version).add("_old", version).add("part", "integer")
        written = spark.read.schema(kept).parquet(folder)
        added = written.select(F.lit(1).alias("sign"), *_version_columns("_v"))
        removed = written.where(F.col("_old").isNotNull()).select(F.lit(-1).alias("sign"), *_version_columns("_old"))
        for name, partial in _deltas_views(added.unionByName(removed)).items():
            partial.write.mode("overwrite").parquet(self.path("views", name, f"batch={batch_id}"))


def run_incident_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every incident record now available at ``source`` into ``root``.

    The query checkpoints to ``root/_checkpoint``; calling again with the same
    ``root`` resumes after the last committed batch, so records already
    merged are not merged twice.
    """
    stream = stream_parquet(spark, source, INCIDENT_SCHEMA, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(IncidentMerge(root))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
    )
    with with_setting(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES):  # a stream keeps the settings it starts with
        query = writer.start()
    query.awaitTermination()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every id seen by the stream."""
    log = change_log(spark, root).select("id", "_v")
    latest = merge_repeated(log, lambda rows: rows.groupBy("id").agg(F.max("_v").alias("_v")))
    return latest.select(*_version_columns("_v"))


def view(spark: SparkSession, root: str, name: str, keys: list[str]) -> DataFrame:
    """A derived view: the per-batch partials summed per key, zero rows dropped."""
    parts = spark.read.parquet(os.path.join(root, "views", name))
    total = parts.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))
    return total.where(F.col("n") != 0)
