"""Continuous ingest of extract lines into the typed incident table.

A file stream picks up each newly arriving extract file once (the stream
checkpoint records which files were taken). Each micro-batch records the
header lines it carries, classifies the lines of files whose line 1 is known,
and writes typed records, quarantined lines and per-file counts to ``batch=N``
folders with overwrite, so a replayed batch rewrites the same files and no line
lands twice. Lines that arrive before their file's line 1 wait, and are taken
up by the batch that brings it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import small_side
from blotter.sources import extracts
from blotter.sources.tables import EXPORT_LINES_SCHEMA
from blotter.streaming.files import stream_parquet


class ExtractBatch:
    """The per-batch step of the extract stream, writing under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch={batch_id}"
        extracts.file_headers(batch).write.mode("overwrite").parquet(os.path.join(self.root, "headers", part))
        seen = spark.read.parquet(os.path.join(self.root, "headers")).where(F.col("batch") <= batch_id)
        headers = small_side(seen.groupBy("file_name").agg(F.min("batch").alias("since"), F.min_by("_header", "batch").alias("_header")))
        batch.join(headers, "file_name", "left_anti").write.mode("overwrite").parquet(
            os.path.join(self.root, "waiting", part)
        )
        waiting = spark.read.schema(f"{EXPORT_LINES_SCHEMA}, batch int").parquet(os.path.join(self.root, "waiting"))
        ready = waiting.where(F.col("batch") < batch_id).drop("batch").join(
            headers.where(F.col("since") == batch_id), "file_name", "left_semi"
        )
        lines = batch.join(headers, "file_name", "left_semi").select(*ready.columns).unionByName(ready)
        classified = extracts.classify_lines(lines, headers.select("file_name", "_header")).persist()
        try:
            extracts.typed_records(classified).write.mode("overwrite").parquet(
                os.path.join(self.root, "incidents", part)
            )
            extracts.rejected_lines(classified).write.mode("overwrite").parquet(
                os.path.join(self.root, "quarantine", part)
            )
            extracts.line_counts(classified).write.mode("overwrite").parquet(
                os.path.join(self.root, "line_counts", part)
            )
        finally:
            classified.unpersist()


def run_extract_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest every extract line now available at ``source`` into ``root``."""
    stream = stream_parquet(spark, source, EXPORT_LINES_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(ExtractBatch(root))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested(spark: SparkSession, root: str, table: str = "incidents") -> DataFrame:
    """An output table of the stream (incidents, quarantine or line_counts)."""
    return spark.read.parquet(os.path.join(root, table)).drop("batch")
