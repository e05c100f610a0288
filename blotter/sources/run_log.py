"""A record of finished work, kept beside the tables that the work wrote.

A job writes its results to a new folder of its own and then adds one small
Parquet file here that names the work and the folder. Spark moves that file
into place in one step, so work either counts in full or not at all: readers
ask for the folders on record, and what a stopped run left behind is never
read and never has to be deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.streaming.files import path_exists


class RunLog:
    """Finished work under ``root``; ``facts`` are further columns, such as ``"n_kept long"``."""

    def __init__(self, spark: SparkSession, root: str, facts: str):
        self.spark, self.root = spark, root
        self.path = os.path.join(root, "finished")
        self.schema = f"name string, folder string, {facts}"

    def new_folder(self) -> str:
        return os.path.join(self.root, f"run-{uuid.uuid4().hex[:12]}")

    def finished(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def finish(self, rows: DataFrame) -> None:
        """Put finished work on record; all rows count from the same moment."""
        names = [x.split()[0] for x in self.schema.split(", ")]
        rows.select(*names).coalesce(1).write.mode("append").parquet(self.path)

    def read(self, table: str, schema: str) -> DataFrame:
        """A table that finished runs wrote as ``<folder>/<table>``."""
        folders = [r.folder for r in self.finished().select("folder").distinct().collect()]  # one for each run
        paths = [os.path.join(folder, table) for folder in sorted(folders)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
