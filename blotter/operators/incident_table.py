"""The current-incident table, kept up to date by successive deliveries.

The table is a log: each delivery adds the rows that it changed, in files
parted by ranges of ids. To merge a delivery, only the parts that its ids fall
in are read; recent incidents share a few of them. Now and then the log is
written anew with one row for each id, so that reading it stays cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import merge_repeated, small_side
from blotter.operators.versions import current_versions, version_order_key
from blotter.sources.run_log import RunLog
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA

IDS_PER_PART, PARTS = 50_000, 512
COMPACT_EVERY = 20  # deliveries


def id_part(c: str = "id") -> Column:
    """The part of the table that an id belongs to: ids close together share one."""
    return F.pmod(F.floor(F.col(c) / IDS_PER_PART), F.lit(PARTS)).cast("int")


class IncidentTable:
    """A table of incident records keyed by ``id`` under ``root``.

    Loading a delivery that is on record does nothing. A load that was stopped
    leaves no trace in the table, and is done again from the start next time.
    One load runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        facts = "number long, merged long, added long, replaced long, unchanged long, without_id long"
        self.log = RunLog(spark, root, facts)
        order, self._columns = version_order_key(spark.createDataFrame([], INCIDENT_SCHEMA))
        self._order = order
        version = spark.createDataFrame([], INCIDENT_SCHEMA).select(order.alias("_v")).schema["_v"].dataType.simpleString()
        self._schema = f"id long, _v {version}, first long, last long, part int"

    def deliveries(self) -> DataFrame:
        """What each finished delivery did: ids added, replaced and unchanged, and records set aside for want of an id."""
        return self.log.finished().where("name IS NOT NULL").drop("folder", "merged")

    def _versions(self, parts: list[int] | None = None) -> DataFrame:
        """The stored version of each id, with the numbers of its first and last delivery."""
        runs = self.log.finished().select("number", "merged", "folder").collect()  # one row for each delivery
        base = max((r.merged for r in runs if r.merged is not None), default=-1)
        paths = [f"{r.folder}/rows" for r in runs if (r.number > base if r.merged is None else r.merged == base)]
        if not paths:
            return self.spark.createDataFrame([], self._schema).drop("part")
        # Few: compaction starts anew. Each is a table of its own, parted by folder.
        rows = reduce(DataFrame.unionByName, (self.spark.read.schema(self._schema).parquet(path) for path in paths))
        rows = (rows if parts is None else rows.where(F.col("part").isin(parts))).drop("part")
        latest = F.max("_v").alias("_v"), F.min("first").alias("first"), F.max("last").alias("last")
        return merge_repeated(rows, lambda repeated: repeated.groupBy("id").agg(*latest))

    def load(self, name: str, records: DataFrame) -> Row:
        """Merge a delivery of incident records and return its line of ``deliveries``.

        A record is added if its id is new. It replaces the stored one only if
        its ``updated_on`` is later; an unreadable one is never later. Of
        several records of an id, the current version counts. Records without
        an id go to ``without_id`` in the delivery's folder.
        """
        done = self.deliveries().where(F.col("name") == name).first()
        if done:
            return done
        folder, number = self.log.new_folder(), self.deliveries().count()
        records = records.select(*INCIDENT_COLUMNS)
        records.where("id IS NULL").write.parquet(f"{folder}/without_id")
        # Rows are shuffled here only; all that follows keeps them in the files of their part.
        best = current_versions(records.where("id IS NOT NULL")).repartitionByRange("id")
        best = best.select("id", self._order.alias("_new"), id_part().alias("part"))
        best.write.partitionBy("part").parquet(f"{folder}/delivered")
        best = self.spark.read.schema(self._schema.replace("_v ", "_new ", 1)).parquet(f"{folder}/delivered").select("id", "_new", "part")
        parts = [r.part for r in best.select("part").distinct().collect()]  # at most PARTS

        stored = self._versions(parts).select("id", F.col("_v.k_updated").alias("_known"), F.col("first").alias("_first"))
        merged = best.join(small_side(stored.join(best.select("id"), "id", "left_semi")), "id", "left")
        later = F.col("_first").isNull() | F.coalesce(F.col("_new.k_updated") > F.col("_known"), F.col("_new.k_updated").isNotNull())
        changed = merged.where(later).select("id", F.col("_new").alias("_v"), F.coalesce("_first", F.lit(number)).alias("first"), F.lit(number).cast("long").alias("last"), "part")
        changed.write.partitionBy("part").parquet(f"{folder}/rows")

        written = self.spark.read.schema(self._schema).parquet(f"{folder}/rows")
        n_changed, n_added = written.agg(F.count(F.lit(1)), F.count_if(F.col("first") == number)).first()
        n_all, n_without = best.count(), self.spark.read.parquet(f"{folder}/without_id").count()
        facts = (name, folder, number, None, n_added, n_changed - n_added, n_all - n_changed, n_without)
        self.log.finish(self.spark.createDataFrame([facts], self.log.schema))
        if (number + 1) % COMPACT_EVERY == 0:
            self.compact()
        return self.deliveries().where(F.col("name") == name).first()

    def compact(self) -> None:
        """Write the table with one row for each id; later reads begin from there."""
        number, folder = self.deliveries().count() - 1, self.log.new_folder()
        rows = self._versions().withColumn("part", id_part())
        rows.repartitionByRange("id").write.partitionBy("part").parquet(f"{folder}/rows")
        self.log.finish(self.spark.createDataFrame([(None, folder, number, number, None, None, None, None)], self.log.schema))

    def current(self) -> DataFrame:
        """The table: the 22 columns, and the numbers of the ``first`` and ``last`` delivery that changed the id."""
        return self._versions().select(*self._columns, "first", "last")
