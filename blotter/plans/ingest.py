"""Turning raw extract lines into the typed incident table.

The jobs return lazy DataFrames over the ``export_lines`` table; ``ingest``
writes the typed table, the quarantine of rejected lines and per-file line
counts to a target folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import small_side
from blotter.sources import extracts, tables
from blotter.sources.run_log import RunLog


def incidents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed incident record of the extract lines, typed."""
    return extracts.typed_records(extracts.classify_lines(tables.export_lines(spark, data_dir)))


def incidents_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that are not incident records, with the reason."""
    return extracts.rejected_lines(extracts.classify_lines(tables.export_lines(spark, data_dir)))


def ingest(lines: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    """Write typed records, the quarantine and per-file counts under ``target``.

    The classification is persisted once and feeds all three outputs.
    Returns the per-file counts of lines read, kept and rejected.
    """
    classified = extracts.classify_lines(lines).persist()
    mode = "overwrite" if overwrite else "errorifexists"
    try:
        extracts.typed_records(classified).write.mode(mode).parquet(os.path.join(target, "incidents"))
        extracts.rejected_lines(classified).write.mode(mode).parquet(os.path.join(target, "quarantine"))
        counts = extracts.line_counts(classified)
        counts.write.mode(mode).parquet(os.path.join(target, "line_counts"))
    finally:
        classified.unpersist()
    return lines.sparkSession.read.parquet(os.path.join(target, "line_counts"))


def extract_files(spark: SparkSession, root: str) -> RunLog:
    """The extract files that ``ingest_new_files`` has finished under ``root``, with their line counts."""
    return RunLog(spark, root, "n_read long, n_kept long, n_rejected long")


def ingest_new_files(lines: DataFrame, root: str) -> DataFrame:
    """Ingest the extract files in ``lines`` that aren't on record yet, and return the record.

    Typed records, quarantined lines and line counts go to a new folder. Its
    files count as ingested once the record names them, all at the same
    moment. A run stopped before that leaves nothing that is read later, so
    the next one takes the same files again and no row comes twice. Read the
    tables with ``extract_files(spark, root).read("incidents", schema)``.
    """
    log = extract_files(lines.sparkSession, root)
    folder = log.new_folder()
    new = lines.join(small_side(log.finished().select(F.col("name").alias("file_name"))), "file_name", "left_anti")
    classified = extracts.classify_lines(new).persist()
    try:
        extracts.typed_records(classified).write.parquet(os.path.join(folder, "incidents"))
        extracts.rejected_lines(classified).write.parquet(os.path.join(folder, "quarantine"))
        extracts.line_counts(classified).write.parquet(os.path.join(folder, "line_counts"))
    finally:
        classified.unpersist()
    counts = lines.sparkSession.read.parquet(os.path.join(folder, "line_counts"))
    log.finish(counts.withColumnRenamed("file_name", "name").withColumn("folder", F.lit(folder)))
    return log.finished()


INCIDENTS_REJECTS_SQL = """
WITH h AS (SELECT file_name, regexp_replace(line, '\\r$', '') AS header FROM export_lines WHERE line_no = 1),
t AS (SELECT e.file_name, e.line_no, e.line, regexp_replace(e.line, '\\r$', '') AS text, h.header
      FROM export_lines e LEFT JOIN h USING (file_name) WHERE e.line_no > 1)
SELECT file_name, line_no, line,
       CASE WHEN line = '' THEN 'empty' WHEN text = header THEN 'header' ELSE 'malformed' END AS reason
FROM t
WHERE line = '' OR text = header
   OR NOT regexp_full_match(text, '[^,"]*(?:"[^"]*"[^,"]*)*(?:,[^,"]*(?:"[^"]*"[^,"]*)*){21}')"""
