"""Streaming versions of the incident jobs.

Each job runs its stream over everything now available in the table (an
``availableNow`` trigger) into a new folder under the shared checkpoint
root, then returns the maintained table or view. Run against a folder that
keeps receiving files, the same stream functions in ``blotter.streaming``
resume from their checkpoint and process only the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.panels import fill_fixed_domain
from blotter.operators.stats import top_k
from blotter.plans.common import CURRENT_INCIDENTS_SQL
from blotter.plans.profiles import PROFILE_DIMENSIONS
from blotter.session import job_folder
from blotter.sources.tables import incidents, table_path
from blotter.streaming import extracts as extract_stream
from blotter.streaming import incidents as incident_stream
from blotter.streaming import lateness


def _incident_root(spark: SparkSession, data_dir: str, purpose: str) -> str:
    root = job_folder(spark, purpose)
    incident_stream.run_incident_stream(spark, table_path(data_dir, "incidents"), root)
    return root


def streaming_current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-incident table kept by merging the stream batch by batch."""
    root = _incident_root(spark, data_dir, "stream-current")
    return incident_stream.current_table(spark, root).select(
        "id", "date", "block", "arrest", "beat", "district", "year", "updated_on"
    )


def streaming_arrest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43-row arrest profile kept current over the stream."""
    root = _incident_root(spark, data_dir, "stream-arrests")
    counts = incident_stream.view(spark, root, "arrest_profile", ["dimension", "bucket"])
    keyed = counts.select(F.struct("dimension", F.col("bucket").cast("int").alias("bucket")).alias("_k"), "n")
    domain = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.lit(b).alias("bucket"))
            for d, lo, hi in PROFILE_DIMENSIONS
            for b in range(lo, hi + 1)
        ]
    )
    filled = fill_fixed_domain(keyed, [], "_k", domain, ["n"])
    return filled.select(F.col("_k.dimension").alias("dimension"), F.col("_k.bucket").alias("bucket"), "n")


def streaming_top_blocks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest blocks after 2011, from the stream's block counts."""
    root = _incident_root(spark, data_dir, "stream-blocks")
    counts = incident_stream.view(spark, root, "block_counts", ["block"])
    return top_k(counts, [F.desc("n"), F.asc("block")], k).select("rank", "block", "n")


def streaming_weekly_beat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running incidents per beat and ISO week, no cutoff."""
    root = _incident_root(spark, data_dir, "stream-weekly")
    return incident_stream.view(spark, root, "weekly_beat_counts", ["beat", "iso_year", "week"])


def streaming_block_hour_alerts(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Blocks with at least ``threshold`` incidents within one clock hour."""
    root = _incident_root(spark, data_dir, "stream-alerts")
    hours = incident_stream.view(spark, root, "block_hours", ["block", "window_start"])
    return hours.where(F.col("n") >= threshold)


def streaming_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines ingested by the file stream into the typed incident table."""
    root = job_folder(spark, "stream-extracts")
    extract_stream.run_extract_stream(spark, table_path(data_dir, "export_lines"), root)
    return extract_stream.ingested(spark, root).select(
        "file_name", "line_no", "id", "ts", "block", "beat", "primary_type", "arrested", "year_num",
        "district_num", "updated_on",
    )


def streaming_late_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents arriving more than 30 days behind the stream's event time."""
    root = job_folder(spark, "stream-late")
    lateness.run_arrival_stream(spark, table_path(data_dir, "incident_arrivals"), root)
    return lateness.late_records(spark, root, incidents(spark, data_dir))


STREAMING_CURRENT_INCIDENTS_SQL = CURRENT_INCIDENTS_SQL + """
SELECT id, date, block, arrest, beat, district, year, updated_on FROM current"""

STREAMING_WEEKLY_BEAT_COUNTS_SQL = CURRENT_INCIDENTS_SQL + """
SELECT beat, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS week, count(*) AS n
FROM current WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""

STREAMING_BLOCK_HOUR_ALERTS_SQL = CURRENT_INCIDENTS_SQL + """
SELECT block, date_trunc('hour', ts) AS window_start, count(*) AS n
FROM current WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5"""
