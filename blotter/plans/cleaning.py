"""Cleaning jobs: typing raw rows, merging repeats and reporting dirt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import calendar_parts
from blotter.functions.parsing import incident_time
from blotter.operators import versions
from blotter.plans.common import COLUMNS_SQL, CURRENT_INCIDENTS_SQL, TYPED_COLUMNS_SQL, current, time_sql
from blotter.sources import tables


def incidents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw incident row with typed time, flags, year and district."""
    return versions.typed_rows(tables.incidents(spark, data_dir))


INCIDENTS_TYPED_SQL = f"""
SELECT id, {time_sql('date')} AS ts, block, beat, primary_type,
       coalesce(arrest = 'true', false) AS arrested,
       coalesce(domestic = 'true', false) AS domestic_flag,
       CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END AS year_num,
       CASE WHEN regexp_full_match(district, '[0-9]+') THEN TRY_CAST(district AS INTEGER) END AS district_num,
       {time_sql('updated_on')} AS updated_ts
FROM incidents"""


def incidents_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per incident id, with its version and row counts."""
    return versions.current_versions(tables.incidents(spark, data_dir), with_counts=True)


INCIDENTS_CURRENT_SQL = CURRENT_INCIDENTS_SQL + f""",
counts AS (
  SELECT id, count(*) AS n_rows, count(DISTINCT ({COLUMNS_SQL})) AS n_versions
  FROM incidents GROUP BY id
)
SELECT {COLUMNS_SQL.replace('id,', 'current.id,', 1)}, n_versions, n_rows
FROM current JOIN counts ON current.id = counts.id"""


def incident_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each current incident's time."""
    cur = current(spark, data_dir).where(F.col("ts").isNotNull())
    return cur.select("id", "ts", *calendar_parts("ts"))


INCIDENT_CALENDAR_PARTS_SQL = CURRENT_INCIDENTS_SQL + """
SELECT id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(isoyear(ts) AS INTEGER) AS iso_year,
       CAST(weekofyear(ts) AS INTEGER) AS iso_week, CAST(year(ts) AS INTEGER) AS compat_week_year
FROM current WHERE ts IS NOT NULL"""


def incidents_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality summary of the raw incident table."""
    return versions.quality_report(tables.incidents(spark, data_dir))


INCIDENTS_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM incidents),
t AS (SELECT *, {TYPED_COLUMNS_SQL} FROM d),
v AS (SELECT id, count(*) AS versions FROM d GROUP BY id)
SELECT (SELECT count(*) FROM incidents) AS n_rows,
       (SELECT count(DISTINCT id) FROM incidents) AS n_ids,
       (SELECT count(*) FROM incidents) - (SELECT count(*) FROM d) AS n_exact_repeats,
       (SELECT count(*) FROM v WHERE versions >= 2) AS n_corrected_ids,
       count(*) FILTER (WHERE ts IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE year_num IS NULL) AS n_blank_year,
       count(*) FILTER (WHERE year_num <> year(ts)) AS n_year_mismatch,
       count(*) FILTER (WHERE district_num IS NULL) AS n_blank_district,
       count(*) FILTER (WHERE district_num IN (13, 21, 23, 31)) AS n_retired_district,
       count(*) FILTER (WHERE latitude IS NULL) AS n_no_coordinates,
       count(*) FILTER (WHERE arrest IS NULL OR arrest NOT IN ('true', 'false')) AS n_odd_arrest
FROM t"""


def year_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents whose year column disagrees with the year of their date."""
    cur = current(spark, data_dir)
    return cur.where(F.col("year_num") != F.year("ts")).select(
        "id", "year_num", F.year("ts").alias("ts_year")
    )


YEAR_DATE_MISMATCH_SQL = CURRENT_INCIDENTS_SQL + """
SELECT id, year_num, CAST(year(ts) AS INTEGER) AS ts_year FROM current WHERE year_num <> year(ts)"""


def incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids exported in several distinct versions: count, update span, arrest change."""
    return versions.incident_versions(tables.incidents(spark, data_dir))


INCIDENT_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM incidents)
SELECT id, count(*) AS n_versions, min({time_sql('updated_on')}) AS first_updated,
       max({time_sql('updated_on')}) AS last_updated,
       count(DISTINCT coalesce('v:' || arrest, 'null')) > 1 AS arrest_changed
FROM d GROUP BY id HAVING count(*) >= 2"""


def duplicate_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one raw row, with row and distinct-version counts."""
    return versions.duplicate_ids(tables.incidents(spark, data_dir))


DUPLICATE_INCIDENT_ROWS_SQL = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT ({COLUMNS_SQL})) AS n_versions
FROM incidents GROUP BY id HAVING count(*) >= 2"""


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, date) pairs whose date text does not read as a time."""
    raw = tables.incidents(spark, data_dir)
    return raw.where(incident_time("date").isNull()).select("id", "date").distinct()


UNREADABLE_DATES_SQL = f"""
SELECT DISTINCT id, date FROM incidents WHERE {time_sql('date')} IS NULL"""
