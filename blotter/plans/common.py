"""Shared inputs and parameters of the jobs, and the SQL fragments their result SQL uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.versions import current_typed
from blotter.sources import tables

# Analysis parameters of the standard reports.
CUTOFF = "2015-05-18"  # Monday: weekly analyses stop before it so the last week is whole.
BOUNDARY = 2011  # The paired comparison splits years into <= 2011 and > 2011.
LENGTHS = (11.0, 4.0)  # Years in each period, used to turn counts into yearly rates.
RETIRED = [13, 21, 23, 31]  # District codes left out of district comparisons.
FIRST_YEAR, LAST_YEAR = 2001, 2015


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents (one row per id) with typed columns."""
    return current_typed(tables.incidents(spark, data_dir))


# ---- SQL fragments (DuckDB) ----------------------------------------------

TIME_PATTERN_SQL = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AP]M)"


def time_sql(col: str) -> str:
    """DuckDB reading of export time text, NULL when it does not read."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{TIME_PATTERN_SQL}') "
        f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


COLUMNS_SQL = (
    "id, case_number, date, block, iucr, primary_type, description, location_description, "
    "arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, "
    "y_coordinate, year, updated_on, latitude, longitude, location"
)

_ORDER_TEXT = ", ".join(
    f"CAST({c.strip()} AS VARCHAR) DESC NULLS LAST" for c in COLUMNS_SQL.split(",")
)

TYPED_COLUMNS_SQL = f"""
    {time_sql('date')} AS ts,
    {time_sql('updated_on')} AS updated_ts,
    CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END AS year_num,
    CASE WHEN regexp_full_match(district, '[0-9]+') THEN TRY_CAST(district AS INTEGER) END AS district_num,
    coalesce(arrest = 'true', false) AS arrested,
    coalesce(domestic = 'true', false) AS domestic_flag"""

# The current version of each incident: latest readable updated_on, then the
# greatest row compared as text (NULL lowest), with typed columns added.
CURRENT_INCIDENTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY {time_sql('updated_on')} DESC NULLS LAST, {_ORDER_TEXT}) AS rn
  FROM incidents
),
current AS (
  SELECT {COLUMNS_SQL}, {TYPED_COLUMNS_SQL}
  FROM ranked WHERE rn = 1
)"""
