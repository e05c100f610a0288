"""The incident tables and their column layout."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 22 columns of an incident record, in export order.
INCIDENT_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

# Header names of the same columns in a CSV extract.
EXTRACT_HEADER = [
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year",
    "Updated On", "Latitude", "Longitude", "Location",
]

INCIDENT_SCHEMA = (
    "id bigint, case_number string, date string, block string, iucr string, "
    "primary_type string, description string, location_description string, "
    "arrest string, domestic string, beat string, district string, ward string, "
    "community_area string, fbi_code string, x_coordinate string, "
    "y_coordinate string, year string, updated_on string, latitude double, "
    "longitude double, location string"
)

ARRIVAL_SCHEMA = "id bigint, arrived_at timestamp_ntz"

# The 80 columns of a school report card, in file order.
SCHOOL_COLUMNS = [
    "school_id", "name_of_school", "school_type", "street_address", "city", "state", "zip_code", "phone_number", "link",
    *[f"metric_{i:02}" for i in range(9, 77)], "police_district", "ward", "community_area_number",
]

BEAT_OVERRIDES_SCHEMA = "beat string, district int"

EXPORT_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schools")


def beat_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "beat_overrides")


# Extract files quote fields with '"' and double quotes inside fields; every
# column is read as text so codes keep their leading zeros and blanks stay
# distinguishable until typed.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false", "mode": "PERMISSIVE"}


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Incident extract CSV files (with a header line) as the incident table.

    Columns are taken by position and named as in ``INCIDENT_COLUMNS``; the
    id and coordinates are typed as in the parquet table, unreadable values
    become NULL.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    named = raw.select(*[raw[i].alias(c) for i, c in enumerate(INCIDENT_COLUMNS)])
    typed = {"id": "bigint", "latitude": "double", "longitude": "double"}
    return named.select(
        *[named[c].try_cast(typed[c]).alias(c) if c in typed else named[c] for c in INCIDENT_COLUMNS]
    )


def read_schools_csv(spark: SparkSession, path: str) -> DataFrame:
    """School report-card CSV files (with a header line) as the school table.

    Columns are taken by position and named as in ``SCHOOL_COLUMNS``, whatever
    the header calls them; the id is typed, all others are text.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    named = raw.select(*[raw[i].alias(c) for i, c in enumerate(SCHOOL_COLUMNS)])
    return named.withColumn("school_id", named["school_id"].try_cast("bigint"))


def read_beat_overrides_csv(spark: SparkSession, path: str) -> DataFrame:
    """The manual beat fix-up list: headerless ``beat,district`` lines."""
    return spark.read.options(header="false", quote='"', escape='"').schema(BEAT_OVERRIDES_SCHEMA).csv(path)
