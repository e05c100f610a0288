"""Parsing raw CSV extract lines into typed incident records.

Each line is one CSV record on its own: fields separated by commas, quoted
with double quotes, inner quotes doubled. A line is an incident record when,
after one trailing carriage return is dropped, it holds exactly 22 fields
with balanced quotes, is not empty and is not its file's header line. Every
other line is rejected with a reason, never repaired or joined to the next.

Validation and splitting are regular expressions evaluated in the JVM, so
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import blank_to_null, exact_flag, incident_time, int_if_digits, year_number
from blotter.operators.joins import small_side
from blotter.sources.tables import INCIDENT_COLUMNS

# One CSV field: unquoted text and quoted sections ("..." with "" inside)
# in any mix, never an unbalanced quote. Possessive repeats (*+) never go back,
# so that a field with very many quotes takes no stack.
FIELD_PATTERN = r'[^,"]*+(?:"[^"]*+"[^,"]*+)*+'
N_FIELDS = len(INCIDENT_COLUMNS)
RECORD_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{N_FIELDS - 1}}}\z"
FIELD_SPLIT_PATTERN = rf",({FIELD_PATTERN})"


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def unquote(field: Column) -> Column:
    """Field text: surrounding quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header text: its line 1 without a trailing carriage return."""
    return lines.where(F.col("line_no") == 1).select("file_name", without_cr(F.col("line")).alias("_header"))


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Tag every export line: kind is 'first' for line 1, else 'record',
    'empty', 'header' (a repeat of line 1) or 'malformed'.

    ``headers`` (file_name, _header) defaults to the line-1 rows of
    ``lines``; it has one row per file and is broadcast after a size check.
    """
    headers = small_side(file_headers(lines) if headers is None else headers)
    tagged = lines.join(headers, "file_name", "left").withColumn("_text", without_cr(F.col("line")))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("first"))
        .when(F.col("line") == "", F.lit("empty"))
        .when(F.col("_text") == F.col("_header"), F.lit("header"))
        .when(F.col("_text").rlike(RECORD_PATTERN), F.lit("record"))
        .otherwise(F.lit("malformed"))
    )
    return tagged.withColumn("kind", kind)


def record_fields(text: Column) -> Column:
    """The 22 field texts of a validated record line, unquoted.

    A comma is put before the line, so that every field, an empty first one
    too, is what follows a comma.
    """
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_SPLIT_PATTERN), F.lit(1)), unquote)


def raw_records(classified: DataFrame) -> DataFrame:
    """The 22 field texts of each incident record of the classified lines, empty ones null, with their source line."""
    records = classified.where(F.col("kind") == "record").select(
        "file_name", "line_no", record_fields(F.col("_text")).alias("_f")
    )
    return records.select(
        "file_name", "line_no", *[blank_to_null(F.col("_f")[i]).alias(c) for i, c in enumerate(INCIDENT_COLUMNS)]
    )


def _id(c: str = "id") -> Column:
    return F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).try_cast("bigint"))


def incident_rows(classified: DataFrame) -> DataFrame:
    """The records as rows of the incident table: text as exported, id and coordinates typed."""
    typed = {"id": _id(), **{c: F.col(c).try_cast("double") for c in ("latitude", "longitude")}}
    return raw_records(classified).select(*[typed.get(c, F.col(c)).alias(c) for c in INCIDENT_COLUMNS])


def typed_records(classified: DataFrame) -> DataFrame:
    """Incident records of the classified lines, typed, with their source line."""
    raw = raw_records(classified)
    return raw.select(
        "file_name",
        "line_no",
        _id().alias("id"),
        "case_number",
        "date",
        incident_time("date").alias("ts"),
        "block",
        "iucr",
        "primary_type",
        "description",
        "location_description",
        exact_flag("arrest").alias("arrested"),
        "domestic",
        "beat",
        "district",
        int_if_digits("district").alias("district_num"),
        "ward",
        "community_area",
        "fbi_code",
        "x_coordinate",
        "y_coordinate",
        "year",
        year_number("year").alias("year_num"),
        "updated_on",
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        "location",
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines set aside, with reason 'empty', 'header' or 'malformed'."""
    return classified.where(F.col("kind").isin("empty", "header", "malformed")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def line_counts(classified: DataFrame) -> DataFrame:
    """Per file: lines read, records kept and lines rejected (the first line excluded)."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("kind") == "record").alias("n_kept"),
        F.count_if(F.col("kind").isin("empty", "header", "malformed")).alias("n_rejected"),
    )
