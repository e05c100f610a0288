"""The school report card: a CSV file of 80 columns that is read by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import blank_to_null, int_if_digits

SCORE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
N_COLUMNS, FIRST_SCORE, DISTRICT, AREA = 80, 9, 77, 79


#: Quoted text may hold commas, doubled quotes and line breaks, and keeps its white space.
CARD_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_card(schools: DataFrame, path: str) -> None:
    """Write a school table as report card files with a header."""
    schools.write.options(**CARD_OPTIONS).csv(path)


def read_card(spark: SparkSession, path: str) -> DataFrame:
    """Report card records, all columns as text, named ``c0`` to ``c79`` whatever the header calls them.

    A record can span lines, so one task reads a whole file.
    """
    schema = ", ".join(f"c{i} string" for i in range(N_COLUMNS))
    return spark.read.options(**CARD_OPTIONS, multiLine="true", enforceSchema="true").schema(schema).csv(path)


def score(text: Column) -> Column:
    """A score as a number; ``NDA`` and other text is null."""
    return F.when(text.rlike(SCORE_PATTERN), text.try_cast("double"))


def typed_schools(cards: DataFrame) -> DataFrame:
    """Report card records, taken by position, as typed schools with their 68 scores in order."""
    at = [F.col(c) for c in cards.columns]
    last = F.regexp_replace(at[AREA], "\r\\z", "")  # of files whose lines end in a carriage return too
    return cards.select(
        at[0].try_cast("bigint").alias("school_id"), blank_to_null(at[1]).alias("school_name"), blank_to_null(at[2]).alias("school_type"),
        int_if_digits(at[DISTRICT]).alias("police_district"), int_if_digits(last).alias("community_area"),
        F.array(*map(score, at[FIRST_SCORE:DISTRICT])).alias("scores"),
    )


def ingest(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the report card at ``path`` as a typed school table to the new folder ``target``."""
    typed_schools(read_card(spark, path)).write.parquet(target)
    return spark.read.parquet(target)
