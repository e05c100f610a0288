"""Exports: the beat mapping as CSV, the paired district rates as text lines
and the arrest profile as a sectioned report.

Each job writes to a new folder under the shared checkpoint root (never over
an existing one) and returns the written files read back, so the result is
what a downstream reader of the export sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.plans.districts import beat_district_mapping
from blotter.plans.periods import paired_district_rates
from blotter.plans.profiles import arrest_profile
from blotter.session import job_folder
from blotter.sources.sinks import plain_number, write_headerless_csv, write_lines, write_sectioned_report

# Section titles of the arrest report, by profile dimension.
REPORT_SECTIONS = {"month": "Arrests By Month", "hour": "Arrests By Hour", "weekday": "Arrests By Weekday"}


def export_beat_mapping(mapping: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write beat,district as headerless CSV; beats keep their leading zeros."""
    write_headerless_csv(mapping.select("beat", F.col("district").cast("int")), path, overwrite)


def beat_mapping_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beat mapping written as headerless CSV, read back as lines."""
    path = job_folder(spark, "beat-mapping")
    export_beat_mapping(beat_district_mapping(spark, data_dir), path)
    return spark.read.text(path).where(F.col("value") != "").select(F.col("value").alias("line"))


def export_paired_rates(rates: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write district,before,after lines with exact plain-decimal rates."""
    line = F.concat_ws(
        ",", F.col("district").cast("string"), plain_number(F.col("before")), plain_number(F.col("after"))
    )
    write_lines(rates.select(line.alias("value")), path, overwrite)


def paired_rates_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired district rates written as text lines, read back."""
    path = job_folder(spark, "paired-rates")
    export_paired_rates(paired_district_rates(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_arrest_report(profile: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the profile as three labelled sections of bucket,n lines."""
    titles = F.create_map(*[F.lit(x) for kv in REPORT_SECTIONS.items() for x in kv])
    ranks = F.create_map(*[F.lit(x) for i, d in enumerate(REPORT_SECTIONS) for x in (d, i)])
    rows = profile.select(
        titles[F.col("dimension")].alias("section"), ranks[F.col("dimension")].alias("rank"), "bucket", "n"
    )
    write_sectioned_report(rows, "section", "rank", ["bucket"], ["bucket", "n"], path, overwrite)


def read_arrest_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a sectioned report back into (section, bucket, n).

    The report is a single small file, so line order within it is kept;
    each data line takes the title of the nearest section line above it.
    """
    lines = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    is_title = ~F.col("value").contains(",")
    marked = lines.withColumn("_title", F.when(is_title & (F.col("value") != ""), F.col("value")))
    w = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    owned = marked.withColumn("section", F.last("_title", ignorenulls=True).over(w))
    data = owned.where(~is_title & F.col("value").rlike(r"^-?[0-9]+,[0-9]+\z"))
    parts = F.split("value", ",")
    return data.select("section", parts[0].cast("int").alias("bucket"), parts[1].cast("bigint").alias("n"))


def arrest_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrest profile written as a sectioned report, read back."""
    path = job_folder(spark, "arrest-report")
    export_arrest_report(arrest_profile(spark, data_dir), path)
    return read_arrest_report(spark, path)
