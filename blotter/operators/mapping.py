"""Beat-to-district mapping with manual overrides, and school lookups.

A beat's district is normally its first two digits; a hand-kept override
list fixes beats whose prefix names a retired district. Lookup tables here
(overrides, schools per district) are tiny dimension tables; they are
broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import int_if_digits
from blotter.operators.joins import small_side


def prefix_district(beat: str = "beat"):
    """The district named by a beat's first two characters, NULL unless digits."""
    return int_if_digits(F.substring(F.col(beat), 1, 2))


def override_groups(overrides: DataFrame) -> DataFrame:
    """Per override beat: its rows and distinct districts (ascending)."""
    return overrides.groupBy("beat").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set(F.col("district").cast("int"))).alias("districts"),
    )


def override_conflicts(overrides: DataFrame) -> DataFrame:
    """Override beats assigned two or more different districts."""
    return override_groups(overrides).where(F.size("districts") >= 2).select("beat", "n_rows", "districts")


def valid_overrides(overrides: DataFrame) -> DataFrame:
    """One (beat, district) per override beat with a single district; conflicts dropped."""
    return (
        override_groups(overrides)
        .where(F.size("districts") == 1)
        .select("beat", F.col("districts")[0].alias("override_district"))
    )


def schools_per_district(schools: DataFrame) -> DataFrame:
    """Schools per integer police district; unreadable districts count nowhere."""
    return (
        schools.select(int_if_digits("police_district").alias("district"))
        .where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("n_schools"))
    )


def school_district_rejects(schools: DataFrame) -> DataFrame:
    """Schools whose police district is not a plain run of digits."""
    return schools.where(int_if_digits("police_district").isNull()).select("school_id", "police_district")


def beat_district_mapping(beats: DataFrame, overrides: DataFrame, schools: DataFrame) -> DataFrame:
    """Map observed beats (plus override beats) to districts and school counts.

    ``beats`` holds a ``beat`` column (repeats allowed). Result columns:
    beat, district, is_override, prefix_matched, n_schools.
    """
    valid = small_side(valid_overrides(overrides))
    all_beats = beats.select("beat").unionByName(valid.select("beat")).distinct()
    mapped = all_beats.join(valid, "beat", "left").select(
        "beat",
        F.coalesce(F.col("override_district"), prefix_district("beat")).alias("district"),
        F.col("override_district").isNotNull().alias("is_override"),
        prefix_district("beat").alias("_prefix"),
    )
    counts = small_side(schools_per_district(schools))
    with_counts = mapped.join(counts, "district", "left")
    prefix_counts = counts.select(F.col("district").alias("_prefix"), F.lit(True).alias("prefix_matched"))
    return with_counts.join(prefix_counts, "_prefix", "left").select(
        "beat",
        F.col("district").cast("int").alias("district"),
        "is_override",
        F.coalesce(F.col("prefix_matched"), F.lit(False)).alias("prefix_matched"),
        F.coalesce(F.col("n_schools"), F.lit(0)).cast("bigint").alias("n_schools"),
    )
