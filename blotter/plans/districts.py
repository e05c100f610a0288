"""Beats, districts and schools: the beat-to-district mapping with manual
overrides, school counts per district and the checks around them.

The lookup sides (overrides, schools per district, the mapping itself) are
bounded by the number of beats or districts, not by the number of
incidents; each is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import mapping
from blotter.operators.joins import small_side
from blotter.operators.panels import before_cutoff
from blotter.plans.common import CURRENT_INCIDENTS_SQL, CUTOFF, current
from blotter.sources import tables


def mapping_of(cur: DataFrame, overrides: DataFrame, schools: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """The beat mapping over the beats of current incidents before ``cutoff``."""
    beats = before_cutoff(cur, cutoff).select("beat").distinct()
    return mapping.beat_district_mapping(beats, overrides, schools)


def beat_district_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed or overridden beat with its district and school counts."""
    return mapping_of(
        current(spark, data_dir), tables.beat_overrides(spark, data_dir), tables.schools(spark, data_dir)
    )


_MAPPING_CTE = CURRENT_INCIDENTS_SQL + """,
ov AS (SELECT beat, min(district) AS district FROM beat_overrides GROUP BY beat
       HAVING count(DISTINCT district) = 1),
sc AS (SELECT CAST(police_district AS INTEGER) AS district, count(*) AS n_schools FROM schools
       WHERE regexp_full_match(police_district, '[0-9]+') GROUP BY 1),
beats AS (SELECT DISTINCT beat FROM current WHERE ts < TIMESTAMP '2015-05-18 00:00:00'
          UNION SELECT beat FROM ov),
m AS (
  SELECT b.beat,
         CAST(coalesce(ov.district, CASE WHEN regexp_full_match(substr(b.beat, 1, 2), '[0-9]+')
                                        THEN CAST(substr(b.beat, 1, 2) AS INTEGER) END) AS INTEGER) AS district,
         ov.district IS NOT NULL AS is_override,
         CASE WHEN regexp_full_match(substr(b.beat, 1, 2), '[0-9]+')
              THEN CAST(substr(b.beat, 1, 2) AS INTEGER) END AS prefix
  FROM beats b LEFT JOIN ov ON ov.beat = b.beat
),
mapping AS (
  SELECT m.beat, m.district, m.is_override,
         EXISTS (SELECT 1 FROM sc WHERE sc.district = m.prefix) AS prefix_matched,
         CAST(coalesce(sc.n_schools, 0) AS BIGINT) AS n_schools
  FROM m LEFT JOIN sc ON sc.district = m.district
)"""

BEAT_DISTRICT_MAPPING_SQL = _MAPPING_CTE + """
SELECT beat, district, is_override, prefix_matched, n_schools FROM mapping"""


def beats_with_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped beats whose district holds at least one school."""
    return beat_district_mapping(spark, data_dir).where(F.col("n_schools") >= 1).select("beat", "district", "n_schools")


BEATS_WITH_SCHOOLS_SQL = _MAPPING_CTE + """
SELECT beat, district, n_schools FROM mapping WHERE n_schools >= 1"""


def unmatched_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped beats whose district holds no school."""
    return beat_district_mapping(spark, data_dir).where(F.col("n_schools") == 0).select("beat", "district", "is_override")


UNMATCHED_BEATS_SQL = _MAPPING_CTE + """
SELECT beat, district, is_override FROM mapping WHERE n_schools = 0"""


def schools_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools per police district read as an integer."""
    counts = mapping.schools_per_district(tables.schools(spark, data_dir))
    return counts.select(F.col("district").cast("int"), F.col("n_schools").cast("bigint"))


SCHOOLS_PER_DISTRICT_SQL = """
SELECT CAST(police_district AS INTEGER) AS district, count(*) AS n_schools FROM schools
WHERE regexp_full_match(police_district, '[0-9]+') GROUP BY 1"""


def school_district_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools whose police district is not a run of digits."""
    return mapping.school_district_rejects(tables.schools(spark, data_dir))


SCHOOL_DISTRICT_REJECTS_SQL = """
SELECT school_id, police_district FROM schools
WHERE police_district IS NULL OR NOT regexp_full_match(police_district, '[0-9]+')"""


def override_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override beats listed with two or more different districts."""
    conflicts = mapping.override_conflicts(tables.beat_overrides(spark, data_dir))
    return conflicts.select("beat", F.col("n_rows").cast("bigint"), "districts")


OVERRIDE_CONFLICTS_SQL = """
SELECT beat, count(*) AS n_rows, list_sort(list(DISTINCT CAST(district AS INTEGER))) AS districts
FROM beat_overrides GROUP BY beat HAVING count(DISTINCT district) >= 2"""


def district_beat_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current incidents whose recorded district differs from their beat's mapped one."""
    cur = current(spark, data_dir)
    beat_map = mapping_of(cur, tables.beat_overrides(spark, data_dir), tables.schools(spark, data_dir))
    lookup = small_side(beat_map.select("beat", F.col("district").alias("mapped_district")))
    rows = cur.where(F.col("district_num").isNotNull()).join(lookup, "beat")
    return rows.where(F.col("district_num") != F.col("mapped_district")).select(
        "id", "beat", "district_num", "mapped_district"
    )


DISTRICT_BEAT_DISAGREEMENT_SQL = _MAPPING_CTE + """
SELECT c.id, c.beat, c.district_num, mapping.district AS mapped_district
FROM current c JOIN mapping ON mapping.beat = c.beat
WHERE c.district_num IS NOT NULL AND c.district_num <> mapping.district"""


def beat_index_of(cur: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Distinct beats before ``cutoff`` numbered from 0 in text order.

    The ranking window has no partition key, so it runs over the distinct
    beat list only, a bounded code list, never over incident rows.
    """
    beats = before_cutoff(cur, cutoff).select("beat").distinct()
    return beats.select("beat", (F.row_number().over(Window.orderBy("beat")) - 1).cast("int").alias("idx"))


def beat_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index of each beat seen before the cutoff."""
    return beat_index_of(current(spark, data_dir))


BEAT_INDEX_SQL = CURRENT_INCIDENTS_SQL + """
SELECT beat, CAST(row_number() OVER (ORDER BY beat) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT beat FROM current WHERE ts < TIMESTAMP '2015-05-18 00:00:00')"""
