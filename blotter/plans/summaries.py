"""Grouped summaries of current incidents: by district, area, offence code,
place type, category and year, and category mix per beat.

All are single aggregations with map-side partial counts; a skewed key
(one busy block or district) reaches its reducer as one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import epoch_seconds
from blotter.functions.parsing import int_if_digits
from blotter.plans.common import CURRENT_INCIDENTS_SQL, current


def incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests per normalised district; unreadable districts form one group."""
    return current(spark, data_dir).groupBy(F.col("district_num").alias("district")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrested").alias("n_arrests")
    )


INCIDENTS_BY_DISTRICT_SQL = CURRENT_INCIDENTS_SQL + """
SELECT district_num AS district, count(*) AS n, count(*) FILTER (WHERE arrested) AS n_arrests
FROM current GROUP BY 1"""


def community_area_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests per community area and year; unrecorded areas as one group."""
    cur = current(spark, data_dir).where(F.col("year_num").isNotNull())
    return cur.groupBy(
        int_if_digits("community_area").alias("area"), F.col("year_num").alias("year")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if("arrested").alias("n_arrests"))


COMMUNITY_AREA_YEARLY_SQL = CURRENT_INCIDENTS_SQL + """
SELECT CASE WHEN regexp_full_match(community_area, '[0-9]+') THEN TRY_CAST(community_area AS INTEGER) END AS area,
       year_num AS year, count(*) AS n, count(*) FILTER (WHERE arrested) AS n_arrests
FROM current WHERE year_num IS NOT NULL GROUP BY 1, 2"""


def offence_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence code: volume, its categories and the arrest share.

    The category set per code is a short code list, so collecting it per
    group stays small.
    """
    per_code = current(spark, data_dir).groupBy("iucr").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("primary_type")).alias("types"),
        F.count_if("arrested").alias("_a"),
    )
    return per_code.select(
        "iucr", "n", F.size("types").cast("bigint").alias("n_types"), "types", (F.col("_a") / F.col("n")).alias("arrest_rate")
    )


OFFENCE_CODE_SUMMARY_SQL = CURRENT_INCIDENTS_SQL + """
SELECT iucr, count(*) AS n, CAST(count(DISTINCT primary_type) AS BIGINT) AS n_types,
       list_sort(list(DISTINCT primary_type)) AS types,
       count(*) FILTER (WHERE arrested) / count(*) AS arrest_rate
FROM current GROUP BY iucr"""


def location_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and domestic share per place type; blank place types form one group."""
    trimmed = F.regexp_replace(F.col("location_description"), r"^\s+|\s+$", "")
    place = F.when(trimmed != "", trimmed)
    counts = current(spark, data_dir).groupBy(place.alias("place")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("domestic_flag").alias("n_domestic")
    )
    return counts.select("place", "n", "n_domestic", (F.col("n_domestic") / F.col("n")).alias("domestic_share"))


LOCATION_TYPE_COUNTS_SQL = CURRENT_INCIDENTS_SQL + """,
p AS (SELECT nullif(regexp_replace(location_description, '^\\s+|\\s+$', '', 'g'), '') AS place, domestic_flag FROM current)
SELECT place, count(*) AS n, count(*) FILTER (WHERE domestic_flag) AS n_domestic,
       count(*) FILTER (WHERE domestic_flag) / count(*) AS domestic_share
FROM p GROUP BY place"""


def arrest_rate_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest share per offence category and year of occurrence."""
    cur = current(spark, data_dir).where(F.col("ts").isNotNull())
    counts = cur.groupBy("primary_type", F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrested").alias("n_arrests")
    )
    return counts.select("primary_type", "year", "n", "n_arrests", (F.col("n_arrests") / F.col("n")).alias("arrest_rate"))


ARREST_RATE_BY_TYPE_YEAR_SQL = CURRENT_INCIDENTS_SQL + """
SELECT primary_type, CAST(year(ts) AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE arrested) AS n_arrests, count(*) FILTER (WHERE arrested) / count(*) AS arrest_rate
FROM current WHERE ts IS NOT NULL GROUP BY 1, 2"""


def district_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, arrests and domestic incidents per district and year."""
    cur = current(spark, data_dir).where(F.col("district_num").isNotNull() & F.col("year_num").isNotNull())
    return cur.groupBy(F.col("district_num").alias("district"), F.col("year_num").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrested").alias("n_arrests"), F.count_if("domestic_flag").alias("n_domestic")
    )


DISTRICT_YEARLY_SUMMARY_SQL = CURRENT_INCIDENTS_SQL + """
SELECT district_num AS district, year_num AS year, count(*) AS n,
       count(*) FILTER (WHERE arrested) AS n_arrests, count(*) FILTER (WHERE domestic_flag) AS n_domestic
FROM current WHERE district_num IS NOT NULL AND year_num IS NOT NULL GROUP BY 1, 2"""


def beat_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each offence category within each beat.

    The share window runs over the aggregated (beat, category) rows, at most
    one per category per beat.
    """
    counts = current(spark, data_dir).groupBy("beat", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("beat"))
    return counts.select("beat", "primary_type", "n", (F.col("n") / total).alias("share"))


BEAT_TYPE_MIX_SQL = CURRENT_INCIDENTS_SQL + """
SELECT beat, primary_type, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY beat) AS share
FROM current GROUP BY 1, 2"""


def report_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days from occurrence to last update.

    ``percentile_approx`` keeps a bounded quantile sketch per category, with
    rank error at most n / ``accuracy``.
    """
    cur = current(spark, data_dir).where(F.col("ts").isNotNull() & F.col("updated_ts").isNotNull())
    lag = (epoch_seconds("updated_ts") - epoch_seconds("ts")) / F.lit(86400.0)
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    per = cur.groupBy("primary_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("primary_type", "n", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))

