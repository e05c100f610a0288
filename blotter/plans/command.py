"""The weekly command report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import small_side
from blotter.operators.panels import before_cutoff
from blotter.plans.common import CUTOFF, current
from blotter.plans.districts import _MAPPING_CTE, mapping_of
from blotter.sources import tables


def report_periods(cutoff: str) -> dict[str, tuple[date, date]]:
    """First day and day after the last of each period that ends before ``cutoff``, and of the same dates a year earlier."""
    end = date.fromisoformat(cutoff)
    starts = {"week": end - timedelta(days=7), "weeks4": end - timedelta(days=28), "ytd": (end - timedelta(days=1)).replace(month=1, day=1)}
    periods = {name: (start, end) for name, start in starts.items()}

    def year_before(day: date) -> date:
        leap_day = (day.month, day.day) == (2, 29)
        return date(day.year - 1, 3, 1) if leap_day else day.replace(year=day.year - 1)

    return periods | {f"{name}_before": (year_before(a), year_before(b)) for name, (a, b) in periods.items()}


def command_report_of(cur: DataFrame, districts: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Counts per district and offence with subtotals, this year and last.

    ``districts`` maps ``beat`` to ``district``. A null offence or district
    means all of them; incidents without a district count in the city's rows
    only. Incidents are counted by beat and offence first, in one pass for all
    periods; subtotals are made from these counts.
    """
    periods = report_periods(cutoff)
    start = min(a for a, _ in periods.values())
    rows = before_cutoff(cur, cutoff).where(F.col("ts") >= F.lit(start))
    counts = rows.groupBy("beat", "primary_type").agg(*(
        F.count_if((F.col("ts") >= F.lit(a)) & (F.col("ts") < F.lit(b))).alias(name) for name, (a, b) in periods.items()
    ))
    placed = counts.join(small_side(districts.select("beat", "district")), "beat", "left")
    totals = placed.cube("district", "primary_type").agg(
        F.grouping("district").alias("_city"), F.grouping("primary_type").alias("_all"), *(F.sum(name).alias(name) for name in periods)
    )
    real = (F.col("district").isNotNull() | (F.col("_city") == 1)) & (F.col("primary_type").isNotNull() | (F.col("_all") == 1))
    change = F.when(F.col("ytd_before") > 0, F.try_divide(F.col("ytd") - F.col("ytd_before"), F.col("ytd_before")))
    return totals.where(real & ((F.col("ytd") > 0) | (F.col("ytd_before") > 0))).select(
        "district", "primary_type", *(c for name in ("week", "weeks4", "ytd") for c in (name, f"{name}_before")), change.alias("ytd_change")
    )


def command_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for the last whole week of the known data."""
    cur = current(spark, data_dir).select("beat", "primary_type", "ts")
    districts = mapping_of(cur, tables.beat_overrides(spark, data_dir), tables.schools(spark, data_dir))
    return command_report_of(cur, districts)


COMMAND_REPORT_SQL = _MAPPING_CTE + """,
t AS (SELECT district, primary_type, grouping(district) AS city, grouping(primary_type) AS every,
             count(*) FILTER (WHERE ts >= DATE '2015-05-11') AS week,
             count(*) FILTER (WHERE ts >= DATE '2014-05-11' AND ts < DATE '2014-05-18') AS week_before,
             count(*) FILTER (WHERE ts >= DATE '2015-04-20') AS weeks4,
             count(*) FILTER (WHERE ts >= DATE '2014-04-20' AND ts < DATE '2014-05-18') AS weeks4_before,
             count(*) FILTER (WHERE ts >= DATE '2015-01-01') AS ytd,
             count(*) FILTER (WHERE ts >= DATE '2014-01-01' AND ts < DATE '2014-05-18') AS ytd_before
      FROM (SELECT c.ts, c.primary_type, m.district FROM current c LEFT JOIN mapping m ON m.beat = c.beat WHERE c.ts < DATE '2015-05-18')
      GROUP BY CUBE (district, primary_type))
SELECT district, primary_type, week, week_before, weeks4, weeks4_before, ytd, ytd_before,
       CASE WHEN ytd_before > 0 THEN (ytd - ytd_before) / ytd_before END AS ytd_change
FROM t WHERE ytd + ytd_before > 0 AND (city = 1 OR district IS NOT NULL) AND (every = 1 OR primary_type IS NOT NULL)"""
