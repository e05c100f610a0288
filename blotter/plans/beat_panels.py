"""Per-beat counts by year and ISO week, their zero-filled panels and what
is built on them: gaps, week profiles, trends, anomalies and histograms.

Panels are built from aggregated counts, so their size is beats x periods
whatever the number of incidents, and every per-beat window below sees at
most one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import iso_week, iso_year
from blotter.operators import panels
from blotter.operators.stats import fixed_histogram, linear_trend
from blotter.plans.common import CURRENT_INCIDENTS_SQL, CUTOFF, FIRST_YEAR, LAST_YEAR, current


def beat_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per beat and year column value (non-zero cells only)."""
    return panels.yearly_counts(current(spark, data_dir)).select(
        "beat", F.col("year").cast("int").alias("year"), F.col("n").cast("bigint").alias("n")
    )


BEAT_YEAR_COUNTS_SQL = CURRENT_INCIDENTS_SQL + """
SELECT beat, year_num AS year, count(*) AS n FROM current WHERE year_num IS NOT NULL GROUP BY 1, 2"""


def yearly_beat_panel_of(cur: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    return panels.yearly_panel(cur, first, last).select(
        "beat", F.col("year").cast("int").alias("year"), "n"
    )


def yearly_beat_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active beat x every year 2001..2015, zero-filled."""
    return yearly_beat_panel_of(current(spark, data_dir))


_YEARLY_PANEL_CTE = CURRENT_INCIDENTS_SQL + """,
yc AS (SELECT beat, year_num AS year, count(*) AS n FROM current
       WHERE year_num BETWEEN 2001 AND 2015 GROUP BY 1, 2),
panel AS (
  SELECT b.beat, CAST(y AS INTEGER) AS year, CAST(coalesce(yc.n, 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT beat FROM yc) b CROSS JOIN range(2001, 2016) r(y)
  LEFT JOIN yc ON yc.beat = b.beat AND yc.year = r.y
)"""

YEARLY_BEAT_PANEL_SQL = _YEARLY_PANEL_CTE + """
SELECT beat, year, n FROM panel"""


def weekly_beat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per beat and ISO week before the cutoff (non-zero cells)."""
    counts = panels.weekly_counts(current(spark, data_dir), CUTOFF)
    return counts.select("beat", F.col("iso_year").cast("int"), F.col("week").cast("int"), "n")


_WEEKLY_COUNTS_CTE = CURRENT_INCIDENTS_SQL + """,
wc AS (SELECT beat, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS week,
              count(*) AS n
       FROM current WHERE ts < TIMESTAMP '2015-05-18 00:00:00' GROUP BY 1, 2, 3),
weeks AS (SELECT DISTINCT iso_year, week FROM wc),
panel AS (
  SELECT b.beat, w.iso_year, w.week, CAST(coalesce(wc.n, 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT beat FROM wc) b CROSS JOIN weeks w
  LEFT JOIN wc ON wc.beat = b.beat AND wc.iso_year = w.iso_year AND wc.week = w.week
)"""

WEEKLY_BEAT_COUNTS_SQL = _WEEKLY_COUNTS_CTE + """
SELECT beat, iso_year, week, n FROM wc"""


def weekly_beat_panel_of(cur: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return panels.weekly_panel(cur, cutoff).select(
        "beat", F.col("iso_year").cast("int").alias("iso_year"), F.col("week").cast("int").alias("week"), "n"
    )


def weekly_beat_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beat x every ISO week observed before the cutoff, zero-filled."""
    return weekly_beat_panel_of(current(spark, data_dir))


WEEKLY_BEAT_PANEL_SQL = _WEEKLY_COUNTS_CTE + """
SELECT beat, iso_year, week, n FROM panel"""


def weekly_beat_panel_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel keyed by calendar year with ISO week, as first computed."""
    filled = panels.weekly_panel_calendar_year(current(spark, data_dir), CUTOFF)
    return filled.select("beat", F.col("year").cast("int"), F.col("week").cast("int"), "n")


WEEKLY_BEAT_PANEL_COMPAT_SQL = CURRENT_INCIDENTS_SQL + """,
wc AS (SELECT beat, CAST(year(ts) AS INTEGER) AS year, CAST(weekofyear(ts) AS INTEGER) AS week, count(*) AS n
       FROM current WHERE ts < TIMESTAMP '2015-05-18 00:00:00' GROUP BY 1, 2, 3),
weeks AS (SELECT DISTINCT year, week FROM wc)
SELECT b.beat, w.year, w.week, CAST(coalesce(wc.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT beat FROM wc) b CROSS JOIN weeks w
LEFT JOIN wc ON wc.beat = b.beat AND wc.year = w.year AND wc.week = w.week"""


def missing_beat_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the weekly grid in which a beat has no incident."""
    return panels.missing_cells(weekly_beat_panel(spark, data_dir), "beat", ["iso_year", "week"])


MISSING_BEAT_WEEKS_SQL = _WEEKLY_COUNTS_CTE + """
SELECT beat, iso_year, week FROM panel WHERE n = 0"""


def observed_year_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO weeks with any incident before the cutoff: incidents and distinct beats."""
    rows = panels.before_cutoff(current(spark, data_dir), CUTOFF)
    return rows.groupBy(
        iso_year("ts").cast("int").alias("iso_year"), iso_week("ts").cast("int").alias("week")
    ).agg(F.count(F.lit(1)).alias("n_incidents"), F.countDistinct("beat").alias("n_beats"))


OBSERVED_YEAR_WEEKS_SQL = CURRENT_INCIDENTS_SQL + """
SELECT CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS week,
       count(*) AS n_incidents, count(DISTINCT beat) AS n_beats
FROM current WHERE ts < TIMESTAMP '2015-05-18 00:00:00' GROUP BY 1, 2"""


def year_beat_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per year: all panel beats in text order and their counts.

    Each row is as wide as the number of beats (a bounded code list), which
    is what a dense observation vector needs.
    """
    panel = yearly_beat_panel(spark, data_dir)
    per_year = panel.groupBy("year").agg(
        F.array_sort(F.collect_list(F.struct("beat", F.col("n").cast("double").alias("v")))).alias("_p")
    )
    return per_year.select(
        "year",
        F.transform("_p", lambda e: e["beat"]).alias("beats"),
        F.transform("_p", lambda e: e["v"]).alias("counts"),
    )


YEAR_BEAT_VECTORS_SQL = _YEARLY_PANEL_CTE + """
SELECT year, list(beat ORDER BY beat) AS beats, list(CAST(n AS DOUBLE) ORDER BY beat) AS counts
FROM panel GROUP BY year"""


def beat_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per beat and week of year: years seen, mean and largest weekly count."""
    panel = weekly_beat_panel(spark, data_dir)
    return panel.groupBy("beat", "week").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("n").alias("avg_n"), F.max("n").alias("max_n")
    )


BEAT_WEEK_PROFILE_SQL = _WEEKLY_COUNTS_CTE + """
SELECT beat, week, count(*) AS n_years, avg(n) AS avg_n, max(n) AS max_n FROM panel GROUP BY 1, 2"""

# Bucket edges of the beat-week count distribution; the last bucket is closed.
WEEKLY_COUNT_EDGES = [0, 1, 2, 3, 5, 10, 20, 50, 100]


def weekly_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel cells per count bucket, always eight rows."""
    hist = fixed_histogram(weekly_beat_panel(spark, data_dir), "n", WEEKLY_COUNT_EDGES)
    return hist.select(F.col("lo").cast("int"), F.col("hi").cast("int"), F.col("n").cast("bigint").alias("n_cells"))


WEEKLY_COUNT_HISTOGRAM_SQL = _WEEKLY_COUNTS_CTE + """,
edges AS (SELECT * FROM (VALUES (0, 1), (1, 2), (2, 3), (3, 5), (5, 10), (10, 20), (20, 50), (50, 100)) e(lo, hi))
SELECT CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi,
       CAST((SELECT count(*) FROM panel WHERE n >= lo AND (n < hi OR (hi = 100 AND n <= 100))) AS BIGINT) AS n_cells
FROM edges"""


def weekly_anomalies(spark: SparkSession, data_dir: str, lookback: int = 52, z_min: float = 3.0) -> DataFrame:
    """Beat-weeks at least ``z_min`` standard deviations from the prior year of weeks."""
    panel = weekly_beat_panel(spark, data_dir)
    w = Window.partitionBy("beat").orderBy("iso_year", "week").rowsBetween(-lookback, -1)
    stats = panel.select(
        "*",
        F.count("n").over(w).alias("_k"),
        F.avg("n").over(w).alias("mean"),
        F.stddev_samp("n").over(w).alias("sd"),
    )
    z = (F.col("n") - F.col("mean")) / F.col("sd")
    return (
        stats.where((F.col("_k") >= lookback) & (F.col("sd") > 0))
        .select("beat", "iso_year", "week", "n", "mean", "sd", z.alias("z"))
        .where(F.abs(F.col("z")) >= z_min)
    )


WEEKLY_ANOMALIES_SQL = _WEEKLY_COUNTS_CTE + """,
s AS (SELECT *, count(n) OVER w AS k, avg(n) OVER w AS mean, stddev_samp(n) OVER w AS sd
      FROM panel WINDOW w AS (PARTITION BY beat ORDER BY iso_year, week ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING))
SELECT beat, iso_year, week, n, mean, sd, (n - mean) / sd AS z
FROM s WHERE k >= 52 AND sd > 0 AND abs((n - mean) / sd) >= 3"""


def beat_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope, intercept and r^2 of each beat's yearly counts."""
    return linear_trend(yearly_beat_panel(spark, data_dir), "beat", "year", "n")


BEAT_YEARLY_TREND_SQL = _YEARLY_PANEL_CTE + """
SELECT beat, regr_slope(n, year) AS slope, regr_intercept(n, year) AS intercept,
       CASE WHEN stddev_pop(n) > 0 THEN regr_r2(n, year) END AS r2, CAST(sum(n) AS BIGINT) AS total
FROM panel GROUP BY beat"""
