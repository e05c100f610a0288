"""Time profiles: monthly averages, arrest profile, week-hour heat map,
hourly profiles, the monthly series, the district month panel and daily
rolling counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import weekday_monday0
from blotter.operators.panels import count_by, fill_fixed_domain, zero_fill
from blotter.plans.common import CURRENT_INCIDENTS_SQL, current


def monthly_average_of(cur: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Incidents per calendar month divided by the distinct years that month
    has incidents in (per group). Two partial aggregates, no distinct-count."""
    group = group or []
    timed = cur.where(F.col("ts").isNotNull()).select(
        *group, F.month("ts").alias("month"), F.year("ts").alias("_y")
    )
    per_year = count_by(timed, *group, "month", "_y")
    return per_year.groupBy(*group, "month").agg(
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("avg_incidents")
    )


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average incidents per calendar month over the years that month has incidents."""
    return monthly_average_of(current(spark, data_dir))


MONTHLY_AVERAGE_SQL = CURRENT_INCIDENTS_SQL + """
SELECT CAST(month(ts) AS INTEGER) AS month,
       count(*) / count(DISTINCT year(ts)) AS avg_incidents
FROM current WHERE ts IS NOT NULL GROUP BY 1"""


def monthly_average_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average per offence category."""
    return monthly_average_of(current(spark, data_dir), ["primary_type"]).select(
        "primary_type", "month", "avg_incidents"
    )


MONTHLY_AVERAGE_BY_TYPE_SQL = CURRENT_INCIDENTS_SQL + """
SELECT primary_type, CAST(month(ts) AS INTEGER) AS month,
       count(*) / count(DISTINCT year(ts)) AS avg_incidents
FROM current WHERE ts IS NOT NULL GROUP BY 1, 2"""

# The three dimensions of the arrest profile and their bucket ranges.
PROFILE_DIMENSIONS = [("month", 1, 12), ("hour", 0, 23), ("weekday", 0, 6)]


def arrest_profile_of(cur: DataFrame) -> DataFrame:
    """Arrests by month, hour and weekday: always 43 rows, zeros included."""
    arrests = cur.where(F.col("arrested") & F.col("ts").isNotNull())
    parts = F.array(
        F.struct(F.lit("month").alias("dimension"), F.month("ts").alias("bucket")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("ts").alias("bucket")),
        F.struct(F.lit("weekday").alias("dimension"), weekday_monday0("ts").alias("bucket")),
    )
    long = arrests.select(F.explode(parts).alias("_k"))
    counts = count_by(long, "_k")
    domain = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.lit(b).alias("bucket"))
            for d, lo, hi in PROFILE_DIMENSIONS
            for b in range(lo, hi + 1)
        ]
    )
    filled = fill_fixed_domain(counts, [], "_k", domain, ["n"])
    return filled.select(
        F.col("_k.dimension").alias("dimension"), F.col("_k.bucket").cast("int").alias("bucket"), "n"
    )


def arrest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43-row arrest profile by month of year, hour of day and weekday."""
    return arrest_profile_of(current(spark, data_dir))


ARREST_PROFILE_SQL = CURRENT_INCIDENTS_SQL + """,
a AS (SELECT ts FROM current WHERE arrested AND ts IS NOT NULL),
dom AS (
  SELECT 'month' AS dimension, CAST(b AS INTEGER) AS bucket FROM range(1, 13) t(b)
  UNION ALL SELECT 'hour', CAST(b AS INTEGER) FROM range(0, 24) t(b)
  UNION ALL SELECT 'weekday', CAST(b AS INTEGER) FROM range(0, 7) t(b)
),
c AS (
  SELECT 'month' AS dimension, CAST(month(ts) AS INTEGER) AS bucket, count(*) AS n FROM a GROUP BY 2
  UNION ALL SELECT 'hour', CAST(hour(ts) AS INTEGER), count(*) FROM a GROUP BY 2
  UNION ALL SELECT 'weekday', CAST(isodow(ts) - 1 AS INTEGER), count(*) FROM a GROUP BY 2
)
SELECT dom.dimension, dom.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM dom LEFT JOIN c USING (dimension, bucket)"""


def incidents_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """168-cell week-hour heat map of incidents and arrests."""
    cur = current(spark, data_dir).where(F.col("ts").isNotNull())
    cells = cur.select(
        F.struct(weekday_monday0("ts").alias("weekday"), F.hour("ts").alias("hour")).alias("_k"),
        F.col("arrested"),
    )
    counts = cells.groupBy("_k").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrested").alias("n_arrests")
    )
    domain = F.array(
        *[F.struct(F.lit(w).alias("weekday"), F.lit(h).alias("hour")) for w in range(7) for h in range(24)]
    )
    filled = fill_fixed_domain(counts, [], "_k", domain, ["n", "n_arrests"])
    return filled.select(
        F.col("_k.weekday").cast("int").alias("weekday"), F.col("_k.hour").cast("int").alias("hour"), "n", "n_arrests"
    )


INCIDENTS_BY_HOUR_WEEKDAY_SQL = CURRENT_INCIDENTS_SQL + """,
dom AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(0, 7) a(w), range(0, 24) b(h)),
c AS (SELECT CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
             count(*) AS n, count(*) FILTER (WHERE arrested) AS n_arrests
      FROM current WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT weekday, hour, CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(n_arrests, 0) AS BIGINT) AS n_arrests
FROM dom LEFT JOIN c USING (weekday, hour)"""


def hourly_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence category, incidents in each hour 0..23 and the hour's share."""
    cur = current(spark, data_dir).where(F.col("ts").isNotNull())
    counts = count_by(cur.select("primary_type", F.hour("ts").alias("hour")), "primary_type", "hour")
    filled = fill_fixed_domain(counts, ["primary_type"], "hour", F.sequence(F.lit(0), F.lit(23)), ["n"])
    total = F.sum("n").over(Window.partitionBy("primary_type"))
    return filled.select(
        "primary_type", F.col("hour").cast("int").alias("hour"), "n", (F.col("n") / total).alias("share")
    )


HOURLY_PROFILE_BY_TYPE_SQL = CURRENT_INCIDENTS_SQL + """,
t AS (SELECT DISTINCT primary_type FROM current WHERE ts IS NOT NULL),
c AS (SELECT primary_type, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
      FROM current WHERE ts IS NOT NULL GROUP BY 1, 2),
g AS (SELECT primary_type, CAST(h AS INTEGER) AS hour FROM t, range(0, 24) r(h))
SELECT g.primary_type, g.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.primary_type) AS share
FROM g LEFT JOIN c USING (primary_type, hour)"""


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month incidents and arrests from the first to the last month, no gaps."""
    cur = current(spark, data_dir).where(F.col("ts").isNotNull())
    counts = cur.groupBy(F.year("ts").alias("_y"), F.month("ts").alias("_m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrested").alias("n_arrests")
    )
    ordinal = (F.col("_y") * 12 + F.col("_m") - 1).cast("int")
    keyed = counts.withColumn("_e", F.lit(0))
    decode = [
        F.make_date((F.col("_ord") / 12).cast("int"), (F.col("_ord") % 12 + 1).cast("int"), F.lit(1)).alias(
            "month_start"
        )
    ]
    filled = zero_fill(keyed, "_e", ordinal, ["month_start"], ["n", "n_arrests"], observed_only=False, decode=decode)
    return filled.select("month_start", "n", "n_arrests")


MONTHLY_SERIES_SQL = CURRENT_INCIDENTS_SQL + """,
c AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, count(*) AS n,
             count(*) FILTER (WHERE arrested) AS n_arrests
      FROM current WHERE ts IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(generate_series AS DATE) AS month_start
      FROM generate_series((SELECT min(month_start) FROM c), (SELECT max(month_start) FROM c), INTERVAL 1 MONTH))
SELECT s.month_start, CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(n_arrests, 0) AS BIGINT) AS n_arrests
FROM s LEFT JOIN c USING (month_start)"""


def district_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests per district and month, zero-filled over the whole span.

    Every district gets every month from the first to the last month seen in
    any district, so districts line up for seasonal comparison. The panel is
    built from the (district, month) counts, so its size is districts x
    months whatever the number of incidents.
    """
    cur = current(spark, data_dir).where(F.col("ts").isNotNull() & F.col("district_num").isNotNull())
    counts = cur.groupBy(
        F.col("district_num").alias("district"), F.year("ts").alias("_y"), F.month("ts").alias("_m")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if("arrested").alias("n_arrests"))
    ordinal = (F.col("_y") * 12 + F.col("_m") - 1).cast("int")
    decode = [
        F.make_date((F.col("_ord") / 12).cast("int"), (F.col("_ord") % 12 + 1).cast("int"), F.lit(1)).alias(
            "month_start"
        )
    ]
    filled = zero_fill(counts, "district", ordinal, ["month_start"], ["n", "n_arrests"], observed_only=False, decode=decode)
    return filled.select("district", "month_start", "n", "n_arrests")


DISTRICT_MONTH_PANEL_SQL = CURRENT_INCIDENTS_SQL + """,
f AS (SELECT district_num AS district, CAST(date_trunc('month', ts) AS DATE) AS month_start, arrested
      FROM current WHERE ts IS NOT NULL AND district_num IS NOT NULL),
c AS (SELECT district, month_start, count(*) AS n, count(*) FILTER (WHERE arrested) AS n_arrests
      FROM f GROUP BY 1, 2),
s AS (SELECT CAST(generate_series AS DATE) AS month_start
      FROM generate_series(CAST((SELECT min(month_start) FROM f) AS TIMESTAMP),
                           CAST((SELECT max(month_start) FROM f) AS TIMESTAMP), INTERVAL 1 MONTH)),
g AS (SELECT d.district, s.month_start FROM (SELECT DISTINCT district FROM f) d, s)
SELECT g.district, g.month_start, CAST(coalesce(n, 0) AS BIGINT) AS n,
       CAST(coalesce(n_arrests, 0) AS BIGINT) AS n_arrests
FROM g LEFT JOIN c USING (district, month_start)"""


def district_daily_rolling(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Daily incidents per district over the whole span, with a trailing mean."""
    cur = current(spark, data_dir).where(F.col("ts").isNotNull() & F.col("district_num").isNotNull())
    daily = count_by(cur.select(F.col("district_num").alias("district"), F.to_date("ts").alias("day")), "district", "day")
    ordinal = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    decode = [F.date_add(F.lit("1970-01-01").cast("date"), F.col("_ord")).alias("day")]
    filled = zero_fill(daily, "district", ordinal, ["day"], ["n"], observed_only=False, decode=decode)
    w = (
        Window.partitionBy("district")
        .orderBy(F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")))
        .rangeBetween(-(days - 1), 0)
    )
    return filled.select("district", "day", "n", F.avg("n").over(w).alias("avg_28d"))


DISTRICT_DAILY_ROLLING_SQL = CURRENT_INCIDENTS_SQL + """,
f AS (SELECT district_num AS district, CAST(ts AS DATE) AS day FROM current
      WHERE ts IS NOT NULL AND district_num IS NOT NULL),
c AS (SELECT district, day, count(*) AS n FROM f GROUP BY 1, 2),
s AS (SELECT CAST(generate_series AS DATE) AS day
      FROM generate_series(CAST((SELECT min(day) FROM f) AS TIMESTAMP), CAST((SELECT max(day) FROM f) AS TIMESTAMP), INTERVAL 1 DAY)),
g AS (SELECT d.district, s.day FROM (SELECT DISTINCT district FROM f) d, s)
SELECT g.district, g.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       avg(coalesce(c.n, 0)) OVER (PARTITION BY g.district ORDER BY g.day
           RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS avg_28d
FROM g LEFT JOIN c USING (district, day)"""
