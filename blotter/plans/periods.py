"""Before-and-after comparisons across a boundary year.

Each key (district, beat, or district within an offence category) gets a
yearly rate on both sides of the boundary from one aggregate; the paired
test then reduces the per-key differences in a second, tiny aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import int_if_digits
from blotter.operators.stats import paired_test, paired_test_floored, period_rates
from blotter.plans.common import BOUNDARY, CURRENT_INCIDENTS_SQL, LENGTHS, RETIRED, current


def _district_rows(cur: DataFrame, exclude: list[int] = RETIRED) -> DataFrame:
    return cur.where(
        F.col("year_num").isNotNull() & F.col("district_num").isNotNull() & ~F.col("district_num").isin(exclude)
    ).withColumn("district", F.col("district_num"))


def paired_district_rates_of(
    cur: DataFrame, boundary: int = BOUNDARY, lengths=LENGTHS, exclude: list[int] = RETIRED
) -> DataFrame:
    """District rates before and after ``boundary``; one-sided districts dropped."""
    return period_rates(_district_rows(cur, exclude), "district", boundary, lengths).select(
        F.col("district").cast("int").alias("district"), "before", "after", "diff"
    )


def paired_district_rates(spark: SparkSession, data_dir: str, exclude: list[int] = RETIRED) -> DataFrame:
    """Yearly incident rate of each district up to 2011 and after it, without the districts in ``exclude``."""
    return paired_district_rates_of(current(spark, data_dir), exclude=exclude)


_RATES_SQL = CURRENT_INCIDENTS_SQL + """,
rates AS (
  SELECT district_num AS district,
         count(*) FILTER (WHERE year_num <= 2011) / 11.0 AS before,
         count(*) FILTER (WHERE year_num > 2011) / 4.0 AS after
  FROM current
  WHERE year_num IS NOT NULL AND district_num IS NOT NULL AND district_num NOT IN (13, 21, 23, 31)
  GROUP BY 1
  HAVING count(*) FILTER (WHERE year_num <= 2011) > 0 AND count(*) FILTER (WHERE year_num > 2011) > 0
)"""

PAIRED_DISTRICT_RATES_SQL = _RATES_SQL + """
SELECT district, before, after, before - after AS diff FROM rates"""


_TEST_SELECT_SQL = """
SELECT CAST(count(d) AS BIGINT) AS n, avg(d) AS mean_diff,
       CASE WHEN count(d) >= 2 THEN stddev_samp(d) END AS sd_diff,
       CASE WHEN count(d) >= 2 AND stddev_samp(d) <> 0 THEN avg(d) / stddev_samp(d) END AS effect_size,
       CASE WHEN count(d) >= 2 AND stddev_samp(d) <> 0 THEN avg(d) / stddev_samp(d) * sqrt(count(d)) END AS t_stat,
       CAST(count(d) - 1 AS BIGINT) AS dof"""


def period_comparison(spark: SparkSession, data_dir: str, exclude: list[int] = RETIRED) -> DataFrame:
    """Paired test of district rates up to 2011 against the years after, without the districts in ``exclude``."""
    return paired_test(paired_district_rates(spark, data_dir, exclude))


PERIOD_COMPARISON_SQL = _RATES_SQL + _TEST_SELECT_SQL + """
FROM (SELECT before - after AS d FROM rates)"""


# Raw district texts the older comparison drops before reading districts as numbers.
COMPAT_EXCLUDED_TEXT = ["031", "023", "021", "013"]


def period_comparison_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison as first computed: raw-text exclusion and integer floors.

    Districts are excluded by their exact text, so '13' survives where '013'
    does not; rates, the mean difference and the variance are floored.
    """
    cur = current(spark, data_dir)
    rows = cur.where(
        F.col("district").isNotNull()
        & (F.col("district") != "")
        & ~F.col("district").isin(COMPAT_EXCLUDED_TEXT)
        & F.col("year_num").isNotNull()
    ).withColumn("district_int", int_if_digits("district")).where(F.col("district_int").isNotNull())
    counts = rows.groupBy("district_int").agg(
        F.count_if(F.col("year_num") <= BOUNDARY).alias("_nb"), F.count_if(F.col("year_num") > BOUNDARY).alias("_na")
    ).where((F.col("_nb") > 0) & (F.col("_na") > 0))
    before = F.floor(F.col("_nb") / F.lit(LENGTHS[0]))
    after = F.floor(F.col("_na") / F.lit(LENGTHS[1]))
    return paired_test_floored(counts.select((before - after).alias("diff")))


PERIOD_COMPARISON_COMPAT_SQL = CURRENT_INCIDENTS_SQL + """,
c AS (
  SELECT CAST(district AS INTEGER) AS district,
         floor(count(*) FILTER (WHERE year_num <= 2011) / 11.0) AS before,
         floor(count(*) FILTER (WHERE year_num > 2011) / 4.0) AS after
  FROM current
  WHERE district IS NOT NULL AND district <> '' AND district NOT IN ('031', '023', '021', '013')
    AND regexp_full_match(district, '[0-9]+') AND year_num IS NOT NULL
  GROUP BY 1
  HAVING count(*) FILTER (WHERE year_num <= 2011) > 0 AND count(*) FILTER (WHERE year_num > 2011) > 0
),
d AS (SELECT CAST(before - after AS BIGINT) AS d FROM c),
m AS (SELECT count(*) AS n, floor(sum(d) / count(*)) AS mean FROM d),
s AS (SELECT m.n, m.mean, sum((d.d - m.mean) * (d.d - m.mean)) AS ss FROM d, m GROUP BY m.n, m.mean),
t AS (SELECT n, mean, CASE WHEN n >= 2 THEN sqrt(floor(ss / (n - 1))) END AS sd FROM s)
SELECT CAST(n AS BIGINT) AS n, CAST(mean AS DOUBLE) AS mean_diff, sd AS sd_diff,
       CASE WHEN sd <> 0 THEN mean / sd END AS effect_size,
       CASE WHEN sd <> 0 THEN mean / sd * sqrt(n) END AS t_stat,
       CAST(n - 1 AS BIGINT) AS dof
FROM t"""


def period_comparison_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired district comparison run separately for each offence category."""
    rates = period_rates(_district_rows(current(spark, data_dir)), ["primary_type", "district"], BOUNDARY, LENGTHS)
    return paired_test(rates, ["primary_type"])


PERIOD_COMPARISON_BY_TYPE_SQL = CURRENT_INCIDENTS_SQL + """,
rates AS (
  SELECT primary_type, district_num AS district,
         count(*) FILTER (WHERE year_num <= 2011) / 11.0 AS before,
         count(*) FILTER (WHERE year_num > 2011) / 4.0 AS after
  FROM current
  WHERE year_num IS NOT NULL AND district_num IS NOT NULL AND district_num NOT IN (13, 21, 23, 31)
  GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE year_num <= 2011) > 0 AND count(*) FILTER (WHERE year_num > 2011) > 0
)""" + _TEST_SELECT_SQL.replace("SELECT ", "SELECT primary_type, ", 1) + """
FROM (SELECT primary_type, before - after AS d FROM rates) GROUP BY primary_type"""


def beat_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired comparison with beats as the pairs (no exclusions)."""
    return paired_test(period_rates(current(spark, data_dir), "beat", BOUNDARY, LENGTHS))


BEAT_PERIOD_COMPARISON_SQL = CURRENT_INCIDENTS_SQL + """,
rates AS (
  SELECT beat, count(*) FILTER (WHERE year_num <= 2011) / 11.0 AS before,
         count(*) FILTER (WHERE year_num > 2011) / 4.0 AS after
  FROM current WHERE year_num IS NOT NULL GROUP BY 1
  HAVING count(*) FILTER (WHERE year_num <= 2011) > 0 AND count(*) FILTER (WHERE year_num > 2011) > 0
)""" + _TEST_SELECT_SQL + """
FROM (SELECT before - after AS d FROM rates)"""
