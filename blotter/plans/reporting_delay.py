"""How late incidents are reported, and what is still to come for the latest weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import week_start
from blotter.operators.joins import with_one_row
from blotter.plans.common import CURRENT_INCIDENTS_SQL, CUTOFF, current
from blotter.sources import tables

WEEKS = 52  # weeks to estimate, and the longest delay that the estimate knows


def nowcast_of(times: DataFrame, cutoff: str = CUTOFF, weeks: int = WEEKS) -> DataFrame:
    """Incidents of the last ``weeks`` weeks before ``cutoff``, a Monday: those that have arrived and those expected in the end.

    ``times`` holds ``ts`` and ``arrived_at``. A week of age a has had a weeks
    for its reports to arrive. How much counts grew from delay d to d + 1 is
    taken from all weeks old enough to tell; an open week's count is multiplied
    by the growth of every delay still ahead of it. Incidents are first counted
    by week and delay, so all later steps see a table bounded by the time span.
    """
    known = times.where((F.col("ts") < F.lit(cutoff)) & (F.col("arrived_at") < F.lit(cutoff)))
    last = date.fromisoformat(cutoff) - timedelta(days=7)
    age = F.floor(F.datediff(F.lit(last), week_start("ts")) / 7)
    delay = F.greatest(F.lit(0), F.floor(F.datediff(week_start("arrived_at"), week_start("ts")) / 7))
    cells = known.select(age.cast("int").alias("age"), delay.cast("int").alias("delay")).groupBy("age", "delay").agg(F.count(F.lit(1)).alias("n"))

    # An incident with delay k counts for growth from d when its week is older than d and k <= d + 1.
    first, end = F.greatest(F.col("delay") - 1, F.lit(0)), F.least(F.col("age") - 1, F.lit(weeks - 1))
    steps = cells.where(first <= end).select("delay", "n", F.explode(F.sequence(first, end)).alias("d"))
    before = F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n")))
    growth = steps.groupBy("d").agg(F.when(before > 0, F.sum("n") / before).otherwise(1.0).alias("f"))
    growth = growth.agg(F.map_from_entries(F.collect_list(F.struct("d", "f"))).alias("growth"))  # one entry per delay

    arrived = cells.groupBy("age").agg(F.sum("n").alias("n_arrived"))
    ages = times.sparkSession.range(weeks).select(F.col("id").cast("int").alias("age"))
    open_weeks = with_one_row(ages.join(F.broadcast(arrived.where(F.col("age") < weeks)), "age", "left"), growth)
    factor = F.aggregate(
        F.sequence(F.col("age"), F.lit(weeks - 1)), F.lit(1.0), lambda f, d: f * F.coalesce(F.try_element_at("growth", d), F.lit(1.0))
    )
    n = F.coalesce("n_arrived", F.lit(0))
    return open_weeks.select(F.date_sub(F.lit(last), F.col("age") * 7).alias("week_start"), n.alias("n_arrived"), (n * factor).alias("n_expected"))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final counts of the last 52 weeks before the cutoff."""
    arrivals = tables.read_table(spark, data_dir, "incident_arrivals")
    return nowcast_of(current(spark, data_dir).select("id", "ts").join(arrivals, "id"))


LATE_REPORT_NOWCAST_SQL = CURRENT_INCIDENTS_SQL + """,
k AS (SELECT CAST(date_diff('day', date_trunc('week', ts), DATE '2015-05-11') / 7 AS INTEGER) AS age,
             greatest(0, date_diff('day', date_trunc('week', ts), date_trunc('week', arrived_at)) // 7) AS delay
      FROM current JOIN incident_arrivals USING (id)
      WHERE ts < TIMESTAMP '2015-05-18' AND arrived_at < TIMESTAMP '2015-05-18'),
d AS (SELECT unnest(range(52)) AS d),
f AS (SELECT d, (SELECT count(*) FROM k WHERE age >= d + 1 AND delay <= d + 1) AS a,
             (SELECT count(*) FROM k WHERE age >= d + 1 AND delay <= d) AS b FROM d),
w AS (SELECT d AS age, (SELECT count(*) FROM k WHERE k.age = d.d) AS n FROM d)
SELECT CAST(DATE '2015-05-11' - CAST(age * 7 AS INTEGER) AS DATE) AS week_start, n AS n_arrived,
       n * (SELECT product(CASE WHEN b = 0 THEN 1.0 ELSE a / b END) FROM f WHERE f.d >= w.age) AS n_expected
FROM w"""
