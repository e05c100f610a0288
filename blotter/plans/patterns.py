"""Patterns in space and time that patrols are planned by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import epoch_seconds
from blotter.operators.joins import stored, with_one_row
from blotter.operators.nearby import earlier_neighbours
from blotter.operators.stats import top_k_per_group
from blotter.plans.common import BOUNDARY, CURRENT_INCIDENTS_SQL, current
from blotter.plans.hotspots import in_cells
from blotter.sources.tables import read_table

NEAR, DAYS = 1000, 14  # coordinate units and days within which an offence counts as a near repeat


def near_repeats_of(cur: DataFrame, distance: int = NEAR, days: int = DAYS) -> DataFrame:
    """Current incidents that follow others of the same offence nearby, with their number and the latest one's time.

    Incidents without a readable time or coordinates take no part.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def time(seconds: str):
        return start + F.make_dt_interval(secs=F.col(seconds))

    digits = F.col("x_coordinate").rlike(r"^[0-9]+\z") & F.col("y_coordinate").rlike(r"^[0-9]+\z")
    points = cur.where(F.col("ts").isNotNull() & digits).select(
        "id", F.col("primary_type").alias("kind"), F.col("x_coordinate").try_cast("bigint").alias("x"),
        F.col("y_coordinate").try_cast("bigint").alias("y"), epoch_seconds("ts").alias("at"),
    )
    found = earlier_neighbours(points.dropna(subset=["kind", "x", "y"]), distance, days * 86400)
    return found.select("id", F.col("kind").alias("primary_type"), time("at").alias("ts"), "n_earlier", time("last_earlier").alias("last_earlier_ts"))


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with an earlier one of the same offence within 1,000 units and 14 days."""
    return near_repeats_of(current(spark, data_dir))


NEAR_REPEATS_SQL = CURRENT_INCIDENTS_SQL + """,
p AS (SELECT id, primary_type, ts, CAST(x_coordinate AS BIGINT) AS x, CAST(y_coordinate AS BIGINT) AS y FROM current
      WHERE ts IS NOT NULL AND regexp_full_match(x_coordinate, '[0-9]+') AND regexp_full_match(y_coordinate, '[0-9]+'))
SELECT a.id, any_value(a.primary_type) AS primary_type, any_value(a.ts) AS ts, count(*) AS n_earlier, max(b.ts) AS last_earlier_ts
FROM p a JOIN p b ON a.primary_type = b.primary_type AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 14 DAY
 AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
GROUP BY a.id"""


def hot_areas_of(cells: DataFrame) -> DataFrame:
    """How far each cell and those touching it lie above chance: the Getis-Ord Gi* statistic ``z``.

    ``cells`` holds ``cell_x``, ``cell_y`` and ``n``, one row per cell of the
    study area. Each cell adds its count to itself and its eight neighbours, so
    no cells are paired. ``z`` is null where all cells have the same count or
    all are neighbours.
    """
    number = F.count(F.lit(1))
    varied = number * F.sum(F.col("n") * F.col("n")) > F.sum("n") * F.sum("n")
    whole = cells.agg(number.alias("_all"), F.avg("n").alias("_mean"), F.when(varied, F.stddev_pop("n")).alias("_sd"))
    beside = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    spread = cells.select("cell_x", "cell_y", "n", F.explode(beside).alias("_dx")).select("*", F.explode(beside).alias("_dy"))
    around = spread.groupBy((F.col("cell_x") + F.col("_dx")).alias("cell_x"), (F.col("cell_y") + F.col("_dy")).alias("cell_y")).agg(
        number.alias("n_cells"), F.sum("n").alias("n_around")
    )
    found = with_one_row(cells.join(around, ["cell_x", "cell_y"]), whole)
    k, n = F.col("n_cells"), F.col("_all")
    z = F.when(n > k, (F.col("n_around") - k * F.col("_mean")) / (F.col("_sd") * F.sqrt((n * k - k * k) / (n - 1))))
    return found.select("cell_x", "cell_y", "n", "n_cells", "n_around", z.alias("z"))


def hot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid cell with its incidents after 2011 and how hot its surroundings are."""
    cells = in_cells(current(spark, data_dir)).groupBy("cell_x", "cell_y")
    return hot_areas_of(cells.agg(F.count_if(F.coalesce(F.col("year_num") > BOUNDARY, F.lit(False))).alias("n")))


HOT_AREAS_SQL = CURRENT_INCIDENTS_SQL + """,
c AS (SELECT CAST(x_coordinate AS BIGINT) // 1000 AS cell_x, CAST(y_coordinate AS BIGINT) // 1000 AS cell_y,
             count(*) FILTER (WHERE year_num > 2011) AS n FROM current
      WHERE regexp_full_match(x_coordinate, '[0-9]+') AND regexp_full_match(y_coordinate, '[0-9]+') GROUP BY 1, 2),
s AS (SELECT count(*) AS t, avg(n) AS mean, stddev_pop(n) AS sd FROM c),
a AS (SELECT a.cell_x, a.cell_y, any_value(a.n) AS n, count(*) AS k, CAST(sum(b.n) AS BIGINT) AS n_around
      FROM c a JOIN c b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY 1, 2)
SELECT cell_x, cell_y, n, k AS n_cells, n_around,
       CASE WHEN sd > 0 AND k < t THEN (n_around - k * mean) / (sd * sqrt((t * k - k * k) / (t - 1))) END AS z
FROM a, s"""


def hot_spot_backtest_of(times: DataFrame, k: int = 10, history: int = 12) -> DataFrame:
    """For each month, how many incidents fell on the ``k`` blocks known to be busiest in the ``history`` months before.

    ``times`` holds ``block``, ``ts`` and ``arrived_at`` (null if unknown). An
    incident is known in a month if it arrived before its first day. Incidents
    are first counted by block, month and month of arrival, once; only these
    counts are handed on to the months in whose history they lie.
    """
    def month(c):
        return (F.year(c) * 12 + F.month(c) - 1).cast("int")

    counts = times.where(F.col("ts").isNotNull()).groupBy("block", month("ts").alias("month"), month("arrived_at").alias("arrived")).agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "block-months")
    monthly = counts.groupBy("month", "block").agg(F.sum("n").alias("n"))
    first, last = F.greatest("month", "arrived") + 1, F.col("month") + history
    known = counts.where(F.col("arrived").isNotNull() & (first <= last)).select("block", "n", F.explode(F.sequence(first, last)).alias("month"))
    known = known.groupBy("month", "block").agg(F.sum("n").alias("n"))

    busiest = [F.desc("n"), F.asc("block")]
    hot = top_k_per_group(known, ["month"], busiest, k).select("month", "block")
    hits = monthly.join(hot, ["month", "block"]).groupBy("month").agg(F.sum("n").alias("n_hit"))
    best = top_k_per_group(monthly, ["month"], busiest, k).groupBy("month").agg(F.sum("n").alias("n_best"))
    totals = monthly.groupBy("month").agg(F.sum("n").alias("n"))
    tested = with_one_row(totals, totals.agg(F.min("month").alias("_first"))).where(F.col("month") >= F.col("_first") + history)
    tested = tested.join(hits, "month", "left").join(best, "month")
    n_hit = F.coalesce("n_hit", F.lit(0))
    start = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return tested.select(start.alias("month_start"), "n", n_hit.alias("n_hit"), "n_best", (n_hit / F.col("n")).alias("hit_rate"))


def hot_spot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's incidents on the ten blocks that were busiest in the year before."""
    arrivals = read_table(spark, data_dir, "incident_arrivals")
    return hot_spot_backtest_of(current(spark, data_dir).select("id", "block", "ts").join(arrivals, "id", "left"))


HOT_SPOT_BACKTEST_SQL = CURRENT_INCIDENTS_SQL + """,
i AS (SELECT block, date_trunc('month', ts) AS m, ts, arrived_at FROM current LEFT JOIN incident_arrivals USING (id) WHERE ts IS NOT NULL),
months AS (SELECT m, count(*) AS n FROM i GROUP BY m HAVING m >= (SELECT min(m) FROM i) + INTERVAL 12 MONTH),
hot AS (SELECT months.m, i.block FROM months JOIN i ON i.ts >= months.m - INTERVAL 12 MONTH AND i.ts < months.m AND i.arrived_at < months.m
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY months.m ORDER BY count(*) DESC, i.block) <= 10),
own AS (SELECT m, block, count(*) AS n, row_number() OVER (PARTITION BY m ORDER BY count(*) DESC, block) AS r FROM i GROUP BY 1, 2)
SELECT *, n_hit / n AS hit_rate FROM (SELECT CAST(months.m AS DATE) AS month_start, months.n,
       (SELECT CAST(coalesce(sum(own.n), 0) AS BIGINT) FROM own JOIN hot USING (m, block) WHERE own.m = months.m) AS n_hit,
       (SELECT CAST(sum(own.n) AS BIGINT) FROM own WHERE own.m = months.m AND r <= 10) AS n_best
FROM months)"""
