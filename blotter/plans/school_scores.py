"""Which school scores go along with crime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import int_if_digits
from blotter.operators.joins import small_side
from blotter.plans.common import current
from blotter.plans.districts import _MAPPING_CTE, mapping_of
from blotter.sources import tables

SCORES = [c for c in tables.SCHOOL_COLUMNS if c.startswith("metric_")]
SCORE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"  # 'NDA' and other text is no score


def score_correlations(incidents: DataFrame, schools: DataFrame) -> DataFrame:
    """Each score's correlation with ``n`` incidents over the districts that have both.

    ``incidents`` holds one row per ``district``. ``r`` is null with fewer than
    two districts or when all have the same score or number of incidents. Means
    are taken in decimals, so that equal ones are seen to be equal.
    """
    spark = incidents.sparkSession
    placed = schools.select(int_if_digits("police_district").alias("district"), *SCORES).where(F.col("district").isNotNull())
    scores = placed.unpivot("district", SCORES, "metric", "text").where(F.col("text").rlike(SCORE_PATTERN))
    means = scores.groupBy("metric", "district").agg(F.avg(F.col("text").try_cast("decimal(30,10)")).alias("score"))
    both = small_side(means).join(incidents, "district")
    varied = (F.min("score") < F.max("score")) & (F.min("n") < F.max("n"))
    score, n = F.col("score").cast("double"), F.col("n").cast("double")
    r = F.when(varied, F.covar_pop(score, n) / (F.stddev_pop(score) * F.stddev_pop(n)))  # corr() fails on constants
    found = both.groupBy("metric").agg(F.count(F.lit(1)).alias("n_districts"), r.alias("r"))
    metrics = spark.range(1).select(F.explode(F.array(*map(F.lit, SCORES))).alias("metric"))
    return metrics.join(F.broadcast(found), "metric", "left").select("metric", F.coalesce("n_districts", F.lit(0)).alias("n_districts"), "r")


def school_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 68 school scores with their correlation to incidents per police district."""
    cur = current(spark, data_dir).select("beat", "ts")
    schools = tables.schools(spark, data_dir)
    districts = mapping_of(cur, tables.beat_overrides(spark, data_dir), schools).select("beat", "district")
    per_beat = cur.groupBy("beat").agg(F.count(F.lit(1)).alias("n"))
    return score_correlations(per_beat.join(districts, "beat").groupBy("district").agg(F.sum("n").alias("n")), schools)


SCHOOL_SCORE_CORRELATIONS_SQL = _MAPPING_CTE + f""",
inc AS (SELECT m.district, count(*) AS n FROM current c JOIN mapping m ON m.beat = c.beat WHERE m.district IS NOT NULL GROUP BY 1),
long AS (UNPIVOT (SELECT police_district, {', '.join(SCORES)} FROM schools) ON {', '.join(SCORES)} INTO NAME metric VALUE text),
means AS (SELECT metric, CAST(police_district AS INTEGER) AS district, avg(CAST(text AS DECIMAL(30, 10))) AS score FROM long
          WHERE regexp_full_match(police_district, '[0-9]+') AND regexp_full_match(text, '-?[0-9]+(\\.[0-9]+)?') GROUP BY 1, 2),
found AS (SELECT metric, count(*) AS n_districts,
                 CASE WHEN max(score) > min(score) AND max(n) > min(n) THEN corr(score, n) END AS r
          FROM means JOIN inc USING (district) GROUP BY metric)
SELECT metric, coalesce(n_districts, 0) AS n_districts, r
FROM (SELECT unnest({SCORES}) AS metric) LEFT JOIN found USING (metric)"""
