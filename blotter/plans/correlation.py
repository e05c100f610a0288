"""Correlation of beats' yearly counts: the full matrix, the strongest pairs
and groups of strongly correlated beats.

The matrix has B(B-1)/2 rows for B beats; it is computed tile by tile
(see ``operators.stats.all_pairs``) so no task holds all beats against all
beats, and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.operators.stats import correlation_pairs, top_k
from blotter.plans.beat_panels import _YEARLY_PANEL_CTE, yearly_beat_panel


def beat_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of yearly counts (2001..2015) for every pair of active beats."""
    pairs = correlation_pairs(yearly_beat_panel(spark, data_dir), "beat", "year", "n")
    return pairs.select("beat_a", "beat_b", "r")


BEAT_CORRELATION_MATRIX_SQL = _YEARLY_PANEL_CTE + """
SELECT a.beat AS beat_a, b.beat AS beat_b,
       CASE WHEN stddev_pop(a.n) > 0 AND stddev_pop(b.n) > 0 THEN corr(a.n, b.n) END AS r
FROM panel a JOIN panel b ON a.year = b.year AND a.beat < b.beat
GROUP BY a.beat, b.beat"""


def correlated_beats(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most positively correlated beat pairs; constant series left out."""
    matrix = beat_correlation_matrix(spark, data_dir).where(F.col("r").isNotNull())
    return top_k(matrix, [F.desc("r"), F.asc("beat_a"), F.asc("beat_b")], k).select("beat_a", "beat_b", "r")


CORRELATED_BEATS_SQL = BEAT_CORRELATION_MATRIX_SQL.replace(
    "GROUP BY a.beat, b.beat",
    "GROUP BY a.beat, b.beat\nHAVING stddev_pop(a.n) > 0 AND stddev_pop(b.n) > 0\n"
    "ORDER BY round(r, 9) DESC, beat_a, beat_b LIMIT 10",
)


def correlated_beat_groups(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Connected components of beats linked by r >= ``threshold``.

    Every panel beat is a node, so a beat without a strong link forms its own
    group; a group is named by its smallest beat.
    """
    matrix = beat_correlation_matrix(spark, data_dir)
    edges = matrix.where(F.col("r") >= threshold).select(F.col("beat_a").alias("src"), F.col("beat_b").alias("dst"))
    nodes = yearly_beat_panel(spark, data_dir).select(F.col("beat").alias("node")).distinct()
    groups = connected_components(nodes, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("beat"), "group_id", "group_size")
