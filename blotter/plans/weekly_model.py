"""The weekly count model: a regression forest that predicts a beat's weekly
incident count from the week of the year, the beat and its district's
school count.

Examples are the rows of the weekly beat panel (beats x observed ISO weeks),
so the training table grows with the time span and the number of beats,
not with the number of incidents. Each run saves its fitted model, the beat
index it was trained with, and its test predictions in a new folder under
the shared checkpoint root.
"""

from __future__ import annotations

import os
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import iso_week, iso_year
from blotter.operators.forest import backtest, fit_and_save, fit_and_score, hash_split
from blotter.operators.joins import small_side
from blotter.operators.panels import before_cutoff
from blotter.plans.beat_panels import _WEEKLY_COUNTS_CTE, weekly_beat_panel_of
from blotter.plans.common import CURRENT_INCIDENTS_SQL, CUTOFF, current
from blotter.plans.districts import _MAPPING_CTE, beat_index_of, mapping_of
from blotter.session import job_folder
from blotter.sources import tables

WEEKS = 53
SEED = 42
FORECAST_WEEKS = 26
#: Numbers of trees and depths that tuning tries, in order of preference.
SETTINGS = [(10, 5), (10, 10), (30, 5), (30, 10)]
TESTS = 3


def _examples(
    spark: SparkSession, data_dir: str, seed: int = SEED, with_schools: bool = True, work_dir: str | None = None, cutoff=CUTOFF
):
    """Panel rows with label, week and beat indices, school count and split.

    The panel, the beat index and the beat mapping need only the beat and
    time of current incidents before the cutoff. With ``work_dir`` those two
    columns are written there once and read back, so the version
    deduplication over whole rows runs once for the several actions of a
    training run, and later stages do not depend on its lineage.

    Returns the examples and the beat index.
    """
    cur = before_cutoff(current(spark, data_dir), cutoff).select("beat", "ts")
    if work_dir is not None:
        path = os.path.join(work_dir, "incidents")
        cur.write.parquet(path)
        cur = spark.read.parquet(path)
    panel = weekly_beat_panel_of(cur, cutoff)
    index = beat_index_of(cur, cutoff)
    rows = panel.join(small_side(index.select("beat", F.col("idx").alias("beat_index"))), "beat")
    if with_schools:
        beat_map = mapping_of(cur, tables.beat_overrides(spark, data_dir), tables.schools(spark, data_dir))
        schools = small_side(beat_map.where(F.col("n_schools") > 0).select("beat", "n_schools"))
        rows = rows.join(schools, "beat")
    else:
        rows = rows.withColumn("n_schools", F.lit(None).cast("bigint"))
    examples = rows.select(
        "beat",
        "iso_year",
        "week",
        F.col("n").cast("double").alias("label"),
        (F.col("week") - 1).cast("int").alias("week_index"),
        F.col("beat_index").cast("int"),
        "n_schools",
        hash_split([F.col("beat"), F.col("iso_year"), F.col("week")], seed).alias("is_train"),
    )
    return examples, index


def model_features(spark: SparkSession, data_dir: str, cutoff=CUTOFF, seed: int = SEED) -> DataFrame:
    """The labelled, encoded examples of the weekly model with their split."""
    examples, _ = _examples(spark, data_dir, seed, cutoff=cutoff)
    return examples


MODEL_FEATURES_SQL = _MAPPING_CTE + _WEEKLY_COUNTS_CTE[len(CURRENT_INCIDENTS_SQL):] + """,
idx AS (SELECT beat, CAST(row_number() OVER (ORDER BY beat) - 1 AS INTEGER) AS beat_index
        FROM (SELECT DISTINCT beat FROM current WHERE ts < TIMESTAMP '2015-05-18 00:00:00'))
SELECT beat, iso_year, week, CAST(n AS DOUBLE) AS label, CAST(week - 1 AS INTEGER) AS week_index,
       beat_index, n_schools,
       CAST(('0x' || substr(md5('42|' || beat || '|' || iso_year || '|' || week), 1, 8))::UBIGINT % 100 AS INTEGER) < 70
         AS is_train
FROM panel JOIN idx USING (beat) JOIN mapping USING (beat) WHERE n_schools > 0"""

_KEYS = ["beat", "iso_year", "week"]


def _train(spark: SparkSession, data_dir: str, purpose: str, with_schools: bool = True, forecast: bool = False, cutoff=CUTOFF, seed: int = SEED):
    out_dir = job_folder(spark, purpose)
    examples, index = _examples(spark, data_dir, seed, with_schools, out_dir, cutoff)
    n_beats = index.count()
    if forecast:
        weeks = examples.select("iso_year", "week").distinct()
        recent = weeks.select(
            "iso_year", "week", F.row_number().over(Window.orderBy(F.desc("iso_year"), F.desc("week"))).alias("_r")
        ).where(F.col("_r") <= FORECAST_WEEKS)
        examples = examples.drop("is_train").join(
            small_side(recent.select("iso_year", "week", F.lit(False).alias("is_train"))), ["iso_year", "week"], "left"
        ).withColumn("is_train", F.coalesce(F.col("is_train"), F.lit(True)))
    features = [("week_index", WEEKS), ("beat_index", max(n_beats, 1))]
    if with_schools:
        features.append(("n_schools", None))
    index.write.parquet(os.path.join(out_dir, "beat_index"))
    return fit_and_score(
        examples,
        _KEYS,
        features,
        max(n_beats, WEEKS),
        out_dir,
        seed,
        baseline_by="beat" if forecast else None,
    ) + (out_dir,)


def weekly_count_model(spark: SparkSession, data_dir: str, cutoff=CUTOFF, seed: int = SEED) -> DataFrame:
    """Train on incidents before ``cutoff``, split by ``seed``, and report test error against the mean baseline."""
    metrics, _, _ = _train(spark, data_dir, "weekly-model", cutoff=cutoff, seed=seed)
    return metrics


def weekly_count_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set predictions of the weekly model with keys and true counts."""
    _, predictions, _ = _train(spark, data_dir, "weekly-model")
    return predictions.select("beat", "iso_year", "week", "label", "prediction")


def weekly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier weeks, test on the last 26 observed weeks."""
    metrics, _, _ = _train(spark, data_dir, "weekly-forecast", forecast=True)
    return metrics


def weekly_count_model_week_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly forest with week and beat only, over every beat."""
    metrics, _, _ = _train(spark, data_dir, "weekly-model-week-beat", with_schools=False)
    return metrics


def _save_forecaster(examples: DataFrame, index: DataFrame, out_dir: str, seed: int, trees: int = 10, depth: int = 5) -> None:
    examples.select("beat", "beat_index", "n_schools").distinct().write.parquet(os.path.join(out_dir, "beats"))
    features, max_bins = _forecast_features(index)
    fit_and_save(examples, features, max_bins, os.path.join(out_dir, "model"), seed, trees, depth)


def _forecast_features(index: DataFrame) -> tuple[list[tuple[str, int | None]], int]:
    n_beats = max(index.count(), 1)
    return [("week_index", WEEKS), ("beat_index", n_beats), ("n_schools", None)], max(n_beats, WEEKS)


def train_forecaster(spark: SparkSession, data_dir: str, out_dir: str, cutoff: str = CUTOFF, seed: int = SEED) -> None:
    """Train on every example before ``cutoff`` and save what a forecast needs.

    ``out_dir/model`` is the fitted forest, ``out_dir/beats`` each beat's index
    and school count, as the forest knows them.
    """
    examples, index = _examples(spark, data_dir, seed, work_dir=out_dir, cutoff=cutoff)
    _save_forecaster(examples, index, out_dir, seed)


def tune_forecaster(spark: SparkSession, data_dir: str, out_dir: str, cutoff: str = CUTOFF, seed: int = SEED) -> DataFrame:
    """Try ``SETTINGS`` on the last ``TESTS`` half-years and save a forecaster with the best.

    Each test forecasts 26 observed weeks from all weeks before them. The settings
    with the lowest mean error win, the first of ``SETTINGS`` among equals; with
    them a forest learns from all examples and is saved as ``train_forecaster``
    does. Returns the errors of every forest; ``chosen`` marks the winner's.
    """
    examples, index = _examples(spark, data_dir, seed, work_dir=out_dir, cutoff=cutoff)
    examples.write.parquet(os.path.join(out_dir, "examples"))
    examples = spark.read.parquet(os.path.join(out_dir, "examples"))
    age = F.row_number().over(Window.orderBy(F.desc("iso_year"), F.desc("week")))
    weeks = examples.select("iso_year", "week").distinct().withColumn("test", F.ceil(age / FORECAST_WEEKS).cast("int"))
    tested = examples.join(small_side(weeks.where(F.col("test") <= TESTS)), ["iso_year", "week"], "left")
    features, max_bins = _forecast_features(index)
    errors = backtest(tested, features, max_bins, SETTINGS, "beat", seed)
    mean_errors = {s: fmean(row[-1] for row in errors if row[:2] == s) for s in SETTINGS} if errors else {SETTINGS[0]: 0.0}
    best = min(mean_errors, key=mean_errors.get)
    _save_forecaster(examples, index, out_dir, seed, *best)
    schema = "trees int, depth int, test int, n_train long, n_test long, baseline_mse double, mse double, chosen boolean"
    return spark.createDataFrame([(*row, row[:2] == best) for row in errors], schema)


def weekly_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors of the forest settings tried on the last three half-years."""
    return tune_forecaster(spark, data_dir, job_folder(spark, "weekly-tuning"))


def forecast_weeks(spark: SparkSession, model_dir: str, first_monday: str, weeks: int = 4) -> DataFrame:
    """Expected incidents of each known beat in the weeks from ``first_monday`` on, by a saved forecaster."""
    beats = spark.read.parquet(os.path.join(model_dir, "beats"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    grid = beats.select("*", ahead.alias("_w")).withColumn("week_start", F.date_add(F.lit(first_monday).cast("date"), F.col("_w") * 7))
    grid = grid.withColumns({"iso_year": iso_year("week_start").cast("int"), "week": iso_week("week_start")})
    grid = grid.withColumn("week_index", F.col("week") - 1)
    scored = PipelineModel.load(os.path.join(model_dir, "model")).transform(grid)
    return scored.select("beat", "week_start", "iso_year", "week", "prediction")


def upcoming_weeks_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts of the four weeks after the known data, for each beat whose district has schools."""
    out_dir = job_folder(spark, "weekly-forecaster")
    train_forecaster(spark, data_dir, out_dir)
    return forecast_weeks(spark, out_dir, CUTOFF)
