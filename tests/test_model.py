"""The weekly count forest: split, predictions and error measures."""

import hashlib
import math
import os

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from blotter.operators.forest import backtest, hash_split
from blotter.plans import beat_panels, weekly_model


def test_hash_split_matches_md5(spark):
    keys = [("0111", 2014, 1), ("2533", 2009, 53), ("1022", 2001, 7)]
    df = spark.createDataFrame(keys, "beat string, iso_year int, week int")
    got = [r[0] for r in df.select(hash_split([F.col("beat"), F.col("iso_year"), F.col("week")], 42)).collect()]
    want = [int(hashlib.md5(f"42|{b}|{y}|{w}".encode()).hexdigest()[:8], 16) % 100 < 70 for b, y, w in keys]
    assert got == want


def test_model_predictions_and_metrics(spark, sf0001):
    metrics, predictions, out_dir = weekly_model._train(spark, sf0001, "test-weekly-model")
    m = metrics.first()
    rows = predictions.collect()
    assert m.n_test == len(rows) and m.n_train > 0
    features = weekly_model.model_features(spark, sf0001)
    labels = [r.label for r in features.where("is_train").select("label").collect()]
    lo, hi = min(labels), max(labels)
    assert all(math.isfinite(r.prediction) and lo - 1e-9 <= r.prediction <= hi + 1e-9 for r in rows)
    mse = RegressionEvaluator(metricName="mse", labelCol="label", predictionCol="prediction").evaluate(predictions)
    assert math.isclose(m.mse, mse, rel_tol=1e-9)
    mean = sum(labels) / len(labels)
    baseline = sum((r.label - mean) ** 2 for r in rows) / len(rows)
    assert math.isclose(m.baseline_mse, baseline, rel_tol=1e-9)
    assert m.mse < m.baseline_mse
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(os.path.join(out_dir, "model"))
    attrs = model.stages[1].featureImportances.size
    assert attrs == 3


def test_forecast_tests_on_latest_weeks(spark, sf0001):
    m = weekly_model.weekly_count_forecast(spark, sf0001).first()
    weeks = [(r.iso_year, r.week) for r in weekly_model.model_features(spark, sf0001).select("iso_year", "week").collect()]
    latest = set(sorted(set(weeks))[-26:])
    assert m.n_test == sum(w in latest for w in weeks) and m.n_train == len(weeks) - m.n_test
    assert math.isfinite(m.mse) and math.isfinite(m.baseline_mse)


def test_model_of_week_and_beat_takes_beats_without_schools(spark, sf0001):
    m = weekly_model.weekly_count_model_week_beat(spark, sf0001).first()
    assert m.n_train + m.n_test == beat_panels.weekly_beat_panel(spark, sf0001).count()
    assert m.n_train + m.n_test > weekly_model.model_features(spark, sf0001).count()
    assert math.isfinite(m.mse)


def test_backtest_learns_from_older_rows_only(spark):
    # Made up: group 0 has 1 incident and group 1 has 5, but the latest test's rows jump to 100.
    rows = [(g, t, {1: 100.0}.get(t, 1.0 + 4 * g)) for g in (0, 1) for t in (None, None, 2, 1) for _ in range(20)]
    rows += [(2, 2, 3.0)]  # a group that no older row knows: the overall mean is expected
    examples = spark.createDataFrame(rows, "g int, test int, label double")
    errors = {r[:3]: r[3:] for r in backtest(examples, [("g", 3)], 3, [(1, 2), (3, 2)], "g")}
    assert set(errors) == {(n, 2, t) for n in (1, 3) for t in (1, 2)}
    for trees in (1, 3):
        n_train, n_test, baseline, mse = errors[trees, 2, 2]
        assert (n_train, n_test, baseline) == (80, 41, 0.0) and mse < 1
        n_train, n_test, baseline, mse = errors[trees, 2, 1]
        assert (n_train, n_test) == (121, 40) and baseline == (99**2 + 95**2) / 2 and mse > 9000
    assert backtest(examples.where("test = 1"), [("g", 3)], 3, [(1, 2)], "g") == []


def test_tuning_saves_the_chosen_forest(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(weekly_model, "SETTINGS", [(2, 2), (3, 4)])
    found = weekly_model.tune_forecaster(spark, sf0001, str(tmp_path)).collect()
    assert {(r.trees, r.depth, r.test) for r in found} == {(*s, t) for s in weekly_model.SETTINGS for t in (1, 2, 3)}
    means = {s: sum(r.mse for r in found if (r.trees, r.depth) == s) / 3 for s in weekly_model.SETTINGS}
    best = min(means, key=means.get)
    assert {(r.trees, r.depth) for r in found if r.chosen} == {best} and sum(r.chosen for r in found) == 3
    sizes = {r.test: (r.n_train, r.n_test) for r in found}
    assert sizes[2][0] == sizes[1][0] - sizes[2][1] and sizes[3][0] == sizes[2][0] - sizes[3][1]
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(str(tmp_path / "model"))
    assert model.stages[1].getNumTrees == best[0]
    ahead = weekly_model.forecast_weeks(spark, str(tmp_path), weekly_model.CUTOFF).collect()
    assert ahead and all(math.isfinite(r.prediction) for r in ahead)
