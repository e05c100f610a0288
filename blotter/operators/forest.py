"""Regression-forest training on a labelled example table.

Examples carry their own split flag, computed from a hash of the seed and
the example's keys, so the split is reproducible, needs no random state
and does not depend on partitioning. Categorical features carry nominal
column metadata, which ``VectorAssembler`` passes on to the forest, so the
category counts travel with the feature vector.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import small_side

TRAINING_PARTS = 12


def hash_split(keys: list[Column], seed: int = 42, train_percent: int = 70) -> Column:
    """True for training examples: md5 of seed and keys joined by '|', its first
    8 hex digits as an integer, modulo 100, below ``train_percent``."""
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h % 100) < train_percent


def nominal(col: str, num_vals: int) -> Column:
    """A category index column marked as nominal with ``num_vals`` values."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_vals), "name": col}}
    return F.col(col).cast("double").alias(col, metadata=meta)


def numeric(col: str) -> Column:
    meta = {"ml_attr": {"type": "numeric", "name": col}}
    return F.col(col).cast("double").alias(col, metadata=meta)


def forest_pipeline(features: list[str], max_bins: int, seed: int, trees: int = 10, depth: int = 5) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestRegressor(
        labelCol="label",
        featuresCol="features",
        numTrees=trees,
        maxDepth=depth,
        impurity="variance",
        featureSubsetStrategy="auto",
        maxBins=max_bins,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def feature_columns(features: list[tuple[str, int | None]]) -> list[Column]:
    """Feature columns from (name, number of categories) pairs, None for a number."""
    return [numeric(name) if n is None else nominal(name, n) for name, n in features]


def in_fixed_order(examples: DataFrame) -> DataFrame:
    """The same rows, dealt out and sorted by their values alone, so that equal examples always give an equal forest."""
    return examples.repartition(TRAINING_PARTS, *examples.columns).sortWithinPartitions(*examples.columns)


def fit_and_save(examples: DataFrame, features: list[tuple[str, int | None]], max_bins: int, path: str, seed: int = 42, trees: int = 10, depth: int = 5) -> None:
    """Fit a forest to the ``label`` of all examples and save it; ``PipelineModel.load(path)`` reads it again."""
    table = examples.select(F.col("label").cast("double").alias("label"), *feature_columns(features))
    table = in_fixed_order(table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest_pipeline([name for name, _ in features], max_bins, seed, trees, depth).fit(table).write().save(path)
    finally:
        table.unpersist()


def backtest(
    examples: DataFrame,
    features: list[tuple[str, int | None]],
    max_bins: int,
    settings: list[tuple[int, int]],
    baseline_by: str,
    seed: int = 42,
) -> list[tuple[int, int, int, int, int, float, float]]:
    """Forecast errors of forests with each (trees, depth) of ``settings`` in successive tests.

    ``examples`` holds ``label``, the features, ``baseline_by`` and ``test``: the
    number of the test that forecasts the row, 1 for the latest, or null for rows
    older than all tests. A test's forests learn from older rows only. Returns
    (trees, depth, test, n_train, n_test, baseline_mse, mse) for each forest; the
    baseline predicts the mean training label of the row's ``baseline_by`` group,
    or of all rows for a group without any. Tests without rows to learn from or to
    forecast are left out.
    """
    names = [name for name, _ in features]
    by = F.col(baseline_by).alias("_by")
    table = examples.select(F.col("label").cast("double").alias("label"), *feature_columns(features), "test", by)
    table = in_fixed_order(table).persist(StorageLevel.MEMORY_AND_DISK)
    errors = []
    try:
        for (test,) in table.select("test").where("test IS NOT NULL").distinct().orderBy("test").collect():
            train, held = table.where(F.col("test").isNull() | (F.col("test") > test)), table.where(F.col("test") == test)
            n_train, mean = train.agg(F.count("*"), F.avg("label")).first()
            if not n_train:
                continue
            means = small_side(train.groupBy("_by").agg(F.avg("label").alias("_mean")))
            squared = F.pow(F.col("label") - F.coalesce("_mean", F.lit(mean)), 2)
            n_test, baseline = held.join(means, "_by", "left").agg(F.count("*"), F.avg(squared)).first()
            for trees, depth in settings:
                forest = forest_pipeline(names, max_bins, seed, trees, depth).fit(train)
                mse = forest.transform(held).agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
                errors.append((trees, depth, test, n_train, n_test, baseline, mse))
    finally:
        table.unpersist()
    return errors


def fit_and_score(
    examples: DataFrame,
    keys: list[str],
    features: list[tuple[str, int | None]],
    max_bins: int,
    out_dir: str,
    seed: int = 42,
    baseline_by: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fit on rows with ``is_train``, score the rest, save model and predictions.

    ``examples`` holds ``keys``, ``label``, the feature columns and
    ``is_train``. ``features`` lists (column, number of categories) pairs,
    with None for a numeric feature. The fitted pipeline goes to ``out_dir/model`` and the test
    predictions (keys, label, prediction) to ``out_dir/predictions``.
    Returns the metrics (one row: n_train, n_test, baseline_mse and mse) and
    the saved test predictions read back. The baseline
    predicts the training mean label, per ``baseline_by`` group when given
    (groups without training rows fall back to the overall mean).
    """
    spark = examples.sparkSession
    names = [name for name, _ in features]
    columns = feature_columns(features)
    table = examples.select(*keys, F.col("label").cast("double").alias("label"), *columns, "is_train")
    table = in_fixed_order(table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = table.where(F.col("is_train"))
        test = table.where(~F.col("is_train"))
        model: PipelineModel = forest_pipeline(names, max_bins, seed).fit(train)
        model.write().save(os.path.join(out_dir, "model"))
        predictions_path = os.path.join(out_dir, "predictions")
        model.transform(test).select(*keys, "label", "prediction").write.parquet(predictions_path)
        n_train, train_mean = train.agg(F.count(F.lit(1)), F.avg("label")).first()
        if baseline_by:
            group_means = train.groupBy(baseline_by).agg(F.avg("label").alias("_base"))
            group_means.write.parquet(os.path.join(out_dir, "baseline"))
    finally:
        table.unpersist()
    saved = spark.read.parquet(predictions_path)
    predictions = saved
    if baseline_by:
        means = spark.read.parquet(os.path.join(out_dir, "baseline"))
        predictions = predictions.join(small_side(means), baseline_by, "left")
        base = F.coalesce(F.col("_base"), F.lit(train_mean))
    else:
        base = F.lit(train_mean)
    metrics = predictions.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.avg(F.pow(F.col("label") - base, 2)).alias("baseline_mse"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"),
    )
    return metrics, saved
