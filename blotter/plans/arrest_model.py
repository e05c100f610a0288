"""How likely an incident is to end in an arrest, from its offence, place and time."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import weekday_monday0
from blotter.operators.forest import hash_split
from blotter.plans.common import current
from blotter.session import job_folder

TEXTS = ["primary_type", "location_description", "beat"]
CATEGORIES = [*TEXTS, "hour", "weekday", "month"]
SEED = 42


def arrest_examples(cur: DataFrame, seed: int = SEED) -> DataFrame:
    """Each timed incident with its label, its categories as text and its side of the split.

    A category's text begins with ``=``, so that a missing one (``?``) differs from every text.
    """
    texts = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("?")).alias(c) for c in TEXTS]
    times = {"hour": F.hour("ts"), "weekday": weekday_monday0("ts"), "month": F.month("ts")}
    return cur.where(F.col("ts").isNotNull()).select(
        "id", "arrested", *texts, *(value.cast("string").alias(name) for name, value in times.items()),
        hash_split([F.col("id")], seed).alias("is_train"),
    )


def classifier() -> Pipeline:
    """Logistic regression on one weight for each category; those unseen in training share one of their own."""
    numbers, sets = ([f"{c}_{kind}" for c in CATEGORIES] for kind in ("number", "set"))
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=sets, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=sets, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ])


def fit_and_test(examples: DataFrame, out_dir: str) -> DataFrame:
    """Train, score the test incidents and save all under ``out_dir``; returns id, arrested and probability.

    ``model`` holds the fitted pipeline with its category encodings, and
    ``report`` the log loss and the area under the ROC curve of the model and
    of always guessing the training share. That share is the answer for every
    incident where training has no incidents of one of the two kinds.
    """
    spark = examples.sparkSession
    examples.withColumn("label", F.col("arrested").cast("double")).write.parquet(os.path.join(out_dir, "examples"))
    examples = spark.read.parquet(os.path.join(out_dir, "examples"))
    train, test = examples.where("is_train"), examples.where("NOT is_train")
    share = train.agg(F.avg("label")).first()[0]
    guess = 0.5 if share is None else share
    if 0 < guess < 1 and share is not None:
        model = classifier().fit(train)
        model.write().save(os.path.join(out_dir, "model"))
        scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = test.withColumn("probability", F.lit(float(guess)))
    scored.select("id", "arrested", "label", "probability").write.parquet(os.path.join(out_dir, "predictions"))
    scored = spark.read.parquet(os.path.join(out_dir, "predictions"))

    def log_loss(p):
        p = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        return F.avg(-F.log(F.when(F.col("arrested"), p).otherwise(1 - p)))

    both = scored.agg(F.count_distinct("label")).first()[0] == 2
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored) if both else None
    report = scored.agg(
        F.count(F.lit(1)).alias("n_test"), log_loss(F.col("probability")).alias("log_loss"), log_loss(F.lit(float(guess))).alias("guess_log_loss"),
    )
    report.withColumns({"roc_area": F.lit(area).cast("double"), "guess_roc_area": F.lit(0.5)}).write.parquet(os.path.join(out_dir, "report"))
    return scored.select("id", "arrested", "probability")


def arrest_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of an arrest for every incident held back from training."""
    return fit_and_test(arrest_examples(current(spark, data_dir)), job_folder(spark, "arrest-model"))
