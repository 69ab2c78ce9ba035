"""Predict a job's solver seconds from its window, profile and station.

A Spark ML pipeline (one-hot profile and station, window length in hours,
linear regression) trained on successful attempts.  ``solver_cost_model``
holds out a hash-chosen fifth of the attempts, fits on the rest and returns
every attempt with its prediction and split, so accuracy on unseen attempts
can be read off the result.  Predictions feed job balancing: expensive jobs
can be spread evenly before the solver runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gnssflow.functions import station_of

HOLDOUT_BUCKETS = 5


def job_features(jobs: DataFrame) -> DataFrame:
    """Add ``window_h`` (window length in hours, 0 when inverted) and ``station``."""
    window = F.greatest(F.col("rover_time_end") - F.col("rover_time_start"), F.lit(0))
    return (jobs.withColumn("window_h", (window / 3600.0).cast("double"))
            .withColumn("station", F.coalesce(station_of("name"), F.lit("")))
            .withColumn("profile_key", F.coalesce(F.col("profile"), F.lit(""))))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["profile_key", "station"], outputCols=["_pi", "_si"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_pi", "_si"], outputCols=["_pv", "_sv"], handleInvalid="keep"),
        VectorAssembler(inputCols=["window_h", "_pv", "_sv"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="seconds",
                         predictionCol="predicted_seconds", regParam=0.01),
    ])


def training_rows(runs: DataFrame) -> DataFrame:
    return job_features(runs.where((F.col("exit_code") == 0) & F.col("seconds").isNotNull()))


def fit_cost_model(runs: DataFrame) -> PipelineModel:
    """Fit on successful attempts with a measured time."""
    return _pipeline().fit(training_rows(runs))


def predict_cost(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Jobs with ``predicted_seconds`` (never below 0)."""
    scored = model.transform(job_features(jobs))
    return scored.withColumn("predicted_seconds",
                             F.greatest(F.col("predicted_seconds"), F.lit(0.0))) \
        .drop("_pi", "_si", "_pv", "_sv", "features", "profile_key")


def solver_cost_model(runs: DataFrame, buckets: int = HOLDOUT_BUCKETS) -> DataFrame:
    """Every successful attempt with its predicted seconds and its split ('train'/'test')."""
    rows = training_rows(runs).withColumn(
        "split", F.when(F.pmod(F.xxhash64("run_id"), F.lit(buckets)) == 0, F.lit("test"))
        .otherwise(F.lit("train")))
    model = _pipeline().fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select("run_id", "name", "profile", "window_h", "seconds",
                         F.greatest(F.col("predicted_seconds"), F.lit(0.0))
                         .alias("predicted_seconds"), "split")
