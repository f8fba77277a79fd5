"""A learned alternative to fixed blending: predict a test's mean reaction time.

Features per test: age, gender, phase, and the pooled mean of the subject's
earlier tests, or the population histogram's mean for a first test. The history
comes from running sums over ordered slices, so no subject's tests are ever
gathered in one task. The model is fitted on the earlier part of the archive and
scored on the latest tests. Training and scoring are Spark ML stages
(distributed L-BFGS regression).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.functions.stats import array_sum
from reflexa.operators.histogram import weighted_mean
from reflexa.operators.quantiles import running_sums
from reflexa.plans.common import load

DEFAULT_POPULATION = "population-alltime"
# Share of the archive, its latest tests, that is held out for scoring.
HOLDOUT_SHARE = 0.2


def test_features(tests: DataFrame, bins: DataFrame, population: str = DEFAULT_POPULATION) -> DataFrame:
    """One row per test with samples: label ``test_mean`` and features known before the test.

    ``past_mean`` pools the subject's earlier tests; tests of one instant go in
    order of their ids. ``blended_mean`` is the fixed alternative to a model: the
    midpoint of the population's mean and ``past_mean``.
    """
    t = tests.select("test_id", "medicalid", "age", "gender", "type", "datetime",
                     array_sum(F.col("times")).alias("s"), F.size("times").cast("bigint").alias("n")).filter(F.col("n") > 0)
    population_mean = F.lit(weighted_mean(bins.filter(F.col("dataset") == population), by=[]).first()["weighted_mean"]).cast("double")
    past_n = F.col("running_n") - F.col("n")
    past_mean = F.coalesce(F.when(past_n > 0, (F.col("running_s") - F.col("s")) / past_n), population_mean, F.lit(0.0))
    return (running_sums(t, ["datetime", "test_id"], ["s", "n"], ["medicalid"])
            .select("test_id", "medicalid", "gender", "type", "datetime",
                    (F.col("s") / F.col("n")).alias("test_mean"),
                    F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age_value"),
                    F.col("age").isNull().cast("double").alias("age_missing"),
                    past_mean.alias("past_mean"),
                    (past_n > 0).cast("double").alias("has_history"),
                    ((F.coalesce(population_mean, past_mean) + past_mean) / 2.0).alias("blended_mean")))


def model_pipeline() -> Pipeline:
    """Index and one-hot gender and phase, assemble features, fit a linear regression."""
    idx = StringIndexer(inputCols=["gender", "type"], outputCols=["gender_i", "type_i"], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["gender_i", "type_i"], outputCols=["gender_v", "type_v"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=["age_value", "age_missing", "past_mean", "has_history", "gender_v", "type_v"],
                          outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="test_mean", regParam=0.01, maxIter=50)
    return Pipeline(stages=[idx, ohe, vec, reg])


def learned_reaction_predictor(spark: SparkSession, tables_dir: str,
                               population: str = DEFAULT_POPULATION) -> DataFrame:
    """Fit on the earlier tests, predict the latest: ``test_id, medicalid, type, test_mean, prediction, blended_mean``.

    ``blended_mean`` is what fixed blending would have said, to compare the errors.
    """
    feats = test_features(load(spark, tables_dir, "reaction_tests"), load(spark, tables_dir, "histogram_bins"),
                          population)
    at = F.unix_micros("datetime")
    cut = feats.agg(F.percentile_approx(at, F.lit(1 - HOLDOUT_SHARE))).first()[0]
    model = model_pipeline().fit(feats.filter(at <= cut))
    return (model.transform(feats.filter(at > cut))
            .select("test_id", "medicalid", "type", "test_mean", F.col("prediction").cast("double"), "blended_mean"))
