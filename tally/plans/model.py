"""A medal-winner classifier on Spark ML.

Learns whether an athlete entry wins a medal from age, height, weight, sex,
sport and committee, then scores every entry.  Training and scoring are Spark
ML stages (indexers, one-hot encoders, logistic regression), so both run
distributed over the whole table; nothing is collected to the driver except
the fitted coefficients.

Missing numbers are imputed with the training median and flagged with an
indicator, so "unknown height" can carry its own weight.  Categories unseen
in training fall into a reserved slot instead of failing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.medals import is_medal
from tally.plans.athletes import distinct_results
from tally.session import stored
from tally.sources import tables

NUMERIC_FEATURES = ["Age", "Height", "Weight"]
CATEGORICAL_FEATURES = ["Sex", "Sport", "NOC"]


def medal_examples(events: DataFrame) -> DataFrame:
    """One example per distinct result row: features, missing flags and the label."""
    rows = distinct_results(events)
    return rows.select(
        "ID", "Games", "Event",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL_FEATURES],
        F.coalesce(is_medal(), F.lit(False)).cast("double").alias("label"))


def medal_pipeline(reg_param: float = 0.01, max_iter: int = 25) -> Pipeline:
    """Imputation, one-hot encoding and logistic regression as one Pipeline."""
    imputed = [f"{c}_imputed" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_onehot" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + [f"{c}_missing" for c in NUMERIC_FEATURES] + encoded,
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])


def fit_medal_model(examples: DataFrame, **params) -> PipelineModel:
    return medal_pipeline(**params).fit(examples)


def score_entries(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Scored entries: medal probability and the 0/1 prediction next to the label."""
    scored = model.transform(examples)
    return scored.select("ID", "Games", "Event", "label",
                         vector_to_array("probability")[1].alias("medal_probability"),
                         F.col("prediction"))


def held_out_auc(model: PipelineModel, test: DataFrame) -> float:
    """Area under the ROC curve on examples the model did not see."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(test))


def held_out_flag(test_fraction: float, seed: int = 42):
    """True for a stable pseudo-random ``test_fraction`` of the athletes, with all their entries."""
    h = F.xxhash64(F.lit(seed), "ID")
    uniform = (F.abs(h.cast("double")) / F.lit(9.223372036854775807e18))
    return uniform < F.lit(test_fraction)


def medal_winner_model(events: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                       **params) -> DataFrame:
    """Fit on a pseudo-random training share of the athletes and score every entry.

    The output holds all entries with ``held_out`` marking those the model did
    not train on, so accuracy can be measured on them.  The share is drawn from
    a hash of the athlete's ID, so no athlete is on both sides and it is the same
    on every run and partitioning.  The examples are written once, since every
    fitting step reads them.
    """
    examples = stored(medal_examples(events).withColumn("held_out", held_out_flag(test_fraction, seed)),
                      "medal-examples")
    model = fit_medal_model(examples.where(~F.col("held_out")), **params)
    scored = model.transform(examples)
    return scored.select("ID", "Games", "Event", "held_out", "label",
                         vector_to_array("probability")[1].alias("medal_probability"),
                         F.col("prediction"))


def medal_winner_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return medal_winner_model(tables.athlete_events(spark, data_dir))
