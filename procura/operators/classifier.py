"""Predicting which resolved suppliers carry a high risk signal.

A Spark ML pipeline over the per-entity feature mart: contact validity (with
"never supplied" as its own state), completeness, duplication (log scale),
source count, spend (signed log) and activity. Logistic regression trained
with L-BFGS over the distributed table; on these features it ranks as well as
boosted trees at a fraction of the passes. Entities whose id ends in a chosen
set of hex digits are held out for evaluation, which is stable across runs
because ids are hashes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_SUFFIXES = ("0", "1", "2")
LABEL = "has_high_risk_signal"


def signed_log(c: F.Column) -> F.Column:
    return F.signum(c) * F.log1p(F.abs(c))


def model_inputs(features: DataFrame, holdout_suffixes=HOLDOUT_SUFFIXES) -> DataFrame:
    c = F.col
    return features.select(
        "master_supplier_id",
        c(LABEL).cast("double").alias("label"),
        F.substring(c("master_supplier_id"), -1, 1).isin(*holdout_suffixes).alias("in_holdout"),
        c("has_valid_email").isNull().cast("double").alias("email_missing"),
        F.coalesce(c("has_valid_email"), F.lit(0)).cast("double").alias("email_valid"),
        c("has_valid_phone").isNull().cast("double").alias("phone_missing"),
        F.coalesce(c("has_valid_phone"), F.lit(0)).cast("double").alias("phone_valid"),
        F.coalesce(c("avg_completeness_score"), F.lit(0.0)).alias("completeness"),
        F.log1p(c("duplicate_record_count")).alias("log_records"),
        c("source_system_count").cast("double").alias("sources"),
        signed_log(F.coalesce(c("total_annual_spend"), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.greatest(F.coalesce(c("activity_count"), F.lit(0)), F.lit(0))).alias("log_activity"),
    )


FEATURES = ["email_missing", "email_valid", "phone_missing", "phone_valid", "completeness", "log_records",
            "sources", "log_spend", "log_activity"]


def fit(inputs: DataFrame) -> PipelineModel:
    """Logistic regression (features standardized internally) on the training entities."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[assembler, lr]).fit(inputs.where(~F.col("in_holdout")))


# Entity rows per partition for training; the entity table is small next to
# the records, and each optimizer pass costs one task per partition.
ROWS_PER_PARTITION = 200_000


def right_sized(df: DataFrame) -> DataFrame:
    """Keep the table (it is read once per optimizer pass) in as many
    partitions as its size needs."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = kept.count()
    wanted = max(1, -(-rows // ROWS_PER_PARTITION))
    return kept.coalesce(wanted) if kept.rdd.getNumPartitions() > wanted else kept


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    scored = model.transform(inputs)
    return scored.select("master_supplier_id", vector_to_array("probability")[1].alias("high_risk_probability"),
                         "in_holdout", "label", "rawPrediction")


def holdout_auc(scored: DataFrame) -> float:
    held = scored.where(F.col("in_holdout"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="high_risk_probability", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(held)


def train_and_score(features: DataFrame, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Fit on training entities, store the model, score every entity.

    Returns (master_supplier_id, high_risk_probability, in_holdout) and the
    held-out area under the ROC curve.
    """
    inputs = right_sized(model_inputs(features))
    model = fit(inputs)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = score(model, inputs)
    auc = holdout_auc(scored)
    return scored.select("master_supplier_id", "high_risk_probability", "in_holdout"), auc
