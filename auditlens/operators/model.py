"""The class-weighted boosted-tree risk model: features, training, scoring, evaluation.

The model is a Spark ML ``PipelineModel`` of a ``VectorAssembler`` over the
eleven features in their fixed order and a ``GBTClassifier`` with logistic
loss.  Saving the pipeline saves the feature names and order with it.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.operators.sampling import checked_class_weight
from auditlens.schema import FEATURE_TYPES, FEATURES

# Learner settings: 200 trees of depth 5, step 0.1, seed 42.
N_TREES = 200
MAX_DEPTH = 5
STEP_SIZE = 0.1
SEED = 42
MAX_BINS = 256


def feature_frame(df: DataFrame) -> DataFrame:
    """``df`` with every feature present, typed, and missing values as 0."""
    cols = []
    for f in FEATURES:
        t = FEATURE_TYPES[f]
        if f in df.columns:
            cols.append(F.coalesce(F.col(f).cast(t), F.lit(0).cast(t)).alias(f))
        else:
            cols.append(F.lit(0).cast(t).alias(f))
    others = [c for c in df.columns if c not in FEATURES]
    return df.select(*others, *cols)


def pipeline(n_trees: int = N_TREES) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label_d",
        weightCol="weight",
        lossType="logistic",
        maxIter=n_trees,
        maxDepth=MAX_DEPTH,
        stepSize=STEP_SIZE,
        seed=SEED,
        maxBins=MAX_BINS,
    )
    return Pipeline(stages=[assembler, gbt])


def train(train_rows: DataFrame, n_trees: int = N_TREES) -> PipelineModel:
    """Fit on training rows; positive rows are weighted by negatives / positives."""
    rows = feature_frame(train_rows)
    weight = checked_class_weight(rows)
    rows = rows.select(
        *FEATURES,
        F.col("label").cast("double").alias("label_d"),
        F.when(F.col("label") == 1, F.lit(weight)).otherwise(F.lit(1.0)).alias("weight"),
    )
    return pipeline(n_trees).fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``risk_score`` (probability of label 1) and ``prediction`` (risk > 0.5)."""
    scored = model.transform(feature_frame(rows))
    risk = vector_to_array(F.col("probability")).getItem(1)
    keep = [c for c in feature_frame(rows).columns]
    return scored.select(*keep, risk.alias("risk_score")).withColumn(
        "prediction", (F.col("risk_score") > 0.5).cast("int")
    )


def verdict(risk: F.Column) -> F.Column:
    return F.when(risk > 0.5, F.lit("Vulnerable")).otherwise(F.lit("Not Vulnerable"))


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    """Load a saved risk model; a missing one fails with a clear message, any other fault as it is."""
    try:
        return PipelineModel.load(path)
    except Exception as e:  # Spark raises several types for a missing path
        if re.search("does not exist|PATH_NOT_FOUND", str(e)):
            raise FileNotFoundError(f"no saved risk model at {path}") from None
        raise


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    ``predictions`` has integer ``label`` and ``prediction``.  One grouped count
    of (label, prediction) pairs feeds every figure; an undefined ratio is 0.
    """
    pairs = predictions.groupBy("label", "prediction").agg(F.count("*").alias("n"))
    classes = predictions.sparkSession.range(2).select(F.col("id").cast("int").alias("c"))
    per = classes.join(pairs, (pairs.label == classes.c) | (pairs.prediction == classes.c), "left").groupBy("c").agg(
        F.sum(F.when((F.col("label") == F.col("c")) & (F.col("prediction") == F.col("c")), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("prediction") == F.col("c"), F.col("n")).otherwise(0)).alias("predicted"),
        F.sum(F.when(F.col("label") == F.col("c"), F.col("n")).otherwise(0)).alias("support"),
    )
    per = per.select(
        F.col("c").cast("string").alias("row"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).alias("recall"),
        F.col("support").cast("long").alias("support"),
        "tp",
    )
    per = per.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
        ),
    )
    totals = per.agg(
        F.sum("tp").alias("tp"),
        F.sum("support").alias("n"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("tp"), F.col("n")), F.lit(0.0))
    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
                F.struct(
                    F.lit("weighted avg").alias("row"),
                    F.coalesce(F.try_divide(F.col("wp"), F.col("n")), F.lit(0.0)).alias("precision"),
                    F.coalesce(F.try_divide(F.col("wr"), F.col("n")), F.lit(0.0)).alias("recall"),
                    F.coalesce(F.try_divide(F.col("wf"), F.col("n")), F.lit(0.0)).alias("f1"),
                    F.col("n").alias("support"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    return per.select("row", "precision", "recall", "f1", "support").unionByName(
        summary.select("row", "precision", "recall", "f1", F.col("support").cast("long"))
    )
