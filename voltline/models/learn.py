"""Spark ML jobs: check-in outcome from comment text, and connector power imputation.

Both train distributed Spark ML pipelines (feature hashing and logistic
regression; random-forest regression), evaluate on a hold-out split fixed by
id (so it is reproducible and independent of partitioning), save the fitted
pipeline, and score every row.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, NGram, OneHotEncoder, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.text import TOKEN_SEPARATOR, strip_space
from voltline.operators.keys import latest_site_records
from voltline.operators.nested import unique_connections
from voltline.plans.checkins import dedupe
from voltline.session import read_table, work_path

log = logging.getLogger(__name__)

HOLDOUT_MOD = 5


def _holdout(col: str):
    return F.pmod(F.col(col), F.lit(HOLDOUT_MOD)) == 0


def _save(spark: SparkSession, model: PipelineModel, metrics: dict, folder: str) -> None:
    """Save the fitted pipeline and its hold-out metrics (as one JSON line) under ``folder``."""
    model.write().save(os.path.join(folder, "model"))
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(os.path.join(folder, "metrics"))


# --- check-in outcome --------------------------------------------------------------

def outcome_pipeline() -> Pipeline:
    """Words and word pairs of the comment, hashed, TF-IDF weighted, logistic regression."""
    words = RegexTokenizer(inputCol="comment", outputCol="words", pattern=TOKEN_SEPARATOR,
                           gaps=True, toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=1 << 14)
    tf_p = HashingTF(inputCol="pairs", outputCol="tf_p", numFeatures=1 << 14)
    both = VectorAssembler(inputCols=["tf_w", "tf_p"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=40, regParam=0.02)
    return Pipeline(stages=[words, pairs, tf_w, tf_p, both, idf, lr])


def train_outcome_model(checkins: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on labelled check-ins outside the hold-out; return the model and hold-out accuracy."""
    labelled = (dedupe(checkins).where(F.col("comment").isNotNull() & F.col("is_positive").isNotNull())
                .withColumn("label", F.col("is_positive").cast("double")))
    model = outcome_pipeline().fit(labelled.where(~_holdout("checkin_id")))
    held = model.transform(labelled.where(_holdout("checkin_id")))
    acc = held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, float(acc) if acc is not None else float("nan")


def score_outcomes(model: PipelineModel, checkins: DataFrame) -> DataFrame:
    """Probability of a positive outcome for every distinct commented check-in."""
    rows = dedupe(checkins).where(F.col("comment").isNotNull()).select("checkin_id", "comment")
    p = vector_to_array(F.col("probability"))[1]
    return (model.transform(rows)
            .select("checkin_id", (p >= 0.5).alias("predicted_positive"), p.alias("probability")))


def checkin_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn check-in outcome from comment text and predict it for every commented check-in."""
    checkins = read_table(spark, root, "checkins")
    model, accuracy = train_outcome_model(checkins)
    folder = work_path(spark, "models", "checkin_outcome")
    _save(spark, model, {"holdout_accuracy": accuracy}, folder)
    log.info("check-in outcome model: hold-out accuracy %.4f, saved to %s", accuracy, folder)
    return score_outcomes(model, checkins)


# --- connector power ---------------------------------------------------------------

def plug_features(snapshots: DataFrame, connection_types: DataFrame) -> DataFrame:
    """Plugs of the latest records with voltage, amperage, current and plug-type title."""
    plugs = (latest_site_records(snapshots, "Connections").select(
        "ID", F.explode(unique_connections(F.col("Connections"))).alias("p"))
        .select("ID", F.col("p.conn.ID").alias("connection_id"),
                F.col("p.conn.ConnectionTypeID").alias("connection_type_id"),
                F.col("p.conn.Voltage").cast("double").alias("voltage"),
                F.col("p.conn.Amps").cast("double").alias("amps"),
                F.coalesce(F.col("p.conn.CurrentType.Title"), F.lit("unknown")).alias("current"),
                F.col("p.conn.PowerKW").alias("power_kw")))
    register = connection_types.select("connection_type_id", strip_space("title").alias("plug"))
    phase = F.when(F.col("current") == "AC (Three-Phase)", F.lit(3 ** 0.5)).otherwise(F.lit(1.0))
    return (plugs.join(register, "connection_type_id", "left")
            .withColumn("plug", F.coalesce("plug", F.lit("unknown")))
            .withColumn("volt_amp_kw", F.coalesce(F.col("voltage") * F.col("amps") * phase / 1000,
                                                  F.lit(-1.0)))
            .fillna(-1.0, subset=["voltage", "amps"]))


def power_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=["current", "plug"], outputCols=["current_i", "plug_i"],
                        handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["current_i", "plug_i"], outputCols=["current_v", "plug_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["voltage", "amps", "volt_amp_kw", "current_v", "plug_v"],
                          outputCol="features")
    rf = RandomForestRegressor(labelCol="power_kw", featuresCol="features", numTrees=40,
                               maxDepth=8, seed=7)
    return Pipeline(stages=[idx, enc, vec, rf])


def plausible_power():
    """Ratings fit to learn from; the others are kept as they are, but teach nothing."""
    return F.col("power_kw").isNotNull() & (F.col("power_kw") > 0) & (F.col("power_kw") < 1000)


def power_kw_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Learn connector power from voltage, amperage, current and plug type; fill missing ratings."""
    plugs = plug_features(read_table(spark, root, "poi_snapshots"),
                          read_table(spark, root, "connection_types"))
    known = plugs.where(plausible_power())
    model = power_pipeline().fit(known.where(~_holdout("connection_id")))
    held = model.transform(known.where(_holdout("connection_id")))
    mae = held.agg(F.avg(F.abs(F.col("prediction") - F.col("power_kw")))).first()[0]
    folder = work_path(spark, "models", "power_kw")
    _save(spark, model, {"holdout_mae_kw": mae}, folder)
    log.info("connector power model: hold-out MAE %s kW, saved to %s", mae, folder)
    scored = model.transform(plugs)
    return scored.select(
        "ID", "connection_id", "power_kw", F.col("prediction").alias("predicted_kw"),
        F.coalesce("power_kw", "prediction").alias("filled_kw"),
        F.col("power_kw").isNull().alias("imputed"))
