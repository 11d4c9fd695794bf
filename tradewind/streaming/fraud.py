"""Scoring arriving card transactions with a classifier fitted beforehand.

The model is fitted once on the training split and saved; the streaming job
loads the saved model at start and scores each arriving transaction on its
own (a row-wise transform), writing through the exactly-once Parquet file
sink so a restart never scores a transaction twice.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.plans.fraud import labeled_features, train_model
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table
from tradewind.streaming.common import run_available, table_stream


def fit_and_save(txns: DataFrame, model_path: str) -> None:
    _, model = train_model(txns)
    model.write().overwrite().save(model_path)


def run_scoring(txns_stream: DataFrame, model_path: str, out_path: str, checkpoint: str) -> None:
    model = LogisticRegressionModel.load(model_path)
    feats = labeled_features(txns_stream).withColumn("vec", array_to_vector("features"))
    scored = model.setFeaturesCol("vec").transform(feats)
    p = vector_to_array("probability")[1]
    out = scored.select("txn_id", p.alias("probability"), (p > 0.5).alias("flagged"))
    run_available(
        out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
        .option("path", out_path)
    )


def streaming_fraud_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_fraud_scoring")
    fit_and_save(read_table(spark, tables_dir, "card_txns"), f"{run}/model")
    run_scoring(table_stream(spark, tables_dir, "card_txns"), f"{run}/model", f"{run}/scores", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/scores")
