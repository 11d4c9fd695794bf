"""Card-fraud classification with Spark ML.

Features are every numeric column but the key and the label, in table order;
a null feature is 0.0 and unreadable text fails the job, as does a null or
malformed label.  The split is a keyed hash (MD5 of '11:' + txn_id), so a
transaction's side never depends on partitioning, order or run.  The model is
a binary logistic regression without intercept or regularisation on
standardised features, fitted by L-BFGS to a tight tolerance so that it lands
on the exact minimiser of the log loss.  Only built-in expressions and the
JVM estimator run in the hot path.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tradewind.functions.duckdb_sql import number as duckdb_number
from tradewind.functions.keys import hash_split_is_train
from tradewind.functions.numbers import feature_double, is_whole, lenient_double
from tradewind.operators.ranking import ranking_areas
from tradewind.schemas import CARD_FEATURES, CARD_KEY, CARD_LABEL
from tradewind.session import ensure_checkpoint_dir, new_run_dir
from tradewind.sources.files import BROKEN, csv_text, read_csv
from tradewind.sources.tables import read_table

SEED = 11
TRAIN_SHARE = 0.7
MAX_ITER = 500
TOL = 1e-12


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns")


def feature_columns(txns: DataFrame, key: str = CARD_KEY, label: str = CARD_LABEL) -> list[str]:
    """Every column except the key and the label, in table order."""
    return [c for c in txns.columns if c not in (key, label)]


def strict_label(c: str = CARD_LABEL):
    value = lenient_double(c)
    return F.when(value.isin(0.0, 1.0), value).otherwise(
        F.raise_error(F.concat(F.lit("bad label: "), F.coalesce(F.col(c), F.lit("null"))))
    )


def labeled_features(txns: DataFrame, key: str = CARD_KEY, label: str = CARD_LABEL) -> DataFrame:
    """txn_id, label (0.0 or 1.0) and the dense feature array."""
    feats = [feature_double(c, c) for c in feature_columns(txns, key, label)]
    return txns.select(F.col(key).alias("txn_id"), strict_label(label).alias("label"), F.array(*feats).alias("features"))


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "split", F.when(hash_split_is_train("txn_id", SEED, TRAIN_SHARE), F.lit("train")).otherwise(F.lit("test"))
    )


def prepared(txns: DataFrame) -> DataFrame:
    """Labeled features as an ML vector, with the keyed split."""
    return with_split(labeled_features(txns)).withColumn("vec", array_to_vector("features"))


def fit_logistic(train: DataFrame, intercept: bool = False, weight_col: str | None = None,
                 reg: float = 0.0) -> LogisticRegressionModel:
    """Fit binary logistic regression on cached training rows, releasing them afterwards."""
    lr = LogisticRegression(
        featuresCol="vec", labelCol="label", family="binomial", fitIntercept=intercept, regParam=reg,
        elasticNetParam=0.0, standardization=True, maxIter=MAX_ITER, tol=TOL,
    )
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return lr.fit(cached)
    finally:
        cached.unpersist()


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows plus probability of class 1 and prediction (1.0 when the probability exceeds 0.5)."""
    scored = model.transform(rows.select(*[c for c in rows.columns if c not in ("rawPrediction", "probability", "prediction")]))
    p = vector_to_array("probability")[1]
    return scored.withColumn("p1", p).withColumn("pred", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0))


def train_model(txns: DataFrame) -> tuple[DataFrame, LogisticRegressionModel]:
    data = prepared(txns)
    model = fit_logistic(data.where(F.col("split") == "train"))
    return data, model


def load_card_files(spark: SparkSession, path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Load comma-separated transactions into a new typed table and set broken records aside with their text.

    A record is broken if it has too few or too many fields, if its id is no whole number, if
    another field is neither empty nor a number, or if the label is not 0 or 1.
    """
    names = [CARD_KEY, *CARD_FEATURES, CARD_LABEL]
    records = read_csv(spark, path, names)
    number = lenient_double(CARD_KEY)
    key = F.coalesce(F.col(CARD_KEY).try_cast("long"), F.when(is_whole(number), number.cast("long")))
    right = F.col(BROKEN).isNull() & key.isNotNull() & F.coalesce(lenient_double(CARD_LABEL).isin(0.0, 1.0), F.lit(False))
    for c in CARD_FEATURES:
        right = right & (F.col(c).isNull() | (F.col(c) == "") | lenient_double(c).isNotNull())
    broken = records.where(~right).select(F.coalesce(BROKEN, csv_text(names)).alias("record"))
    broken.write.mode("errorifexists").parquet(quarantine_path)
    typed = [key.alias(CARD_KEY), *[lenient_double(c).alias(c) for c in CARD_FEATURES], lenient_double(CARD_LABEL).cast("int").alias(CARD_LABEL)]
    records.where(right).select(*typed).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


# --- queries ------------------------------------------------------------------

def fraud_labeled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_features(_txns(spark, tables_dir))


def fraud_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_split(_txns(spark, tables_dir).select(F.col(CARD_KEY).alias("txn_id"))).select("txn_id", "split")


def holdout_accuracy(txns: DataFrame) -> DataFrame:
    data, model = train_model(txns)
    right = (F.col("pred") == F.col("label")).cast("double")
    return score(model, data).agg(
        F.avg(F.when(F.col("split") == "test", right)).alias("accuracy"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )


def fraud_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_accuracy(_txns(spark, tables_dir))


def coefficients(txns: DataFrame) -> DataFrame:
    """One row per feature: name, position and coefficient on the original scale."""
    _, model = train_model(txns)
    names = feature_columns(txns)
    coefs = model.coefficients.toArray().tolist()
    spark = txns.sparkSession
    return spark.createDataFrame(
        [(n, i, float(c)) for i, (n, c) in enumerate(zip(names, coefs))], "feature string, position int, coefficient double"
    )


def fraud_logreg_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coefficients(_txns(spark, tables_dir))


def holdout_predictions(txns: DataFrame) -> DataFrame:
    data, model = train_model(txns)
    return score(model, data.where(F.col("split") == "test")).select(
        "txn_id", "label", F.col("p1").alias("probability"), F.col("pred").alias("prediction")
    )


def fraud_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_predictions(_txns(spark, tables_dir))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Counts per (label, prediction) over {0,1} x {0,1}, zero cells included."""
    c = predictions.agg(*[
        F.sum(F.when((F.col("label") == l) & (F.col("prediction") == p), 1).otherwise(0)).cast("long").alias(f"c{int(l)}{int(p)}")
        for l in (0.0, 1.0) for p in (0.0, 1.0)
    ])
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(l).alias("label"), F.lit(p).alias("prediction"), F.coalesce(F.col(f"c{int(l)}{int(p)}"), F.lit(0)).alias("count"))
        for l in (0.0, 1.0) for p in (0.0, 1.0)
    ])).alias("x")).select("x.label", "x.prediction", "x.count")


def fraud_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_counts(holdout_predictions(_txns(spark, tables_dir)))


def fraud_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_areas(holdout_predictions(_txns(spark, tables_dir)), "probability", "label")


def batch_scoring(txns: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training split, save the model for later runs, and score every transaction."""
    data, model = train_model(txns)
    model.write().overwrite().save(model_path)
    saved = LogisticRegressionModel.load(model_path)
    return score(saved, data).select(
        "txn_id", "split", F.col("p1").alias("probability"), (F.col("p1") > 0.5).alias("flagged")
    )


def fraud_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_scoring(_txns(spark, tables_dir), new_run_dir(spark, "fraud_model") + "/model")


def weighted_classifier(txns: DataFrame) -> DataFrame:
    """Class-weighted logistic regression with intercept: holdout recall, precision and counts."""
    data = prepared(txns)
    train = data.where(F.col("split") == "train")
    n = train.agg(
        F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).alias("n0"),
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("n1"),
    ).first()
    ratio = float(n["n0"]) / float(n["n1"]) if n["n1"] else 1.0
    weighted = train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(ratio)).otherwise(F.lit(1.0)))
    model = fit_logistic(weighted, intercept=True, weight_col="w")
    test = score(model, data.where(F.col("split") == "test"))
    c = test.agg(
        F.sum(F.when((F.col("label") == 1.0) & (F.col("pred") == 1.0), 1).otherwise(0)).cast("long").alias("true_positives"),
        F.sum(F.when((F.col("label") == 0.0) & (F.col("pred") == 1.0), 1).otherwise(0)).cast("long").alias("false_positives"),
        F.sum(F.when((F.col("label") == 1.0) & (F.col("pred") == 0.0), 1).otherwise(0)).cast("long").alias("false_negatives"),
    ).na.fill(0)
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return c.select(
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        tp, fp, fn,
    )


def fraud_weighted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_classifier(_txns(spark, tables_dir))


def feature_summary(txns: DataFrame) -> DataFrame:
    """Per feature column: present, missing, mean, sample stddev, min, max (one pass, 30 rows out)."""
    names = feature_columns(txns)
    # One (feature, value) row per cell, then five aggregates per feature: the
    # partial aggregate leaves one row per feature and task before the shuffle,
    # and the generated code stays small whatever the number of columns.
    cells = txns.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), lenient_double(c).alias("v")) for c in names
    ])).alias("cell")).select("cell.feature", "cell.v")
    return cells.groupBy("feature").agg(
        F.count("v").alias("present"),
        (F.count(F.lit(1)) - F.count("v")).alias("missing"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def fraud_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_summary(_txns(spark, tables_dir))


def regularisation_search(txns: DataFrame, grid=(0.0, 1e-4, 1e-3, 1e-2, 1e-1), folds: int = 3, parallelism: int = 4) -> DataFrame:
    """Cross-validate the regularisation strength on the training split; report the chosen model's holdout quality.

    Folds are a keyed hash of txn_id, so they are the same in every run and
    partitioning.  One row per candidate strength: mean cross-validated ROC
    area, whether it was chosen, and - for the chosen one - holdout ROC area
    and accuracy.  ``parallelism`` models are fitted at a time.
    """
    data = prepared(txns)
    fold = F.pmod(F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), F.col("txn_id").cast("string"))), 1, 8), 16, 10)
                  .cast("long"), F.lit(folds)).cast("int")
    train = data.where(F.col("split") == "train").withColumn("fold", fold)
    lr = LogisticRegression(featuresCol="vec", labelCol="label", family="binomial", fitIntercept=False,
                            standardization=True, maxIter=200, tol=1e-9)
    params = ParamGridBuilder().addGrid(lr.regParam, list(grid)).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=params, evaluator=evaluator, foldCol="fold",
                        numFolds=folds, seed=SEED, parallelism=parallelism)
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv_model = cv.fit(cached)
    finally:
        cached.unpersist()
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    ensure_checkpoint_dir(txns.sparkSession)
    test = score(cv_model.bestModel, data.where(F.col("split") == "test")).select("p1", "pred", "label").checkpoint()
    roc = ranking_areas(test.select("p1", "label"), "p1", "label").first()["roc_auc"]
    acc = test.agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("a")).first()["a"]
    spark = txns.sparkSession
    rows = [
        (float(g), float(m), i == best,
         float(roc) if i == best and roc is not None else None,
         float(acc) if i == best and acc is not None else None)
        for i, (g, m) in enumerate(zip(grid, metrics))
    ]
    return spark.createDataFrame(
        rows, "reg_param double, cv_roc_auc double, chosen boolean, holdout_roc_auc double, holdout_accuracy double"
    )


def fraud_regularisation_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regularisation_search(_txns(spark, tables_dir))


# --- the same outputs restated in DuckDB SQL, as independent checks ------------------------

SPLIT_DUCKDB = """
SELECT txn_id, CASE WHEN substr(md5('11:' || CAST(txn_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END
       AS split
FROM card_txns"""

LABELED_FEATURES_DUCKDB = (
    "SELECT txn_id, " + duckdb_number("is_fraud") + " AS label, list_value("
    + ", ".join(f"coalesce({duckdb_number(c)}, 0.0)" for c in CARD_FEATURES) + ") AS features FROM card_txns"
)

FEATURE_SUMMARY_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({duckdb_number(c)}) AS present, count(*) - count({duckdb_number(c)}) AS missing, "
    f"avg({duckdb_number(c)}) AS mean, stddev_samp({duckdb_number(c)}) AS stddev, min({duckdb_number(c)}) AS min, "
    f"max({duckdb_number(c)}) AS max FROM card_txns"
    for c in CARD_FEATURES
)
