"""The classifier against an independent NumPy fit of the same loss."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.plans import fraud
from tradewind.sources.tables import read_table


def _newton_no_intercept(x, y, iters=100):
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1.0
    z = x / sd
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        grad = z.T @ (p - y)
        hess = (z * (p * (1 - p))[:, None]).T @ z + 1e-12 * np.eye(z.shape[1])
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w / sd


@pytest.fixture(scope="module")
def training(spark, medium):
    txns = read_table(spark, medium, "card_txns")
    rows = fraud.prepared(txns).select("txn_id", "label", "features", "split").collect()
    x = np.array([r["features"] for r in rows if r["split"] == "train"])
    y = np.array([r["label"] for r in rows if r["split"] == "train"])
    return txns, rows, _newton_no_intercept(x, y)


def test_probabilities_match_exact_minimiser(spark, training):
    txns, rows, w = training
    got = {r["txn_id"]: r["probability"] for r in fraud.holdout_predictions(txns).collect()}
    test = [r for r in rows if r["split"] == "test"]
    assert len(got) == len(test)
    for r in test:
        expected = 1 / (1 + np.exp(-np.dot(r["features"], w)))
        assert abs(got[r["txn_id"]] - expected) < 0.01


def test_accuracy_row(spark, training):
    txns, rows, w = training
    row = fraud.holdout_accuracy(txns).first()
    test = [r for r in rows if r["split"] == "test"]
    exact = np.mean([(1 / (1 + np.exp(-np.dot(r["features"], w))) > 0.5) == (r["label"] == 1.0) for r in test])
    assert row["train_rows"] + row["test_rows"] == len(rows)
    assert abs(row["accuracy"] - exact) <= 0.01


def test_bad_label_fails(spark):
    txns = spark.createDataFrame([(1, "1.0", "0.5", "x")], "txn_id long, seconds string, v1 string, is_fraud string")
    with pytest.raises(Exception, match="bad label"):
        fraud.labeled_features(txns).collect()


def test_null_feature_is_zero_and_text_fails(spark):
    ok = spark.createDataFrame([(1, None, " 2.5 ", "0")], "txn_id long, seconds string, v1 string, is_fraud string")
    assert fraud.labeled_features(ok).first()["features"] == [0.0, 2.5]
    bad = spark.createDataFrame([(1, "abc", "1", "0")], "txn_id long, seconds string, v1 string, is_fraud string")
    with pytest.raises(Exception, match="not a number"):
        fraud.labeled_features(bad).collect()


def test_confusion_cells_always_present(spark):
    preds = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    got = {(r["label"], r["prediction"]): r["count"] for r in fraud.confusion_counts(preds).collect()}
    assert got == {(0.0, 0.0): 0, (0.0, 1.0): 1, (1.0, 0.0): 0, (1.0, 1.0): 1}


def test_scores_do_not_depend_on_other_rows(spark, medium, scratch):
    txns = read_table(spark, medium, "card_txns")
    all_scores = {r["txn_id"]: r["probability"] for r in fraud.batch_scoring(txns, f"{scratch}/m1").collect()}
    some = txns.where(F.col("txn_id") % 7 == 0)
    from pyspark.ml.classification import LogisticRegressionModel
    model = LogisticRegressionModel.load(f"{scratch}/m1")
    alone = fraud.score(model, fraud.prepared(some)).select("txn_id", "p1").collect()
    for r in alone:
        assert abs(all_scores[r["txn_id"]] - r["p1"]) < 1e-12
