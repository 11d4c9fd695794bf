"""Exact areas under the ROC and precision-recall curves, computed distributively.

Scores are first counted per distinct value (positives, negatives), which
collapses ties.  Distinct scores are then cut into contiguous ranges at
approximate quantiles (a bounded list of cut points), cumulative counts are
computed inside each range with a window partitioned by range, and the
per-range offsets come from a table with one row per range.  No step puts
all scores in one task, and the result is exact: ranges only decide where
the work is split.

For each distinct score s, taken from the highest down, TP(s) and FP(s) count
positives and negatives scoring at least s.
- ROC area = sum over s of neg(s) * (TP(s) - pos(s) + pos(s) / 2) / (P.cast("double") * N):
  the chance a random positive outscores a random negative, ties counting half.
- PR area: trapezoids between consecutive (recall, precision) points,
  starting from recall 0 at the first point's precision.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import ensure_checkpoint_dir


def ranking_areas(scored: DataFrame, score_col: str, label_col: str, ranges: int = 256) -> DataFrame:
    """One row: roc_auc, pr_auc, positives, negatives (areas null without both classes)."""
    per_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.sum(F.when(F.col(label_col) == 1.0, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1.0, 0).otherwise(1)).cast("long").alias("neg"),
    )
    ensure_checkpoint_dir(scored.sparkSession)
    per_score = per_score.checkpoint()  # read several times below; the rows are scored once
    # A bounded list of cut points (at most ranges - 1 numbers) reaches the driver.
    cuts = per_score.approxQuantile("s", [i / ranges for i in range(1, ranges)], 1.0 / (4 * ranges))
    splits = [float("-inf")] + sorted(set(c for c in cuts if c is not None) or {0.0}) + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="s", outputCol="r", handleInvalid="keep").transform(per_score)
    totals = ranged.groupBy("r").agg(F.sum("pos").alias("rp"), F.sum("neg").alias("rn"))
    above = Window.orderBy(F.col("r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range (bounded by ``ranges``), so this small window and the broadcast are safe.
    offsets = totals.select(
        "r",
        F.coalesce(F.sum("rp").over(above), F.lit(0)).alias("op"),
        F.coalesce(F.sum("rn").over(above), F.lit(0)).alias("on"),
    )
    within = Window.partitionBy("r").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = ranged.join(F.broadcast(offsets), "r").select(
        "pos", "neg",
        (F.col("op") + F.sum("pos").over(within)).alias("tp"),
        (F.col("on") + F.sum("neg").over(within)).alias("fp"),
    )
    counts = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P = F.coalesce(counts.select("P").scalar(), F.lit(0))
    N = F.coalesce(counts.select("N").scalar(), F.lit(0))
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    recall_step = F.try_divide(F.col("pos"), P)
    areas = cum.agg(
        F.sum(F.col("neg").cast("double") * (prev_tp + F.col("pos") / 2.0)).alias("roc_num"),
        F.sum(recall_step * (precision + prev_precision) / 2.0).alias("pr"),
    )
    both = (P > 0) & (N > 0)
    return areas.select(
        F.when(both, F.try_divide(F.col("roc_num"), P.cast("double") * N)).alias("roc_auc"),
        F.when(both, F.col("pr")).alias("pr_auc"),
        F.coalesce(P, F.lit(0)).cast("long").alias("positives"),
        F.coalesce(N, F.lit(0)).cast("long").alias("negatives"),
    )
