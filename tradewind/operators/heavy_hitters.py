"""Frequent items in one bounded-memory pass (Misra-Gries summaries).

Each task folds its Arrow batches into a summary of at most ``k`` counters:
the batch is counted, added to the summary, and when more than ``k`` keys
remain every counter is lowered by the (k+1)-th largest count and the
non-positive ones are dropped.  Memory per task is O(k + batch size) whatever
the data volume or key skew.  Summaries are mergeable (Agarwal et al.,
"Mergeable Summaries", PODS 2012): the per-task summaries are summed per key
with one small shuffle of at most k rows per task.

For a key with true count f, the merged counter c satisfies
f - E <= c <= f with E = (N - sum of all counters) / (k + 1) <= N / (k + 1).
The reported estimate c + E therefore lies in [f, f + N / (k + 1)].
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.session import ensure_checkpoint_dir

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("seen", T.LongType()),
])


def _fold(summary: pd.Series, batch_counts: pd.Series, k: int) -> pd.Series:
    merged = summary.add(batch_counts, fill_value=0)
    if len(merged) > k:
        cut = merged.nlargest(k + 1).iloc[-1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def _summaries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            keys = batch["key"]
            seen += len(keys)
            counts = keys.value_counts(dropna=True)
            summary = _fold(summary, counts, k)
        out = pd.DataFrame({"key": summary.index.astype(object), "counter": summary.values.astype("int64")})
        out["seen"] = pd.Series([0] * len(out), dtype="int64")
        # One extra row carries the number of items this task saw.
        tail = pd.DataFrame({"key": [None], "counter": [0], "seen": [seen]})
        yield pd.concat([out, tail], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, key_col: str, min_share: float, k: int = 1000) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with an over-estimate of their count.

    Every key at or above the share is reported; a reported key's true count
    is at least ``min_share * N - N / (k + 1)``.  Rows with a null key count
    toward N but are never reported.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The summaries are tiny (at most k + 1 rows per task); checkpointing them
    # runs the pass once even though the totals and the merge both read it.
    summaries = (
        df.select(F.col(key_col).cast("string").alias("key"))
        .mapInPandas(_summaries(k), schema=_SUMMARY_SCHEMA)
        .checkpoint()
    )
    totals = summaries.agg(
        F.sum("seen").alias("n"),
        F.sum("counter").alias("kept"),
    )
    merged = summaries.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("counter").alias("counter"))
    n = totals.select("n").scalar()
    slack = totals.select(F.floor((F.col("n") - F.col("kept")) / F.lit(k + 1))).scalar()
    return (
        merged.select(F.col("key").alias(key_col), (F.col("counter") + slack).alias("est_count"))
        .where(F.col("est_count") >= F.lit(min_share) * n)
    )
