"""Exact nearest-rank percentiles per group, without collecting a group anywhere.

pN of a group is the smallest value v such that at least N% of the group's
values are at most v, i.e. the value at rank ceil(N * n / 100).  Values are
first counted per (group, value) with map-side combining, so a group's window
holds one row per distinct value - bounded by the value's resolution, not by
the number of records, even for a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, percents: list[int]
) -> DataFrame:
    """Per group: samples, one column pN per percent, and max."""
    counted = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = counted.withColumns({
        "_cum": F.sum("_n").over(w),
        "_total": F.sum("_n").over(Window.partitionBy(*group_cols)),
    })
    aggs = [F.first("_total").alias("samples")]
    for p in percents:
        target = F.floor((F.col("_total") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value_col))).alias(f"p{p}"))
    aggs.append(F.max(value_col).alias("max"))
    return cum.groupBy(*group_cols).agg(*aggs)
