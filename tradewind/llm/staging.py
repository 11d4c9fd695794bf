"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.session import new_run_dir

#: Stands for a missing document id; sorts before every real one.
NO_ID = -(1 << 63)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: an executor lost later costs no earlier step, and several
    readers share one computation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Columns ``doc`` and ``tag`` that tell rows apart even where ids repeat or are missing.

    Neither is ever null, so joins on them need no null filter and equal scans are shuffled once.
    """
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(F.col(text_col)).alias("tag")]


def original_id(docs: DataFrame, id_col: str, key: str = "doc") -> Column:
    """The id column of ``docs``, in its own type, from the ``doc`` of ``row_key``."""
    return F.when(F.col(key) != NO_ID, F.col(key)).cast(docs.schema[id_col].dataType).alias(id_col)
