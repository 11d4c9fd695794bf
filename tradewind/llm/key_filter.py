"""Picking rows of a table with long texts by their keys, without shuffling all of its texts.

A join shuffles both tables as soon as the keys are too many to broadcast.  A filter of some
bits for each key is much smaller than the keys and always small enough.  Only the rows that
it lets pass need an exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, so that one other row in 16 passes, up to 16 MB for all keys; with more keys more others pass.
BITS, MOST_BITS = 16, 1 << 27
#: Bits in one value of ``bitmap_construct_agg``.
_PAGE = 1 << 15


def _passing(df: DataFrame, keys: DataFrame, passing: bool) -> DataFrame:
    slots = min(MOST_BITS, _PAGE << (BITS * keys.count() // _PAGE).bit_length())
    kept, own = (F.pmod(F.xxhash64(*[F.col(f"{side}`{c}`") for c in keys.columns]), F.lit(slots)) for side in ("", "own."))
    pages = keys.select(kept.alias("slot")).groupBy(F.floor(F.col("slot") / _PAGE).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % _PAGE).alias("bits"))
    byte = F.substring(F.col("filter.bits"), (F.floor(own % _PAGE / 8) + 1).cast("int"), F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (own % 8).cast("int")) == 1
    both = df.alias("own").join(F.broadcast(pages.alias("filter")), F.floor(own / _PAGE) == F.col("filter.page"), "left")
    return both.where(F.coalesce(found, F.lit(False)) == passing).select("own.*")


def likely_among(df: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows of ``df`` whose values in the columns of ``keys`` stand there, and few others.

    ``keys`` is a stored table whose columns have the same types in ``df``.
    """
    return _passing(df, keys, True)


def not_among(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose values in the columns of ``keys`` don't stand there: a left anti join."""
    checked = likely_among(df, keys).join(keys, keys.columns, "left_anti")
    return _passing(df, keys, False).unionByName(checked)
