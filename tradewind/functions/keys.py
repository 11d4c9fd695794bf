"""Stable keys computed from column values, identical in every run and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.columns import as_col


def text_or_null_word(c) -> Column:
    """A key part: its text, or the word ``null`` when missing."""
    return F.coalesce(as_col(c).cast("string"), F.lit("null"))


def stock_id(symbol="stock_symbol", date="date") -> Column:
    """The stock key: lowercase hex MD5 of the UTF-8 symbol text followed directly by the date text.

    Dates held as DATE values are written as YYYY-MM-DD first.
    """
    return F.md5(F.concat(text_or_null_word(symbol), text_or_null_word(date)))


def date_text(c) -> Column:
    """A DATE as YYYY-MM-DD text (text columns pass through)."""
    return F.date_format(as_col(c), "yyyy-MM-dd")


def hash_split_is_train(key="txn_id", seed: int = 11, train_share: float = 0.7) -> Column:
    """Reproducible split: the first 8 hex digits of MD5('<seed>:<key>') below the share of 2**32."""
    threshold = format(int(train_share * 2**32), "08x")
    prefix = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), as_col(key).cast("string"))), 1, 8)
    return prefix < F.lit(threshold)
