"""Text decoding helpers for log fields, all built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.columns import as_col


def percent_decode(c) -> Column:
    """Replace every %XX by its byte and read the bytes as UTF-8.

    A '%' that does not start a two-hex-digit sequence stays as written, and
    '+' stays '+' (this is not form decoding).  Both are escaped first so
    that the JVM URL decoder only ever sees well-formed input.
    """
    c = as_col(c)
    escaped = F.regexp_replace(F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.when(c.contains("%"), F.try_url_decode(escaped)).otherwise(c)


def url_host(c) -> Column:
    """Host of a URL: the text after '://' up to '/', '?', ':' or the end, lower-cased.

    Null when the text has no '://'.
    """
    c = as_col(c)
    return F.when(c.contains("://"), F.lower(F.regexp_extract(c, r"://([^/?:]*)", 1)))
