"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.columns import as_col


def utc_instant(date, time) -> Column:
    """The instant written as ``YYYY-MM-DD`` and ``HH:MM:SS`` (each trimmed) in UTC, or null."""
    text = F.concat(F.trim(as_col(date)), F.lit(" "), F.trim(as_col(time)), F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xxx"))


def floor_instant(ts, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch (hours, minutes, windows)."""
    secs = F.unix_seconds(as_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / F.lit(86400)).cast("int"))


def log_file_hour(log_file) -> Column:
    """The delivery hour named in a log file name ``DIST.YYYY-MM-DD-HH.SUFFIX.gz``, as a UTC instant."""
    part = F.regexp_extract(as_col(log_file), r"\.(\d{4}-\d{2}-\d{2}-\d{2})\.", 1)
    return F.try_to_timestamp(F.concat(part, F.lit(" +00:00")), F.lit("yyyy-MM-dd-HH xxx"))


def utc_text(ts) -> Column:
    """An instant as ISO-8601 text in UTC with microseconds, e.g. 2019-01-01T22:31:17.788086Z.

    Worked out from the microseconds since 1970, because a UTC clock time need not exist in the session's zone.
    """
    micros = F.unix_micros(as_col(ts).cast("timestamp"))
    of_day = F.pmod(micros, F.lit(86_400_000_000))
    day = F.date_from_unix_date(((micros - of_day) / 86_400_000_000).cast("int"))
    seconds = F.floor(of_day / 1_000_000)
    clock = F.format_string("%02d:%02d:%02d.%06d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, of_day % 1_000_000)
    return F.when(micros.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock, F.lit("Z")))
