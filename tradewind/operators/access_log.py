"""Parsing raw CDN access-log lines into records.

A line is a record when it does not start with '#' (nothing trimmed first)
and, once all trailing tab characters are removed, splits on tabs into
exactly 24 fields.  Everything else - comments, blank lines, cut or widened
lines - is dropped without failing.  The whole parse is a single projection
and filter of built-in expressions, so it runs inside whole-stage code
generation next to the scan and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbers import decimal_seconds, digits_to_long
from tradewind.functions.times import utc_instant
from tradewind.schemas import ACCESS_LOG_COLUMNS, LOG_FIELDS

FIELD_COUNT = len(LOG_FIELDS)


def split_fields(value="value") -> Column:
    """Tab-split a line after removing all trailing tabs; empty inner fields are kept."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.regexp_replace(v, r"\t+\z", ""), "\t", -1)


def is_comment(value="value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.startswith("#")


def parse_records(lines: DataFrame, keep=("log_file", "line_no", "value")) -> DataFrame:
    """One row per record with the 24 raw fields under their library names.

    ``keep`` lists input columns carried along (for audits and de-duplication).
    """
    keep = list(keep)
    carried = list(dict.fromkeys(keep + ["value"]))
    base = lines.select(*carried, split_fields("value").alias("_fields")).where(
        ~is_comment("value") & (F.size("_fields") == FIELD_COUNT)
    )
    named = [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(LOG_FIELDS)]
    return base.select(*keep, *named)


def access_log_records(lines: DataFrame) -> DataFrame:
    """The 23 text columns of a parsed record, named as in the access-log layout.

    dateTime is the date field followed directly by the time field.
    """
    r = parse_records(lines, keep=())
    cols = [F.concat(F.col("date"), F.col("time")).alias("dateTime")]
    cols += [F.col(src).alias(dst) for src, dst in zip(LOG_FIELDS[2:], ACCESS_LOG_COLUMNS[1:])]
    return r.select(*cols)


def with_log_measures(records: DataFrame) -> DataFrame:
    """Typed helpers over raw fields: instant, byte counts and request time."""
    return records.withColumns({
        "instant": utc_instant("date", "time"),
        "sc_bytes_n": digits_to_long("sc_bytes"),
        "cs_bytes_n": digits_to_long("cs_bytes"),
        "time_taken_s": decimal_seconds("time_taken"),
    })


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line the parser drops, with its reason and field count.

    Reasons, checked in order: 'comment' (starts with '#'), 'blank' (empty),
    'field_count' (not 24 fields after trailing tabs are removed).
    """
    n = F.size(split_fields("value"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(is_comment("value"), F.lit("comment"))
        .when(F.col("value") == "", F.lit("blank"))
        .when(n != FIELD_COUNT, F.lit("field_count"))
    )
    return (
        lines.select("log_file", "line_no", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .select(
            "log_file",
            "line_no",
            "reason",
            F.when(F.col("reason").isin("comment", "null"), F.lit(None).cast("int"))
            .otherwise(F.size(split_fields("value")))
            .alias("field_count"),
        )
    )
