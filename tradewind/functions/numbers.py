"""Number policies for text columns.

A number is text that, once surrounding white space is trimmed, is a decimal
or hexadecimal floating literal as the JVM reads it: ``12.5``, ``1e3``,
``0x1p3``, ``1.5d``.  Spark's own string-to-double cast follows that grammar;
it also accepts the words ``NaN``/``Infinity``/``inf``, which are not literals,
so a number must also contain a digit.  All of these are built-in expressions
and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.columns import as_col


def lenient_double(c) -> Column:
    """The number the text holds, or null for anything unreadable (never fails)."""
    c = as_col(c)
    cast = c.try_cast("double")
    return F.when(c.rlike("[0-9]") & cast.isNotNull(), cast)


def strict_double(c, name: str) -> Column:
    """The number the text holds; a null or unreadable value fails the query."""
    c = as_col(c)
    value = lenient_double(c)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"not a number in column {name}: "), F.coalesce(c, F.lit("null"))))
    )


def feature_double(c, name: str) -> Column:
    """Feature policy: null becomes 0.0, unreadable text fails the query."""
    c = as_col(c)
    value = lenient_double(c)
    return (
        F.when(c.isNull(), F.lit(0.0))
        .when(value.isNotNull(), value)
        .otherwise(F.raise_error(F.concat(F.lit(f"not a number in feature {name}: "), c)))
    )


def is_whole(value: Column) -> Column:
    """True when a double holds a whole number that fits a bigint."""
    return (
        value.isNotNull()
        & (value == F.floor(value))
        & (F.abs(value) < F.lit(9.2e18))
    )


def digits_to_long(c) -> Column:
    """Plain digit strings as bigint; anything else (signs, spaces, overflow) is null."""
    c = as_col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def decimal_seconds(c) -> Column:
    """Plain decimal text such as ``0.002`` or ``12`` as a double, else null."""
    c = as_col(c)
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?$|^\.[0-9]+$"), c.try_cast("double"))
