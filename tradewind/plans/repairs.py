"""Making market data fit for analysis: repaired stock rows and holes in quotes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import lenient_double
from tradewind.schemas import STOCK_COLUMNS, STOCK_NUMERIC
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table


def trimmed(c: str) -> Column:
    """A text without white space around it; null if nothing is left."""
    return F.nullif(F.regexp_replace(c, r"^\s+|\s+\z", ""), F.lit(""))


def calendar_day(text: Column) -> Column:
    """The day written as YYYY-MM-DD, YYYY/MM/DD or YYYYMMDD."""
    dashed = F.regexp_replace(text, r"^([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z", "$1-$3-$4")
    return F.when(dashed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dashed.try_cast("date"))


def grouped_number(text: Column) -> Column:
    """A number that may have commas between groups of three digits before its decimal point."""
    grouped = F.regexp_extract(text, r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(?![0-9,])", 0)
    return lenient_double(F.concat(F.replace(grouped, F.lit(",")), F.substr(text, F.length(grouped) + 1)))


def repair_stock_rows(rows: DataFrame, out_path: str, rejected_path: str) -> DataFrame:
    """Write distinct repaired rows and, apart from them, rows without a symbol or a valid date; return the first.

    ``conflict`` marks rows whose venue, symbol and day another row has with other values.
    """
    repaired = {c: grouped_number(trimmed(c)) for c in STOCK_NUMERIC} | {
        "exchange": trimmed("exchange"), "stock_symbol": F.translate(trimmed("stock_symbol"), ascii_lowercase, ascii_uppercase), "date": calendar_day(trimmed("date"))}
    both = rows.select(F.struct(*STOCK_COLUMNS).alias("raw"), *[repaired[c].alias(c) for c in STOCK_COLUMNS])
    reason = F.when(F.col("stock_symbol").isNull(), "no symbol").when(F.col("date").isNull(), "no valid date")
    both.select("raw.*", reason.alias("reason")).where("reason IS NOT NULL").write.mode("errorifexists").parquet(rejected_path)
    distinct = both.where(reason.isNull()).groupBy(*STOCK_COLUMNS).agg(F.count("*").alias("copies"))
    same_day = F.count("*").over(Window.partitionBy("exchange", "stock_symbol", "date"))  # one row for each version
    distinct.withColumn("conflict", same_day > 1).write.mode("errorifexists").parquet(out_path)
    return rows.sparkSession.read.parquet(out_path)


def stock_days_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stock_days_repair")
    return repair_stock_rows(read_table(spark, tables_dir, "stock_days"), f"{run}/rows", f"{run}/rejected")


def date_gaps(quotes: DataFrame) -> DataFrame:
    """Runs of trading days on which a symbol has no quote, though it has some before and after.

    A trading day is a day with a quote of any symbol.
    """
    quoted = quotes.where(F.col("stock_symbol").isNotNull() & F.col("date").isNotNull()).select("stock_symbol", "date").distinct()
    calendar = Window.orderBy("date")  # one row for each day
    days = quoted.select("date").distinct().select(
        "date", F.row_number().over(calendar).alias("number"), F.lag("date").over(calendar).alias("day_before"), F.lead("date").over(calendar).alias("day_after"))
    history = Window.partitionBy("stock_symbol").orderBy("date")
    steps = quoted.join(days, "date").select(
        "stock_symbol", F.lag("day_after").over(history).alias("gap_start"), F.col("day_before").alias("gap_end"),
        (F.col("number") - F.lag("number").over(history) - 1).alias("missing_days"))
    return steps.where("missing_days > 0")


def quote_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_gaps(read_table(spark, tables_dir, "quote_rows"))
