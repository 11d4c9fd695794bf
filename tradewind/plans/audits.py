"""Audits: corrected stock rows, restated quotes, error spikes, and loads of whole files or none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import lenient_double
from tradewind.functions.times import floor_instant, utc_day, utc_instant
from tradewind.operators.access_log import parse_records
from tradewind.operators.percentiles import nearest_rank_percentiles
from tradewind.schemas import STOCK_COLUMNS, STOCK_NUMERIC
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table

HOUR, DAY = 3600, 86400


def corrections(feed: DataFrame) -> DataFrame:
    """Rows whose close or volume, as numbers, differ from the row received before for the same symbol, date and venue."""
    order = Window.partitionBy("stock_symbol", "date", "exchange").orderBy("received_at", "feed_row")
    rows = feed.select("feed_row", "exchange", "stock_symbol", "date", "received_at",
                       F.struct(lenient_double("stock_price_close").alias("close"), lenient_double("stock_volume").alias("volume")).alias("new"))
    rows = rows.withColumn("old", F.lag("new").over(order))
    same = F.col("old.close").eqNullSafe(F.col("new.close")) & F.col("old.volume").eqNullSafe(F.col("new.volume"))
    return rows.where(F.col("old").isNotNull() & ~same).select(
        "feed_row", "exchange", "stock_symbol", "date", F.col("received_at").alias("corrected_at"),
        F.col("old.close").alias("close_before"), F.col("new.close").alias("close_after"),
        F.col("old.volume").alias("volume_before"), F.col("new.volume").alias("volume_after"))


def stock_corrections_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections(read_table(spark, tables_dir, "stock_feed"))


def restatement_lags(quotes: DataFrame) -> DataFrame:
    """Per venue, how many days after the trading day quotes were stated anew."""
    versions = Window.partitionBy("stock_symbol", "date").orderBy("updated_at", "quote_id")
    named = quotes.where(F.col("stock_symbol").isNotNull()).withColumn("version", F.row_number().over(versions))
    lags = named.where("version > 1").select("exchange", F.datediff(utc_day("updated_at"), "date").alias("days"))
    spread = lags.groupBy("exchange").agg(F.count(F.lit(1)).alias("restatements"), F.avg("days").alias("mean_days"), F.min("days").alias("min_days"))
    ranks = nearest_rank_percentiles(lags, ["exchange"], "days", [50, 90, 99]).withColumnRenamed("exchange", "venue")
    return spread.join(ranks, F.col("exchange").eqNullSafe(F.col("venue")), "left").select(
        "exchange", "restatements", "mean_days", "min_days", *[F.col(f"p{p}").alias(f"p{p}_days") for p in (50, 90, 99)], F.col("max").alias("max_days"))


def quote_restatement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatement_lags(read_table(spark, tables_dir, "quote_rows"))


def error_spikes(lines: DataFrame) -> DataFrame:
    """Hours in which a URI stem's share of server errors exceeds its share over the 24 hours before."""
    records = parse_records(lines, keep=()).withColumn("instant", utc_instant("date", "time")).where(F.col("instant").isNotNull())
    hours = records.groupBy("uri_stem", floor_instant("instant", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").rlike("^5[0-9]{2}$")).alias("errors"))
    before = Window.partitionBy("uri_stem").orderBy(F.unix_seconds("hour")).rangeBetween(-DAY, -HOUR)
    found = hours.withColumns({"baseline_requests": F.sum("requests").over(before), "baseline_errors": F.sum("errors").over(before)})
    found = found.withColumns({"error_share": F.col("errors") / F.col("requests"), "baseline_share": F.col("baseline_errors") / F.col("baseline_requests")})
    return found.where(F.col("error_share") > F.col("baseline_share")).select(
        "uri_stem", "hour", "requests", "errors", "error_share", "baseline_requests", "baseline_share")


def edge_error_spikes_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_spikes(read_table(spark, tables_dir, "edge_log_lines"))


def load_whole_files(feed: DataFrame, out_path: str, report_path: str) -> DataFrame:
    """Load each file's rows as numbers if every one can be read, else none of them.

    The report lists the offending rows of the failed files, with the columns at fault.
    """
    bad = F.filter(F.array(*[F.when(lenient_double(c).isNull(), F.lit(c)) for c in STOCK_NUMERIC]), lambda c: c.isNotNull())
    checked = feed.withColumn("bad_columns", bad)
    offending = checked.where(F.size("bad_columns") > 0)
    offending.select("feed_row", "feed_file", *STOCK_COLUMNS, "bad_columns").write.mode("errorifexists").parquet(report_path)
    failed = feed.sparkSession.read.parquet(report_path).select(F.col("feed_file").alias("failed")).distinct()
    loaded = feed.join(failed, F.col("feed_file").eqNullSafe(F.col("failed")), "left_anti").select(
        "feed_row", "feed_file", *[lenient_double(c).alias(c) if c in STOCK_NUMERIC else F.col(c) for c in STOCK_COLUMNS])
    loaded.write.mode("errorifexists").parquet(out_path)
    return feed.sparkSession.read.parquet(out_path)


def stock_feed_strict_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stock_feed_strict_load")
    loaded = load_whole_files(read_table(spark, tables_dir, "stock_feed"), f"{run}/loaded", f"{run}/failed")
    numbers = ["stock_price_open", "stock_price_high", "stock_price_low", "stock_price_close", "stock_volume", "stock_price_adj_close"]
    return loaded.select("feed_row", "feed_file", "exchange", "stock_symbol", "date", *numbers)
