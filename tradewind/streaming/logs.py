"""Streaming access-log jobs: running top clients, minute counts, alerts and ingestion.

Log files may arrive in any order and more than once, so no job drops a line for
arriving late.  Each micro-batch writes what it found to a folder named by its batch id; a
replayed batch replaces its own output instead of adding to it.  Windowed jobs write partial
counts, and the counts of all batches are summed when a window closes.

A record is late by itself, whenever it arrives: its instant is more than two hours before
the delivery hour named in its file.  So a window is complete once all files have arrived
whose hour is up to two hours after its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.duckdb_sql import LOG_RECORDS_CTE as _R
from tradewind.functions.times import log_file_hour, utc_day, utc_instant
from tradewind.operators.access_log import parse_records
from tradewind.operators.merge import winners
from tradewind.session import new_run_dir, path_exists
from tradewind.streaming.common import run_available, table_stream

LATE_AFTER_SECONDS = 2 * 3600


def _records_with_time(lines: DataFrame) -> DataFrame:
    recs = parse_records(lines, keep=("log_file", "line_no", "value"))
    return recs.withColumns({"instant": utc_instant("date", "time"), "file_hour": log_file_hour("log_file")})


def _is_late() -> F.Column:
    return F.coalesce(
        F.unix_seconds("instant") < F.unix_seconds("file_hour") - LATE_AFTER_SECONDS, F.lit(False)
    )


# --- running top client IPs ------------------------------------------------------

def run_client_counts(lines: DataFrame, updates_path: str, checkpoint: str) -> None:
    """Keep running record counts per client IP; each micro-batch writes the counts it changed."""
    counts = parse_records(lines, keep=()).groupBy(F.col("client_ip").alias("cIp")).agg(
        F.count(F.lit(1)).alias("count")
    )

    def put(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch={batch_id}")

    run_available(counts.writeStream.outputMode("update").foreachBatch(put).option("checkpointLocation", checkpoint))


def current_top_clients(spark: SparkSession, updates_path: str, k: int = 10) -> DataFrame:
    """The k busiest IPs from the latest count written for each IP."""
    latest = winners(spark.read.parquet(updates_path), ["cIp"], ["batch"])
    return latest.select("cIp", "count").orderBy(F.col("count").desc(), F.col("cIp").asc()).limit(k)


def streaming_top_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_top_client_ips")
    run_client_counts(table_stream(spark, tables_dir, "edge_log_lines"), f"{run}/updates", f"{run}/checkpoint")
    return current_top_clients(spark, f"{run}/updates")


# --- windowed counts with a late cut-off ----------------------------------------------

def run_window_counts(lines: DataFrame, out_path: str, late_path: str, checkpoint: str, seconds: int) -> None:
    """Write each micro-batch's partial counts by window and edge location, and its late records by file."""
    def put(batch: DataFrame, batch_id: int) -> None:
        records = _records_with_time(batch).where(F.col("instant").isNotNull())
        start = F.timestamp_seconds(F.floor(F.unix_seconds("instant") / seconds) * seconds)
        both = records.groupBy(
            _is_late().alias("late"), F.when(_is_late(), F.col("log_file")).alias("log_file"),
            F.when(~_is_late(), F.col("edge_location")).alias("edge_location"), F.when(~_is_late(), start).alias("window_start"),
        ).agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").startswith("5")).alias("errors")).persist()
        kept, late = both.where(~F.col("late")), both.where("late")
        kept.select("edge_location", "window_start", "requests", "errors").write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        late.select("log_file", F.col("requests").alias("late_records")).write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}")
        both.unpersist()

    run_available(lines.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint))


def closed_windows(spark: SparkSession, counts_path: str, seconds: int, delivered_after=None, delivered_until=None) -> DataFrame:
    """Final counts of the windows that closed while deliveries went from one hour to another.

    All files up to the hour ``delivered_until`` have arrived; without it the input has ended and
    every window closes.  ``delivered_after`` is where the last call ended, so that successive
    calls return each window once.
    """
    counts = spark.read.parquet(counts_path)
    complete = F.timestamp_seconds(F.unix_seconds("window_start") + seconds + LATE_AFTER_SECONDS)
    if delivered_until is not None:
        counts = counts.where(complete <= F.lit(delivered_until))
    if delivered_after is not None:
        counts = counts.where(complete > F.lit(delivered_after))
    return counts.groupBy("edge_location", "window_start").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))


def streaming_edge_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_edge_minute_counts")
    run_window_counts(table_stream(spark, tables_dir, "edge_log_lines"), f"{run}/counts", f"{run}/late", f"{run}/checkpoint", 60)
    return closed_windows(spark, f"{run}/counts", 60).select("edge_location", F.col("window_start").alias("minute"), "requests")


# --- server-error alerts --------------------------------------------------------------

def status_alerts(windows: DataFrame, min_requests: int = 20, min_share: float = 0.05) -> DataFrame:
    """One alert for each closed window with too many 5xx responses."""
    found = windows.where((F.col("requests") >= min_requests) & (F.col("errors") >= F.col("requests") * min_share))
    return found.withColumn("error_share", F.col("errors") / F.col("requests"))


def streaming_status_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_status_alerts")
    run_window_counts(table_stream(spark, tables_dir, "edge_log_lines"), f"{run}/counts", f"{run}/late", f"{run}/checkpoint", 300)
    return status_alerts(closed_windows(spark, f"{run}/counts", 300))


# --- exactly-once ingestion -------------------------------------------------------------

def run_log_ingest(lines: DataFrame, out_path: str, ledger_path: str, checkpoint: str) -> None:
    """Parse arriving lines into a day-partitioned Parquet record table, once per (file, line).

    A ledger on shared storage lists the lines ingested so far by delivery hour.  A batch reads
    only the hours of its own files, however long ago they were first delivered.
    """
    spark = lines.sparkSession

    def put(batch: DataFrame, batch_id: int) -> None:
        recs = parse_records(batch, keep=("log_file", "line_no", "value")).dropDuplicates(["log_file", "line_no"])
        recs = recs.withColumn("hour", F.coalesce(F.date_format(log_file_hour("log_file"), "yyyyMMddHH"), F.lit("none")))
        if path_exists(spark, ledger_path):
            hours = [r.hour for r in recs.select("hour").distinct().collect()]
            schema = "log_file string, line_no int, batch long, hour string"
            known = spark.read.schema(schema).parquet(ledger_path).where((F.col("batch") < batch_id) & F.col("hour").isin(hours))
            recs = recs.join(known.select("log_file", "line_no"), ["log_file", "line_no"], "left_anti")
        day = utc_day(F.try_to_timestamp(F.concat(F.trim(F.col("date")), F.lit(" +00:00")), F.lit("yyyy-MM-dd xxx")))
        table = recs.select("log_file", "line_no", day.alias("day"), "client_ip", "uri_stem", "status", "value", "hour").persist()
        table.drop("hour").hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out_path}/batch={batch_id}")
        table.select("log_file", "line_no", "hour").hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{ledger_path}/batch={batch_id}")
        table.unpersist()

    run_available(lines.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint))


def ingested_records(spark: SparkSession, out_path: str) -> DataFrame:
    schema = "log_file string, line_no int, client_ip string, uri_stem string, status string, value string, batch long, day date"
    return spark.read.schema(schema).parquet(out_path).select(
        "log_file", "line_no", "day", "client_ip", "uri_stem", "status", "value"
    )


def streaming_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_log_ingest")
    run_log_ingest(table_stream(spark, tables_dir, "edge_log_lines"), f"{run}/records", f"{run}/ledger", f"{run}/checkpoint")
    return ingested_records(spark, f"{run}/records")


# --- final results restated in DuckDB SQL, as independent checks ---------------------------

_KEPT = f"""WITH {_R},
kept AS (SELECT * FROM records
         WHERE ts IS NOT NULL AND NOT coalesce(ts < file_hour - INTERVAL 2 HOUR, false))"""

MINUTE_COUNTS_DUCKDB = _KEPT + """
SELECT f[3] AS edge_location, date_trunc('minute', ts) AS minute, count(*) AS requests FROM kept GROUP BY 1, 2"""

STATUS_ALERTS_DUCKDB = _KEPT + """
SELECT f[3] AS edge_location, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(f[9], '5')) AS errors,
       count(*) FILTER (WHERE starts_with(f[9], '5')) / count(*) AS error_share
FROM kept GROUP BY 1, 2
HAVING count(*) >= 20 AND count(*) FILTER (WHERE starts_with(f[9], '5')) >= 0.05 * count(*)"""

INGESTED_RECORDS_DUCKDB = f"""WITH {_R},
once AS (SELECT *, row_number() OVER (PARTITION BY log_file, line_no ORDER BY value) AS rn FROM records)
SELECT log_file, line_no, CAST(try_strptime(trim(f[1]), '%Y-%m-%d') AS DATE) AS day, f[5] AS client_ip,
       f[8] AS uri_stem, f[9] AS status, value
FROM once WHERE rn = 1"""
