"""Access-log jobs: parsing, traffic reports, abuse screening and audits.

Every job starts from a DataFrame of raw lines (``log_file``, ``line_no``,
``value``) and reuses the single parse in ``operators.access_log``.  All
aggregations are hash aggregations with map-side combining, so hot keys (a
crawler sending a tenth of all lines) are pre-aggregated inside each task
before anything is shuffled.  Jobs named after a report return the report;
``run_*`` style wrappers taking ``(spark, tables_dir)`` read the
``edge_log_lines`` table and are what the query registry calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.text import percent_decode, url_host
from tradewind.functions.duckdb_sql import LOG_RECORDS_CTE as _R
from tradewind.functions.times import floor_instant, log_file_hour, utc_day
from tradewind.operators.access_log import (
    access_log_records,
    is_comment,
    parse_records,
    rejected_lines,
    split_fields,
    with_log_measures,
    FIELD_COUNT,
)
from tradewind.operators.heavy_hitters import heavy_hitters
from tradewind.operators.percentiles import nearest_rank_percentiles
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table

HOUR = 3600
MINUTE = 60


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_log_lines")


def _records(lines: DataFrame) -> DataFrame:
    return parse_records(lines, keep=())


def _timed(lines: DataFrame) -> DataFrame:
    """Records with a readable UTC instant, plus typed measures."""
    return with_log_measures(_records(lines)).where(F.col("instant").isNotNull())


def _top(df: DataFrame, by: str, tie: str, k: int) -> DataFrame:
    """The first k rows by ``by`` descending then ``tie`` ascending (a TakeOrderedAndProject)."""
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(tie).asc()).limit(k)


# --- client IP counts -------------------------------------------------------

def client_ip_counts(lines: DataFrame) -> DataFrame:
    """Valid records per client IP text."""
    return _records(lines).groupBy(F.col("client_ip").alias("cIp")).agg(F.count(F.lit(1)).alias("count"))


def top_client_ips_report(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest client IPs, ties by IP text ascending."""
    return _top(client_ip_counts(lines), "count", "cIp", k)


def top_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_client_ips_report(_lines(spark, tables_dir))


def client_ip_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_ip_counts(_lines(spark, tables_dir))


# --- parse to Parquet and rejects ---------------------------------------------

def write_access_log_parquet(lines: DataFrame, path: str) -> DataFrame:
    """Parse lines into the 23-column record layout, write Parquet and read it back."""
    access_log_records(lines).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_access_log_parquet(_lines(spark, tables_dir), new_run_dir(spark, "access_log_parse"))


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(_lines(spark, tables_dir))


# --- traffic reports ------------------------------------------------------------

def hourly_edge_traffic(lines: DataFrame) -> DataFrame:
    """Requests and bytes per edge location and UTC hour."""
    return (
        _timed(lines)
        .groupBy(F.col("edge_location"), floor_instant("instant", HOUR).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("sc_bytes_n"), F.lit(0)).alias("sc_bytes"),
            F.coalesce(F.sum("cs_bytes_n"), F.lit(0)).alias("cs_bytes"),
        )
    )


def edge_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_edge_traffic(_lines(spark, tables_dir))


def status_class(status="status"):
    s = F.col(status)
    return F.when(s.rlike("^[2-5][0-9][0-9]$"), F.concat(F.substring(s, 1, 1), F.lit("xx"))).otherwise(F.lit("other"))


def daily_status_classes(lines: DataFrame) -> DataFrame:
    """Requests per UTC day and status class, with the class's share of the day."""
    per_class = _timed(lines).groupBy(utc_day("instant").alias("day"), status_class().alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    # The window runs over the aggregated rows (days x 5 classes), not over records.
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return per_class.withColumn("share", F.col("requests") / day_total)


def status_class_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_status_classes(_lines(spark, tables_dir))


def edge_cache_ratios(lines: DataFrame) -> DataFrame:
    """Per edge location: requests, cache hits, errors and their ratios."""
    rt = F.col("result_type")
    return (
        _records(lines)
        .groupBy(F.col("edge_location"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(rt.isin("Hit", "RefreshHit"), 1)).alias("hits"),
            F.count(F.when(rt == "Error", 1)).alias("errors"),
        )
        .withColumns({
            "hit_ratio": F.col("hits") / F.col("requests"),
            "error_ratio": F.col("errors") / F.col("requests"),
        })
    )


def cache_hit_ratio_by_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_cache_ratios(_lines(spark, tables_dir))


def uri_stems_by_bytes(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k URI stems (exact text) serving the most bytes."""
    per_stem = with_log_measures(_records(lines)).groupBy(F.col("uri_stem")).agg(
        F.coalesce(F.sum("sc_bytes_n"), F.lit(0)).alias("sc_bytes"),
        F.count(F.lit(1)).alias("requests"),
    )
    return _top(per_stem, "sc_bytes", "uri_stem", k)


def top_uri_stems_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uri_stems_by_bytes(_lines(spark, tables_dir))


def daily_client_usage(lines: DataFrame) -> DataFrame:
    """Per client IP and UTC day: requests, bytes both ways, 4xx/5xx responses."""
    s = F.col("status")
    return (
        _timed(lines)
        .groupBy(F.col("client_ip"), utc_day("instant").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("sc_bytes_n"), F.lit(0)).alias("sc_bytes"),
            F.coalesce(F.sum("cs_bytes_n"), F.lit(0)).alias("cs_bytes"),
            F.count(F.when(s.startswith("4") | s.startswith("5"), 1)).alias("errors"),
        )
    )


def client_ip_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_client_usage(_lines(spark, tables_dir))


def agent_shares(lines: DataFrame) -> DataFrame:
    """Requests per percent-decoded user agent and its share of all records."""
    records = _records(lines)
    per_agent = records.groupBy(percent_decode("user_agent").alias("user_agent")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    # The total is a scalar subquery: one number, no single-partition window.
    total = per_agent.agg(F.sum("requests")).scalar()
    return per_agent.withColumn("share", F.col("requests") / total)


def user_agent_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_shares(_lines(spark, tables_dir))


def referring_hosts(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k referring hosts with the most records."""
    per_host = (
        _records(lines)
        .select(url_host("referer").alias("host"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return _top(per_host, "requests", "host", k)


def referer_host_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referring_hosts(_lines(spark, tables_dir))


# --- abuse screening, de-duplication, sessions ------------------------------------

def bursting_clients(lines: DataFrame, threshold: int = 200) -> DataFrame:
    """(client IP, UTC hour) pairs with at least ``threshold`` records.

    URIs and agents are counted apart, each first by its own value, so that a
    hot client's hour is spread over tasks by URI and by agent.
    """
    timed = _timed(lines).select("client_ip", floor_instant("instant", HOUR).alias("hour"), "uri_stem", "user_agent")
    hour = ["client_ip", "hour"]
    uris = timed.groupBy(*hour, "uri_stem").agg(F.count(F.lit(1)).alias("n"))
    busy = uris.groupBy(*hour).agg(F.sum("n").alias("requests"), F.count("uri_stem").alias("distinct_uris"))
    agents = timed.groupBy(*hour, "user_agent").agg(F.count(F.lit(1)).alias("n"))
    top = agents.groupBy(*hour).agg(F.min_by("user_agent", F.struct(-F.col("n"), F.col("user_agent"))).alias("top_agent"))
    return busy.where(F.col("requests") >= threshold).join(top, hour)


def burst_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bursting_clients(_lines(spark, tables_dir))


def first_record_per_request_id(lines: DataFrame) -> DataFrame:
    """One record per edge request id: the one with the smallest (log_file, line_no)."""
    records = parse_records(lines, keep=("log_file", "line_no", "value"))
    first = F.min(F.struct("log_file", "line_no", "client_ip", "uri_stem", "status", "value")).alias("r")
    return records.groupBy(F.col("request_id")).agg(first).select(
        "request_id",
        F.col("r.log_file").alias("log_file"),
        F.col("r.line_no").alias("line_no"),
        F.col("r.client_ip").alias("client_ip"),
        F.col("r.uri_stem").alias("uri_stem"),
        F.col("r.status").alias("status"),
        F.col("r.value").alias("value"),
    )


def request_id_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_record_per_request_id(_lines(spark, tables_dir))


def _joined_spans(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join the disjoint spans of each key that are no more than ``gap_seconds`` apart."""
    w = Window.partitionBy(*keys).orderBy("session_start")
    gap = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(w))
    starts = spans.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("sc_bytes").alias("sc_bytes"),
    ).drop("_session")


def sessionize(lines: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Per client IP, runs of requests with no silence longer than ``gap_seconds``.

    Records are first collapsed to one row per (client IP, second) with map-side combining.
    Sessions are then built within each UTC day and joined across midnight, so a window holds
    at most a day's seconds, or a client's daily sessions, however busy the client is.
    """
    per_second = _timed(lines).groupBy("client_ip", "instant").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("sc_bytes_n"), F.lit(0)).alias("sc_bytes"),
    )
    seconds = per_second.select("client_ip", utc_day("instant").alias("_day"), F.col("instant").alias("session_start"),
                                F.col("instant").alias("session_end"), "requests", "sc_bytes")
    within_days = _joined_spans(seconds, ["client_ip", "_day"], gap_seconds).drop("_day")
    return _joined_spans(within_days, ["client_ip"], gap_seconds)


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize(_lines(spark, tables_dir))


def edge_latency(lines: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p95/p99 and max of request time per edge location."""
    measured = with_log_measures(_records(lines)).select("edge_location", "time_taken_s")
    return nearest_rank_percentiles(measured, ["edge_location"], "time_taken_s", [50, 95, 99])


def edge_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_latency(_lines(spark, tables_dir))


def broken_links(lines: DataFrame) -> DataFrame:
    """How often, and by how many clients, links to missing URIs were followed, per referring page and URI."""
    missing = _records(lines).where((F.col("status") == "404") & ~F.col("referer").isin("-", ""))
    return missing.groupBy("referer", F.col("host_header").alias("host"), "uri_stem").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("clients"))


def broken_links_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broken_links(_lines(spark, tables_dir))


# --- ingestion audit ----------------------------------------------------------------

def audit_log_files(lines: DataFrame) -> DataFrame:
    """Per log file: deliveries, and per delivery lines, comments, records, rejects, late records.

    A re-delivered file repeats its (log_file, line_no) pairs, so the per-line
    step collapses deliveries; the per-file step then counts lines.
    """
    fields = split_fields("value")
    record = ~is_comment("value") & (F.size(fields) == FIELD_COUNT)
    instant = F.try_to_timestamp(
        F.concat(F.trim(F.get(fields, 0)), F.lit(" "), F.trim(F.get(fields, 1)), F.lit(" +00:00")),
        F.lit("yyyy-MM-dd HH:mm:ss xxx"),
    )
    late = record & (F.unix_seconds(instant) < F.unix_seconds(log_file_hour("log_file")) - HOUR)
    layout = F.when(
        F.col("value").startswith("#Fields:"),
        F.size(F.split(F.trim(F.substring(F.col("value"), 9, 1 << 30)), " +")),
    )
    per_line = lines.groupBy("log_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(is_comment("value").cast("int")).alias("is_comment"),
        F.max(record.cast("int")).alias("is_record"),
        F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("is_late"),
        F.max(layout).alias("layout"),
    )
    return per_line.groupBy("log_file").agg(
        F.coalesce(F.sum(F.when(F.col("line_no") == 1, F.col("copies"))), F.lit(0)).alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("is_comment").cast("long").alias("comments"),
        F.sum("is_record").cast("long").alias("records"),
        (F.count(F.lit(1)) - F.sum("is_comment") - F.sum("is_record")).cast("long").alias("rejected"),
        F.sum("is_late").cast("long").alias("late"),
        F.max("layout").cast("int").alias("layout_fields"),
    )


def log_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log_files(_lines(spark, tables_dir))


# --- approximate reports for very large volumes ------------------------------------------

def approx_daily_clients(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client IPs per UTC day."""
    return _timed(lines).groupBy(utc_day("instant").alias("day")).agg(
        F.approx_count_distinct("client_ip", rsd).alias("distinct_clients")
    )


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_clients(_lines(spark, tables_dir))


def approx_edge_latency(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style quantile sketches of request time per edge location."""
    measured = with_log_measures(_records(lines)).where(F.col("time_taken_s").isNotNull())
    q = F.percentile_approx("time_taken_s", [0.5, 0.95, 0.99], accuracy)
    return measured.groupBy("edge_location").agg(F.count(F.lit(1)).alias("samples"), q.alias("q")).select(
        "edge_location", "samples",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def approx_latency_quantiles_by_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_edge_latency(_lines(spark, tables_dir))


def frequent_client_ips(lines: DataFrame, min_share: float = 0.01, k: int = 1000) -> DataFrame:
    """Client IPs with at least ``min_share`` of all records, by Misra-Gries summaries."""
    return heavy_hitters(_records(lines).select("client_ip"), "client_ip", min_share, k).withColumnRenamed(
        "est_count", "est_requests"
    )


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_client_ips(_lines(spark, tables_dir))


def approx_host_uris(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct URI stems per host header."""
    return _records(lines).groupBy(F.col("host_header").alias("host")).agg(
        F.approx_count_distinct("uri_stem", rsd).alias("distinct_uris")
    )


def approx_distinct_uris_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_host_uris(_lines(spark, tables_dir))


# --- the same reports restated in DuckDB SQL, as independent checks ----------------------



CLIENT_IP_COUNTS_DUCKDB = f"""WITH {_R}
SELECT f[5] AS cIp, count(*) AS count FROM records GROUP BY 1"""

TOP_CLIENT_IPS_DUCKDB = CLIENT_IP_COUNTS_DUCKDB + "\nORDER BY count DESC, cIp LIMIT 10"

ACCESS_LOG_RECORDS_DUCKDB = f"""WITH {_R}
SELECT f[1] || f[2] AS dateTime, """ + ", ".join(
    f"f[{i + 3}] AS {name}" for i, name in enumerate(
        ["xEdgeLocation", "scBytes", "cIp", "csMethod", "csHost", "csUriStem", "scStatus", "csReferer",
         "csUserAgent", "csUriQuery", "csCookie", "xEdgeResultType", "xEdgeRequestId", "xHostHeader",
         "csProtocol", "csBytes", "timeTaken", "xForwardedFor", "sslProtocol", "sslCipher",
         "xEdgeResponseResultType", "csProtocolVersion"])
) + " FROM records"

REJECTED_LINES_DUCKDB = """
WITH l AS (SELECT log_file, line_no, value,
                  len(string_split(regexp_replace(value, '\\t+$', ''), chr(9))) AS n FROM edge_log_lines)
SELECT log_file, line_no,
       CASE WHEN starts_with(value, '#') THEN 'comment' WHEN value = '' THEN 'blank' ELSE 'field_count' END AS reason,
       CASE WHEN starts_with(value, '#') THEN NULL ELSE n END AS field_count
FROM l WHERE starts_with(value, '#') OR value = '' OR n <> 24"""

HOURLY_EDGE_TRAFFIC_DUCKDB = f"""WITH {_R}
SELECT f[3] AS edge_location, date_trunc('hour', ts) AS hour, count(*) AS requests,
       coalesce(sum(sc_bytes_n), 0) AS sc_bytes, coalesce(sum(cs_bytes_n), 0) AS cs_bytes
FROM records WHERE ts IS NOT NULL GROUP BY 1, 2"""

DAILY_STATUS_CLASSES_DUCKDB = f"""WITH {_R},
c AS (SELECT CAST(ts AS DATE) AS day,
             CASE WHEN regexp_full_match(f[9], '[2-5][0-9][0-9]') THEN substr(f[9], 1, 1) || 'xx' ELSE 'other' END
               AS status_class
      FROM records WHERE ts IS NOT NULL)
SELECT day, status_class, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM c GROUP BY 1, 2"""

EDGE_CACHE_RATIOS_DUCKDB = f"""WITH {_R}
SELECT f[3] AS edge_location, count(*) AS requests,
       count(*) FILTER (WHERE f[14] IN ('Hit', 'RefreshHit')) AS hits,
       count(*) FILTER (WHERE f[14] = 'Error') AS errors,
       count(*) FILTER (WHERE f[14] IN ('Hit', 'RefreshHit')) / count(*) AS hit_ratio,
       count(*) FILTER (WHERE f[14] = 'Error') / count(*) AS error_ratio
FROM records GROUP BY 1"""

URI_STEMS_BY_BYTES_DUCKDB = f"""WITH {_R}
SELECT f[8] AS uri_stem, coalesce(sum(sc_bytes_n), 0) AS sc_bytes, count(*) AS requests
FROM records GROUP BY 1 ORDER BY sc_bytes DESC, uri_stem LIMIT 20"""

DAILY_CLIENT_USAGE_DUCKDB = f"""WITH {_R}
SELECT f[5] AS client_ip, CAST(ts AS DATE) AS day, count(*) AS requests,
       coalesce(sum(sc_bytes_n), 0) AS sc_bytes, coalesce(sum(cs_bytes_n), 0) AS cs_bytes,
       count(*) FILTER (WHERE starts_with(f[9], '4') OR starts_with(f[9], '5')) AS errors
FROM records WHERE ts IS NOT NULL GROUP BY 1, 2"""

REFERRING_HOSTS_DUCKDB = f"""WITH {_R},
h AS (SELECT lower(regexp_extract(f[10], '://([^/?:]*)', 1)) AS host FROM records WHERE contains(f[10], '://'))
SELECT host, count(*) AS requests FROM h GROUP BY 1 ORDER BY requests DESC, host LIMIT 20"""

BURSTING_CLIENTS_DUCKDB = f"""WITH {_R},
t AS (SELECT f[5] AS client_ip, date_trunc('hour', ts) AS hour, f[8] AS uri, f[11] AS agent
      FROM records WHERE ts IS NOT NULL),
busy AS (SELECT client_ip, hour, count(*) AS requests, count(DISTINCT uri) AS distinct_uris
         FROM t GROUP BY 1, 2 HAVING count(*) >= 200),
a AS (SELECT client_ip, hour, agent, row_number() OVER (PARTITION BY client_ip, hour ORDER BY count(*) DESC, agent) AS rn
      FROM t GROUP BY 1, 2, 3)
SELECT b.client_ip, b.hour, b.requests, b.distinct_uris, a.agent AS top_agent
FROM busy b JOIN a ON a.client_ip = b.client_ip AND a.hour = b.hour AND a.rn = 1"""

FIRST_RECORD_PER_REQUEST_ID_DUCKDB = f"""WITH {_R},
r AS (SELECT f[15] AS request_id, log_file, line_no, f[5] AS client_ip, f[8] AS uri_stem, f[9] AS status, value,
             row_number() OVER (PARTITION BY f[15] ORDER BY log_file, line_no) AS rn FROM records)
SELECT request_id, log_file, line_no, client_ip, uri_stem, status, value FROM r WHERE rn = 1"""

SESSIONS_DUCKDB = f"""WITH {_R},
t AS (SELECT f[5] AS client_ip, ts, coalesce(sc_bytes_n, 0) AS b FROM records WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY client_ip ORDER BY ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY client_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, sum(b) AS sc_bytes
FROM n GROUP BY client_ip, sid"""

EDGE_LATENCY_DUCKDB = f"""WITH {_R},
v AS (SELECT f[3] AS edge_location, time_taken_s AS v,
             row_number() OVER (PARTITION BY f[3] ORDER BY time_taken_s) AS rn,
             count(*) OVER (PARTITION BY f[3]) AS n
      FROM records WHERE time_taken_s IS NOT NULL)
SELECT edge_location, max(n) AS samples,
       min(v) FILTER (WHERE rn >= (50 * n + 99) // 100) AS p50,
       min(v) FILTER (WHERE rn >= (95 * n + 99) // 100) AS p95,
       min(v) FILTER (WHERE rn >= (99 * n + 99) // 100) AS p99,
       max(v) AS max
FROM v GROUP BY 1"""

LOG_FILE_AUDIT_DUCKDB = """
WITH l AS (SELECT log_file, line_no, value, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
           FROM edge_log_lines),
c AS (SELECT log_file, line_no, count(*) AS copies,
             max(CASE WHEN starts_with(value, '#') THEN 1 ELSE 0 END) AS is_comment,
             max(CASE WHEN NOT starts_with(value, '#') AND len(f) = 24 THEN 1 ELSE 0 END) AS is_record,
             max(CASE WHEN NOT starts_with(value, '#') AND len(f) = 24
                       AND try_strptime(trim(f[1]) || ' ' || trim(f[2]), '%Y-%m-%d %H:%M:%S')
                           < try_strptime(regexp_extract(log_file, '[.]([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})[.]', 1),
                                          '%Y-%m-%d-%H') - INTERVAL 1 HOUR
                      THEN 1 ELSE 0 END) AS is_late,
             max(CASE WHEN starts_with(value, '#Fields:')
                      THEN len(string_split_regex(trim(substr(value, 9)), ' +')) END) AS layout
      FROM l GROUP BY 1, 2)
SELECT log_file, coalesce(sum(copies) FILTER (WHERE line_no = 1), 0) AS deliveries, count(*) AS lines,
       sum(is_comment) AS comments, sum(is_record) AS records,
       count(*) - sum(is_comment) - sum(is_record) AS rejected, sum(is_late) AS late,
       CAST(max(layout) AS INTEGER) AS layout_fields
FROM c GROUP BY 1"""
