"""What content delivery costs and keeps: billable bandwidth, avoidable origin fetches, logs without personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.times import floor_instant, utc_day
from tradewind.operators.access_log import is_comment, parse_records, split_fields, with_log_measures
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table

INTERVAL_SECONDS = 300
_NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_NUMBER}(\.{_NUMBER}){{3}}"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_log_lines")


def billable_bandwidth(lines: DataFrame, percent: int = 95) -> DataFrame:
    """Per host and month the bytes sent, and a percentile and the peak of its five-minute rates in Mbit/s.

    Lines delivered twice are billed once; they are told apart by their digest, so no line is
    shuffled.  A month has at most 8,928 intervals, and those without requests count as idle.
    """
    records = with_log_measures(parse_records(lines, keep=("value",))).where(F.col("instant").isNotNull())
    once = records.groupBy("host_header", floor_instant("instant", INTERVAL_SECONDS).alias("begin"), F.sha2("value", 256).alias("line")).agg(
        F.coalesce(F.max("sc_bytes_n"), F.lit(0)).alias("bytes"))
    intervals = once.groupBy("host_header", "begin").agg(F.sum("bytes").alias("bytes"))
    months = intervals.groupBy(F.col("host_header").alias("host"), F.trunc(utc_day("begin"), "month").alias("month")).agg(
        F.sum("bytes").alias("sc_bytes"), F.sort_array(F.collect_list("bytes")).alias("busy"))
    all_intervals = F.dayofmonth(F.last_day("month")) * (86400 // INTERVAL_SECONDS)
    rank = F.ceil(all_intervals * percent / 100) - (all_intervals - F.size("busy"))  # among the busy ones, after all idle ones
    of_rank = F.when(rank > 0, F.get("busy", (rank - 1).cast("int"))).otherwise(0)
    rate = 8 / INTERVAL_SECONDS / 1_000_000
    return months.select("host", "month", "sc_bytes", (of_rank * rate).alias(f"p{percent}_mbps"), (F.array_max("busy") * rate).alias("peak_mbps"))


def bandwidth_p95_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billable_bandwidth(_lines(spark, tables_dir))


def avoidable_misses(lines: DataFrame, cache_seconds: int = 86400) -> DataFrame:
    """Cache misses per host and URI, and those that a cache keeping objects for ``cache_seconds`` would have answered.

    Requests are summed per object and second first, so an object that everyone asks for has one row a second at most.
    """
    records = with_log_measures(parse_records(lines, keep=())).where(F.col("instant").isNotNull() & (F.col("method") == "GET") & (F.col("status") == "200"))
    missed = F.col("result_type") == "Miss"
    of = ["edge_location", "host_header", "uri_stem", "uri_query"]
    seconds = records.groupBy(*of, F.unix_seconds("instant").alias("second")).agg(
        F.count_if(missed).alias("misses"), F.sum(F.when(missed, F.col("sc_bytes_n"))).alias("bytes"))
    before = F.lag("second").over(Window.partitionBy(*of).orderBy("second"))
    avoidable = F.col("second") - F.col("before") <= cache_seconds
    found = seconds.withColumn("before", before).where("misses > 0").groupBy(F.col("host_header").alias("host"), "uri_stem")
    return found.agg(F.sum("misses").alias("misses"), F.coalesce(F.sum(F.when(avoidable, F.col("misses"))), F.lit(0)).alias("avoidable_misses"),
                     F.coalesce(F.sum(F.when(avoidable, F.col("bytes"))), F.lit(0)).alias("avoidable_bytes"))


def avoidable_cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avoidable_misses(_lines(spark, tables_dir))


def shortened_address(address: Column) -> Column:
    """The network of a client: IPv4 with 0 as last number, IPv6 as its first three groups, '-' for anything else."""
    text = F.regexp_replace(address, rf"(?<=:){IPV4}\z", "0:0")  # IPv6 may end like IPv4
    halves = F.split(text, "::", 2)
    first, last = (F.filter(F.split(F.coalesce(F.get(halves, i), F.lit("")), ":"), lambda g: (g != "") | (F.get(halves, i) != "")) for i in (0, 1))
    missing = F.lit(8) - F.size(first) - F.size(last)
    groups = F.concat(first, F.when(missing > 0, F.array_repeat(F.lit("0"), missing)).otherwise(F.array().cast("array<string>")), last)
    is_ipv6 = F.when(F.size(halves) == 2, missing > 0).otherwise(missing == 0) & F.forall(groups, lambda g: g.rlike(r"^[0-9A-Fa-f]{1,4}\z"))
    short = F.transform(F.slice(groups, 1, 3), lambda g: F.regexp_replace(F.lower(g), "^0+(?=.)", ""))
    return (F.when(address.rlike(rf"^{IPV4}\z"), F.regexp_replace(address, r"[0-9]+\z", "0"))
            .when(is_ipv6, F.concat(F.array_join(short, ":"), F.lit("::"))).otherwise("-"))


def without_personal_data(lines: DataFrame) -> DataFrame:
    """Comments as they are, and records of both layouts without what identifies a client.

    Addresses are shortened; queries, cookies, forwarded addresses and client ports become '-',
    and referring pages lose their query.  Lines of no known layout are dropped, as nobody can
    say what they hold.
    """
    def kept(field: Column, i: Column) -> Column:
        return (F.when(i == 4, shortened_address(field)).when(i.isin(11, 12, 19, 26), "-")
                .when(i == 9, F.regexp_extract(field, r"^[^?#]*", 0)).otherwise(field))

    comment, fields = is_comment("value"), split_fields("value")
    value = F.when(comment, F.col("value")).otherwise(F.array_join(F.transform(fields, kept), "\t"))
    return lines.where(comment | F.size(fields).isin(24, 33)).select("log_file", "line_no", value.alias("value"))


def archive_logs(lines: DataFrame, path: str) -> DataFrame:
    """Write logs without personal data as gzip text, a folder for each log file, and return their lines."""
    kept = without_personal_data(lines)
    in_order = kept.repartition("log_file").sortWithinPartitions("log_file", "line_no")
    in_order.select("log_file", "value").write.mode("errorifexists").partitionBy("log_file").option("compression", "gzip").text(path)
    return kept


def access_log_anonymise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_logs(_lines(spark, tables_dir), new_run_dir(spark, "archived_logs"))
