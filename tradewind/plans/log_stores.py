"""Access logs as tables: loading delivered files, parsing every field layout, and daily search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.times import utc_day
from tradewind.operators.access_log import parse_records, with_log_measures
from tradewind.schemas import LOG_FIELD_NAMES
from tradewind.session import new_run_dir
from tradewind.sources import index as ix
from tradewind.sources.files import read_numbered_lines
from tradewind.sources.tables import read_table

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_time", T.TimestampType()),
    T.StructField("edge_location", T.StringType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("uri_stem", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("sc_bytes", T.LongType()),
    T.StructField("time_taken", T.DoubleType()),
])


def load_log_files(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Load gzip log files into a new table of raw lines with their file and number; read it back."""
    read_numbered_lines(spark, path).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def column_name(field: str) -> str:
    """A field name as a column: ``cs(User-Agent)`` is ``cs_user_agent``."""
    return "".join(c if c.isalnum() else " " for c in field.lower()).strip().replace(" ", "_")


def layouts(lines: DataFrame) -> DataFrame:
    """One row per '#Fields:' line: the line numbers it governs, its width and where it puts each known field."""
    marks = lines.where(F.col("value").startswith("#Fields:")).groupBy("log_file", "line_no").agg(F.min("value").alias("value"))
    names = F.regexp_extract_all(F.substring("value", 9, 1 << 30), F.lit(r"\S+"), 0)
    places = F.struct(*[F.array_position("names", f).cast("int").alias(column_name(f)) for f in LOG_FIELD_NAMES])
    following = F.lead("line_no").over(Window.partitionBy("log_file").orderBy("line_no"))
    return marks.withColumn("names", names).select(
        F.col("log_file").alias("layout_file"), F.col("line_no").alias("after"), following.alias("up_to"),
        F.size("names").alias("width"), places.alias("at"))


def records_of_all_layouts(lines: DataFrame) -> DataFrame:
    """Records under the layout that their own file states above them, one column per known field.

    Only the few layout lines are grouped; they are joined to the data lines by file, so no
    window runs over a whole file.
    """
    text = F.regexp_replace("value", r"\t+\z", "")
    data = lines.where(~F.col("value").startswith("#") & (F.col("value") != ""))
    governed = (F.col("log_file") == F.col("layout_file")) & (F.col("line_no") > F.col("after")) & (
        F.col("up_to").isNull() | (F.col("line_no") <= F.col("up_to")))
    found = data.join(layouts(lines), governed).withColumn("fields", F.split(text, "\t", -1)).where(F.size("fields") == F.col("width"))
    names = [column_name(f) for f in LOG_FIELD_NAMES]
    return found.select("log_file", "line_no", *[F.get("fields", F.col(f"at.{c}") - 1).alias(c) for c in names])


def access_log_all_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records of all layouts as Parquet and read them back."""
    path = new_run_dir(spark, "access_log_all_layouts")
    records_of_all_layouts(read_table(spark, tables_dir, "edge_log_lines")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def request_documents(lines: DataFrame) -> DataFrame:
    """One document per UTC day and request id; of several records the first by file, line and text wins."""
    records = with_log_measures(parse_records(lines)).where(F.col("instant").isNotNull() & ~F.col("request_id").isin("-", ""))
    day = F.date_format(utc_day("instant"), "yyyy-MM-dd")
    body = {"instant": "request_time", "sc_bytes_n": "sc_bytes", "time_taken_s": "time_taken"}
    kept = [F.col(c).alias(body.get(c, c)) for c in ("instant", "edge_location", "client_ip", "uri_stem", "status", "sc_bytes_n", "time_taken_s")]
    first = F.min(F.struct("log_file", "line_no", "value", F.struct(*kept).alias("request")))
    chosen = records.groupBy(F.concat(F.lit("access-"), day).alias("index_name"), F.col("request_id").alias("doc_id")).agg(first.alias("first"))
    rows = chosen.select("index_name", "doc_id", "first.request.*")
    return rows.select("doc_id", "index_name", ix.document_body(rows, REQUEST_SCHEMA.names).alias("source_json"))


def index_requests(lines: DataFrame, path: str) -> DataFrame:
    """Put requests into daily indexes, replacing documents of the same day and id; read all days back.

    The files of days without a new or changed request stay as they are.
    """
    ix.put_documents(request_documents(lines), path)
    return ix.read_index(lines.sparkSession, path)


def access_logs_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = index_requests(read_table(spark, tables_dir, "edge_log_lines"), new_run_dir(spark, "access_logs_to_index"))
    return ix.decode_documents(docs, REQUEST_SCHEMA, keep=["index_name", "doc_id"])
