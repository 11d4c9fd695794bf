"""Shared pieces of the streaming jobs: sources, running to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream of arriving files (schema taken from what exists now).

    ``path`` may be a folder or a single file; a single file is addressed
    through a one-file glob, because a file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    folder, _, name = path.rstrip("/").rpartition("/")
    is_file = "." in name and not name.startswith(".")
    source = f"{folder}/[{name[0]}]{name[1:]}" if is_file else path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", max_files_per_trigger)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, in micro-batches, then stop (rethrowing failures)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
