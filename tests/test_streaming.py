"""Streaming jobs: a restart from the checkpoint neither loses nor repeats work."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from tradewind.streaming import logs as slogs
from tradewind.streaming.common import stream_parquet, table_stream


def arrive(spark, small, folder, turn):
    """Write part of the log lines to ``folder``: files out of hour order, the last with a late re-delivery."""
    lines = spark.read.parquet(f"{small}/edge_log_lines.parquet")
    share = F.pmod(F.xxhash64("log_file"), F.lit(4))
    part = lines.where(share == turn)
    if turn == 3:
        part = part.unionByName(lines.where(share == 0))
    part.coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(map(str, df.collect()))


def test_files_out_of_order_and_restarts_lose_and_repeat_nothing(spark, small, scratch):
    arrived = f"{scratch}/lines"
    for turn in (2, 0, 3, 1):
        arrive(spark, small, arrived, turn)
        if turn in (0, 1):  # two runs, with new files in between
            stream = stream_parquet(spark, arrived, max_files_per_trigger=1)
            slogs.run_log_ingest(stream, f"{scratch}/records", f"{scratch}/ledger", f"{scratch}/ck1")
            slogs.run_window_counts(stream, f"{scratch}/counts", f"{scratch}/late", f"{scratch}/ck2", 300)
    spark.read.parquet(arrived).coalesce(1).write.parquet(f"{scratch}/whole/edge_log_lines.parquet")
    assert rows(slogs.ingested_records(spark, f"{scratch}/records")) == rows(slogs.streaming_log_ingest(spark, f"{scratch}/whole"))
    whole = table_stream(spark, f"{scratch}/whole", "edge_log_lines")
    slogs.run_window_counts(whole, f"{scratch}/counts1", f"{scratch}/late1", f"{scratch}/ck3", 300)
    final = rows(slogs.closed_windows(spark, f"{scratch}/counts", 300))
    assert final == rows(slogs.closed_windows(spark, f"{scratch}/counts1", 300))
    middle = datetime(2026, 10, 12, tzinfo=timezone.utc)
    early = slogs.closed_windows(spark, f"{scratch}/counts", 300, delivered_until=middle)
    late = slogs.closed_windows(spark, f"{scratch}/counts", 300, delivered_after=middle)
    assert early.count() and late.count() and sorted(rows(early) + rows(late)) == final


def test_alerts_need_requests_and_errors(spark):
    windows = spark.createDataFrame([("A", 20, 1), ("B", 19, 19), ("C", 40, 1), ("D", 100, 50)], "edge_location string, requests long, errors long")
    assert {r.edge_location: r.error_share for r in slogs.status_alerts(windows).collect()} == {"A": 0.05, "D": 0.5}


def test_running_counts_restart(spark, small, scratch):
    updates, ck = f"{scratch}/updates", f"{scratch}/ck"
    slogs.run_client_counts(table_stream(spark, small, "edge_log_lines"), updates, ck)
    before = sorted(tuple(r) for r in slogs.current_top_clients(spark, updates).collect())
    slogs.run_client_counts(table_stream(spark, small, "edge_log_lines"), updates, ck)
    after = sorted(tuple(r) for r in slogs.current_top_clients(spark, updates).collect())
    assert before == after
