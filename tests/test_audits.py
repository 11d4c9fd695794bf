"""Audits against plain Python over the small tables."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from tradewind.plans import audits


def number(text):
    text = (text or "").strip()
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else float.fromhex(text) if text.startswith("0x") else None


def table(spark, small, name):
    return [r.asDict() for r in spark.read.parquet(f"{small}/{name}.parquet").collect()]


def test_corrections(spark, small):
    groups = defaultdict(list)
    for r in table(spark, small, "stock_feed"):
        groups[r["stock_symbol"], r["date"], r["exchange"]].append(r)
    want = {}
    for rows in groups.values():
        rows.sort(key=lambda r: (r["received_at"], r["feed_row"]))
        for old, new in zip(rows, rows[1:]):
            values = [number(r[c]) for c in ("stock_price_close", "stock_volume") for r in (old, new)]
            if values[0] != values[1] or values[2] != values[3]:
                want[new["feed_row"]] = tuple(values)
    found = {r[0]: tuple(r[5:]) for r in audits.stock_corrections_audit(spark, small).collect()}
    assert found == want and want


def test_restatement_lags(spark, small):
    versions, lags = defaultdict(list), defaultdict(list)
    for r in table(spark, small, "quote_rows"):
        if r["stock_symbol"] is not None:
            versions[r["stock_symbol"], r["date"]].append(r)
    for rows in versions.values():
        for r in sorted(rows, key=lambda r: (r["updated_at"], r["quote_id"]))[1:]:
            day = r["updated_at"].astimezone(timezone.utc).date() if r["updated_at"].tzinfo else r["updated_at"].date()
            lags[r["exchange"]].append((day - r["date"]).days)
    found = {r[0]: tuple(r[1:]) for r in audits.quote_restatement_lag(spark, small).collect()}
    assert set(found) == set(lags) and lags
    for venue, days in lags.items():
        days.sort()
        rank = lambda p: days[math.ceil(p * len(days) / 100) - 1]
        count, mean, *rest = found[venue]
        assert count == len(days) and abs(mean - sum(days) / len(days)) < 1e-9
        assert rest == [days[0], rank(50), rank(90), rank(99), days[-1]]


def test_error_spikes(spark):
    start = datetime(2026, 10, 5, tzinfo=timezone.utc)

    def line(hours, status):  # a made-up log line
        at = start + timedelta(hours=hours)
        return ("\t".join([f"{at:%Y-%m-%d}", f"{at:%H:%M:%S}", "EDGE", "1", "192.0.2.1", "GET", "h", "/a", status, *["x"] * 15]),)

    lines = [line(0, "200"), line(0.5, "500"), line(1, "500"), line(24, "502"), line(24.1, "200"), line(25, "500"), line(60, "500"), line(61, "5xx")]
    found = audits.error_spikes(spark.createDataFrame(lines, "value string")).collect()
    assert {((r.hour.replace(tzinfo=None) - start.replace(tzinfo=None)).total_seconds() / 3600, r.requests, r.errors, r.baseline_requests) for r in found} == {
        (1, 1, 1, 2), (25, 1, 1, 3)}


def test_files_load_whole_or_not_at_all(spark, small, scratch):
    rows, columns = table(spark, small, "stock_feed"), audits.STOCK_NUMERIC
    failed = {r["feed_file"] for r in rows if any(number(r[c]) is None for c in columns)}
    feed = spark.read.parquet(f"{small}/stock_feed.parquet")
    loaded = audits.load_whole_files(feed, f"{scratch}/loaded", f"{scratch}/failed")
    assert {r.feed_row for r in loaded.collect()} == {r["feed_row"] for r in rows if r["feed_file"] not in failed}
    report = spark.read.parquet(f"{scratch}/failed").collect()
    assert {r.feed_file for r in report} == failed and all(r.bad_columns for r in report)
