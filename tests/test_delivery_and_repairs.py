"""Bandwidth, cache misses, archived logs, repaired rows and gaps, against plain Python."""

import calendar
import datetime as dt
import ipaddress
import math
import re
from collections import Counter, defaultdict
from glob import glob

import pytest
from pyspark.sql import functions as F

from tradewind.plans import delivery, repairs
from tradewind.schemas import STOCK_COLUMNS


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def records(spark, tables):
    for r in spark.read.parquet(f"{tables}/edge_log_lines.parquet").select("value").collect():
        f = r.value.rstrip("\t").split("\t")
        if not r.value.startswith("#") and len(f) == 24:
            try:
                yield r.value, f, dt.datetime.strptime(f"{f[0].strip()} {f[1].strip()}", "%Y-%m-%d %H:%M:%S")
            except ValueError:
                pass


def digits(text):
    return int(text) if re.fullmatch("[0-9]+", text) else 0


def test_bandwidth(spark, tables):
    intervals = defaultdict(Counter)
    for _, f, t in {line: (line, f, t) for line, f, t in records(spark, tables)}.values():
        intervals[f[15], t.date().replace(day=1)][t.day, t.hour, t.minute // 5] += digits(f[3])
    found = {(r.host, r.month): tuple(r)[2:] for r in delivery.bandwidth_p95_billing(spark, tables).collect()}
    assert set(found) == set(intervals) and found
    for key, busy in intervals.items():
        n = calendar.monthrange(key[1].year, key[1].month)[1] * 288
        rates = sorted([0] * (n - len(busy)) + list(busy.values()))
        want = sum(busy.values()), rates[math.ceil(n * 95 / 100) - 1] * 8 / 300 / 1e6, rates[-1] * 8 / 300 / 1e6
        assert found[key] == pytest.approx(want, rel=1e-12)


def test_percentile_of_a_busy_month(spark):
    # Made-up requests: one every five minutes of February, with rising sizes.
    start = dt.datetime(2026, 2, 1)
    rows = []
    for i in range(28 * 288):
        t = start + dt.timedelta(minutes=5 * i)
        rows.append(("f", i, "\t".join([str(t.date()), str(t.time()), "E", str(i), *["x"] * 20])))
    row = delivery.billable_bandwidth(spark.createDataFrame(rows, "log_file string, line_no int, value string")).first()
    assert row.p95_mbps == pytest.approx((math.ceil(0.95 * len(rows)) - 1) * 8 / 300 / 1e6)


def test_avoidable_misses(spark, tables):
    objects = defaultdict(list)
    for _, f, t in records(spark, tables):
        if f[5] == "GET" and f[8] == "200":
            objects[f[2], f[15], f[7], f[11]].append((t, f[13] == "Miss", digits(f[3])))
    want = defaultdict(lambda: [0, 0, 0])
    for (_, host, stem, _), seen in objects.items():
        for t, missed, size in seen:
            if missed:
                avoidable = any(dt.timedelta(0) < t - other <= dt.timedelta(days=1) for other, *_ in seen)
                for i, x in enumerate((1, avoidable, size * avoidable)):
                    want[host, stem][i] += x
    assert {tuple(r)[:2]: list(tuple(r)[2:]) for r in delivery.avoidable_cache_misses(spark, tables).collect()} == want and want


def shortened(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return "-"
    if address.version == 4:
        return text.rpartition(".")[0] + ".0"
    return "-" if "%" in text else ":".join(f"{int(g, 16):x}" for g in address.exploded.split(":")[:3]) + "::"


def test_addresses(spark):
    texts = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4 ", "1.2.3.4\n", "-", "", "::", "::1", "1::", "2001:DB8::1", "2001:db8:0:0:0:0:0:1",
             "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4::5:6:7:8", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", "1:::2", ":1", "1:", "12345::", "g::1",
             "::ffff:1.2.3.4", "::1.2.3.456", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "fe80::1%eth0", "00ab:000C::", ":", "1.2.3.4::", "0:0:0:0:0:0:0:0", "x:1.2.3.4"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", delivery.shortened_address(F.col("t"))).collect()
    assert {t: a for t, a in rows} == {t: shortened(t) for t in texts}


def test_archived_logs(spark, tables, scratch):
    want = []
    lines = spark.read.parquet(f"{tables}/edge_log_lines.parquet")
    for r in lines.collect():
        f = r.value.rstrip("\t").split("\t")
        if r.value.startswith("#"):
            want.append((r.log_file, r.line_no, r.value))
        elif len(f) in (24, 33):
            f[4], f[9] = shortened(f[4]), re.split("[?#]", f[9])[0]
            for i in (11, 12, 19, *[26] * (len(f) == 33)):
                f[i] = "-"
            want.append((r.log_file, r.line_no, "\t".join(f)))
    found = delivery.archive_logs(lines, f"{scratch}/logs")
    assert sorted(tuple(r) for r in found.select("log_file", "line_no", "value").collect()) == sorted(want)
    written = spark.read.text(f"{scratch}/logs", lineSep="\n").select("log_file", "value").collect()
    assert sorted(map(tuple, written)) == sorted((name, value) for name, _, value in want) and glob(f"{scratch}/logs/*/*.gz")


def test_repaired_rows(spark, tables, scratch):
    def number(text):
        grouped = re.match(r"[+-]?\d{1,3}(,\d{3})+(?![\d,])", text or "")
        text = grouped[0].replace(",", "") + text[grouped.end() :] if grouped else text
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?", text or ""):
            return float(text.rstrip("dDfF"))
        return float.fromhex(text) if re.fullmatch(r"[+-]?0x[0-9a-f]+p[+-]?\d+", text or "") else None

    def day(text):
        found = re.fullmatch(r"(\d{4})([-/]?)(\d\d)\2(\d\d)", text or "")
        try:
            return found and dt.date(int(found[1]), int(found[3]), int(found[4]))
        except ValueError:
            return None

    made_up = [("NYSE", " abc ", "20200103", "1,234.50", "1.234,50", "12,34", "-1,000,000", "1,0000", "0x1p3"), ("NYSE", "ABC", "2020/01/03", "1234.5", None, " ", "-1e6", "x", "8"),
               (None, "ß", "2020-02-30", *["1"] * 6), (None, " ", "2020-02-03", *["1"] * 6), ("A", "é", "2020/02-03", *["1"] * 6)]
    rows = spark.read.parquet(f"{tables}/stock_days.parquet").select(*STOCK_COLUMNS).union(spark.createDataFrame(made_up, ", ".join(f"{c} string" for c in STOCK_COLUMNS)))
    copies, rejected = Counter(), 0
    for r in rows.collect():
        exchange, symbol, date, *rest = [(x or "").strip() or None for x in r]
        if symbol is None or day(date) is None:
            rejected += 1
        else:
            copies[exchange, re.sub("[a-z]", lambda m: m[0].upper(), symbol), day(date), *map(number, rest)] += 1
    same_day = Counter(k[:3] for k in copies)
    found = repairs.repair_stock_rows(rows, f"{scratch}/rows", f"{scratch}/rejected").collect()
    assert {tuple(r)[:9]: tuple(r)[9:] for r in found} == {k: (n, same_day[k[:3]] > 1) for k, n in copies.items()} and len(found) == len(copies)
    assert spark.read.parquet(f"{scratch}/rejected").groupBy("reason").count().agg(F.sum("count")).first()[0] == rejected >= 3


def test_gaps(spark, tables):
    quoted = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/quote_rows.parquet").collect():
        if r.stock_symbol is not None:
            quoted[r.stock_symbol].add(r.date)
    days = sorted(set().union(*quoted.values()))
    want = []
    for symbol, own in quoted.items():
        at = [i for i, d in enumerate(days) if d in own]
        want += [(symbol, days[a + 1], days[b - 1], b - a - 1) for a, b in zip(at, at[1:]) if b - a > 1]
    assert sorted(tuple(r) for r in repairs.quote_date_gaps(spark, tables).collect()) == sorted(want)
