"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tradewind.functions.keys import hash_split_is_train, stock_id
from tradewind.functions.numbers import digits_to_long, lenient_double, strict_double
from tradewind.functions.text import percent_decode, url_host
from tradewind.functions.times import floor_instant, log_file_hour, utc_day, utc_instant
from tradewind.operators.access_log import parse_records, rejected_lines, split_fields


def test_lenient_numbers(spark):
    rows = [("12.5", 12.5), ("1e3", 1000.0), ("0x1p3", 8.0), ("1.5d", 1.5), (" 12.50 ", 12.5), ("3.5e4", 35000.0),
            ("1,234.50", None), ("N/A", None), ("12.5.1", None), ("-", None), ("", None), (None, None),
            ("NaN", None), ("Infinity", None), ("inf", None), ("1_000", None)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got == [v for _, v in rows]


def test_strict_numbers_fail(spark):
    ok = spark.createDataFrame([("1.5",), (" 2 ",)], "t string").select(strict_double("t", "t")).collect()
    assert [r[0] for r in ok] == [1.5, 2.0]
    for bad in ("zz", None, "1,000"):
        df = spark.createDataFrame([(bad,)], "t string").select(strict_double("t", "t"))
        try:
            df.collect()
        except Exception as e:
            assert "not a number" in str(e)
        else:
            raise AssertionError(f"strict policy accepted {bad!r}")


def test_digit_strings_only(spark):
    df = spark.createDataFrame([("123",), ("-5",), (" 7",), ("12a",), ("99999999999999999999999",)], "t string")
    assert [r[0] for r in df.select(digits_to_long("t")).collect()] == [123, None, None, None, None]


def test_stock_key_digests(spark):
    df = spark.createDataFrame([("ABC", "2001-12-31"), (None, "2001-12-31"), (None, None)], "s string, d string")
    got = [r[0] for r in df.select(stock_id("s", "d")).collect()]
    assert got == ["193aaabe8e9a8dc2de7fae0704287250", "2559a166fd3ea29cb65233f17e46f363",
                   "24d794dfc756320ffadb905d526299bc"]


def test_split_is_keyed_and_partition_independent(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "txn_id")
    one = {r[0]: r[1] for r in ids.coalesce(1).select("txn_id", hash_split_is_train("txn_id")).collect()}
    many = {r[0]: r[1] for r in ids.repartition(7).select("txn_id", hash_split_is_train("txn_id")).collect()}
    assert one == many
    share = sum(one.values()) / len(one)
    assert 0.65 < share < 0.75


def test_percent_decoding(spark):
    rows = ["Mozilla/5.0%20(X11)", "a+b%2Bc", "100%", "%ZZ%41", "caf%C3%A9", "-", "%E2%82"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(percent_decode("t")).collect()]
    assert got[:6] == ["Mozilla/5.0 (X11)", "a+b+c", "100%", "%ZZA", "café", "-"]
    assert got[6] is not None


def test_url_host(spark):
    rows = ["https://WWW.Example.org/a?b", "http://h.com:8080/x", "-", "no-scheme/path", "ftp://x?y"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    assert [r[0] for r in df.select(url_host("t")).collect()] == ["www.example.org", "h.com", None, None, "x"]


def test_instants_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(" 2026-10-07", "09:51:19 "), ("2026-10-07", "25:00:00"), ("bad", "x")], "d string, t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = df.select(F.unix_seconds(utc_instant("d", "t")).alias("s"),
                         F.unix_seconds(floor_instant(utc_instant("d", "t"), 3600)).alias("h"),
                         utc_day(utc_instant("d", "t")).cast("string").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = int(dt.datetime(2026, 10, 7, 9, 51, 19, tzinfo=dt.timezone.utc).timestamp())
    assert rows[0]["s"] == expected and rows[0]["h"] == expected - 51 * 60 - 19 and rows[0]["day"] == "2026-10-07"
    assert rows[1]["s"] is None and rows[2]["s"] is None


def test_log_file_hour(spark):
    df = spark.createDataFrame([("E1.2026-10-07-09.0000000d.gz",), ("weird-name",)], "f string")
    got = [r[0] for r in df.select(F.unix_seconds(log_file_hour("f"))).collect()]
    assert got == [int(dt.datetime(2026, 10, 7, 9, tzinfo=dt.timezone.utc).timestamp()), None]


def test_line_split_and_rejects(spark):
    head = "\t".join(["2024-01-01", "00:00:07"] + [f"v{i}" for i in range(3, 25)])
    lines = [
        ("f", 1, "#Version: 1.0"),
        ("f", 2, " #" + head[1:]),          # starts with a space: kept when it has 24 fields
        ("f", 3, ""),
        ("f", 4, head + "\t\t"),             # trailing tabs are dropped: kept
        ("f", 5, head.rsplit("\t", 1)[0]),   # 23 fields
        ("f", 6, head + "\textra"),          # 25 fields
        ("f", 7, head.rsplit("\t", 1)[0] + "\t"),  # empty 24th field
        ("f", 8, head.replace("v13", "")),   # empty field mid-line: kept
    ]
    df = spark.createDataFrame(lines, "log_file string, line_no int, value string")
    kept = sorted(r["line_no"] for r in parse_records(df).collect())
    assert kept == [2, 4, 8]
    rejects = {r["line_no"]: (r["reason"], r["field_count"]) for r in rejected_lines(df).collect()}
    assert rejects == {1: ("comment", None), 3: ("blank", 1), 5: ("field_count", 23), 6: ("field_count", 25),
                       7: ("field_count", 23)}
    assert len(kept) + len(rejects) == len(lines)
    sizes = [r[0] for r in df.select(F.size(split_fields("value"))).collect()]
    assert sizes[3] == 24 and sizes[7] == 24
