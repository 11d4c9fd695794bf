"""Operators checked against brute-force Python over small rows built here."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradewind.operators.heavy_hitters import heavy_hitters
from tradewind.operators.percentiles import nearest_rank_percentiles
from tradewind.operators.ranking import ranking_areas


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(7)
    keys = ["hot"] * 3000 + ["warm"] * 700 + ["mild"] * 300
    keys += [f"k{rnd.randrange(5000)}" for _ in range(26000)] + [None] * 50
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "ip string").repartition(6)
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    got = {r["ip"]: r["est_count"] for r in heavy_hitters(df, "ip", 0.01, k=200).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * n
        assert exact[key] <= est <= exact[key] + n / 201 + 1


def _brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1.0]
    neg = [s for s, l in pairs if l == 0.0]
    wins = sum((1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg)
    roc = wins / (len(pos) * len(neg))
    # precision-recall trapezoids over distinct thresholds, from recall 0 at the first precision
    points, tp, fp = [], 0, 0
    for s in sorted(set(x for x, _ in pairs), reverse=True):
        tp += sum(1 for x, l in pairs if x == s and l == 1.0)
        fp += sum(1 for x, l in pairs if x == s and l == 0.0)
        points.append((tp / len(pos), tp / (tp + fp)))
    area, prev = 0.0, (0.0, points[0][1])
    for r, p in points:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return roc, area


def test_ranking_areas_match_brute_force(spark):
    rnd = random.Random(3)
    pairs = [(round(rnd.random(), 2), float(rnd.random() < 0.3)) for _ in range(600)]
    pairs += [(0.5, 1.0), (0.5, 0.0), (0.5, 0.0)]
    df = spark.createDataFrame(pairs, "score double, label double").repartition(5)
    row = ranking_areas(df, "score", "label", ranges=16).first()
    roc, pr = _brute_auc(pairs)
    assert math.isclose(row["roc_auc"], roc, rel_tol=1e-9)
    assert math.isclose(row["pr_auc"], pr, rel_tol=1e-9)
    assert row["positives"] == sum(1 for _, l in pairs if l == 1.0)


def test_ranking_areas_one_class(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.2, 0.0)], "score double, label double")
    row = ranking_areas(df, "score", "label").first()
    assert row["roc_auc"] is None and row["pr_auc"] is None and row["negatives"] == 2


def test_nearest_rank_percentiles(spark):
    rnd = random.Random(5)
    rows = [(g, float(rnd.randrange(50))) for g in ("a", "b") for _ in range(rnd.randrange(1, 300))]
    rows += [("c", 1.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", [50, 95, 99]).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        for p in (50, 95, 99):
            assert got[g][f"p{p}"] == vals[math.ceil(p * n / 100) - 1]
        assert got[g]["samples"] == n and got[g]["max"] == vals[-1]


def test_burst_clients_against_brute_force(spark):
    # Made-up log lines for the test: one client bursts in one hour, another stays below the threshold.
    from tradewind.plans.logs import bursting_clients

    def line(ip, minute, uri, agent):
        fields = ["2026-10-07", f"09:{minute:02d}:00", "EDGE1", "100", ip, "GET", "h", uri, "200", "-", agent,
                  "-", "-", "Hit", f"r{ip}{minute}{uri}", "h", "https", "10", "0.001", "-", "TLSv1.3", "C", "Hit",
                  "HTTP/2.0"]
        return "\t".join(fields)

    rows = []
    for i in range(230):
        rows.append(line("9.9.9.9", i % 60, f"/p{i % 7}", "bot/1" if i % 3 else "curl/8"))
    for i in range(150):
        rows.append(line("1.1.1.1", i % 60, "/x", "a"))
    rows.append(line("9.9.9.9", 5, "/p1", "zzz"))
    df = spark.createDataFrame([("E.2026-10-07-09.x.gz", n + 1, v) for n, v in enumerate(rows)],
                               "log_file string, line_no int, value string")
    got = [tuple(r) for r in bursting_clients(df).collect()]
    assert len(got) == 1
    ip, hour, requests, uris, agent = got[0]
    assert ip == "9.9.9.9" and requests == 231 and uris == 7 and agent == "bot/1"
    assert hour.hour == 9 and hour.minute == 0


def test_sessions_go_on_past_midnight(spark):
    # Made-up requests: one session spans midnight, the next begins after a silence of more than half an hour.
    from tradewind.plans.logs import sessionize

    times = [("2026-10-07", "23:10:00"), ("2026-10-07", "23:40:00"), ("2026-10-08", "00:05:00"), ("2026-10-08", "00:05:00"), ("2026-10-08", "00:35:01")]
    lines = ["\t".join([day, time, "E", "7", "9.9.9.9", *["x"] * 19]) for day, time in times]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "log_file string, line_no int, value string")
    found = sorted((str(r.session_start), str(r.session_end), r.requests, r.sc_bytes) for r in sessionize(df).collect())
    assert found == [("2026-10-07 23:10:00", "2026-10-08 00:05:00", 4, 28), ("2026-10-08 00:35:01", "2026-10-08 00:35:01", 1, 7)]
