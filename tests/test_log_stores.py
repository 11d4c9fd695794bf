"""Log files, layouts, request indexes and broken links, against plain Python."""

import gzip
import os
from collections import defaultdict
from pathlib import Path

import pytest

from tradewind.plans import log_stores, logs
from tradewind.schemas import LOG_FIELD_NAMES

LINES = "log_file string, line_no int, value string"


def test_lines_of_gzip_files_are_numbered_and_unchanged(spark, scratch):
    # Made-up lines with every kind of odd white space.
    files = {"b.2026-01-01-00.x.gz": ["#Version: 1.0", "", "  a\tb\r", "same", "same", "  é\x0b"], "a b+c%41.gz": ["", "one"], "empty.gz": []}
    files["long.gz"] = [f"line {i}" for i in range(25_000)]
    os.makedirs(f"{scratch}/logs")
    for name, lines in files.items():
        with gzip.open(f"{scratch}/logs/{name}", "wb") as out:
            out.write("".join(line + "\n" for line in lines).encode())
    found = log_stores.load_log_files(spark, f"{scratch}/logs", f"{scratch}/table").collect()
    assert sorted(map(tuple, found)) == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_each_line_follows_the_layout_above_it(spark):
    # Made-up lines: the layout changes within a file, and a second delivery repeats it.
    rows = [("f", 1, "before\tany"), ("f", 2, "#Fields: date  cs(User-Agent) unknown date"), ("f", 3, "d1\tagent\tx\td2\t\t"), ("f", 4, "too\tfew"),
            ("f", 5, "#Fields: time-taken"), ("f", 5, "#Fields: time-taken"), ("f", 6, "0.5"), ("f", 6, "0.5"), ("f", 7, ""), ("f", 8, "#x"), ("g", 9, "0.5")]
    found = log_stores.records_of_all_layouts(spark.createDataFrame(rows, LINES)).select("line_no", "date", "cs_user_agent", "time_taken").collect()
    assert sorted(map(tuple, found), key=str) == [(3, "d1", "agent", None), (6, None, None, "0.5"), (6, None, None, "0.5")]


def test_all_layouts_of_the_table(spark, small):
    lines = [tuple(r) for r in spark.read.parquet(f"{small}/edge_log_lines.parquet").select("log_file", "line_no", "value").collect()]
    marks = defaultdict(list)
    for name, number, text in lines:
        if text.startswith("#Fields:"):
            marks[name].append((-number, text))
    want = []
    for name, number, text in lines:
        above = sorted(m for m in marks[name] if -m[0] < number)
        fields = text.rstrip("\t").split("\t")
        if text and not text.startswith("#") and above and len(fields) == len(above[0][1][8:].split()):
            by_name = dict(reversed(list(zip(above[0][1][8:].split(), fields))))
            want.append((name, number, *[by_name.get(f) for f in LOG_FIELD_NAMES]))
    found = [tuple(r) for r in log_stores.access_log_all_layouts(spark, small).collect()]
    assert sorted(found, key=str) == sorted(want, key=str) and want


def files(folder):
    return {f: f.stat().st_mtime_ns for f in Path(folder).glob("index/*/*.parquet")}


def test_requests_indexed_twice_stay_once(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/edge_log_lines.parquet")
    documents = sorted(map(tuple, log_stores.index_requests(lines, f"{scratch}/index").collect()))
    before = files(scratch)
    assert documents == sorted(map(tuple, log_stores.index_requests(lines.union(lines), f"{scratch}/index").collect()))
    assert files(scratch) == before and len({f.parent for f in before}) > 5
    # A made-up request of one day.
    one = next(r for r in lines.collect() if r.value.startswith("2026-10-05") and len(r.value.rstrip("\t").split("\t")) == 24)
    fields = one.value.split("\t")
    fields[14] = "made-up-request"
    new = spark.createDataFrame([("x", 1, "\t".join(fields))], LINES)
    assert log_stores.index_requests(new, f"{scratch}/index").count() == len(documents) + 1
    assert {f.parent.name for f, _ in before.items() ^ files(scratch).items()} == {"index_name=access-2026-10-05"}
    want = {}
    for r in sorted(lines.collect(), key=lambda r: (r.log_file, r.line_no, r.value)):
        fields = r.value.rstrip("\t").split("\t")
        if not r.value.startswith("#") and len(fields) == 24 and fields[14] not in ("-", "") and fields[0].strip()[:2] == "20":
            want.setdefault((f"access-{fields[0].strip()}", fields[14]), (fields[2], fields[4], fields[7], fields[8]))
    found = {(r.index_name, r.doc_id): (r.edge_location, r.client_ip, r.uri_stem, r.status) for r in log_stores.access_logs_to_index(spark, small).collect()}
    assert found == want and len(documents) == len(want)


def test_broken_links(spark, medium):
    requests, clients = defaultdict(int), defaultdict(set)
    for r in spark.read.parquet(f"{medium}/edge_log_lines.parquet").select("value").collect():
        f = r.value.rstrip("\t").split("\t")
        if not r.value.startswith("#") and len(f) == 24 and f[8] == "404" and f[9] not in ("-", ""):
            requests[f[9], f[15], f[7]] += 1
            clients[f[9], f[15], f[7]].add(f[4])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in logs.broken_links_report(spark, medium).collect()}
    assert found == {k: (n, len(clients[k])) for k, n in requests.items()} and found
