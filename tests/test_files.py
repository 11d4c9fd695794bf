"""Comma-separated files, ordered files and bulk files."""

import gzip
import os
from concurrent.futures import ThreadPoolExecutor
from glob import glob

import pyarrow.parquet as pq
import pytest

from tradewind.plans import fraud, stocks
from tradewind.schemas import CARD_FEATURES


def test_broken_transactions_are_set_aside(spark, scratch):
    # Made-up transactions.
    names = ["txn_id", *CARD_FEATURES, "is_fraud"]
    rest = ",".join(["1"] * (len(CARD_FEATURES) - 2))
    good = [f"1, 1e3 ,,{rest},1", f'2.0,"0x1p3","",{rest},0.0', f" 3 ,1.5d,-2,{rest}, 1 "]
    bad = [f"x,1,1,{rest},1", f"1.5,1,1,{rest},1", f"4,N/A,1,{rest},1", f"5,1,1,{rest},2", f"6,1,1,{rest},", f"7,1,1,{rest}", f"8,1,1,{rest},1,1", f",1,1,{rest},0"]
    with open(f"{scratch}/cards.csv", "w") as out:
        out.write("\n".join([",".join(names), *good, *bad]) + "\n")
    found = fraud.load_card_files(spark, f"{scratch}/cards.csv", f"{scratch}/typed", f"{scratch}/quarantine")
    assert sorted((r[0], r[1], r[2], r[-1]) for r in found.collect()) == [(1, 1000.0, None, 1), (2, 8.0, None, 0), (3, 1.5, -2.0, 1)]
    assert sorted(r.record for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == sorted(bad)


def test_files_are_in_order(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/stock_days.parquet").withColumn("stock_volume", stocks.F.expr("if(hash(date) % 3 = 0, '7', stock_volume)"))
    rows = rows.union(rows.withColumns({"stock_symbol": stocks.F.lit("NONE"), "stock_volume": stocks.F.lit("-")}))
    found = stocks.rollup_to_sorted_files(rows, f"{scratch}/sorted", 7).collect()
    files = sorted(glob(f"{scratch}/sorted/*.parquet"))
    read = [tuple(r.values()) for f in files for r in pq.read_table(f).to_pylist()]
    assert len(files) == 7 and len(read) == stocks.rollup(rows).count()
    key = lambda r: (r[3] is None, -(r[3] or 0), r[0].encode(), r[1].encode())
    assert read == sorted(read, key=key)
    assert [tuple(r)[1:] for r in sorted(found)] == read and sorted(r.position for r in found) == list(range(1, len(read) + 1))
    sizes = [pq.read_metadata(f).num_rows for f in files]
    assert max(sizes) < 3 * len(read) / 7


def test_threads_query_their_own_rows(spark):
    def run(i):
        row = ("NYSE", f"S{i}", "2020-01-02", str(i), "2", "1", "1", str(100 * i), "1")
        rows = spark.createDataFrame([row] * 2, ", ".join(f"{c} string" for c in stocks.STOCK_COLUMNS))
        return [tuple(r) for _ in range(3) for r in stocks.sql_top_volume(rows, k=1).collect()]

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(run, range(1, 17))) == [[(f"S{i}", "2020-01-02", float(i), 200.0 * i)] * 3 for i in range(1, 17)]
