"""Store round trips: items, index documents, bulk files, typed loads, reruns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.plans import stocks, stores


def test_bulk_pairs_parse_back(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/stock_days.parquet")
    pairs = stores.bulk_documents(rows, f"{scratch}/bulk")
    text = spark.read.text(f"{scratch}/bulk").collect()
    assert len(text) == 2 * pairs.count()
    r = pairs.first()
    assert r["action"] == '{"index":{"_id":"%s"}}' % r["id"]
    assert r["document"].startswith('{"id":"%s"' % r["id"])


def test_typed_load_quarantines(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/stock_days.parquet")
    accepted = stocks.load_typed_parquet(rows, f"{scratch}/typed", f"{scratch}/quarantine")
    rejected = spark.read.parquet(f"{scratch}/quarantine")
    assert accepted.count() + rejected.count() == rows.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    years = spark.read.parquet(f"{scratch}/typed").select("year").distinct().count()
    assert years >= 1


def test_rollup_output_is_gzip_and_replaces(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/stock_days.parquet")
    stocks.rollup_to_parquet(rows, f"{scratch}/r")
    again = stocks.rollup_to_parquet(rows, f"{scratch}/r")
    import glob
    files = glob.glob(f"{scratch}/r/*.parquet")
    assert files and all(".gz." in f for f in files)
    assert again.count() == stocks.rollup(rows).count()


def test_mirrored_index_needs_no_further_changes(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    items, docs = stores.store_items(spark, tables), stores.csv_documents(spark, tables)
    first = {r.action: r["count"] for r in stores.mirror_items(items, docs, f"{scratch}/first").groupBy("action").count().collect()}
    changes = spark.read.parquet(f"{scratch}/first")
    assert {"add", "delete"} <= set(first)
    assert changes.count() == sum(n for action, n in first.items() if action != "keep")
    again = stores.mirror_items(items, stores.with_changes(docs, changes), f"{scratch}/again")
    assert [r.action for r in again.select("action").distinct().collect()] == ["keep"]
    assert spark.read.parquet(f"{scratch}/again").count() == 0
    emptied = stores.mirror_items(items.limit(0), docs, f"{scratch}/emptied")
    assert emptied.where("action = 'delete' AND stock_symbol IS NULL").count() == docs.count()


def test_indexed_stock_rows_take_one_load_time_and_set_bad_rows_aside(spark, scratch):
    row = ["NYSE", "ABC", "2020-01-02", "1.5", "2", "1", "1.75", "100", "1.75"]
    bad = ["NYSE", "XYZ", "2020-01-02", "N/A", "2", "1", "1.75", "100", "1.75"]
    rows = spark.createDataFrame([row, row, bad], ", ".join(f"{c} string" for c in stores.STOCK_COLUMNS))
    once = stores.index_stock_rows(rows, None, f"{scratch}/once", f"{scratch}/bad")
    twice = stores.index_stock_rows(rows, once, f"{scratch}/twice", f"{scratch}/bad_again")
    view = stores.csv_index_view(twice).collect()
    assert [(r.stock_symbol, r.bad_columns) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [("XYZ", ["stock_price_open"])]
    assert twice.count() == once.count() == 1
    assert len({r.process_time for r in view}) == 1 and view[0].process_time
    assert any(r.stock_symbol == "ABC" and r.stock_price_open == 1.5 for r in view)
