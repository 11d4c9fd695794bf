"""Rows picked by their keys, against plain joins."""

from pyspark.sql import functions as F

from tradewind.llm.key_filter import likely_among, not_among


def test_same_rows_as_joins(spark):
    columns = "text string, doc_id long, page int, `a.b` int"
    rows = [(f"text {i}", None if i % 50 == 0 else i % 9000, i, i) for i in range(10_000)]
    docs = spark.createDataFrame(rows, columns)
    for listed in ([], [3], [None, *range(0, 9000, 3)]):
        keys = spark.createDataFrame([(i,) for i in listed], "doc_id long")
        wanted = {i for i in listed if i is not None}
        left = not_among(docs, keys)
        assert left.columns == docs.columns
        assert sorted(r.page for r in left.collect()) == [r[2] for r in rows if r[1] not in wanted]
        found = {r.page for r in likely_among(docs, keys).collect()}
        others = found - {r[2] for r in rows if r[1] in wanted or r[1] is None}
        assert {r[2] for r in rows if r[1] in wanted} <= found
        assert len(others) < 0.15 * len(rows)


def test_only_passing_texts_are_shuffled(spark):
    """Few keys that are too many to broadcast don't make the whole table move."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text"))
        keys = spark.range(0, 5000, 100).select(F.col("id").alias("doc_id"))
        plan = likely_among(docs, keys)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert not_among(docs, keys).count() == 4950
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
