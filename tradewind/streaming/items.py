"""Putting arriving stock rows into the key-value item store.

The store at stream start is the base; each micro-batch writes the items it
puts into ``puts/batch=<id>`` (overwriting a replayed attempt of the same
batch).  For every id it touches, a batch keeps the greatest row by the nine
stock columns as text.  The current store is the base without the put ids
plus the greatest put per id of all batches, compacted into a new store
folder at the end of the run; so the kept row does not depend on arrival
order, and no batch reads an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.functions.keys import stock_id
from tradewind.operators.merge import replace_by_key, winners
from tradewind.plans.stores import STORE_COLUMNS, store_items, store_view
from tradewind.schemas import STOCK_COLUMNS
from tradewind.session import new_run_dir
from tradewind.sources import items as it
from tradewind.streaming.common import run_available, table_stream


def run_item_puts(rows: DataFrame, puts_path: str, checkpoint: str) -> None:
    def put(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(*STOCK_COLUMNS).withColumn("id", stock_id("stock_symbol", "date"))
        winners(keyed, ["id"], STOCK_COLUMNS).write.mode("overwrite").parquet(f"{puts_path}/batch={batch_id}")

    run_available(rows.writeStream.foreachBatch(put).option("checkpointLocation", checkpoint))


def compact_store(base: DataFrame, puts_path: str, out_path: str) -> DataFrame:
    """Write the current store (base with put ids replaced by their greatest put) as item JSON lines."""
    spark = base.sparkSession
    puts = spark.read.parquet(puts_path)
    newest = winners(puts, ["id"], STOCK_COLUMNS).select("id", *STOCK_COLUMNS)
    put_items = newest.select("id", it.encode_items(newest, ["id"] + STOCK_COLUMNS, all_text=True).alias("item"))
    merged = replace_by_key(base.select("id", "item"), put_items, ["id"])
    it.write_item_store(merged, out_path)
    return it.read_item_store(spark, out_path)


def streaming_items_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_items_upsert")
    run_item_puts(table_stream(spark, tables_dir, "stock_days"), f"{run}/puts", f"{run}/checkpoint")
    store = compact_store(store_items(spark, tables_dir), f"{run}/puts", f"{run}/store")
    return store_view(store).select(*STORE_COLUMNS)
