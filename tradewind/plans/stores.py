"""Moving stock and quote tables between files, JDBC, item stores and indexes.

Each job takes its inputs as DataFrames (or a JDBC URL) and its targets as
folder paths, writes through the store's interchange format and returns the
target read back, so a caller sees exactly what a later reader would see.
Keyed writes resolve repeated keys with an explicit order (``operators.merge``)
so the result never depends on task timing, and never write into a folder while
it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.duckdb_sql import item_attr
from tradewind.functions.duckdb_sql import number as duckdb_number
from tradewind.functions.duckdb_sql import stock_key as duckdb_stock_key
from tradewind.functions.keys import date_text, stock_id
from tradewind.functions.numbers import lenient_double
from tradewind.functions.times import utc_text
from tradewind.operators.merge import winners
from tradewind.plans.stocks import typed_lenient
from tradewind.schemas import (
    ITEM_STOCK_ATTRIBUTES,
    QUOTE_COLUMNS,
    QUOTE_SCHEMA,
    STOCK_COLUMNS,
    STOCK_NUMERIC,
)
from tradewind.session import new_run_dir, path_exists, written
from tradewind.sources import index as ix
from tradewind.sources import items as it
from tradewind.sources import jdbc
from tradewind.sources.files import read_escaped_tsv, spread_for_write, write_tsv
from tradewind.sources.tables import read_table

# The csv search index: documents keyed by the stock id.
CSV_DOC_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("exchange", T.StringType()),
     T.StructField("stock_symbol", T.StringType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in STOCK_NUMERIC]
    + [T.StructField("process_time", T.StringType())]
)
# Quote documents and quote items read back: the quote layout with the date as text.
QUOTE_TEXT_DATE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) if f.name == "date" else f for f in QUOTE_SCHEMA.fields]
)
ROLLUP_DOC_SCHEMA = T.StructType([
    T.StructField("stock_symbol", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("avg_stock_price_open", T.DoubleType()), T.StructField("total_stock_volume", T.DoubleType()),
])
STORE_COLUMNS = ["id"] + STOCK_COLUMNS + ["process_time"]
CORRECTED = ["stock_price_close", "stock_volume"]


def _table(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def store_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item store export as (id, item_json, item), one row per item."""
    items = it.parse_items(_table(spark, tables_dir, "stock_items"))
    return items.select(it.attribute("id").alias("id"), "item_json", "item")


def csv_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "search_docs").where(F.col("index_name") == "csv")


def latest_by_text_row(keyed: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the row greatest by the nine stock columns compared as text in table order."""
    return winners(keyed, [key], STOCK_COLUMNS)


def latest_quotes(quotes: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the quote row with the latest updated_at, then the highest quote_id."""
    return winners(quotes, key, ["updated_at", "quote_id"])


# --- item store jobs -------------------------------------------------------------

def put_stock_rows(batch: DataFrame, store_path: str) -> DataFrame:
    """Put text stock rows into an item store keyed by the stock id; return the store read back.

    Every attribute is tagged S; a batch row replaces the stored item with the same id whole.
    """
    keyed = batch.select(*STOCK_COLUMNS).withColumn("id", stock_id("stock_symbol", "date"))
    chosen = latest_by_text_row(keyed)
    new_items = chosen.select("id", it.encode_items(chosen, ["id"] + STOCK_COLUMNS, all_text=True).alias("item"))
    it.put_items(new_items, store_path)
    return it.read_item_store(batch.sparkSession, store_path)


def last_corrections(feed: DataFrame) -> DataFrame:
    """For each corrected row of a stock feed its last close and volume, null where the text is no number.

    A row is corrected if its venue, symbol and date were received more than once.
    """
    key = ["exchange", "stock_symbol", "date"]
    last = F.max(F.struct("received_at", "feed_row", *[F.when(lenient_double(c).isNotNull(), F.col(c)).alias(c) for c in CORRECTED]))
    groups = feed.where(F.col("exchange").isNotNull()).groupBy(*key).agg(last.alias("last"), F.count("*").alias("n"))
    return groups.where("n > 1").select(*key, *[F.col(f"last.{c}").alias(f"new_{c}") for c in CORRECTED])


def correct_items(feed: DataFrame, store_path: str) -> DataFrame:
    """Set close and volume of stored items to their last corrections; return the store and which items were corrected.

    An item is found by the exact texts of its venue, symbol and date.  Its other attributes
    and all parts of the store without a corrected item stay as they are.
    """
    spark, key = feed.sparkSession, ["exchange", "stock_symbol", "date"]
    corrections = written(last_corrections(feed).where(F.coalesce(*[f"new_{c}" for c in CORRECTED]).isNotNull()), "corrections")

    def with_corrections(how: str) -> DataFrame:
        items = it.read_item_store(spark, store_path).select("item", it.attribute("id").alias("id"), *[it.attribute(c).alias(c) for c in key])
        return items.join(corrections, key, how)

    entries = [x for c in CORRECTED for x in (F.lit(c), F.when(F.col(f"new_{c}").isNotNull(), it.text_value(F.col(f"new_{c}"))))]
    new = F.map_filter(F.create_map(*entries), lambda name, value: value.isNotNull())
    kept = F.transform_values("item", lambda name, value: F.coalesce(F.element_at("new", name), value))
    added = F.map_filter("new", lambda name, value: ~F.map_contains_key("item", name))
    corrected = with_corrections("inner").withColumn("new", new)
    it.put_items(corrected.select("id", F.map_concat(kept, added).alias("item")), store_path)
    columns = [it.attribute(c).alias(c) for c in STORE_COLUMNS]
    found = F.coalesce(*[f"new_{c}" for c in CORRECTED]).isNotNull()
    return with_corrections("left").select(*columns, it.tagged_count().alias("n_tagged"), found.alias("corrected"))


def store_view(items: DataFrame) -> DataFrame:
    """Items as one text column per stock attribute plus process_time, and n_tagged."""
    return it.item_attribute_texts(items, STORE_COLUMNS)


def rollup_typed(rows: DataFrame) -> DataFrame:
    """The stock rollup over rows whose open and volume are already doubles."""
    return rows.groupBy("stock_symbol", "date").agg(
        F.avg("stock_price_open").alias("avg_stock_price_open"),
        F.sum("stock_volume").alias("total_stock_volume"),
    )


def items_top_volume(items: DataFrame, k: int = 20) -> DataFrame:
    """Decode items, roll them up per symbol and date, keep the k highest volumes."""
    rolled = rollup_typed(it.decode_stock_items(items))
    return rolled.orderBy(
        F.col("total_stock_volume").desc_nulls_last(), F.col("stock_symbol").asc(), F.col("date").asc()
    ).limit(k)


def items_rollup_top_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_top_volume(store_items(spark, tables_dir))


def items_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.decode_stock_items(store_items(spark, tables_dir))


def key_problems(items: DataFrame) -> DataFrame:
    """One row per (item, problem): bad_key, missing:NAME, unreadable:NAME, in that order."""
    attr = it.attribute
    expected = stock_id(attr("stock_symbol"), attr("date"))
    problems = [F.when(~F.coalesce(attr("id") == expected, F.lit(False)), F.lit("bad_key"))]
    problems += [F.when(attr(n).isNull(), F.lit(f"missing:{n}")) for n in ITEM_STOCK_ATTRIBUTES]
    problems += [
        F.when(attr(n).isNotNull() & lenient_double(attr(n)).isNull(), F.lit(f"unreadable:{n}")) for n in STOCK_NUMERIC
    ]
    return items.select(
        attr("id").alias("id"), F.explode(F.filter(F.array(*problems), lambda x: x.isNotNull())).alias("problem")
    )


def items_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_problems(store_items(spark, tables_dir))


def quote_attributes(quotes: DataFrame) -> DataFrame:
    """One row per (quote row, non-null column): attribute, S/N tag and value text."""
    item = it.encode_items(quotes, QUOTE_COLUMNS)
    return quotes.select("quote_id", F.explode(item).alias("attribute", "v")).select(
        "quote_id", "attribute",
        F.when(F.col("v.S").isNotNull(), F.lit("S")).otherwise(F.lit("N")).alias("tag"),
        F.coalesce("v.S", "v.N").alias("value"),
    )


def quote_items_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_attributes(_table(spark, tables_dir, "quote_rows"))


def decode_quote_items(items: DataFrame) -> DataFrame:
    """Quote items back to typed columns (date kept as text) and n_tagged."""
    a = it.attribute
    cols = [a("id").alias("id")]
    for f in QUOTE_TEXT_DATE_SCHEMA.fields:
        raw = a(f.name)
        if isinstance(f.dataType, T.StringType):
            c = raw
        elif isinstance(f.dataType, T.LongType):
            c = raw.try_cast("bigint")
        elif isinstance(f.dataType, T.DoubleType):
            c = lenient_double(raw)
        else:
            c = F.try_to_timestamp(raw)
        cols.append(c.alias(f.name))
    return items.select(*cols, it.tagged_count().alias("n_tagged"))


def copy_quotes_to_items(quotes: DataFrame, out_path: str) -> DataFrame:
    """Copy quote rows into an empty item store keyed by the stock id of symbol and date.

    Per id the latest updated_at (then highest quote_id) wins.  Strings and
    dates are tagged S, numbers N, updated_at S as an ISO instant in UTC.
    """
    missing = {"stock_symbol", "date"} - set(quotes.columns)
    if missing:
        raise ValueError(f"cannot form the stock id without columns {sorted(missing)}")
    keyed = quotes.withColumn("id", stock_id("stock_symbol", date_text("date")))
    chosen = latest_quotes(keyed, ["id"])
    new_items = chosen.select("id", it.encode_items(chosen, ["id"] + QUOTE_COLUMNS).alias("item"))
    it.write_item_store(new_items, out_path)
    return decode_quote_items(it.read_item_store(quotes.sparkSession, out_path))


# --- search index jobs -------------------------------------------------------------

def index_stock_rows(
    batch: DataFrame, current: DataFrame | None, out_path: str, quarantine_path: str, process_time: str | None = None
) -> DataFrame:
    """Key, timestamp and type text stock rows, then index them keyed by id.

    Rows with a numeric column that is null or unreadable are quarantined
    instead of indexed, whole and with the names of the offending columns.  ``process_time`` is
    the run's start as 'yyyy-MM-dd HH:mm:ss' in session time, one value per
    run (injectable for reproducible runs).
    """
    spark = batch.sparkSession
    rows = batch.select(*STOCK_COLUMNS).withColumn("id", stock_id("stock_symbol", "date"))
    ok = F.lit(True)
    for c in STOCK_NUMERIC:
        ok = ok & lenient_double(c).isNotNull()
    reasons = F.filter(F.array(*[F.when(lenient_double(c).isNull(), F.lit(c)) for c in STOCK_NUMERIC]), lambda c: c.isNotNull())
    rows.where(~ok).select(*STOCK_COLUMNS, reasons.alias("bad_columns")).write.mode("errorifexists").parquet(quarantine_path)
    chosen = latest_by_text_row(rows.where(ok))
    stamp = F.lit(process_time) if process_time else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    typed = chosen.select(
        "id", *[lenient_double(c).alias(c) if c in STOCK_NUMERIC else F.col(c) for c in STOCK_COLUMNS],
        stamp.alias("process_time"),
    )
    docs = ix.to_documents(typed, "csv", id_col="id")
    ix.write_index(ix.put_keyed(current, docs), out_path)
    return ix.read_index(spark, out_path)


def csv_index_view(docs: DataFrame) -> DataFrame:
    """csv documents as typed rows keyed by their document id."""
    return ix.decode_documents(docs, CSV_DOC_SCHEMA).select(
        F.col("doc_id").alias("id"), *[c for c in CSV_DOC_SCHEMA.fieldNames() if c != "id"]
    )


def stock_tsv_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stock_tsv_to_index")
    out = index_stock_rows(
        _table(spark, tables_dir, "stock_days"), csv_documents(spark, tables_dir), f"{run}/index", f"{run}/quarantine"
    )
    return csv_index_view(out)


def index_docs_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.decode_documents(csv_documents(spark, tables_dir), CSV_DOC_SCHEMA)


def mirror_items(items: DataFrame, docs: DataFrame, changes_path: str) -> DataFrame:
    """Bring the csv documents in line with the item store; one row per id on either side says what happens to it.

    Only what the index has to change is written, as (id, action, source_json): documents to add
    or replace, and ids to delete, which have no body.  Numbers are compared as numbers, texts
    exactly, and other fields of a document, such as its load time, not at all.  Of several items
    with one id the greatest counts; an item without an id has no document.
    """
    wanted = it.decode_stock_items(items).where(F.col("id").isNotNull())
    names = [c for c in wanted.columns if c != "id"]
    wanted = winners(wanted, ["id"], names).withColumn("in_store", F.lit(True))
    present = csv_index_view(docs).select("id", F.struct(*names).alias("doc"))
    differs = F.lit(False)
    for name in names:
        differs = differs | ~F.col(name).eqNullSafe(F.col(f"doc.{name}"))
    action = (F.when(F.col("doc").isNull(), "add").when(F.col("in_store").isNull(), "delete")
              .when(differs, "replace").otherwise("keep"))
    report = written(wanted.join(present, "id", "full").select("id", action.alias("action"), *names), "mirror")
    body = F.when(F.col("action") != "delete", ix.document_body(report, ["id", *names]))
    changes = report.where(F.col("action") != "keep").select("id", "action", body.alias("source_json"))
    changes.write.mode("errorifexists").parquet(changes_path)
    return report


def with_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """The csv documents after the changes that ``mirror_items`` wrote."""
    kept = docs.select(*ix.DOC_COLUMNS).join(changes.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
    return kept.unionByName(changes.where(F.col("source_json").isNotNull()).select(
        F.col("id").alias("doc_id"), F.lit("csv").alias("index_name"), "source_json"))


def items_to_index_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "items_to_index_mirror")
    return mirror_items(store_items(spark, tables_dir), csv_documents(spark, tables_dir), f"{run}/changes")


def rollup_per_symbol(docs: DataFrame, out_path: str) -> DataFrame:
    """Roll csv documents up per symbol and date; index one document per symbol.

    Documents are keyed by the symbol, so per symbol the group with the
    highest total volume (null lowest), then the earliest date, is kept.
    """
    rows = ix.decode_documents(docs, CSV_DOC_SCHEMA, keep=[])
    rolled = rollup_typed(rows)
    # One row per (symbol, date) after the rollup: the window holds a symbol's days only.
    w = Window.partitionBy("stock_symbol").orderBy(F.col("total_stock_volume").desc_nulls_last(), F.col("date").asc())
    best = rolled.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    out_docs = ix.to_documents(best, "nyse", id_col="stock_symbol")
    ix.write_index(out_docs, out_path)
    return ix.decode_documents(ix.read_index(docs.sparkSession, out_path), ROLLUP_DOC_SCHEMA, keep=[])


def index_rollup_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_per_symbol(csv_documents(spark, tables_dir), new_run_dir(spark, "index_rollup") + "/nyse_stock")


def append_quotes_to_index(quotes: DataFrame, current: DataFrame | None, out_path: str) -> DataFrame:
    """Append every quote row as a document without an id; return the documents read back."""
    docs = ix.to_documents(quotes, "quotes")
    ix.write_index(ix.append_unkeyed(current, docs), out_path)
    return ix.decode_documents(ix.read_index(quotes.sparkSession, out_path), QUOTE_TEXT_DATE_SCHEMA, keep=[])


def index_latest_quotes(quotes: DataFrame, current: DataFrame | None, out_path: str) -> DataFrame:
    """Index the current quote per stock id, keyed by that id; return the index read back."""
    keyed = quotes.withColumn("id", stock_id("stock_symbol", date_text("date")))
    chosen = latest_quotes(keyed, ["id"]).select("id", *QUOTE_COLUMNS)
    docs = ix.to_documents(chosen, "quotes_latest", id_col="id")
    ix.write_index(ix.put_keyed(current, docs), out_path)
    back = ix.read_index(quotes.sparkSession, out_path)
    decoded = ix.decode_documents(back, QUOTE_TEXT_DATE_SCHEMA)
    return decoded.select(F.col("doc_id").alias("id"), *QUOTE_COLUMNS)


def quotes_latest_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "quotes_latest_to_index")
    return index_latest_quotes(_table(spark, tables_dir, "quote_rows"), None, f"{run}/index")


def quote_copies(docs: DataFrame) -> DataFrame:
    """Groups of quote documents whose bodies are equal JSON objects.

    Per group: quote_id from the body, the smallest doc_id (kept) and the number of copies.
    """
    canon = docs.select("doc_id", ix.canonical_json("source_json").alias("_body"), "source_json")
    return canon.groupBy("_body").agg(
        F.min("doc_id").alias("kept_doc_id"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        F.get_json_object("_body", "$.quote_id").try_cast("bigint").alias("quote_id"), "kept_doc_id", "copies"
    )


def drop_quote_copies(index_docs: DataFrame, out_path: str) -> DataFrame:
    """Write the index without the extra copies of quote documents; return the copy report."""
    quotes = index_docs.where(F.col("index_name") == "quotes")
    canon = quotes.select("doc_id", ix.canonical_json("source_json").alias("_body"))
    keep_first = F.min("doc_id").over(Window.partitionBy("_body"))
    extra = canon.withColumn("_kept", keep_first).where(F.col("doc_id") != F.col("_kept")).select("doc_id")
    ix.write_index(index_docs.join(extra, "doc_id", "left_anti"), out_path)
    return quote_copies(quotes)


def index_quotes_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "index_quotes_dedup")
    return drop_quote_copies(_table(spark, tables_dir, "search_docs"), f"{run}/index")


def bulk_documents(rows: DataFrame, out_path: str) -> DataFrame:
    """Export keyed stock rows as bulk-index pairs (winner per id by the text row); read back."""
    keyed = rows.select(*STOCK_COLUMNS).withColumn("id", stock_id("stock_symbol", "date"))
    chosen = latest_by_text_row(keyed)
    ix.write_bulk_file(ix.bulk_pairs(chosen, "id", STOCK_COLUMNS), out_path)
    return ix.read_bulk_file(rows.sparkSession, out_path)


def stock_bulk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bulk_documents(_table(spark, tables_dir, "stock_days"), new_run_dir(spark, "stock_bulk") + "/bulk")


def restore_indexes(spark: SparkSession, bulk_path: str, index_path: str) -> DataFrame:
    """Load bulk files into an index folder and return all its documents.

    A second load replaces documents with an id and doubles those without.
    """
    ix.put_documents(ix.read_bulk_documents(spark, bulk_path), index_path)
    return ix.read_index(spark, index_path).select("index_name", "doc_id", "source_json")


# --- relational jobs --------------------------------------------------------------

def load_text_rows(rows: DataFrame, url: str, table: str, user=None, password=None, write_tasks=None,
                   read_key: str | None = None, read_tasks: int = 8) -> DataFrame:
    """Replace a database table with text rows (all columns text); return the table read back.

    ``read_tasks`` queries read it at once, split by ``read_key`` (see ``sources.jdbc``).
    """
    jdbc.replace_table(spread_for_write(rows.select(*STOCK_COLUMNS), write_tasks), url, table, user, password)
    return jdbc.read_table(rows.sparkSession, url, table, user, password, partition_key=read_key, num_partitions=read_tasks)


def backup_table(spark: SparkSession, url: str, table: str, out_path: str, user=None, password=None,
                 partition_column: str | None = None) -> DataFrame:
    """Snapshot a whole table into a new snappy Parquet folder (fails if it exists); read it back."""
    rows = jdbc.read_table(spark, url, table, user, password, partition_column=partition_column)
    rows.write.mode("errorifexists").option("compression", "snappy").parquet(out_path)
    return spark.read.parquet(out_path)


def export_quotes(spark: SparkSession, url: str, table: str, out_path: str, user=None, password=None,
                  read_tasks: int = 8, write_tasks: int | None = None) -> DataFrame:
    """Export the quote table to gzip tab-separated files with a header; read the typed rows back.

    ``read_tasks`` connections read the table and ``write_tasks`` tasks (by default as many) write it.
    """
    quotes = jdbc.read_table(spark, url, table, user, password, partition_column="quote_id", num_partitions=read_tasks)
    text = [(utc_text(c) if c == "updated_at" else F.col(c).cast("string")).alias(c) for c in QUOTE_COLUMNS]
    write_tsv(spread_for_write(quotes.select(*text), write_tasks), out_path)
    return read_escaped_tsv(spark, out_path, QUOTE_COLUMNS).select(
        *[F.col(f.name).cast(f.dataType) for f in QUOTE_SCHEMA.fields])


def restore_table(spark: SparkSession, snapshot_path: str, url: str, table: str, user=None, password=None,
                  expected: T.StructType | None = None, partition_column: str | None = None, tasks: int = 8) -> DataFrame:
    """Replace a table with a Parquet snapshot and read it back in ``tasks`` ranges of ``partition_column``.

    A damaged file or a failing database leaves the old table.
    """
    snapshot = spark.read.parquet(snapshot_path)
    if expected is not None:
        have = {f.name: f.dataType for f in snapshot.schema.fields}
        for f in expected.fields:
            if f.name not in have:
                raise ValueError(f"snapshot lacks column {f.name}")
    jdbc.replace_table(snapshot, url, table, user, password)
    return jdbc.read_table(spark, url, table, user, password, partition_column=partition_column, num_partitions=tasks)


def incremental_backup(spark: SparkSession, url: str, table: str, backup_path: str, user=None, password=None,
                       initial_watermark=None, partition_column: str | None = None) -> DataFrame:
    """Back up rows changed since the last committed watermark as a new Parquet batch.

    Layout: ``<backup>/batches/batch=<n>/`` and ``<backup>/watermarks/<n>/``.
    Batch n is written (overwriting an unfinished attempt of the same n)
    before watermark n is saved, so a rerun after a stop neither skips nor
    repeats rows.  The filter on updated_at is pushed to the database.
    Returns the rows of the batch just written.
    """
    marks_path = f"{backup_path}/watermarks"
    last = None
    if path_exists(spark, marks_path):  # a watermark that can't be read stops the job
        last = spark.read.schema("n int, watermark timestamp").parquet(marks_path).orderBy(F.col("n").desc()).first()
    n = 0 if last is None else last["n"] + 1
    rows = jdbc.read_table(spark, url, table, user, password, partition_column=partition_column)
    upd = [c for c in rows.columns if c.lower() == "updated_at"][0]
    if last is not None:
        mark = F.lit(last["watermark"])
    elif initial_watermark is not None:
        mark = F.lit(initial_watermark)
    else:
        mark = None
    changed = rows if mark is None else rows.where(F.col(upd) > mark)
    batch_path = f"{backup_path}/batches/batch={n}"
    changed.write.mode("overwrite").option("compression", "snappy").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    new_mark = batch.agg(F.max(upd).alias("watermark")).first()["watermark"]
    if new_mark is None:
        new_mark = last["watermark"] if last is not None else None
    if new_mark is not None:
        spark.createDataFrame([(n, new_mark)], "n int, watermark timestamp").write.mode("append").parquet(marks_path)
    return batch


def return_history(quotes: DataFrame, days: int = 20) -> DataFrame:
    """Daily return, moving average and volatility of each symbol's current prices.

    A day whose current quote has no positive finite price is left out.
    """
    current = latest_quotes(quotes.where(F.col("stock_symbol").isNotNull() & F.col("date").isNotNull()), ["stock_symbol", "date"])
    price = F.col("stock_price_adj_close")
    priced = current.where((price > 0) & (price < float("inf"))).select("stock_symbol", "date", price.alias("adj_close"))
    history = Window.partitionBy("stock_symbol").orderBy("date")
    recent = history.rowsBetween(1 - days, 0)
    returns = priced.withColumn("daily_return", F.col("adj_close") / F.lag("adj_close").over(history) - 1)
    return returns.withColumns({f"avg_{days}": F.avg("adj_close").over(recent), f"volatility_{days}": F.stddev_samp("daily_return").over(recent)})


def symbol_return_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_history(_table(spark, tables_dir, "quote_rows"))


def items_reconcile(db_quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Keys missing from, extra in, or different in the item store versus the quote table."""
    keyed = db_quotes.withColumn("id", stock_id("stock_symbol", date_text("date")))
    db = latest_quotes(keyed, ["id"]).select(
        "id", F.col("stock_price_close").alias("db_close"), F.col("stock_volume").cast("double").alias("db_volume")
    )
    store = items.where(F.col("id").isNotNull()).select(
        "id",
        lenient_double(it.attribute("stock_price_close")).alias("store_close"),
        lenient_double(it.attribute("stock_volume")).alias("store_volume"),
    )
    both = db.withColumn("_db", F.lit(True)).join(store.withColumn("_st", F.lit(True)), "id", "full_outer")
    status = (
        F.when(F.col("_st").isNull(), F.lit("missing_in_store"))
        .when(F.col("_db").isNull(), F.lit("extra_in_store"))
        .when(~F.col("db_close").eqNullSafe(F.col("store_close")) | ~F.col("db_volume").eqNullSafe(F.col("store_volume")),
              F.lit("different"))
    )
    return both.select("id", status.alias("status"), "db_close", "store_close", "db_volume", "store_volume").where(
        F.col("status").isNotNull()
    )


def quote_rows_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _table(spark, tables_dir, "quote_rows")
    best = F.max(F.struct(F.struct("updated_at", "quote_id").alias("o"), F.struct(*QUOTE_COLUMNS).alias("r")))
    return quotes.groupBy("stock_symbol", "date").agg(best.alias("b"), F.count(F.lit(1)).alias("versions")).select(
        *[F.col(f"b.r.{c}").alias(c) for c in QUOTE_COLUMNS], "versions"
    )


def current_quote_rollup(quotes: DataFrame) -> DataFrame:
    """The stock rollup over the current row per (symbol, day) of a quote table."""
    current = latest_quotes(quotes.where(F.col("stock_symbol").isNotNull()), ["stock_symbol", "date"])
    return current.select(
        "stock_symbol", date_text("date").alias("date"),
        F.col("stock_price_open").alias("avg_stock_price_open"),
        F.col("stock_volume").cast("double").alias("total_stock_volume"),
    )


# --- the rollup over three stores -------------------------------------------------------

def three_source_rollup(tsv: DataFrame, items: DataFrame, docs: DataFrame) -> DataFrame:
    """The stock rollup over text rows, items and csv documents, side by side.

    The three inputs are tagged and unioned, then rolled up in one
    aggregation with per-source conditional aggregates: one shuffle instead
    of three rollups and two outer joins.
    """
    t = typed_lenient(tsv).select("stock_symbol", "date", "stock_price_open", "stock_volume", F.lit("tsv").alias("src"))
    i = it.decode_stock_items(items).select(
        "stock_symbol", "date", "stock_price_open", "stock_volume", F.lit("items").alias("src"))
    d = ix.decode_documents(docs, CSV_DOC_SCHEMA, keep=[]).select(
        "stock_symbol", "date", "stock_price_open", "stock_volume", F.lit("index").alias("src"))
    rows = t.unionByName(i).unionByName(d)
    aggs = []
    for src, prefix in (("tsv", "tsv"), ("items", "items"), ("index", "index")):
        on = F.col("src") == src
        aggs.append(F.avg(F.when(on, F.col("stock_price_open"))).alias(f"{prefix}_avg_open"))
        aggs.append(F.sum(F.when(on, F.col("stock_volume"))).alias(f"{prefix}_total_volume"))
    return rows.groupBy("stock_symbol", "date").agg(*aggs)


def rollup_three_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return three_source_rollup(
        _table(spark, tables_dir, "stock_days"), store_items(spark, tables_dir), csv_documents(spark, tables_dir)
    )



# --- the same jobs restated in DuckDB SQL, as independent checks --------------------------

_ITEMS_CTE = "items AS (SELECT item_json FROM stock_items)"
_ITEM_TYPED = ", ".join(
    [f"{item_attr(n)} AS {n}" for n in ("id", "exchange", "stock_symbol", "date")]
    + [f"{duckdb_number(item_attr(n))} AS {n}" for n in STOCK_NUMERIC]
)

ITEMS_DECODE_DUCKDB = f"WITH {_ITEMS_CTE} SELECT {_ITEM_TYPED} FROM items"

ITEMS_TOP_VOLUME_DUCKDB = f"""WITH {_ITEMS_CTE}, d AS (SELECT {_ITEM_TYPED} FROM items)
SELECT stock_symbol, date, avg(stock_price_open) AS avg_stock_price_open, sum(stock_volume) AS total_stock_volume
FROM d GROUP BY 1, 2 ORDER BY total_stock_volume DESC NULLS LAST, stock_symbol, date LIMIT 20"""

ITEM_PROBLEMS_DUCKDB = f"WITH {_ITEMS_CTE}\n" + "\nUNION ALL\n".join(
    [f"SELECT {item_attr('id')} AS id, 'bad_key' AS problem FROM items "
     f"WHERE {item_attr('id')} IS DISTINCT FROM {duckdb_stock_key(item_attr('stock_symbol'), item_attr('date'))}"]
    + [f"SELECT {item_attr('id')}, 'missing:{n}' FROM items WHERE {item_attr(n)} IS NULL" for n in ITEM_STOCK_ATTRIBUTES]
    + [f"SELECT {item_attr('id')}, 'unreadable:{n}' FROM items "
       f"WHERE {item_attr(n)} IS NOT NULL AND {duckdb_number(item_attr(n))} IS NULL" for n in STOCK_NUMERIC]
)

_DOC_TYPED = ", ".join(
    [f"json_extract_string(source_json, '$.{n}') AS {n}" for n in ("id", "exchange", "stock_symbol", "date")]
    + [f"{duckdb_number(f'json_extract_string(source_json, {chr(39)}$.{n}{chr(39)})')} AS {n}" for n in STOCK_NUMERIC]
    + ["json_extract_string(source_json, '$.process_time') AS process_time"]
)
CSV_DOCS_DECODE_DUCKDB = f"SELECT doc_id, {_DOC_TYPED} FROM search_docs WHERE index_name = 'csv'"

_MIRRORED = [n for n in ITEM_STOCK_ATTRIBUTES if n != "id"]
MIRROR_ACTIONS_DUCKDB = f"""WITH {_ITEMS_CTE}, i AS (SELECT DISTINCT {_ITEM_TYPED} FROM items), d AS ({CSV_DOCS_DECODE_DUCKDB})
SELECT coalesce(i.id, d.doc_id) AS id,
  CASE WHEN d.doc_id IS NULL THEN 'add' WHEN i.id IS NULL THEN 'delete'
       WHEN {" OR ".join(f"i.{n} IS DISTINCT FROM d.{n}" for n in _MIRRORED)} THEN 'replace' ELSE 'keep' END AS action,
  {", ".join(f"i.{n}" for n in _MIRRORED)}
FROM i FULL JOIN d ON i.id = d.doc_id"""

ROLLUP_PER_SYMBOL_DUCKDB = f"""
WITH d AS (SELECT {_DOC_TYPED} FROM search_docs WHERE index_name = 'csv'),
r AS (SELECT stock_symbol, date, avg(stock_price_open) AS avg_stock_price_open, sum(stock_volume) AS total_stock_volume
      FROM d GROUP BY 1, 2),
w AS (SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY total_stock_volume DESC NULLS LAST, date) AS rn
      FROM r)
SELECT stock_symbol, date, avg_stock_price_open, total_stock_volume FROM w WHERE rn = 1"""

_QUOTE_LATEST_CTE = f"""q AS (SELECT *, {duckdb_stock_key('stock_symbol', "strftime(date, '%Y-%m-%d')")} AS id FROM quote_rows),
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, quote_id DESC) AS rn FROM q)"""

QUOTES_LATEST_DOCS_DUCKDB = f"""WITH {_QUOTE_LATEST_CTE}
SELECT id, quote_id, exchange, stock_symbol, strftime(date, '%Y-%m-%d') AS date, stock_price_open, stock_price_high,
       stock_price_low, stock_price_close, stock_volume, stock_price_adj_close, updated_at
FROM latest WHERE rn = 1"""

QUOTE_ROWS_LATEST_DUCKDB = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY stock_symbol, date ORDER BY updated_at DESC, quote_id DESC) AS rn,
                  count(*) OVER (PARTITION BY stock_symbol, date) AS versions FROM quote_rows)
SELECT quote_id, exchange, stock_symbol, date, stock_price_open, stock_price_high, stock_price_low, stock_price_close,
       stock_volume, stock_price_adj_close, updated_at, versions FROM v WHERE rn = 1"""

TEXT_ROWS_DUCKDB = "SELECT " + ", ".join(STOCK_COLUMNS) + " FROM stock_days"
QUOTE_TABLE_DUCKDB = "SELECT " + ", ".join(QUOTE_COLUMNS) + " FROM quote_rows"

_N_TAGGED = "CAST((length(item_json) - length(replace(item_json, '{\"N\":', ''))) / 5 AS INTEGER)"
_PUT_CTE = f"""{_ITEMS_CTE},
store AS (SELECT {item_attr('id')} AS id, """ + ", ".join(
    f"{item_attr(n)} AS {n}" for n in STOCK_COLUMNS + ["process_time"]) + f""", {_N_TAGGED} AS n_tagged FROM items),
batch AS (SELECT {duckdb_stock_key('stock_symbol', 'date')} AS id, *,
                 row_number() OVER (PARTITION BY {duckdb_stock_key('stock_symbol', 'date')}
                                    ORDER BY """ + ", ".join(f"{c} DESC NULLS LAST" for c in STOCK_COLUMNS) + """) AS rn
          FROM stock_days)"""

PUT_STOCK_ROWS_DUCKDB = f"""WITH {_PUT_CTE}
SELECT * FROM store WHERE id IS NULL OR id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT id, """ + ", ".join(STOCK_COLUMNS) + """, NULL AS process_time, 0 AS n_tagged FROM batch WHERE rn = 1"""

STREAM_PUT_STOCK_ROWS_DUCKDB = f"""WITH {_PUT_CTE}
SELECT id, """ + ", ".join(STOCK_COLUMNS) + """, process_time FROM store WHERE id IS NULL OR id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT id, """ + ", ".join(STOCK_COLUMNS) + """, NULL AS process_time FROM batch WHERE rn = 1"""

_THREE = {
    "tsv": f"SELECT stock_symbol, date, {duckdb_number('stock_price_open')} AS o, {duckdb_number('stock_volume')} AS v "
           "FROM stock_days",
    "items": f"WITH {_ITEMS_CTE} SELECT {item_attr('stock_symbol')} AS stock_symbol, {item_attr('date')} AS date, "
             f"{duckdb_number(item_attr('stock_price_open'))} AS o, {duckdb_number(item_attr('stock_volume'))} AS v "
             "FROM items",
    "index": "SELECT json_extract_string(source_json, '$.stock_symbol') AS stock_symbol, "
             "json_extract_string(source_json, '$.date') AS date, "
             f"{duckdb_number(chr(39).join(['json_extract_string(source_json, ', '$.stock_price_open', ')']))} AS o, "
             f"{duckdb_number(chr(39).join(['json_extract_string(source_json, ', '$.stock_volume', ')']))} AS v "
             "FROM search_docs WHERE index_name = 'csv'",
}
THREE_SOURCE_ROLLUP_DUCKDB = (
    "WITH rows AS (" + " UNION ALL ".join(f"SELECT '{k}' AS src, * FROM ({v})" for k, v in _THREE.items()) + ")\n"
    "SELECT stock_symbol, date, "
    + ", ".join(f"avg(o) FILTER (WHERE src = '{k}') AS {k}_avg_open, sum(v) FILTER (WHERE src = '{k}') AS {k}_total_volume"
                for k in _THREE)
    + " FROM rows GROUP BY 1, 2"
)
