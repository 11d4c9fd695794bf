"""Daily stock rows: rollups, typing policies, keys, validation and reports.

Input rows are text exactly as read from tab-separated files (see
``sources.files.read_tsv``); every job here accepts such a DataFrame.  Three
number policies exist (``functions.numbers``): lenient (unreadable -> null),
strict (unreadable or null fails the load) and the feature policy of the
classifier.  Groupings use the exact symbol and date texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions.duckdb_sql import number as duckdb_number
from tradewind.functions.duckdb_sql import stock_key as duckdb_stock_key
from tradewind.functions.keys import stock_id
from tradewind.functions.numbers import is_whole, lenient_double, strict_double
from tradewind.schemas import STOCK_COLUMNS, STOCK_NUMERIC
from tradewind.session import new_run_dir
from tradewind.sources.files import read_in_order, write_in_order
from tradewind.sources.tables import read_table

# The stock rollup as SQL over text rows named NYSE; names ignore case.  A number is text that
# casts to double and contains a digit (see functions.numbers).
ROLLUP_SQL = """
WITH NYSE AS (SELECT * FROM {rows})
SELECT stock_symbol,
       date,
       avg(CASE WHEN stock_price_open RLIKE '[0-9]' THEN try_cast(stock_price_open AS DOUBLE) END)
         AS avg_stock_price_open,
       sum(CASE WHEN stock_volume RLIKE '[0-9]' THEN try_cast(stock_volume AS DOUBLE) END)
         AS total_stock_volume
FROM nyse
GROUP BY stock_symbol, date
"""

TOP_VOLUME_SQL = ROLLUP_SQL + """
ORDER BY total_stock_volume DESC NULLS LAST, stock_symbol ASC, date ASC
LIMIT :k
"""


def _stock_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_days")


# --- typing -------------------------------------------------------------------

def typed_lenient(rows: DataFrame) -> DataFrame:
    """The six numeric columns as doubles; unreadable text becomes null, never an error."""
    return rows.select(
        *[lenient_double(c).alias(c) if c in STOCK_NUMERIC else F.col(c) for c in STOCK_COLUMNS]
    )


def typed_strict(rows: DataFrame) -> DataFrame:
    """The six numeric columns as doubles; a null or unreadable value fails the query."""
    return rows.select(
        *[strict_double(c, c).alias(c) if c in STOCK_NUMERIC else F.col(c) for c in STOCK_COLUMNS]
    )


def strict_violations(rows: DataFrame) -> DataFrame:
    """Each (row, numeric column) the strict policy would reject, with the raw text."""
    bad = F.array(*[
        F.when(lenient_double(c).isNull(), F.struct(F.lit(c).alias("bad_column"), F.col(c).alias("bad_text")))
        for c in STOCK_NUMERIC
    ])
    return (
        rows.select("exchange", "stock_symbol", "date", F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("v"))
        .select("exchange", "stock_symbol", "date", "v.bad_column", "v.bad_text")
    )


def stock_typed_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_lenient(_stock_days(spark, tables_dir))


def stock_strict_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict_violations(_stock_days(spark, tables_dir))


def with_stock_id(rows: DataFrame) -> DataFrame:
    """All columns plus ``id``, the MD5 stock key of symbol and date text."""
    return rows.withColumn("id", stock_id("stock_symbol", "date"))


def stock_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_stock_id(_stock_days(spark, tables_dir).select(*STOCK_COLUMNS))


def exact_copies(rows: DataFrame) -> DataFrame:
    """Distinct rows over all nine text columns (nulls equal) with their number of copies."""
    return rows.groupBy(*STOCK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def stock_days_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_copies(_stock_days(spark, tables_dir))


# --- the rollup ------------------------------------------------------------------

def rollup(rows: DataFrame) -> DataFrame:
    """Per exact (stock_symbol, date): mean opening price and total volume, both doubles."""
    return rows.groupBy("stock_symbol", "date").agg(
        F.avg(lenient_double("stock_price_open")).alias("avg_stock_price_open"),
        F.sum(lenient_double("stock_volume")).alias("total_stock_volume"),
    )


def top_volume(rolled: DataFrame, k: int = 20) -> DataFrame:
    """The k groups with the highest total volume, nulls last, ties by symbol then date."""
    return rolled.orderBy(
        F.col("total_stock_volume").desc_nulls_last(), F.col("stock_symbol").asc(), F.col("date").asc()
    ).limit(k)


def rollup_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write the rollup as gzip Parquet, replacing whatever ``path`` held, and read it back."""
    rollup(rows).write.mode("overwrite").option("compression", "gzip").parquet(path)
    return rows.sparkSession.read.parquet(path)


def stock_rollup_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_to_parquet(_stock_days(spark, tables_dir), new_run_dir(spark, "stock_rollup"))


def sql_top_volume(rows: DataFrame, k: int = 20) -> DataFrame:
    """The rollup run as SQL.

    The name of the rows holds within the statement only, so several threads may run it over different rows.
    """
    return rows.sparkSession.sql(TOP_VOLUME_SQL, args={"k": k}, rows=rows)


def stock_sql_top_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_top_volume(_stock_days(spark, tables_dir))


def rollup_to_sorted_files(rows: DataFrame, path: str, files: int) -> DataFrame:
    """Write the whole rollup to files by falling volume and return it with each group's position in them.

    Nulls come last; ties are ordered by symbol, then date.
    """
    order = [F.col("total_stock_volume").desc_nulls_last(), F.col("stock_symbol").asc(), F.col("date").asc()]
    write_in_order(rollup(rows), path, order, files)
    return read_in_order(rows.sparkSession, path)


def stock_rollup_sorted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rollup_to_sorted_files(_stock_days(spark, tables_dir), new_run_dir(spark, "sorted_rollup"), files)


# --- typed load with quarantine ---------------------------------------------------

def _valid_day(c) -> F.Column:
    text = F.col(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd xxx"))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed.isNotNull(), F.to_date(text, "yyyy-MM-dd"))


def typed_with_reason(rows: DataFrame) -> DataFrame:
    """Typed columns plus ``reason``: null for a clean row, else the first failed check."""
    typed = rows.select(
        *[F.col(c).alias(f"raw_{c}") for c in STOCK_COLUMNS],
        _valid_day("date").alias("t_date"),
        *[lenient_double(c).alias(f"t_{c}") for c in STOCK_NUMERIC],
    )
    reason = F.when(F.col("t_date").isNull(), F.lit("bad_date"))
    for c in STOCK_NUMERIC:
        reason = reason.when(F.col(f"t_{c}").isNull(), F.lit(f"bad_number:{c}"))
    reason = reason.when(~is_whole(F.col("t_stock_volume")), F.lit("not_whole:stock_volume"))
    return typed.withColumn("reason", reason)


def load_typed_parquet(rows: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows as Parquet partitioned by year and rejected rows (raw text and reason) to quarantine.

    Typing is a narrow projection, so each target simply re-derives it from
    the scan; no shuffle is involved.
    """
    typed = typed_with_reason(rows)
    accepted = typed.where(F.col("reason").isNull()).select(
        F.col("raw_exchange").alias("exchange"),
        F.col("raw_stock_symbol").alias("stock_symbol"),
        F.col("t_date").alias("date"),
        *[
            (F.coalesce(F.col(f"raw_{c}").try_cast("bigint"), F.col(f"t_{c}").cast("bigint")) if c == "stock_volume"
             else F.col(f"t_{c}")).alias(c)
            for c in STOCK_NUMERIC
        ],
        F.year("t_date").alias("year"),
    ).select("exchange", "stock_symbol", "date", *[c for c in STOCK_COLUMNS if c in STOCK_NUMERIC], "year")
    rejected = typed.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in STOCK_COLUMNS], "reason"
    )
    accepted.write.mode("errorifexists").partitionBy("year").parquet(out_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    spark = rows.sparkSession
    return spark.read.parquet(out_path).select(
        "exchange", "stock_symbol", "date", "stock_price_open", "stock_price_high", "stock_price_low",
        "stock_price_close", "stock_volume", "stock_price_adj_close",
    )


def stock_tsv_to_parquet_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stock_typed_load")
    return load_typed_parquet(_stock_days(spark, tables_dir), f"{run}/typed", f"{run}/quarantine")


# --- reports ---------------------------------------------------------------------

def daily_top_symbols(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per trading day, the k symbols with the highest total volume (ties by symbol)."""
    per_symbol = (
        rows.groupBy("date", "stock_symbol")
        .agg(F.sum(lenient_double("stock_volume")).alias("total_volume"))
        .where(F.col("total_volume").isNotNull())
    )
    w = Window.partitionBy("date").orderBy(F.col("total_volume").desc(), F.col("stock_symbol").asc())
    # row_number with a limit filter plans a WindowGroupLimit below the shuffle.
    return (
        per_symbol.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "stock_symbol", "total_volume")
    )


def daily_top_volume_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_top_symbols(_stock_days(spark, tables_dir))


def venue_shares(rows: DataFrame) -> DataFrame:
    """Each venue's volume and share of its symbol-day's total volume.

    Rows are summed per venue before and after the first shuffle; the window
    over a symbol's day then sees one row for each venue.
    """
    per_venue = rows.groupBy("stock_symbol", "date", "exchange").agg(F.sum(lenient_double("stock_volume")).alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("stock_symbol", "date"))
    return per_venue.withColumn("share", F.when(total != 0, F.col("volume") / total))


def venue_volume_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venue_shares(_stock_days(spark, tables_dir))


def monthly_summary(rows: DataFrame) -> DataFrame:
    """Per exact symbol and month of a valid YYYY-MM-DD date: days, mean close, volume, range."""
    dated = rows.where(_valid_day("date").isNotNull())
    return dated.groupBy("stock_symbol", F.substring("date", 1, 7).alias("month")).agg(
        F.count_distinct("date").alias("trading_days"),
        F.avg(lenient_double("stock_price_close")).alias("avg_close"),
        F.sum(lenient_double("stock_volume")).alias("total_volume"),
        F.max(lenient_double("stock_price_high")).alias("high"),
        F.min(lenient_double("stock_price_low")).alias("low"),
    )


def symbol_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary(_stock_days(spark, tables_dir))


def price_checks(rows: DataFrame) -> DataFrame:
    """One row per (row, failed price check), checks in a fixed order."""
    o, h, lo, c = (lenient_double(x) for x in ("stock_price_open", "stock_price_high", "stock_price_low", "stock_price_close"))
    negative = F.lit(False)
    for x in STOCK_NUMERIC:
        negative = negative | F.coalesce(lenient_double(x) < 0, F.lit(False))
    checks = F.array(
        F.when(F.coalesce(h < lo, F.lit(False)), F.lit("high_below_low")),
        F.when(F.coalesce((o < lo) | (o > h), F.lit(False)), F.lit("open_outside_range")),
        F.when(F.coalesce((c < lo) | (c > h), F.lit(False)), F.lit("close_outside_range")),
        F.when(negative, F.lit("negative")),
    )
    return rows.select(
        "exchange", "stock_symbol", "date", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("check")
    )


def price_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_checks(_stock_days(spark, tables_dir))


# --- the same jobs restated in DuckDB SQL, as independent checks --------------------------

def _num(c: str) -> str:
    return duckdb_number(c)


ROLLUP_DUCKDB = f"""
SELECT stock_symbol, date, avg({_num('stock_price_open')}) AS avg_stock_price_open,
       sum({_num('stock_volume')}) AS total_stock_volume
FROM stock_days GROUP BY 1, 2"""

TOP_VOLUME_DUCKDB = ROLLUP_DUCKDB + "\nORDER BY total_stock_volume DESC NULLS LAST, stock_symbol, date LIMIT 20"

SORTED_ROLLUP_DUCKDB = f"""
SELECT row_number() OVER (ORDER BY total_stock_volume DESC NULLS LAST, stock_symbol, date) AS position, * FROM ({ROLLUP_DUCKDB})"""

TYPED_LENIENT_DUCKDB = "SELECT " + ", ".join(
    f"{_num(c)} AS {c}" if c in STOCK_NUMERIC else c for c in STOCK_COLUMNS
) + " FROM stock_days"

STRICT_VIOLATIONS_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT exchange, stock_symbol, date, '{c}' AS bad_column, {c} AS bad_text FROM stock_days WHERE {_num(c)} IS NULL"
    for c in STOCK_NUMERIC
)

SURROGATE_KEYS_DUCKDB = "SELECT " + ", ".join(STOCK_COLUMNS) + f", {duckdb_stock_key('stock_symbol', 'date')} AS id FROM stock_days"

EXACT_COPIES_DUCKDB = "SELECT " + ", ".join(STOCK_COLUMNS) + ", count(*) AS copies FROM stock_days GROUP BY ALL"

_VALID_DAY = ("(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)")

TYPED_LOAD_DUCKDB = f"""
SELECT exchange, stock_symbol, CAST(date AS DATE) AS date,
       {_num('stock_price_open')} AS stock_price_open, {_num('stock_price_high')} AS stock_price_high,
       {_num('stock_price_low')} AS stock_price_low, {_num('stock_price_close')} AS stock_price_close,
       CAST({_num('stock_volume')} AS BIGINT) AS stock_volume, {_num('stock_price_adj_close')} AS stock_price_adj_close
FROM stock_days
WHERE {_VALID_DAY} AND """ + " AND ".join(f"{_num(c)} IS NOT NULL" for c in STOCK_NUMERIC) + f"""
  AND {_num('stock_volume')} = floor({_num('stock_volume')}) AND abs({_num('stock_volume')}) < 9.2e18"""

DAILY_TOP_SYMBOLS_DUCKDB = f"""
WITH v AS (SELECT date, stock_symbol, sum({_num('stock_volume')}) AS total_volume FROM stock_days GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_volume DESC, stock_symbol) AS rank
      FROM v WHERE total_volume IS NOT NULL)
SELECT date, CAST(rank AS INTEGER) AS rank, stock_symbol, total_volume FROM r WHERE rank <= 10"""

VENUE_SHARES_DUCKDB = f"""
WITH v AS (SELECT stock_symbol, date, exchange, sum({_num('stock_volume')}) AS volume FROM stock_days GROUP BY 1, 2, 3)
SELECT stock_symbol, date, exchange, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY stock_symbol, date) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY stock_symbol, date) END AS share
FROM v"""

MONTHLY_SUMMARY_DUCKDB = f"""
SELECT stock_symbol, substr(date, 1, 7) AS month, count(DISTINCT date) AS trading_days,
       avg({_num('stock_price_close')}) AS avg_close, sum({_num('stock_volume')}) AS total_volume,
       max({_num('stock_price_high')}) AS high, min({_num('stock_price_low')}) AS low
FROM stock_days WHERE {_VALID_DAY} GROUP BY 1, 2"""

_O, _H, _L, _C = (_num(c) for c in ("stock_price_open", "stock_price_high", "stock_price_low", "stock_price_close"))
PRICE_CHECKS_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT exchange, stock_symbol, date, '{name}' AS check FROM stock_days WHERE coalesce({cond}, false)"
    for name, cond in [
        ("high_below_low", f"{_H} < {_L}"),
        ("open_outside_range", f"({_O} < {_L} OR {_O} > {_H})"),
        ("close_outside_range", f"({_C} < {_L} OR {_C} > {_H})"),
        ("negative", " OR ".join(f"coalesce({_num(c)} < 0, false)" for c in STOCK_NUMERIC)),
    ]
)
