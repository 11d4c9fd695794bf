"""Building blocks for DuckDB statements that restate what a job computes.

The statements are written against the raw tables and serve as independent
checks of the Spark jobs; these helpers keep the shared parsing rules (log
line split, number grammar, stock key) written once.
"""

from __future__ import annotations

# Access-log records: lines not starting with '#' that split into exactly 24
# tab-separated fields once trailing tabs are removed; f is 1-based.
LOG_RECORDS_CTE = """
log_lines AS (
  SELECT log_file, line_no, value,
         string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
  FROM edge_log_lines
),
records AS (
  SELECT log_file, line_no, value, f,
         try_strptime(trim(f[1]) || ' ' || trim(f[2]), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS sc_bytes_n,
         CASE WHEN regexp_full_match(f[18], '[0-9]+') THEN TRY_CAST(f[18] AS BIGINT) END AS cs_bytes_n,
         CASE WHEN regexp_full_match(f[19], '[0-9]+([.][0-9]+)?|[.][0-9]+') THEN TRY_CAST(f[19] AS DOUBLE) END
           AS time_taken_s,
         try_strptime(regexp_extract(log_file, '[.]([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})[.]', 1), '%Y-%m-%d-%H')
           AS file_hour
  FROM log_lines
  WHERE NOT starts_with(value, '#') AND len(f) = 24
)"""


def number(x: str) -> str:
    """A text column read as a JVM floating literal after trimming, else NULL."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?0[xX][0-9a-fA-F]+[pP][+-]?[0-9]+[fFdD]?') "
        f"THEN (CASE WHEN starts_with({t}, '-') THEN -1.0 ELSE 1.0 END) "
        f"* CAST(TRY_CAST('0x' || regexp_extract({t}, '0[xX]([0-9a-fA-F]+)', 1) AS BIGINT) AS DOUBLE) "
        f"* pow(2.0, CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)) END)"
    )


def stock_key(symbol: str, date: str) -> str:
    return f"md5(coalesce({symbol}, 'null') || coalesce({date}, 'null'))"


def item_attr(name: str, json_col: str = "item_json") -> str:
    """An item attribute's S or N text."""
    return (
        f"coalesce(json_extract_string({json_col}, '$.Item.{name}.S'), "
        f"json_extract_string({json_col}, '$.Item.{name}.N'))"
    )
