"""Comparing a Spark result with rows computed another way (DuckDB or plain Python)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["edge_log_lines", "stock_days", "stock_items", "search_docs", "quote_rows", "card_txns"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, round(x, 6) if isinstance(x, float) else x) for k, x in row)


def same_rows(a: list[tuple], b: list[tuple], rel_tol: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison with a relative tolerance on numbers."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(na, nb):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "n" and kb == "n":
                if not (va == vb or math.isclose(va, vb, rel_tol=rel_tol, abs_tol=1e-12)):
                    return False, f"{ra} != {rb}"
            elif (ka, va) != (kb, vb):
                return False, f"{ra} != {rb}"
    return True, ""
