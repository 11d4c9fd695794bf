"""Exports of quotes to files, and the history of returns."""

import gzip
import math
import statistics
from collections import defaultdict
from glob import glob

from tradewind.plans import stores


def test_return_history(spark, small):
    current = {}
    for r in spark.read.parquet(f"{small}/quote_rows.parquet").orderBy("updated_at", "quote_id").collect():
        if r.stock_symbol is not None:
            current[r.stock_symbol, r.date] = r.stock_price_adj_close
    prices = defaultdict(list)
    for (symbol, date), price in sorted(current.items()):
        if price is not None and math.isfinite(price) and price > 0:
            prices[symbol].append((date, price))
    found = {(r.stock_symbol, r.date): tuple(r)[2:] for r in stores.symbol_return_history(spark, small).collect()}
    assert len(found) == sum(map(len, prices.values()))
    for symbol, days in prices.items():
        returns = [None] + [b / a - 1 for (_, a), (_, b) in zip(days, days[1:])]
        for i, (date, price) in enumerate(days):
            recent = [x for x in returns[max(0, i - 19) : i + 1] if x is not None]
            want = (price, returns[i], statistics.mean(p for _, p in days[max(0, i - 19) : i + 1]), statistics.stdev(recent) if len(recent) > 1 else None)
            for a, b in zip(found[symbol, date], want):
                assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
