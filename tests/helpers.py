"""Small inputs built by the tests, and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os

from quotepanel.schemas import PRICE_LINE_SCHEMA


def data_root() -> str:
    """The folder that holds the data folders."""
    return os.environ["TEST_DATA_DIR"]


def line(line_id, ticker, date, close, volume=100, landed="2026-01-01 00:00:00", open_=None):
    """One landed price line (made up for the tests) of ``ticker``'s CSV file."""
    c = None if close is None else float(close)
    o = c if open_ is None else float(open_)
    return (line_id, f"data/{ticker}.csv", dt.datetime.fromisoformat(landed), date, o, c, c, c, volume)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, PRICE_LINE_SCHEMA)


def daily_closes(ticker, start, closes, first_id=0, volumes=None, landed="2026-01-01 00:00:00"):
    """Consecutive calendar days of made-up closes for one ticker."""
    d0 = dt.date.fromisoformat(start)
    out = []
    for i, c in enumerate(closes):
        vol = 100 + (i * 37) % 91 if volumes is None else volumes[i]
        out.append(line(first_id + i, ticker, (d0 + dt.timedelta(days=i)).isoformat(), c, vol, landed))
    return out


def close_enough(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(got, want, key, tol=1e-9):
    """Compare two lists of dicts by key, numbers within ``tol``."""
    g = {tuple(r[k] for k in key): r for r in got}
    w = {tuple(r[k] for k in key): r for r in want}
    assert g.keys() == w.keys(), (sorted(g.keys() - w.keys())[:5], sorted(w.keys() - g.keys())[:5])
    for k, row in w.items():
        for col, v in row.items():
            assert close_enough(g[k][col], v, tol), (k, col, g[k][col], v)
