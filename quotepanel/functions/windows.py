"""Window specifications over a panel: one ticker, rows in date order."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def by_ticker(ticker: str = "ticker", date: str = "published_date") -> WindowSpec:
    """Rows of one ticker in date order.  Steps are rows, not calendar days."""
    return Window.partitionBy(ticker).orderBy(date)


def trailing(n: int, ticker: str = "ticker", date: str = "published_date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return by_ticker(ticker, date).rowsBetween(-(n - 1), 0)
