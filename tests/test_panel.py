"""Panel build: ticker tagging, strict dates, quarantine and last-line-wins."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from helpers import line, lines_df
from quotepanel.functions.text import date_status, parse_trade_date
from quotepanel.operators.panel import panel_counted, panel_from_lines, quarantine


def odd_lines():
    # Made-up lines: padded dates, repeats, a NULL close winning, bad dates.
    return [
        line(1, "AAA", "2024-01-02", 10),
        line(2, "AAA", " 2024-01-03 ", 11),
        line(3, "AAA", "2024-01-03", 12),
        line(4, "AAA", "2024-01-04", 13),
        line(5, "AAA", "2024-01-04", None),
        line(6, "AAA", "2021-02-30", 9),
        line(7, "AAA", "03/01/2024", 9),
        line(8, "AAA", "", 9),
        line(9, "AAA", None, 9),
        line(10, "BBB", "2024-01-02", float("nan")),
        line(11, "BBB", "2024-01-02", 5),
        line(12, "bbb", "2024-01-02", 6),
        line(0, "BBB", "2024-01-03", 7),
    ]


def brute_panel(rows):
    df = pd.DataFrame(rows, columns=["line_id", "file_path", "landed_at", "published_date",
                                     "open", "high", "low", "close", "volume"])
    df["ticker"] = df["file_path"].str.extract(r"([^/]*)$")[0].str.replace(r"\.csv$", "", regex=True)
    text = df["published_date"].str.strip()
    ok = text.str.fullmatch(r"\d{4}-\d{2}-\d{2}").fillna(False)
    parsed = pd.to_datetime(text.where(ok), format="%Y-%m-%d", errors="coerce")
    df = df[parsed.notna()].assign(published_date=parsed[parsed.notna()].dt.date)
    df = df.sort_values("line_id").groupby(["ticker", "published_date"]).tail(1)
    return {(r.ticker, r.published_date): (None if pd.isna(r.close) else r.close, r.line_id)
            for r in df.itertuples()}


def test_last_line_wins_and_dates_are_strict(spark):
    rows = odd_lines()
    got = panel_from_lines(lines_df(spark, rows), qualify=False, keep_line_id=True).collect()
    got = {(r.ticker, r.published_date): (r.close, r.line_id) for r in got}
    assert got == brute_panel(rows)
    assert got[("AAA", dt.date(2024, 1, 4))] == (None, 5)
    assert ("bbb", dt.date(2024, 1, 2)) in got


def test_quarantine_reasons(spark):
    got = quarantine(lines_df(spark, odd_lines()), qualify=False).collect()
    reasons = {r.line_id: r.reason for r in got}
    assert reasons == {6: "malformed_date", 7: "malformed_date", 8: "missing_date", 9: "missing_date"}


def test_summary_qualification_is_inclusive(spark):
    summary = spark.createDataFrame([("AAA", 3), ("BBB", 2)], "ticker string, n_rows long")
    got = panel_from_lines(lines_df(spark, odd_lines()), summary, min_rows=3).select("ticker").distinct()
    assert {r.ticker for r in got.collect()} == {"AAA"}


def test_counted_qualification_counts_raw_lines(spark):
    got = panel_counted(lines_df(spark, odd_lines()), min_rows=9).select("ticker").distinct().collect()
    assert {r.ticker for r in got} == {"AAA"}


def test_padded_and_plain_dates_read_alike(spark):
    texts = ["2024-01-02", " 2024-01-02\t", "2024-01-02\n", "24-01-02\n ", "2024-02-30", "02-01-2024", " \t", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", parse_trade_date("t").alias("day"), date_status("t").alias("status")).orderBy("i").collect()
    assert [str(r.day) for r in got] == ["2024-01-02"] * 3 + ["None"] * 6
    assert [r.status for r in got] == ["ok"] * 3 + ["malformed_date"] * 3 + ["missing_date"] * 3
