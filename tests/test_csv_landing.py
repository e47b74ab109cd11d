"""Per-company CSV files read by header name, in file order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quotepanel.operators.panel import panel_from_lines, quarantine
from quotepanel.sources.csv_landing import read_price_csvs


def test_reordered_headers_bind_by_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "company-wise")
    os.makedirs(folder)
    # Made-up price files: one with its columns in another order, a repeated day, a bad price.
    with open(os.path.join(folder, "AAA.csv"), "w") as fh:
        fh.write("Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,0.5,1.5,100\n"
                 "2024-01-03,1.5,2,1,1.8,120\n2024-01-03,1.5,2,1,1.9,130\n")
    with open(os.path.join(folder, "BBB.csv"), "w") as fh:
        fh.write("Close,Volume,Date,Open,High,Low\n10,5,2024-01-02,9,11,8\nabc,6,2024-01-03,9,11,8\n")
    lines = read_price_csvs(spark, folder)
    assert lines.count() == 5
    panel = {(r.ticker, r.published_date): (r.close, r.volume)
             for r in panel_from_lines(lines, qualify=False).collect()}
    assert panel == {
        ("AAA", dt.date(2024, 1, 2)): (1.5, 100),
        ("AAA", dt.date(2024, 1, 3)): (1.9, 130),
        ("BBB", dt.date(2024, 1, 2)): (10.0, 5),
        ("BBB", dt.date(2024, 1, 3)): (None, 6),
    }


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_bad_lines_of_every_layout_are_kept_apart(spark, scratch_dir):
    # Made-up files with lower-case headers, two column orders and one bad date each.
    write(scratch_dir, "AAA.csv", "published_date,open,high,low,close,volume\n2024-01-02,1,2,0.5,1.5,100\nN/A,1,1,1,1,1\n")
    write(scratch_dir, "BBB.csv", "close,published_date,volume\n10,2024-01-02,5\n11,someday,6\n")
    lines = read_price_csvs(spark, scratch_dir)
    assert lines.select("line_id").distinct().count() == 4
    assert {r.ticker: r.published_date for r in quarantine(lines, qualify=False).collect()} == {"AAA": "N/A", "BBB": "someday"}
    panel = {r.ticker: (r.close, r.volume, r.open) for r in panel_from_lines(lines, qualify=False).collect()}
    assert panel == {"AAA": (1.5, 100, 1.0), "BBB": (10.0, 5, None)}


def test_a_file_without_dates_is_an_error(spark, scratch_dir):
    write(scratch_dir, "AAA.csv", "day,close\n2024-01-02,1.5\n")
    with pytest.raises(ValueError, match="published_date"):
        read_price_csvs(spark, scratch_dir)
