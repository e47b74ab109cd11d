"""Ticker lists, stored reports and small aggregates, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from helpers import daily_closes, line, lines_df
from quotepanel.functions.histogram import equal_width_histogram
from quotepanel.operators import evaluation, explore, models, panel
from quotepanel.sources import manifest


def text_of(folder: str) -> str:
    return "".join(part.read_text() for part in sorted(Path(folder).glob("part-*")))


def test_ticker_lists(spark, scratch_dir):
    paths = ["data/company-wise/AAA.csv", "data/company-wise/old/AAA.csv", "data/company-wise/B.csv.csv",
             "data/company-wise/C.CSV", "data/company-wise/D.csv.bak", "data/sector-wise/x/E.csv", None]
    tickers = manifest.manifest_tickers(spark.createDataFrame([(p,) for p in paths], "path string"))
    assert sorted(r.ticker for r in tickers.collect()) == ["AAA", "AAA", "B"]
    manifest.write_ticker_list(tickers, f"{scratch_dir}/list")
    assert sorted(text_of(f"{scratch_dir}/list").split()) == ["AAA", "AAA", "B"]
    lines = spark.createDataFrame([(1, " AAA\t"), (2, "aaa\r"), (3, "  "), (4, None), (5, "A B")], "line_no long, line string")
    assert [tuple(r) for r in manifest.clean_ticker_lines(lines).orderBy("line_no").collect()] == [(1, "AAA"), (2, "aaa"), (5, "A B")]


def test_stored_panel_is_sorted_and_counts_raw_lines(spark, scratch_dir):
    rows = daily_closes("BBB", "2025-01-01", [3, 2, 1]) + daily_closes("AAA", "2025-01-01", [5, 6], first_id=10)
    rows += [line(20, "AAA", "2025-01-02", 7), line(21, "AAA", "never", 8), line(22, "CCC", "never", 8)]
    counted = panel.panel_counted(lines_df(spark, rows), min_rows=4, keep_line_id=True)
    assert sorted((r.ticker, r.published_date.day, r.close, r.line_id) for r in counted.collect()) == [
        ("AAA", 1, 5.0, 10), ("AAA", 2, 7.0, 20)]
    panel.write_panel(panel.panel_from_lines(lines_df(spark, rows), qualify=False), f"{scratch_dir}/panel")
    parts = [spark.read.parquet(str(p)).collect() for p in sorted(Path(scratch_dir, "panel").glob("part-*"))]
    keys = [(r.ticker, r.published_date.day) for part in parts for r in part]
    assert keys == [("AAA", 1), ("AAA", 2), ("BBB", 1), ("BBB", 2), ("BBB", 3)]


def test_small_aggregates(spark):
    day = dt.date(2025, 1, 1)
    rows = [("A", day - dt.timedelta(1), 1, 1), ("A", day, 0, 1), ("B", day, 1, 1), ("B", day - dt.timedelta(2), None, 0)]
    features = spark.createDataFrame(rows, "ticker string, published_date date, target_up int, today_direction int")
    assert [tuple(r) for r in explore.class_balance(features).collect()] == [(0, 1, 1 / 3), (1, 2, 2 / 3)]
    assert [tuple(r) for r in explore.time_split_counts(features).collect()] == [("train", 2, 1), ("test", 2, 2)]
    guesses = models.momentum_baseline(features.where("ticker = 'A'")).orderBy("published_date").collect()
    assert [(r.target_up, r.predicted_up) for r in guesses] == [(1, 1), (0, 1)]
    accuracy = spark.createDataFrame([("m", "A", 0.5), ("m", "B", 0.75), ("n", "A", 1.0)], "model_version string, ticker string, accuracy double")
    spread = evaluation.accuracy_spread(accuracy).collect()
    assert [tuple(r) for r in spread] == [("m", 2, 0.625, 0.1767766952966369), ("n", 1, 1.0, None)]
    scored = spark.createDataFrame([("m", float(v), 1, int(v > 2)) for v in range(1, 7)],
                                   "model_version string, volatility_20 double, target_up int, predicted_up int")
    buckets = evaluation.accuracy_by_bucket(evaluation.volatility_buckets(scored)).collect()
    assert [tuple(r)[1:] for r in buckets] == [("low", 2, 0.0), ("medium", 2, 1.0), ("high", 2, 1.0)]
    bins = equal_width_histogram(accuracy, "accuracy", 2, ["model_version"]).orderBy("model_version", "bin").collect()
    assert [(r.model_version, r.bin_start, r.n) for r in bins] == [("m", 0.5, 1), ("m", 0.625, 1), ("n", 0.5, 0), ("n", 1.0, 1)]
