"""Window indicators and the feature table against per-ticker pandas loops."""

from __future__ import annotations

import numpy as np
import pandas as pd

from helpers import daily_closes, lines_df, same_rows
from quotepanel.operators import indicators as ind
from quotepanel.operators.features import build_features, collect_caps, feature_caps
from quotepanel.operators.panel import panel_from_lines
from quotepanel.operators.rolling import panel_indicators


def sample_panel(spark):
    rng = np.random.default_rng(7)
    a = list(np.round(100 * np.cumprod(1 + rng.normal(0, 0.02, 60)), 2))
    a[30] = a[29]            # an unchanged close
    a[40] = None             # a missing close
    b = list(np.round(50 * np.cumprod(1 + rng.normal(0, 0.03, 45)), 2))
    b[10] = b[9] * 1.6       # a jump beyond 25%
    rows = daily_closes("AAA", "2024-01-01", a) + daily_closes("BBB", "2024-02-01", b, first_id=1000)
    rows += daily_closes("CCC", "2024-01-01", [5.0, 5.0, 5.0], first_id=2000, volumes=[0, 0, 0])
    return panel_from_lines(lines_df(spark, rows), qualify=False)


def brute(panel_pd: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in panel_pd.sort_values(["ticker", "published_date"]).groupby("ticker"):
        g = g.copy()
        prev = g["close"].shift(1)
        g["daily_return"] = np.where(prev == 0, np.nan, g["close"] / prev - 1)
        d = g["close"] - prev
        g["today_direction"] = np.where(prev.isna() | g["close"].isna(), np.nan, (g["close"] > prev).astype(float))
        nxt = g["close"].shift(-1)
        g["target_up"] = np.where(nxt.isna() | g["close"].isna(), np.nan, (nxt > g["close"]).astype(float))
        for n in (7, 14, 20):
            full = d.rolling(n).count() == n
            gains = d.clip(lower=0).rolling(n, min_periods=1).sum()
            moves = d.abs().rolling(n, min_periods=1).sum()
            val = np.where(moves == 0, 50.0, 100 * gains / moves.replace(0, np.nan))
            g[f"rsi_{n}"] = np.where(full, val, np.nan)
        for n in (5, 10, 20):
            r = g["daily_return"]
            g[f"volatility_{n}"] = np.where(r.rolling(n).count() == n, r.rolling(n, min_periods=1).std(ddof=1), np.nan)
            v = g["volume"].astype(float)
            mean = v.rolling(n, min_periods=1).mean()
            g[f"rv_{n}"] = np.where((v.rolling(n).count() == n) & (mean != 0), v / mean.replace(0, np.nan), np.nan)
        out.append(g)
    return pd.concat(out)


def records(df, cols):
    return [{c: (None if isinstance(v, float) and np.isnan(v) else v) for c, v in r.items()}
            for r in df[cols].to_dict("records")]


def test_indicators_match_pandas(spark):
    panel = sample_panel(spark)
    want = brute(panel.toPandas())
    key = ["ticker", "published_date"]

    got = ind.daily_returns(panel).toPandas()
    same_rows(records(got, key + ["daily_return"]), records(want, key + ["daily_return"]), key)
    got = ind.rsi(panel).toPandas()
    cols = ["rsi_7", "rsi_14", "rsi_20"]
    same_rows(records(got, key + cols), records(want, key + cols), key)
    got = ind.rolling_volatility(panel).toPandas()
    cols = ["volatility_5", "volatility_10", "volatility_20"]
    same_rows(records(got, key + cols), records(want, key + cols), key, tol=1e-7)
    got = ind.relative_volume(panel).toPandas()
    got = got.rename(columns={"relative_volume_5": "rv_5", "relative_volume_10": "rv_10", "relative_volume": "rv_20"})
    cols = ["rv_5", "rv_10", "rv_20"]
    same_rows(records(got, key + cols), records(want, key + cols), key)
    got = ind.next_day_target(panel).toPandas()
    same_rows(records(got, key + ["target_up"]), records(want, key + ["target_up"]), key)
    got = ind.today_direction(panel).toPandas()
    same_rows(records(got, key + ["today_direction"]), records(want, key + ["today_direction"]), key)


def test_corporate_action_flags_keep_every_row(spark):
    panel = sample_panel(spark)
    flags = ind.corporate_action_flags(panel)
    assert flags.count() == panel.count()
    # The jump and the fall back from it both move by more than 25%.
    assert [r.ticker for r in flags.where("is_corporate_action").collect()] == ["BBB", "BBB"]


def test_features_are_capped_and_complete(spark):
    panel = sample_panel(spark)
    caps = collect_caps(feature_caps(panel, "2024-03-01"))
    feats = build_features(panel, "2024-03-01").toPandas()
    assert not feats.drop(columns=["target_up"]).isna().any().any()
    lo, hi = caps["daily_return"]
    assert feats["return_lag_0"].between(lo, hi).all()
    assert (feats["volatility_20"] <= caps["volatility_20"][1]).all()
    want = brute(panel.toPandas())
    fitted = want[pd.to_datetime(want["published_date"]) < "2024-03-01"]["daily_return"].dropna()
    assert abs(lo - fitted.quantile(0.005)) < 1e-12 and abs(hi - fitted.quantile(0.995)) < 1e-12


def test_feature_table_reads_stored_windows(spark):
    feats = build_features(sample_panel(spark), "2024-06-01")
    plan = feats._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan and "FileScan parquet" in plan


def test_indicators_in_one_pass_equal_the_single_ones(spark):
    panel, key = sample_panel(spark).checkpoint(), ["ticker", "published_date"]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # windows reach over several batches
    try:
        every = panel_indicators(panel).checkpoint()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for single in (ind.corporate_action_flags(panel), ind.rsi(panel), ind.rolling_volatility(panel), ind.return_lags(panel),
                   ind.relative_volume(panel), ind.today_direction(panel), ind.next_day_target(panel)):
        columns = single.columns
        want, got = ([r.asDict() for r in df.select(*columns).collect()] for df in (single, every))
        assert len(got) == len(want) == panel.count()
        same_rows(got, want, key)


def test_feature_table_sums_no_window_row_by_row(spark):
    plan = panel_indicators(sample_panel(spark))._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan
