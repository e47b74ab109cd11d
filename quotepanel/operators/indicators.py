"""Per-ticker window indicators over a panel.

Steps are panel rows, not calendar days: "previous" is the ticker's adjacent
earlier row however far back it lies, and gaps are never filled.  Every
indicator is a window partitioned by ticker and ordered by date, so all of
them share one shuffle and one sort.  A ticker's panel holds at most one row
per trading day, which bounds each window partition by the calendar however
large the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotepanel.functions.windows import by_ticker, trailing
from quotepanel.schemas import KEY, PRICE_COLUMNS, RETURN_LAGS, RSI_WINDOWS, VOLATILITY_WINDOWS, VOLUME_WINDOWS


def previous(col: str) -> Column:
    return F.lag(col).over(by_ticker())


def following(col: str) -> Column:
    return F.lead(col).over(by_ticker())


def daily_return_col(close: str = "close") -> Column:
    """``close / previous close - 1``; NULL on a first row, a NULL close or a zero previous close."""
    return F.try_divide(F.col(close), previous(close)) - F.lit(1.0)


def price_change_col(close: str = "close") -> Column:
    """``close - previous close``; NULL on a first row or a NULL close."""
    return F.col(close) - previous(close)


def today_direction_col(close: str = "close") -> Column:
    """1 if the close rose strictly against the previous row, else 0; NULL without both closes."""
    return (F.col(close) > previous(close)).cast("int")


def next_day_target_col(close: str = "close") -> Column:
    """1 if the next row closes strictly higher, else 0; NULL on the last row or a NULL close."""
    return (following(close) > F.col(close)).cast("int")


def complete(col: Column | str, n: int) -> Column:
    """True when all ``n`` values of the trailing frame are non-null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count(c).over(trailing(n)) == F.lit(n)


def rsi_col(change: str, n: int) -> Column:
    """Simple-average relative strength index over ``n`` price changes.

    ``100 * gains / (gains + losses)``, 50 when both are 0, NULL unless all
    ``n`` changes are known.
    """
    w = trailing(n)
    gains = F.sum(F.greatest(F.col(change), F.lit(0.0))).over(w)
    moves = F.sum(F.abs(F.col(change))).over(w)
    value = F.coalesce(F.lit(100.0) * F.try_divide(gains, moves), F.lit(50.0))
    return F.when(complete(change, n), value)


def volatility_col(ret: str, n: int) -> Column:
    """Sample deviation of the last ``n`` returns, NULL unless all are known."""
    return F.when(complete(ret, n), F.stddev_samp(ret).over(trailing(n)))


def relative_volume_col(volume: str, n: int) -> Column:
    """Volume over its trailing ``n``-row mean, today included; NULL for a zero mean."""
    mean = F.avg(F.col(volume).cast("double")).over(trailing(n))
    return F.when(complete(volume, n), F.try_divide(F.col(volume).cast("double"), mean))


def volume_name(n: int) -> str:
    return "relative_volume" if n == 20 else f"relative_volume_{n}"


def daily_returns(panel: DataFrame) -> DataFrame:
    return panel.select(*KEY, "close", daily_return_col().alias("daily_return"))


def with_daily_return(panel: DataFrame, name: str = "daily_return") -> DataFrame:
    return panel.withColumn(name, daily_return_col())


def return_lags(panel: DataFrame, lags: Sequence[int] = RETURN_LAGS, ret: str = "daily_return") -> DataFrame:
    """``return_lag_k``: the return ``k`` rows earlier in the same ticker."""
    df = panel if ret in panel.columns else with_daily_return(panel, ret)
    return df.select(*KEY, *[lag_col(ret, k).alias(f"return_lag_{k}") for k in lags])


def lag_col(ret: str, k: int) -> Column:
    return F.col(ret) if k == 0 else F.lag(ret, k).over(by_ticker())


def rsi(panel: DataFrame, windows: Sequence[int] = RSI_WINDOWS) -> DataFrame:
    df = panel.withColumn("_d", price_change_col())
    return df.select(*KEY, *[rsi_col("_d", n).alias(f"rsi_{n}") for n in windows])


def rolling_volatility(panel: DataFrame, windows: Sequence[int] = VOLATILITY_WINDOWS) -> DataFrame:
    df = with_daily_return(panel, "_r")
    return df.select(*KEY, *[volatility_col("_r", n).alias(f"volatility_{n}") for n in windows])


def relative_volume(panel: DataFrame, windows: Sequence[int] = VOLUME_WINDOWS) -> DataFrame:
    return panel.select(*KEY, *[relative_volume_col("volume", n).alias(volume_name(n)) for n in windows])


def today_direction(panel: DataFrame) -> DataFrame:
    return panel.select(*KEY, today_direction_col().alias("today_direction"))


def next_day_target(panel: DataFrame) -> DataFrame:
    return panel.select(*KEY, next_day_target_col().alias("target_up"))


def corporate_action_col(ret: str = "daily_return", threshold: float = 0.25) -> Column:
    """True when the absolute uncapped return exceeds ``threshold``; false for NULL."""
    return F.coalesce(F.abs(F.col(ret)) > F.lit(threshold), F.lit(False))


def corporate_action_flags(panel: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Mark suspected bonus or rights adjustment days, keeping every row."""
    df = with_daily_return(panel)
    return df.select(*KEY, "daily_return", corporate_action_col("daily_return", threshold).alias("is_corporate_action"))


def adjusted_panel(panel: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Prices as if suspected bonus and rights issues had always been in effect.

    Every price is multiplied by ``adjustment_factor``, the product of the
    close ratios of the ticker's later corporate-action days, so that the
    close runs through such a day without a jump.  A fall to zero or below is
    no issue and adjusts nothing.  Volume is unchanged.
    """
    ratio_ = F.when(corporate_action_col("_r", threshold) & (F.col("_r") > -1.0), F.col("_r") + 1.0).otherwise(1.0)
    # In descending order the later rows come first, so the product grows row by row.
    later = Window.partitionBy("ticker").orderBy(F.desc("published_date")).rowsBetween(Window.unboundedPreceding, -1)
    df = with_daily_return(panel, "_r").withColumn("_ratio", ratio_)
    df = df.withColumn("adjustment_factor", F.coalesce(F.product("_ratio").over(later), F.lit(1.0)))
    return df.select(*KEY, *[(F.col(c) * F.col("adjustment_factor")).alias(c) for c in PRICE_COLUMNS if c != "volume"],
                     "volume", "adjustment_factor")
