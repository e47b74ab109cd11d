"""All indicators of the feature table in one pass over the panel.

They equal the single indicators of :mod:`quotepanel.operators.indicators`,
which sum each row's window anew.  Here the rows of a partition, in order of
ticker and date, are taken in batches, and a window is summed for a whole batch
at once, adding the rows that lie one, two, three back.  A task holds one batch
and the few rows before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotepanel.operators.indicators import volume_name
from quotepanel.schemas import KEY, RETURN_LAGS, RSI_WINDOWS, VOLATILITY_WINDOWS, VOLUME_WINDOWS

#: Rows that an indicator looks back on: the longest window and the close before it.
LOOK_BACK = max(*RSI_WINDOWS, *VOLATILITY_WINDOWS, *VOLUME_WINDOWS, *RETURN_LAGS)
CORPORATE_ACTION_MOVE = 0.25

#: Values and whether each is known; the value of an unknown one means nothing.
Series = tuple[np.ndarray, np.ndarray]


def back(values: np.ndarray, k: int) -> np.ndarray:
    """The value ``k`` rows earlier, 0 or false where there is none."""
    out = np.zeros_like(values)
    out[k:] = values[:max(values.size - k, 0)]
    return out


def window_sum(values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the last ``n`` values, added from the oldest on."""
    total = np.zeros(values.size)
    for k in range(n - 1, -1, -1):
        total += back(values, k)
    return total


def window_deviation(values: np.ndarray, n: int) -> np.ndarray:
    """The sample deviation of the last ``n`` values, which keeps its digits where they lie far from 0."""
    mean, squares = np.zeros(values.size), np.zeros(values.size)
    for count, k in enumerate(range(n - 1, -1, -1), 1):
        off = back(values, k) - mean
        step = off / count
        mean += step
        squares += off * (off - step)
    return np.sqrt(squares / (n - 1))


def _series(column: pa.Array) -> Series:
    known = column.is_valid().to_numpy(zero_copy_only=False)
    return column.fill_null(0.0).to_numpy(zero_copy_only=False), known


def indicators_of(starts: np.ndarray, close: Series, volume: Series, return_caps: tuple) -> dict[str, Series]:
    """Every indicator of rows in order of ticker and date; ``starts`` marks each ticker's first."""
    at = np.arange(starts.size)
    first = np.maximum.accumulate(np.where(starts, at, 0))

    def complete(known: np.ndarray, n: int) -> np.ndarray:
        unknown = np.maximum.accumulate(np.where(known, -1, at))
        return at - np.maximum(unknown, first - 1) >= n

    (price, has_price), (traded, has_volume) = close, volume
    before = back(price, 1)
    has_both = has_price & back(has_price, 1) & ~starts
    follows = np.append(has_both[1:], False)
    rises = np.append(price[1:] > price[:-1], False)
    change = np.where(has_both, price - before, 0.0)
    has_return = has_both & (before != 0)
    move = np.where(has_return, price / np.where(has_return, before, 1.0) - 1.0, 0.0)
    lower, upper = return_caps
    capped = move if lower is None else np.where(move < lower, lower, move)
    capped = capped if upper is None else np.where(capped > upper, upper, capped)

    out = {"daily_return": (move, has_return), "today_direction": (price > before, has_both),
           "target_up": (rises, follows),
           "is_corporate_action": (has_return & (np.abs(move) > CORPORATE_ACTION_MOVE), np.ones(at.size, bool))}
    for n in RSI_WINDOWS:
        gains, moves = window_sum(np.maximum(change, 0.0), n), window_sum(np.abs(change), n)
        out[f"rsi_{n}"] = np.where(moves == 0, 50.0, 100.0 * (gains / np.where(moves == 0, 1.0, moves))), complete(has_both, n)
    for n in VOLUME_WINDOWS:
        mean = window_sum(traded, n) / n
        out[volume_name(n)] = traded / np.where(mean == 0, 1.0, mean), complete(has_volume, n) & (mean != 0)
    for k in RETURN_LAGS:
        out[f"return_lag_{k}"] = back(capped, k), back(has_return, k) & (at - first >= k)
    for n in VOLATILITY_WINDOWS:
        out[f"volatility_{n}"] = window_deviation(capped, n), complete(has_return, n)
    return out


def _starts(tickers: pa.Array) -> np.ndarray:
    """Which of the ordered ``tickers`` differ from the one before; null equals null."""
    one, next_one = tickers.slice(0, len(tickers) - 1), tickers.slice(1)
    other = pc.or_(pc.fill_null(pc.not_equal(one, next_one), False), pc.xor(one.is_null(), next_one.is_null()))
    return np.append(True, other.to_numpy(zero_copy_only=False))


def panel_indicators(panel: DataFrame, return_caps: tuple = (None, None)) -> DataFrame:
    """The features of every row of ``panel``, where only the returns are capped, with ``daily_return`` and the labels.

    ``return_caps`` are the lower and upper bounds of the returns behind the
    lags and the volatility; None bounds nothing.
    """
    kinds = {"today_direction": T.IntegerType(), "target_up": T.IntegerType(), "is_corporate_action": T.BooleanType()}
    names = ["daily_return", *kinds, *[f"rsi_{n}" for n in RSI_WINDOWS], *[volume_name(n) for n in VOLUME_WINDOWS],
             *[f"return_lag_{k}" for k in RETURN_LAGS], *[f"volatility_{n}" for n in VOLATILITY_WINDOWS]]
    schema = T.StructType([*[panel.schema[c] for c in KEY],
                           *[T.StructField(c, kinds.get(c, T.DoubleType())) for c in names]])
    types = {c: pa.int32() if kind == T.IntegerType() else pa.bool_() for c, kind in kinds.items()}

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, done = None, 0

        def finished(until: int) -> pa.RecordBatch:
            found = indicators_of(_starts(rows.column("ticker")), _series(rows.column("close")),
                                  _series(rows.column("volume")), return_caps)
            columns = [rows.column(c).slice(done, until - done) for c in KEY]
            for c in names:
                values, known = (pa.array(part[done:until]) for part in found[c])
                columns.append(pc.if_else(known, values, None).cast(types.get(c, pa.float64())))
            return pa.RecordBatch.from_arrays(columns, names=[*KEY, *names])

        for batch in batches:
            if batch.num_rows:
                rows = batch if rows is None else pa.concat_batches([rows, batch])
                # The last row waits for the next batch, which may hold the following day.
                yield finished(rows.num_rows - 1)
                kept = min(rows.num_rows, LOOK_BACK + 1)
                rows, done = rows.slice(rows.num_rows - kept), kept - 1
        if rows is not None:
            yield finished(rows.num_rows)

    ordered = panel.select(*KEY, F.col("close").cast("double").alias("close"), F.col("volume").cast("double").alias("volume"))
    return ordered.repartition("ticker").sortWithinPartitions(*KEY).mapInArrow(computed, schema)
