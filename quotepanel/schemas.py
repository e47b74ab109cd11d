"""Column names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["ticker", "published_date"]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
PANEL_COLUMNS = KEY + PRICE_COLUMNS

# The fourteen model features, in the order the models see them.
FEATURE_COLUMNS = [
    "return_lag_0",
    "return_lag_1",
    "return_lag_2",
    "return_lag_3",
    "return_lag_5",
    "rsi_7",
    "rsi_14",
    "rsi_20",
    "volatility_5",
    "volatility_10",
    "volatility_20",
    "relative_volume_5",
    "relative_volume_10",
    "relative_volume",
]

FEATURE_TABLE_COLUMNS = KEY + FEATURE_COLUMNS + ["is_corporate_action", "today_direction", "target_up"]

RETURN_LAGS = (0, 1, 2, 3, 5)
RSI_WINDOWS = (7, 14, 20)
VOLATILITY_WINDOWS = (5, 10, 20)
VOLUME_WINDOWS = (5, 10, 20)

# Landed price lines as they arrive from the per-company CSV files.
PRICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("published_date", T.StringType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
    ]
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("published_date", T.DateType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
    ]
)

# Order in which the model comparison reports its models.
MODEL_ORDER = ["majority", "momentum", "logistic", "forest"]
