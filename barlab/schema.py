"""Column names and schemas shared by every job.

A price bar is one row per ``(ticker, date)`` with open, high, low, close and
volume.  Feature rows add eight indicators.  The stored price table holds the
feature rows in fixed-point form with a primary key on ``(ticker, date)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["ticker", "date"]
PRICE_FIELDS = ["open", "high", "low", "close"]
VALUE_FIELDS = PRICE_FIELDS + ["volume"]
BAR_COLUMNS = KEY + VALUE_FIELDS

# Columns of the landed feed, in file order.
LANDED_COLUMNS = ["seq", "batch_id", "landed_at"] + BAR_COLUMNS
# Columns of the CSV drops, all values as text.
TEXT_COLUMNS = ["seq", "file_name", "line_no"] + BAR_COLUMNS

# The eight published indicators, in the order the feature job adds them.
INDICATORS = [
    "ma_cross",
    "mean_reversion",
    "relative_volume",
    "adx",
    "atr",
    "rsi",
    "htf_ema",
    "daily_vwap",
]
FEATURE_COLUMNS = BAR_COLUMNS + INDICATORS

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_FIELDS]
)

FEATURE_SCHEMA = T.StructType(
    list(BAR_SCHEMA.fields)
    + [T.StructField("ma_cross", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in INDICATORS[1:]]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + list(BAR_SCHEMA.fields)
)

# Stored table: fixed-point prices and indicators, whole-number volume.
TICKER_MAX_CHARS = 10
STORED_DECIMAL = T.DecimalType(12, 4)
# Largest magnitude a DECIMAL(12,4) column can hold is 99,999,999.9999.
STORED_DECIMAL_LIMIT = 1e8
DECIMAL_COLUMNS = PRICE_FIELDS + INDICATORS
STORED_COLUMNS = FEATURE_COLUMNS

STORED_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.TimestampNTZType(), False),
    ]
    + [T.StructField(c, STORED_DECIMAL, False) for c in PRICE_FIELDS]
    + [T.StructField("volume", T.LongType(), False)]
    + [T.StructField(c, STORED_DECIMAL, False) for c in INDICATORS]
)


def stored_type_name(field: T.StructField) -> str:
    """SQL type name of a stored column, e.g. ``DECIMAL(12,4)``."""
    return field.dataType.simpleString().upper()
