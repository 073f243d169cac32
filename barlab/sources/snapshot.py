"""Wide snapshots: one row per date with a column per field and ticker.

A wide snapshot is what a watch-list download looks like: columns named
``field_code`` (``close_wyfmh_b``), where the code is the ticker lower-cased
with its dot written as ``_``.  The width follows the ticker list, so this
form is for watch lists, not for the whole market; the long form is the
canonical one.
"""

from __future__ import annotations

import ast

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import nan_to_null
from barlab.schema import VALUE_FIELDS

SNAPSHOT_FIELDS = VALUE_FIELDS + ["dividends"]
# Column headings of a reshaped download and the names used here.
STANDARD_NAMES = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Ticker": "ticker",
    "level_1": "ticker",
}


def ticker_from_code(code: str) -> str:
    """``wyfmh_b`` -> ``WYFMH.B``."""
    return code.upper().replace("_", ".")


def code_from_ticker(ticker: str) -> str:
    """``WYFMH.B`` -> ``wyfmh_b``."""
    return ticker.lower().replace(".", "_")


def snapshot_columns(wide: DataFrame) -> dict[str, dict[str, str]]:
    """Ticker -> field -> column name, parsed from the ``field_code`` names."""
    tickers: dict[str, dict[str, str]] = {}
    for name in wide.columns:
        if name == "date":
            continue
        field, sep, code = name.partition("_")
        if not sep or field not in SNAPSHOT_FIELDS or not code:
            raise ValueError(f"not a field_code column: {name!r}")
        tickers.setdefault(ticker_from_code(code), {})[field] = name
    return tickers


def snapshot_to_long(wide: DataFrame) -> DataFrame:
    """One row per date and ticker, even when all values are missing.

    Columns ``ticker, date, open, high, low, close, volume, dividends``; NaN
    becomes NULL.  A narrow projection per row; no shuffle.
    """
    return _one_row_per_ticker(wide, snapshot_columns(wide), F.col("date").cast(T.TimestampNTZType()))


def _one_row_per_ticker(wide: DataFrame, tickers: dict[str, dict[str, str]], date: Column) -> DataFrame:
    entries = []
    for ticker in sorted(tickers):
        fields = tickers[ticker]
        values = [
            nan_to_null(F.col(f"`{fields[f]}`").cast(T.DoubleType())).alias(f)
            if f in fields
            else F.lit(None).cast(T.DoubleType()).alias(f)
            for f in SNAPSHOT_FIELDS
        ]
        entries.append(F.struct(F.lit(ticker).alias("ticker"), *values))
    long = wide.select(date.alias("date"), F.inline(F.array(*entries)))
    return long.select("ticker", "date", *SNAPSHOT_FIELDS)


def heading_columns(columns: list[str]) -> dict[str, dict[str, str]]:
    """Ticker -> field -> column name, from headings such as ``('Close', 'WYFMH.B')``.

    Tickers stay as they are written.  Fields that bars don't have are left out.
    """
    tickers: dict[str, dict[str, str]] = {}
    for name in columns:
        if name.startswith("("):
            field, ticker = ast.literal_eval(name)
            fields = tickers.setdefault(ticker, {})
            if field.lower() in SNAPSHOT_FIELDS:
                fields[field.lower()] = name
    return tickers


def read_download(spark: SparkSession, path: str) -> DataFrame:
    """Long bars from the file that a download writes: a row per day, headings of two levels.

    The columns are those of ``snapshot_to_long``.  The day is in ``Date``, a timestamp without zone
    in nanoseconds, which Spark reads as a number; so no session time zone shifts it.
    """
    setting = "spark.sql.legacy.parquet.nanosAsLong"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        wide = spark.read.parquet(path)
    finally:
        spark.conf.set(setting, before)
    date = F.col("Date").cast(T.TimestampNTZType())
    if isinstance(wide.schema["Date"].dataType, T.LongType):
        date = F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, cast(`Date` div 1000 as decimal(24, 0)) / 1000000)")
    return _one_row_per_ticker(wide, heading_columns(wide.columns), date)


def normalize_columns(bars: DataFrame) -> DataFrame:
    """Download headings become standard names; other columns keep theirs.

    Headings are matched with their case, and those that are absent are ignored.
    """
    return bars.toDF(*[STANDARD_NAMES.get(c, c) for c in bars.columns])


def long_to_wide(
    long: DataFrame, fields: list[str] | None = None, tickers: list[str] | None = None
) -> DataFrame:
    """Back to one row per date with ``field_code`` columns per ticker.

    Missing bars are NULL.  The tickers become columns, so their names are needed
    before the plan is made; without ``tickers``, a job over ``long`` lists them.
    """
    fields = [f for f in (fields or SNAPSHOT_FIELDS) if f in long.columns]
    if tickers is None:
        tickers = [r["ticker"] for r in long.select("ticker").distinct().collect()]
    tickers = sorted(tickers)
    pivoted = long.groupBy("date").pivot("ticker", tickers).agg(*[F.first(f).alias(f) for f in fields])
    # By position: tickers may hold dots, which a name would have to quote.
    names = [f"{f}_{code_from_ticker(t)}" for t in tickers for f in fields]
    return pivoted.toDF("date", *names).select(*[f"`{n}`" for n in names], "date")


def write_snapshot(long: DataFrame, path: str, tickers: list[str] | None = None) -> DataFrame:
    """Writes long bars as a wide snapshot to the new folder ``path``; gives it as read back."""
    wide = long_to_wide(long, tickers=tickers)
    wide.write.parquet(path)
    return long.sparkSession.read.schema(wide.schema).parquet(path)
