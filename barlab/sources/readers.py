"""Readers for the landed tables, and the ranged scan of tracked tickers.

Each reader takes a path and selects the documented columns by name, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.schema import LANDED_COLUMNS, STORED_COLUMNS, TEXT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed_bars(spark: SparkSession, path: str) -> DataFrame:
    """Long bars as landed from the feed (uncleaned; copies and corrections included)."""
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def read_text_bars(spark: SparkSession, path: str) -> DataFrame:
    """Long bars from CSV drops, every value as text."""
    return spark.read.parquet(path).select(*TEXT_COLUMNS)


def read_stored_prices(spark: SparkSession, path: str) -> DataFrame:
    """Rows already in the stored price table."""
    return spark.read.parquet(path).select(*STORED_COLUMNS)


def read_symbols(spark: SparkSession, path: str) -> DataFrame:
    """The symbol list, with the ``tracked`` flag of the ticker list jobs load."""
    return spark.read.parquet(path)


def read_wide_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A wide snapshot: one row per date, ``field_code`` columns per ticker."""
    return spark.read.parquet(path)


def timestamp_literal(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal (bar times carry no zone)."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def tracked_tickers(symbols: DataFrame) -> DataFrame:
    """Distinct tickers of the tracked symbols, exact strings."""
    return symbols.where(F.col("tracked")).select("ticker").distinct()


def scan_bars_range(
    bars: DataFrame,
    tickers: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
) -> DataFrame:
    """Bars of the given tickers with ``start <= date < end``, rows unchanged.

    The ticker list is applied as a semi join, so a ticker listed twice does
    not double rows; the date bounds are pushed to the scan.
    """
    ranged = bars.where(
        (F.col("date") >= timestamp_literal(start)) & (F.col("date") < timestamp_literal(end))
    )
    return ranged.join(tickers.select("ticker"), "ticker", "left_semi").select(*bars.columns)
