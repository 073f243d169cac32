"""The feature job and the signal screens built on it.

``all_features`` adds the eight published indicators in the project's fixed
order.  The order matters: the second indicator (mean reversion) needs 14
rows of history, so each ticker's first 14 rows are dropped in the middle,
and the later indicators start afresh on the remaining rows.  Rather than
running the indicators one after another, the job computes everything in one
pass over the chunked series, masking the first 14 rows out of the inputs of
the later indicators, and trims at the end.  The result equals the
step-by-step order value for value.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import extreme_rows
from barlab.operators.cleaning import clean_bars
from barlab.operators.indicators import DEFAULTS, Periods, series_indicators
from barlab.operators.series import RN, Layout
from barlab.schema import FEATURE_COLUMNS, INDICATORS
from barlab.sources.readers import timestamp_literal


def feed_layout(landed: DataFrame) -> Layout:
    """For bars cleaned from a landed feed.

    Long tickers are looked for in the feed, so the bars are cleaned only once, and the others are cleaned where
    they are smoothed.
    """
    return Layout(counted=landed.select("ticker"), by_ticker=clean_bars(landed, by_ticker=True))


def all_features(bars: DataFrame, periods: Periods = DEFAULTS, layout: Layout | None = None) -> DataFrame:
    """Bars plus ``ma_cross, mean_reversion, relative_volume, adx, atr, rsi,
    htf_ema, daily_vwap``; each ticker loses its first ``reversion_window`` rows.

    N clean rows in give ``max(N - 14, 0)`` rows out.  ``daily_vwap`` stays
    NULL where its volume sum is 0, and ``relative_volume`` may be +Infinity.
    """
    w = periods.reversion_window
    out = series_indicators(bars, INDICATORS, start_row=w + 1, periods=periods, layout=layout)
    return out.where(F.col(RN) > w).select(*FEATURE_COLUMNS)


def features_as_of(
    bars: DataFrame, as_of: str | dt.datetime, periods: Periods = DEFAULTS, layout: Layout | None = None
) -> DataFrame:
    """Point-in-time features from bars dated on or before ``as_of`` only.

    The date filter is applied before any indicator, so nothing later can leak
    into a seed or a window; it reaches the Parquet scan.
    """
    known = F.col("date") <= timestamp_literal(as_of)
    if layout and layout.by_ticker is not None:
        layout = replace(layout, by_ticker=layout.by_ticker.where(known))
    return all_features(bars.where(known), periods, layout)


def latest_per_ticker(df: DataFrame) -> DataFrame:
    """Each ticker's row with the greatest date (one aggregate, no window)."""
    return extreme_rows(df, ["ticker"], "date", largest=True)


def latest_signals(features: DataFrame) -> DataFrame:
    """Current signal board: each ticker's most recent feature row."""
    return latest_per_ticker(features).select(*FEATURE_COLUMNS)


def signal_flips(bars: DataFrame, periods: Periods = DEFAULTS, layout: Layout | None = None) -> DataFrame:
    """Feature rows whose ``ma_cross`` differs from the ticker's previous feature row.

    The previous state comes out of the same smoothing pass, so no second
    window or join is needed; a ticker's first feature row is never a flip.
    """
    w = periods.reversion_window
    out = series_indicators(bars, ["ma_cross", "prev_ma_cross"], periods=periods, layout=layout)
    return out.where(
        (F.col(RN) > w + 1) & (F.col("ma_cross") != F.col("prev_ma_cross"))
    ).select("ticker", "date", "close", "ma_cross", "prev_ma_cross")


def trend_screen(latest: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Tickers whose latest row has ``adx >= threshold`` and ``ma_cross = 1``."""
    return latest.where((F.col("adx") >= threshold) & (F.col("ma_cross") == 1)).select(
        "ticker", "date", "close", "adx", "atr", "rsi"
    )


def oversold_screen(features: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Feature rows with ``rsi < threshold`` and ``mean_reversion = 1``."""
    return features.where((F.col("rsi") < threshold) & (F.col("mean_reversion") == 1)).select(
        "ticker", "date", "close", "rsi", "mean_reversion"
    )


def market_breadth(features: DataFrame) -> DataFrame:
    """Per bar time: tickers, how many are in the up and the down state, and the up share."""
    agg = features.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(F.col("ma_cross") == 1).alias("bullish"),
        F.count_if(F.col("ma_cross") == -1).alias("bearish"),
    )
    return agg.select(
        "date",
        F.col("tickers").cast(T.LongType()),
        F.col("bullish").cast(T.LongType()),
        F.col("bearish").cast(T.LongType()),
        (F.col("bullish") / F.col("tickers")).cast(T.DoubleType()).alias("bullish_share"),
    )


def volume_spike_screen(
    bars: DataFrame, multiple: float = 2.0, periods: Periods = DEFAULTS, layout: Layout | None = None
) -> DataFrame:
    """Bars that traded at ``multiple`` times their usual volume or more.

    ``relative_volume``, ``rsi`` and ``daily_vwap`` are computed on all of a
    ticker's bars (no warm-up trim).
    """
    out = series_indicators(
        bars, ["relative_volume", "rsi", "daily_vwap"], periods=periods, layout=layout
    )
    return out.where(F.col("relative_volume") >= multiple).select(
        "ticker", "date", "relative_volume", "rsi", "daily_vwap"
    )
