"""Indicator values on small hand-built series, worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barlab.operators.indicators import Periods, series_indicators
from barlab.operators.smoothing import KernelSpec, apply_kernel, wilder_alpha
from barlab.plans.features import all_features
from barlab.schema import BAR_SCHEMA

DAY0 = dt.datetime(2024, 1, 1)


def bars(spark, rows, ticker="AAA"):
    """rows: (open, high, low, close, volume) on consecutive days."""
    data = [(ticker, DAY0 + dt.timedelta(days=i), *map(float, r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BAR_SCHEMA)


def column(df, name):
    return [r[name] for r in df.orderBy("date").select(name).collect()]


def approx(values, expected, places=4):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        elif isinstance(e, float) and math.isinf(e):
            assert v == e
        else:
            assert v is not None and round(v, places) == pytest.approx(e, abs=10 ** -places), (values, expected)


WORKED = [(10, 11, 9, 10, 100), (10, 13, 10, 12, 300), (12, 12, 8, 9, 50), (11, 14, 11, 13, 0), (13, 15, 10, 11, 100)]
SMALL = Periods(ema_span=3, smma_period=4, reversion_window=2, volume_period=2, adx_period=2, rsi_period=2, vwap_window=2)
ALL = [
    "ma_cross", "mean_reversion", "relative_volume", "plus_dm", "minus_dm", "true_range", "atr",
    "plus_di", "minus_di", "dx", "adx", "rsi", "htf_ema", "daily_vwap",
]


def test_worked_series(spark):
    out = series_indicators(bars(spark, WORKED), ALL, periods=SMALL)
    assert column(out, "ma_cross") == [-1, 1, -1, 1, 1]
    assert column(out, "mean_reversion") == [None, None, 1.0, -1.0, -1.0]
    approx(column(out, "relative_volume"), [0, 0, 0.2, 0, 4])
    approx(column(out, "plus_dm"), [0, 2, 0, 2, 0])
    approx(column(out, "minus_dm"), [0, 0, 2, 0, 0])
    approx(column(out, "true_range"), [None, 3, 4, 5, 5])
    approx(column(out, "atr"), [0, 3, 3.5, 4.25, 4.625])
    approx(column(out, "plus_di"), [None, 33.3333, 14.2857, 29.4118, 13.5135])
    approx(column(out, "minus_di"), [None, 0, 28.5714, 11.7647, 5.4054])
    approx(column(out, "dx"), [None, 100, 33.3333, 42.8571, 42.8571])
    approx(column(out, "adx"), [0, 100, 66.6667, 54.7619, 48.8095])
    approx(column(out, "rsi"), [0, 100, 25, 75, 45])
    approx(column(out, "htf_ema"), [10, 10.1905, 10.0771, 10.3555, 10.4169])
    approx(column(out, "daily_vwap"), [10, 11.25, 11.3810, 9.6667, 12])


def test_worked_series_trimmed(spark):
    out = all_features(bars(spark, WORKED), SMALL)
    assert out.count() == 3
    assert column(out, "mean_reversion") == [1.0, -1.0, -1.0]


@pytest.mark.parametrize("n, expected", [(14, 0), (15, 1)])
def test_warmup_removes_fourteen_rows(spark, n, expected):
    rows = [(10 + i, 11 + i, 9 + i, 10 + i, 100) for i in range(n)]
    assert all_features(bars(spark, rows)).count() == expected


def test_flat_bars(spark):
    out = all_features(bars(spark, [(5, 5, 5, 5, 100)] * 40))
    assert out.count() == 26
    assert set(column(out, "ma_cross")) == {-1}
    for name in ["mean_reversion", "adx", "atr", "rsi"]:
        assert set(column(out, name)) == {0.0}, name
    assert column(out, "relative_volume") == [0.0] * 20 + [1.0] * 6


def test_rising_bars(spark):
    rows = [(10 + i - 0.2, 10 + i + 0.5, 10 + i - 0.5, 10 + i, 100) for i in range(40)]
    out = all_features(bars(spark, rows))
    assert set(column(out, "ma_cross")) == {1}
    assert set(column(out, "mean_reversion")) == {-1.0}
    rsi, adx = column(out, "rsi"), column(out, "adx")
    assert rsi[0] == 0.0 and adx[0] == 0.0
    approx(rsi[1:], [100.0] * 25)
    approx(adx[1:], [100.0] * 25)


def test_relative_volume_after_zero_volumes(spark):
    rows = [(5, 5, 5, 5, 0)] * 20 + [(5, 5, 5, 5, 10)]
    out = series_indicators(bars(spark, rows), ["relative_volume"])
    assert column(out, "relative_volume") == [0.0] * 20 + [float("inf")]


def test_vwap_undefined_on_zero_volume(spark):
    out = series_indicators(bars(spark, [(5, 5, 5, 5, 0), (5, 6, 5, 6, 10)]), ["daily_vwap"])
    vwap = column(out, "daily_vwap")
    assert vwap[0] is None and vwap[1] == pytest.approx((6 + 5 + 6) / 3)


def test_smoother_weights_after_missing_values(spark):
    df = spark.createDataFrame(
        [("AAA", 0, i, x) for i, x in enumerate([None, 10.0, None, 20.0, 20.0])],
        "ticker string, _chunk long, date int, x double",
    ).coalesce(1)
    out = apply_kernel(df, KernelSpec(plain=(("y", "x", wilder_alpha(4)),)), ["ticker", "_chunk", "date"])
    approx([r["y"] for r in out.orderBy("date").collect()], [None, 10, 10, 13.0769, 14.8077])


def test_state_resets_between_tickers(spark):
    a = bars(spark, WORKED, "AAA")
    b = bars(spark, [(r[0] * 2, r[1] * 2, r[2] * 2, r[3] * 2, r[4]) for r in WORKED], "BBB")
    out = series_indicators(a.unionByName(b), ["rsi", "atr"], periods=SMALL)
    approx(column(out.where(F.col("ticker") == "AAA"), "rsi"), [0, 100, 25, 75, 45])
    approx(column(out.where(F.col("ticker") == "BBB"), "atr"), [0, 6, 7, 8.5, 9.25])
