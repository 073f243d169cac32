"""Analyses of cleaned bars against plain row-by-row versions; all bars are made up here."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barlab.operators.indicators import series_indicators
from barlab.operators.series import Layout
from barlab.plans import analysis, reports
from barlab.plans.features import all_features
from barlab.schema import BAR_SCHEMA

START = dt.datetime(2024, 1, 1)  # a Monday


def bar(ticker, day, close=10.0, volume=5.0):
    return (ticker, START + dt.timedelta(days=day), close, close + 1, close - 1, close, volume)


def bars_of(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.mark.parametrize("layout", [None, Layout(chunk_rows=40, halo_rows=25)])
def test_halts(spark, layout):
    # 30 bars, 20 idle, 1 traded, 19 idle (too few), 1 traded, 45 idle up to the end
    traded = [True] * 30 + [False] * 20 + [True] + [False] * 19 + [True] + [False] * 45
    rows = [bar("AAA", i, 50 + 7 * math.sin(i), 5.0 * t) for i, t in enumerate(traded)]
    rows += [bar("BBB", i, 20.0 + i % 3, 0.0) for i in range(20)] + [bar("CCC", i, volume=0.0) for i in range(19)]
    bars = bars_of(spark, rows)
    rated = {(r.ticker, r.date): (r.rsi, r.adx) for r in series_indicators(bars, ["rsi", "adx"]).collect()}
    day = [START + dt.timedelta(days=i) for i in range(len(traded))]
    expected = {
        ("AAA", day[30], day[49], 20, day[50], *rated["AAA", day[49]]),
        ("AAA", day[71], day[115], 45, None, *rated["AAA", day[115]]),
        ("BBB", day[0], day[19], 20, None, *rated["BBB", day[19]]),
    }
    assert {tuple(r) for r in analysis.trading_halts(bars, layout=layout).collect()} == expected


def test_missing_days(spark):
    rows = [bar("AAA", d) for d in (0, 1, 2, 3, 4, 8, 9)] + [bar("BBB", d) for d in (1, 4, 9)]
    # an intraday ticker neither has gaps nor makes trading days
    rows += [bar("DAY", 5), ("DAY", START + dt.timedelta(days=6, seconds=10), 1.0, 1.0, 1.0, 1.0, 1.0)]
    found = {tuple(r) for r in analysis.missing_trading_days(bars_of(spark, rows)).collect()}
    day = [START + dt.timedelta(days=i) for i in range(10)]
    assert found == {("BBB", day[2], day[3], 2), ("BBB", day[8], day[8], 1)}


def test_weekly_bars(spark):
    rows = [bar("AAA", 6, 30.0, 1.0), bar("AAA", 0, 10.0, 2.0), bar("AAA", 3, 50.0, 4.0), bar("AAA", 7, 20.0, 8.0)]
    found = [tuple(r) for r in analysis.weekly_bars(bars_of(spark, rows)).orderBy("date").collect()]
    assert found == [
        ("AAA", START, 10.0, 51.0, 9.0, 30.0, 7.0),
        ("AAA", START + dt.timedelta(days=7), 20.0, 21.0, 19.0, 20.0, 8.0),
    ]


def test_signal_outcomes(spark):
    rows = [bar(t, i, 50 + k * math.sin(i * k)) for k, t in enumerate(("AAA", "BBB"), 2) for i in range(60)]
    features = all_features(bars_of(spark, rows + [bar("NEW", i) for i in range(18)])).cache()
    outcomes: dict = {}
    by_ticker: dict = {}
    for row in features.orderBy("ticker", "date").collect():
        by_ticker.setdefault(row.ticker, []).append(row)
    for series in by_ticker.values():
        for now, later in zip(series, series[5:]):
            for signal in ("ma_cross", "mean_reversion"):
                outcomes.setdefault((signal, int(now[signal])), []).append(math.log(later.close / now.close))
    for layout in (None, Layout(chunk_rows=30, halo_rows=25)):
        found = {(r.signal, r.state): r for r in analysis.signal_performance(features, layout=layout).collect()}
        assert found.keys() == outcomes.keys()
        for key, returns in outcomes.items():
            assert found[key].bars == len(returns)
            assert found[key].mean_return == pytest.approx(sum(returns) / len(returns))
            assert found[key].up_share == pytest.approx(sum(r > 0 for r in returns) / len(returns))


def test_rows_without_vwap(spark):
    # After the 14-row warm-up, the first two windows hold no volume.
    rows = [bar("AAA", i, volume=0.0 if 14 <= i < 16 else 3.0) for i in range(20)]
    found = analysis.rows_without_vwap(all_features(bars_of(spark, rows))).collect()
    assert [tuple(r) for r in found] == [("AAA", "no_vwap", 2)]


def test_lookback_ranges_clamp_to_month_ends(spark):
    symbols = spark.createDataFrame([(1, "AAA", True), (2, "BBB", False)], "symbol_id LONG, ticker STRING, tracked BOOLEAN")
    found = reports.lookback_ranges(symbols, [(dt.datetime(2024, 3, 31, 18), 1), (dt.datetime(2024, 2, 29, 23, 30), 12)])
    assert {(r.symbol_id, r.start_date, r.end_date) for r in found.collect()} == {
        (1, dt.date(2024, 2, 29), dt.date(2024, 3, 31)),
        (1, dt.date(2023, 2, 28), dt.date(2024, 2, 29)),
    }
