"""Step functions over chunked series, and the trailing stop, against plain loops."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest

from barlab.operators.folding import fold
from barlab.operators.series import Layout
from barlab.plans.backtest import ma_cross_sweep, trailing_stop_trades

CHUNKS = Layout(chunk_rows=60, halo_rows=20)


def rows(n=900, seed=2):
    """One long and one short ticker with made-up prices."""
    rng = np.random.default_rng(seed)
    out = []
    for ticker, count in (("HOT", n), ("AAA", 40)):
        close = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, count)))
        up = np.where(rng.random(count) < 0.1, -1, 1)
        out += [(ticker, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(close[i]), 1.5, int(up[i])) for i in range(count)]
    return out


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame(rows(), "ticker string, date timestamp_ntz, close double, atr double, ma_cross int").cache()


def highest_so_far():
    """A step that never forgets its start, so no guess from recent rows is right."""

    def step(batch, state):
        out, best = [], state or 0.0
        for close in batch.column("close").to_pylist():
            best = max(best, close)
            out.append(best)
        return pa.record_batch([batch.column("ticker"), batch.column("date"), pa.array(out)], ["ticker", "date", "best"]), best

    return step


@pytest.mark.parametrize("layout", [None, CHUNKS])
def test_a_step_that_never_forgets(features, layout):
    found = fold(features, highest_so_far(), "ticker string, date timestamp_ntz, best double", layout).collect()
    expected, best = {}, {}
    for ticker, date, close, *_ in rows():
        best[ticker] = max(best.get(ticker, 0.0), close)
        expected[ticker, date] = best[ticker]
    assert {(r.ticker, r.date): r.best for r in found} == expected
    assert len(found) == len(expected)


def plain_trades(of):
    trades, open_, before = [], None, None
    for ticker, date, close, atr, cross in of:
        if before is None or before[0] != ticker:
            open_, before = None, (ticker, None)
        if open_:
            open_["bars"] += 1
            if close < open_["stop"]:
                open_.update(exit_date=date, exit_close=close, log_return=math.log(close / open_["entry_close"]))
                open_ = None
            else:
                open_["stop"] = max(open_["stop"], close - 3 * atr)
        elif cross == 1 and before[1] == -1:
            open_ = {"ticker": ticker, "entry_date": date, "entry_close": close, "exit_date": None, "exit_close": None}
            open_ |= {"stop": close - 3 * atr, "bars": 0, "log_return": None}
            trades.append(open_)
        before = (ticker, cross)
    return trades


@pytest.mark.parametrize("layout", [None, CHUNKS])
def test_trades_equal_those_of_a_loop(features, layout):
    found = sorted((r.asDict() for r in trailing_stop_trades(features, layout=layout).collect()), key=lambda r: (r["ticker"], r["entry_date"]))
    expected = sorted(plain_trades(rows()), key=lambda r: (r["ticker"], r["entry_date"]))
    assert len(expected) > 20 and any(r["exit_date"] is None for r in expected)
    for got, want in zip(found, expected, strict=True):
        assert got == want | {"log_return": want["log_return"] and pytest.approx(want["log_return"])}


def average(values, a):
    out = values[:1]
    for value in values[1:]:
        out.append(out[-1] + a * (value - out[-1]))
    return out


@pytest.mark.parametrize("layout", [None, CHUNKS])
def test_a_sweep_equals_a_loop_per_pair(features, layout):
    found = {(r.ticker, r.fast, r.slow): r for r in ma_cross_sweep(features, [3, 8], [20, 34], layout).collect()}
    assert len(found) == 8
    for (ticker, fast, slow), row in found.items():
        close = [r[2] for r in rows() if r[0] == ticker]
        up = [x > y for x, y in zip(average(close, 2 / (fast + 1)), average(close, 1 / slow))]
        earned = math.fsum(math.log(y / x) for x, y, held in zip(close, close[1:], up) if held)
        assert (row.bars, row.held_bars, row.switches) == (len(close), sum(up[:-1]), sum(x != y for x, y in zip(up, up[1:])))
        assert row.log_return == pytest.approx(earned)
