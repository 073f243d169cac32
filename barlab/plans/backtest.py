"""Backtests of the trading signals on feature rows."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.operators.folding import fold
from barlab.operators.series import Layout
from barlab.operators.smoothing import UNSEEN, ema_alpha, smooth, wilder_alpha

HELD_FIELDS = "ticker STRING, date TIMESTAMP_NTZ, close DOUBLE, entry_date TIMESTAMP_NTZ, stop DOUBLE, ended BOOLEAN"


def hold_with_trailing_stop(width: float):
    """A ``fold`` step that buys when ``ma_cross`` turns up and follows the close with a stop ``width`` ATR below.

    Gives the rows on which a position is held, the one that ends it included.  The state is the
    last ``ma_cross``, and the position's entry and stop if there is one.
    """

    def step(rows: pa.RecordBatch, state: tuple | None) -> tuple[pa.RecordBatch, tuple]:
        cross_before, entry, stop = state or (None, None, 0.0)
        dates = rows.column("date").cast(pa.int64()).to_pylist()
        columns = (rows.column(c).to_pylist() for c in ("ma_cross", "close", "atr"))
        held = []
        for i, (date, cross, close, atr) in enumerate(zip(dates, *columns)):
            if entry is not None:
                ended = close < stop
                stop = stop if ended else max(stop, close - width * atr)
                held.append((i, entry, stop, ended))
                entry = None if ended else entry
            elif cross == 1 and cross_before == -1:
                entry, stop = date, close - width * atr
                held.append((i, entry, stop, False))
            cross_before = cross
        at, entries, stops, ends = zip(*held) if held else ((), (), (), ())
        found = rows.select(["ticker", "date", "close"]).take(pa.array(at, pa.int64()))
        own = [pa.array(entries, pa.int64()).cast(pa.timestamp("us")), pa.array(stops, pa.float64()), pa.array(ends, pa.bool_())]
        return pa.record_batch([*found.columns, *own], [*found.schema.names, "entry_date", "stop", "ended"]), (cross_before, entry, stop)

    return step


def trailing_stop_trades(features: DataFrame, width: float = 3.0, layout: Layout | None = None) -> DataFrame:
    """One row per trade: bought when the moving-average state turns up, sold below a trailing stop.

    The stop lies ``width`` ATR below the highest such level since the entry; a close below it ends the trade on
    that row, which can't start another.  A trade open on a ticker's last row has no exit and no ``log_return``.
    ``bars`` counts the rows after the entry.
    """
    held = fold(features.select("ticker", "date", "close", "atr", "ma_cross"), hold_with_trailing_stop(width), HELD_FIELDS, layout)
    trades = held.groupBy("ticker", "entry_date").agg(
        F.min_by("close", "date").alias("entry_close"),
        F.max(F.when(F.col("ended"), F.col("date"))).alias("exit_date"),
        F.max(F.when(F.col("ended"), F.col("close"))).alias("exit_close"),
        F.max_by("stop", "date").alias("stop"),
        (F.count("*") - 1).alias("bars"),
    )
    result = trades.withColumn("log_return", F.log(F.col("exit_close") / F.col("entry_close")))
    return result.select("ticker", "entry_date", "entry_close", "exit_date", "exit_close", "stop", "bars", "log_return")


SWEEP_FIELDS = "ticker STRING, fast INT, slow INT, bars LONG, held_bars LONG, switches LONG, log_return DOUBLE"


def hold_while_up(fast: list[int], slow: list[int]):
    """A ``fold`` step that holds a ticker while its fast average is above the slow one, for all pairs at once.

    Gives one row per pair and call, to be added up.  The state is that of each average, each pair's
    last signal and the last close.
    """
    factors = [ema_alpha(n) for n in fast] + [wilder_alpha(n) for n in slow]
    pairs = list(product(range(len(fast)), range(len(fast), len(factors))))

    def step(rows: pa.RecordBatch, state: tuple | None) -> tuple[pa.RecordBatch, tuple]:
        close = rows.column("close").to_numpy()
        averages, last_up, last_close = state or ((UNSEEN,) * len(factors), None, math.nan)
        starts = np.zeros(len(close), bool)
        smoothed, averages = zip(*(smooth(close, a, starts, before) for a, before in zip(factors, averages)))
        moves = np.log(close / np.concatenate([[last_close], close[:-1]]))
        sums, ends = [], []
        for k, (i, j) in enumerate(pairs):
            up = smoothed[i] > smoothed[j]
            before = np.concatenate([[up[0] if last_up is None else last_up[k]], up[:-1]])
            held = before.copy()
            held[0] &= last_up is not None
            sums.append((len(close), int(held.sum()), int((up != before).sum()), float(moves[held].sum())))
            ends.append(bool(up[-1]))
        names = [(fast[i], slow[j - len(fast)]) for i, j in pairs]
        ticker = pa.array([rows.column("ticker")[0].as_py()] * len(pairs), pa.string())
        columns = [ticker, *(pa.array(c, pa.int32()) for c in zip(*names)), *(pa.array(c) for c in zip(*sums))]
        fields = [field.split()[0] for field in SWEEP_FIELDS.split(", ")]
        return pa.record_batch(columns, fields), (averages, tuple(ends), float(close[-1]))

    return step


def ma_cross_sweep(bars: DataFrame, fast: list[int], slow: list[int], layout: Layout | None = None) -> DataFrame:
    """What holding each ticker in its up state would have earned, for every pair of EMA span and Wilder period.

    A ticker is held from one bar to the next if its fast average is above its slow one on the first.
    ``held_bars`` counts the bars reached so, ``log_return`` adds up their returns, and ``switches`` counts the
    bars whose state differs from the one before.  No costs, no warm-up.
    """
    parts = fold(bars.select("ticker", "date", "close"), hold_while_up(fast, slow), SWEEP_FIELDS, layout)
    return parts.groupBy("ticker", "fast", "slow").agg(*[F.sum(c).alias(c) for c in ("bars", "held_bars", "switches", "log_return")])
