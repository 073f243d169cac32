"""A small landed feed with everything that makes refreshes hard; all of it is made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from barlab.schema import LANDED_SCHEMA

UTC = dt.timezone.utc


def landed_feed(spark, days: int = 60, seed: int = 4):
    """Bars of five tickers over ``days`` days, a delivery per day.

    Some bars come late, some keys come again with other values, some first rows are invalid
    or incomplete, some rows are copies, one ticker starts late and one has few bars.
    """
    rng = np.random.default_rng(seed)
    rows, seq = [], 0
    for day in range(days):
        landed = dt.datetime(2024, 1, 1, 18, tzinfo=UTC) + dt.timedelta(day)
        for number, ticker in enumerate(["AAA", "BBB", "CCC", "NEW", "FEW"]):
            if (ticker == "NEW" and day < 25) or (ticker == "FEW" and day % 9):
                continue
            behind = int(rng.integers(1, 12)) if rng.random() < 0.06 and ticker != "CCC" else 0
            for date in {day - behind, day} if behind else {day}:
                close = float(rng.uniform(10, 12)) + number
                low = close - 1 if rng.random() > 0.05 else close + 1
                volume = float(rng.integers(0, 500)) if rng.random() > 0.04 else float("nan")
                seq += 1
                row = (seq, day * 10, landed, ticker, dt.datetime(2024, 1, 1) + dt.timedelta(max(date, 0)), close, close + 1, low, close, volume)
                rows += [row, row] if rng.random() < 0.05 else [row]
    return spark.createDataFrame(rows, LANDED_SCHEMA)
