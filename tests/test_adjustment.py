"""Dividend adjustment and the download's layout, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlab.operators.adjustment import adjusted_bars
from barlab.sources.snapshot import read_download

NAN = float("nan")


def test_dividends_lower_earlier_prices(spark):
    """Worked by hand: 10 % paid in March, half in May; other dividends change nothing."""
    days = [(1, 5, 20.0, 5.0), (2, 1, 10.0, 0.0), (2, 9, NAN, NAN), (3, 1, 8.0, 1.0), (4, 1, 0.0, 0.0), (5, 1, None, 4.0), (5, 2, 6.0, 6.0 + 2), (6, 1, 7.0, None)]
    rows = [("AAA", dt.datetime(2024, m, d), c, c, c, c, 5.0, paid) for m, d, c, paid in days] + [("BBB", dt.datetime(2024, 1, 1), 3.0, 3.0, 3.0, 3.0, NAN, 1.0)]
    schema = "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume double, dividends double"
    found = {(r.ticker, r.date.month, r.date.day): r for r in adjusted_bars(spark.createDataFrame(rows, schema)).collect()}
    closes = {k: r.close for k, r in found.items()}
    expected = {(1, 5): 9.0, (2, 1): 4.5, (2, 9): None, (3, 1): 4.0, (4, 1): 0.0, (5, 1): None, (5, 2): 6.0, (6, 1): 7.0}
    assert closes == {("AAA", *k): v and pytest.approx(v) for k, v in expected.items()} | {("BBB", 1, 1): 3.0}
    assert found["BBB", 1, 1].volume is None and found["AAA", 3, 1].dividends == 1.0


def test_a_download_is_read_by_its_headings(spark, tmp_path):
    days = pa.array([dt.datetime(2024, 1, 2), dt.datetime(1969, 12, 31)], pa.timestamp("ns"))
    table = pa.table({"('Volume', 'x.B')": [1, None], "('Close', 'Y-WT')": [NAN, 2.5], "Date": days, "('Close', 'x.B')": [3.0, 4.0], "('Adj Close', 'x.B')": [9.0, 9.0]})
    pq.write_table(table, tmp_path / "download.parquet", version="2.6")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = read_download(spark, str(tmp_path / "download.parquet")).select("ticker", "date", "open", "close", "volume").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    new, old = dt.datetime(2024, 1, 2), dt.datetime(1969, 12, 31)
    assert set(map(tuple, found)) == {("x.B", new, None, 3.0, 1.0), ("x.B", old, None, 4.0, None), ("Y-WT", new, None, None, None), ("Y-WT", old, None, 2.5, None)}
