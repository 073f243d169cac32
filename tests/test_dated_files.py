"""Files with mixed date formats, and earlier prices, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from barlab.operators.lookup import latest_before
from barlab.sources.dated_files import read_mixed_dates

FILES = {
    "iso": (["2024-02-29", None, "2024-01-02"], "YYYY-MM-DD"),
    "day first": (["13/01/2024", "02/01/2024"], "DD/MM/YYYY"),
    "month first": (["01/02/2024", "01/31/2024"], "MM/DD/YYYY"),
    "either": (["01/02/2024", "03/04/2024"], "ambiguous"),
    "both": (["13/01/2024", "01/13/2024"], "none"),
    "no date": (["2024-02-30"], "none"),
    "sloppy": (["2024-1-2"], "none"),
    "trailing": (["2024-01-02\n"], "none"),
    "empty": ([None, None], "ambiguous"),
    None: (["31/12/2023"], "DD/MM/YYYY"),
}
READ = {"2024-02-29": (2024, 2, 29), "2024-01-02": (2024, 1, 2), "13/01/2024": (2024, 1, 13), "02/01/2024": (2024, 1, 2)}
READ |= {"01/02/2024": (2024, 1, 2), "01/31/2024": (2024, 1, 31), "31/12/2023": (2023, 12, 31)}


def test_each_file_is_read_in_the_format_that_fits_all_its_dates(spark):
    lines = [(file, text) for file, (dates, _) in FILES.items() for text in dates]
    rows = [(i, file, "AAA", text, *["1.5", "x", None, "2", "3"]) for i, (file, text) in enumerate(lines)]
    names = ["open", "high", "low", "close", "volume"]
    text = spark.createDataFrame(rows, "seq long, file_name string, ticker string, date string, " + ", ".join(f"{c} string" for c in names))
    for found in (read_mixed_dates(text, ["file_name"]), read_mixed_dates(text.orderBy(F.desc("seq")), ["file_name"])):
        by_seq = {r.seq: r for r in found.collect()}
        assert len(by_seq) == len(lines)
        for i, (file, written) in enumerate(lines):
            form = FILES[file][1]
            date = dt.datetime(*READ[written]) if form not in ("ambiguous", "none") and written else None
            assert (by_seq[i].date_format, by_seq[i].date, by_seq[i].open, by_seq[i].high) == (form, date, 1.5, None), lines[i]


def test_the_latest_earlier_row_is_found_across_months(spark):
    stored = [("A", dt.datetime(2023, 1, 5), 1.0), ("A", dt.datetime(2024, 3, 1), 2.0), ("A", dt.datetime(2024, 3, 9), None), ("b", dt.datetime(2024, 1, 1), 4.0)]
    asked = [("A", dt.datetime(2023, 1, 5)), ("A", dt.datetime(2024, 2, 1)), ("A", dt.datetime(2024, 3, 9)), ("A", dt.datetime(2024, 5, 1)), ("B", dt.datetime(2024, 5, 1))]
    rows = spark.createDataFrame(stored, "ticker string, date timestamp_ntz, close double")
    keys = spark.createDataFrame(asked * 2, "ticker string, date timestamp_ntz")
    by_ticker = defaultdict(list)
    for row in stored:
        by_ticker[row[0]].append(row)
    expected = {(t, d): max((r for r in by_ticker[t] if r[1] < d), key=lambda r: r[1], default=None) for t, d in asked}
    found = latest_before(keys, rows).collect()
    assert {(r.ticker, r.date): r.found and tuple(r.found) for r in found} == expected and len(found) == len(expected)
