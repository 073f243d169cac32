"""Text drops: what counts as a number or a date.  All rows are made up for the tests."""

import datetime

import pytest

from barlab.functions.columns import date_from_text, number_from_text
from barlab.operators.cleaning import clean_text_bars

COLUMNS = "seq long, file_name string, line_no int, ticker string, date string, open string, high string, low string, close string, volume string"


def test_a_trailing_newline_is_no_number(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), ("1.5e2",), ("",)], "x string")
    assert [r[0] for r in rows.select(number_from_text("x")).collect()] == [5.0, None, 150.0, None]


def test_dates_are_at_midnight_in_a_zone_that_skips_it(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.createDataFrame([("2017-10-15",)], "x string").select(date_from_text("x").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2017-10-15 00:00:00"


def test_a_bad_date_fails_even_on_an_invalid_bar(spark):
    good = (1, "f", 1, "AB", "2024-01-02", "1", "2", "1", "2", "10")
    invalid = (2, "f", 2, "AB", "2024-13-45", "9", "2", "1", "2", "10")
    assert clean_text_bars(spark.createDataFrame([good], COLUMNS)).select("date").first()[0] == datetime.datetime(2024, 1, 2)
    with pytest.raises(Exception, match="date is not YYYY-MM-DD"):
        clean_text_bars(spark.createDataFrame([good, invalid], COLUMNS)).collect()
