"""Whole rows per group by smallest or largest order, on both aggregate paths.

Rows are made up for the test: copies tied on the order column, a NULL value,
and a text column that forces the struct-valued path.
"""

from __future__ import annotations

from barlab.functions.columns import extreme_rows

ROWS = [
    ("a", 3, 1.0, "x"),
    ("a", 1, None, "y"),
    ("a", 1, None, "y"),
    ("a", 2, 5.0, "z"),
    ("b", 7, 2.5, "w"),
]
SCHEMA = "k string, seq long, v double, t string"


def picked(df):
    return sorted(tuple(r) for r in df.collect())


def test_fixed_width_columns_hash_aggregate(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).drop("t")
    first = extreme_rows(df, ["k"], "seq")
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()
    assert picked(first) == [("a", 1, None), ("b", 7, 2.5)]
    assert picked(extreme_rows(df, ["k"], "seq", largest=True)) == [("a", 3, 1.0), ("b", 7, 2.5)]


def test_text_columns_take_the_row_as_one_struct(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert picked(extreme_rows(df, ["k"], "seq")) == [("a", 1, None, "y"), ("b", 7, 2.5, "w")]
    assert picked(extreme_rows(df, ["k"], "seq", largest=True)) == [("a", 3, 1.0, "x"), ("b", 7, 2.5, "w")]
    assert extreme_rows(df, ["k"], "seq").columns == df.columns
