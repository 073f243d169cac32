"""What each load must leave in the stored table, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barlab.operators.cleaning import clean_bars
from barlab.plans import loads
from barlab.plans.features import all_features
from barlab.schema import BAR_SCHEMA, FEATURE_SCHEMA, KEY, LANDED_SCHEMA
from barlab.session import run_folder, staged
from barlab.sources.price_table import check_constraints, conform_to_table
from barlab.sources.raw_snapshot import replace_snapshot
from barlab.sources.snapshot import long_to_wide
from tests.feeds import landed_feed
from tests.test_loads import new_table

DAYS = [dt.datetime(2024, 1, 1) + dt.timedelta(d) for d in range(20)]


def bar_rows(ticker):
    return [(ticker, day, 10.0, 11.0 + i % 3, 9.0, 10.0 + i % 2, 100.0 + i) for i, day in enumerate(DAYS)]


def keys(df):
    return {tuple(r) for r in df.select(*KEY).collect()}


def test_snapshot_and_text_loads_store_all_bars_after_the_warm_up(spark):
    bars = spark.createDataFrame(bar_rows("AAA") + bar_rows("BBB.B"), BAR_SCHEMA)
    expected = {(ticker, day) for ticker in ("AAA", "BBB.B") for day in DAYS[14:]}
    table = new_table(spark)
    assert keys(loads.snapshot_full_load(long_to_wide(bars.withColumn("dividends", F.lit(0.0))), table)) == expected == keys(table.read())
    text = bars.select(
        F.monotonically_increasing_id().alias("seq"), F.lit("drop.csv").alias("file_name"), F.lit(1).alias("line_no"),
        "ticker", F.date_format("date", "yyyy-MM-dd").alias("date"), *[F.col(c).cast("string").alias(c) for c in BAR_SCHEMA.names[2:]],
    )
    assert loads.text_full_load(text, table).count() == 0
    assert keys(loads.text_full_load(text, new_table(spark))) == expected


def test_an_incremental_refresh_adds_only_what_is_missing(spark):
    feed = staged(landed_feed(spark, days=45), "feed")
    table = new_table(spark)
    before = keys(loads.feed_full_load(feed.where("batch_id < 300"), table))
    added = keys(loads.incremental_refresh(feed, table, "2024-02-15", 1))
    whole = keys(loads.second_clean(all_features(clean_bars(feed))))
    assert added == whole - before and keys(table.read()) == whole | before
    assert loads.incremental_refresh(feed, table, "2024-02-15", 1).count() == 0


@pytest.mark.parametrize("load", [loads.rebuild_restated_tickers, lambda feed, table: loads.incremental_refresh(feed, table, "2024-02-15", 1)])
def test_bars_are_not_dealt_by_ticker_to_pick_a_few_tickers(spark, monkeypatch, load):
    """The tables are too large to broadcast here, the lists of their tickers are not."""
    feed, table = staged(landed_feed(spark, days=45), "feed"), new_table(spark)
    loads.feed_full_load(feed.where("batch_id < 300"), table)
    plans = []

    def clean(landed):
        plans.append(landed._jdf.queryExecution().executedPlan().toString())
        return clean_bars(landed)

    monkeypatch.setattr(loads, "clean_bars", clean)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "800b")
    try:
        load(feed, table)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


@pytest.mark.parametrize("volume, stored", [(100.0, 24), (0.0, None)])
def test_a_staged_build_stores_all_or_nothing(spark, volume, stored):
    """Without any volume there is no VWAP, which the stored table doesn't take."""
    rows = [(i, 1, dt.datetime(2024, 2, 1), *r[:6], volume) for i, r in enumerate(r for ticker in "ABCD" for r in bar_rows(ticker))]
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    table = new_table(spark)
    build = loads.staged_build(spark, landed, table, run_folder(spark, "build"))
    assert (build.raw.count(), build.cleaned.count(), build.features.count(), build.metrics.count()) == (80, 80, 24, 3)
    assert (build.stored is None) == (stored is None) == (build.rejected is not None)
    assert table.read().count() == (stored or 0)


def test_a_new_snapshot_replaces_the_one_before(spark):
    name, folder = f"raw_{uuid.uuid4().hex[:10]}", run_folder(spark, "raw")
    for ticker in ("AAA", "BBB"):
        found = replace_snapshot(spark.createDataFrame(bar_rows(ticker), BAR_SCHEMA), name, folder)
        assert keys(found) == {(ticker, day) for day in DAYS}
    assert keys(spark.table(name)) == {("BBB", day) for day in DAYS}


def test_values_at_the_edge_of_the_stored_types(spark):
    def row(ticker, value, volume=1.0):
        return (ticker, DAYS[0], value, 1.0, 1.0, 1.0, volume, 1, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)

    largest = 99999999.9999
    rows = [row("TIE", 0.00005), row("NEG", -0.00005), row("MAX", largest, 2.5), row("BIG", 1e8, 3.5), row("INF", float("inf")), row("NAN", float("nan"), 1e19), row("ELEVENCHARS", 1.0)]
    features = spark.createDataFrame(rows, FEATURE_SCHEMA)
    stored = {r.ticker: (r.open and float(r.open), r.volume) for r in conform_to_table(features).collect()}
    assert stored == {
        "TIE": (0.0001, 1), "NEG": (-0.0001, 1), "MAX": (largest, 2), "BIG": (None, 4), "INF": (None, 1), "NAN": (None, None), "ELEVENCHARS": (1.0, 1)
    }
    problems = {(r.ticker, r.column_name, r.problem) for r in check_constraints(features).collect()}
    assert problems == {
        ("BIG", "open", "out_of_range"), ("INF", "open", "out_of_range"), ("NAN", "open", "null"), ("NAN", "volume", "out_of_range"), ("ELEVENCHARS", "ticker", "too_long")
    }
