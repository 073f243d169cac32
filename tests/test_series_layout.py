"""The chunked series layout and the laws every indicator obeys."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlab import jobs
from barlab.operators.series import CHUNK, HALO, Layout, series_layout
from barlab.plans.features import all_features
from barlab.schema import BAR_SCHEMA, FEATURE_COLUMNS
from tests.frames import assert_same_rows


def long_series(spark, n=30_000, seed=7):
    """One long hourly series with flat runs and zero volumes, plus two short tickers."""
    rng = np.random.default_rng(seed)
    close = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
    close[5000:5400] = close[5000]  # a flat run
    spread = np.abs(rng.normal(0, 0.005, n)) * close
    volume = np.floor(rng.uniform(0, 1000, n))
    volume[12000:12030] = 0.0
    t0 = dt.datetime(2014, 1, 1)
    rows = []
    for i in range(n):
        c = float(close[i])
        rows.append(("HOT", t0 + dt.timedelta(hours=i), c, c + float(spread[i]), c - float(spread[i]), c, float(volume[i])))
    for name, k in (("AAA", 300), ("BBB", 40)):
        for i in range(k):
            c = 50.0 + (i % 7)
            rows.append((name, t0 + dt.timedelta(days=i), c, c + 1, c - 1, c, 100.0 + i))
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.fixture(scope="module")
def long_bars(spark):
    return long_series(spark).cache()


def test_long_ticker_is_split_into_chunks(long_bars):
    laid = series_layout(long_bars, Layout(chunk_rows=9000, halo_rows=7000))
    hot = laid.where(F.col("ticker") == "HOT")
    chunks = hot.select(CHUNK).distinct().count()
    assert chunks >= 3
    assert hot.where(~F.col(HALO)).count() == 30_000
    halo = hot.where(F.col(HALO))
    assert halo.count() >= 7000 * (chunks - 1)
    # Row numbers are global positions within the ticker, halo rows included.
    own = hot.where(~F.col(HALO)).select("_rn").agg(F.min("_rn"), F.max("_rn"), F.count_distinct("_rn")).first()
    assert tuple(own) == (1, 30_000, 30_000)
    assert laid.where(F.col("ticker") != "HOT").select(CHUNK).distinct().collect() == [(0,)]


def test_chunked_features_equal_unchunked(long_bars):
    whole = all_features(long_bars).toPandas()
    chunked = all_features(long_bars, layout=Layout(chunk_rows=9000, halo_rows=7000)).toPandas()
    assert_same_rows(chunked, whole, rel=1e-12, keys=["ticker", "date"])
    merged = chunked.merge(whole, on=["ticker", "date"], suffixes=("", "_w"))
    for name in ["ma_cross", "mean_reversion", "relative_volume", "daily_vwap"]:
        assert (merged[name].fillna(-9) == merged[f"{name}_w"].fillna(-9)).all(), name


@pytest.mark.parametrize("halo_rows", [30, 900])
def test_chunks_cut_inside_a_flat_run_change_nothing(spark, halo_rows):
    """A ticker suspended for longer than several chunks, then traded again."""
    rng = np.random.default_rng(3)
    close = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, 9000)))
    close[2500:7000] = close[2499]
    spread = np.where((np.arange(9000) >= 2500) & (np.arange(9000) < 7000), 0.0, 0.5)
    t0 = dt.datetime(2014, 1, 1)
    bars = spark.createDataFrame(
        [
            ("HALTED", t0 + dt.timedelta(hours=i), c, c + s, c - s, c, 100.0)
            for i, (c, s) in enumerate(zip(close.tolist(), spread.tolist()))
        ],
        BAR_SCHEMA,
    )
    whole = all_features(bars).toPandas()
    chunked = all_features(bars, layout=Layout(chunk_rows=1000, halo_rows=halo_rows)).toPandas()
    assert_same_rows(chunked.drop(columns="daily_vwap"), whole.drop(columns="daily_vwap"), rel=0.0, keys=["ticker", "date"])
    assert_same_rows(chunked, whole, rel=1e-12, keys=["ticker", "date"])


def test_results_do_not_depend_on_arrow_batch_size(spark, sf001):
    expected = jobs.all_features(spark, sf001).toPandas()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        actual = jobs.all_features(spark, sf001).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(actual, expected, rel=0.0, keys=["ticker", "date"])


def test_no_look_ahead(spark, sf001):
    cut = dt.datetime(2022, 6, 30)
    bars = jobs.cleaned(spark, sf001)
    early = all_features(bars.where(F.col("date") <= F.lit(cut))).toPandas()
    full = all_features(bars).where(F.col("date") <= F.lit(cut)).toPandas()
    assert_same_rows(early, full, rel=0.0, keys=["ticker", "date"])


def test_other_tickers_change_nothing(spark, sf001, long_bars):
    bars = jobs.cleaned(spark, sf001)
    alone = all_features(bars).toPandas()
    together = all_features(bars.unionByName(long_bars)).where(~F.col("ticker").isin("HOT", "AAA", "BBB")).toPandas()
    assert_same_rows(together[FEATURE_COLUMNS], alone[FEATURE_COLUMNS], rel=0.0, keys=["ticker", "date"])


def test_a_short_chunk_after_a_very_large_day_loses_no_history(spark):
    """Days of 10 to 45 rows in chunks of about 30; values are made up."""
    rng = np.random.default_rng(5)
    rows = []
    for day, n in enumerate([10, 45, 5, 30, 30, 30]):
        for i in range(n):
            c = float(rng.uniform(50, 60))
            rows.append(("HOT", dt.datetime(2024, 1, 1 + day, 0, i), c, c + 1, c - 1, c, float(rng.integers(1, 99))))
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    whole = all_features(bars).toPandas()
    assert_same_rows(all_features(bars, layout=Layout(chunk_rows=30, halo_rows=25)).toPandas(), whole, rel=1e-12, keys=["ticker", "date"])
