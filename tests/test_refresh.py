"""Runs that go on from a saved state equal runs over the whole feed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barlab.operators.cleaning import clean_bars, first_arrivals, valid_bars
from barlab.operators.series import Layout
from barlab.plans import refresh
from barlab.plans.features import all_features
from barlab.schema import BAR_COLUMNS, KEY
from barlab.session import run_folder, staged
from barlab.streaming import live
from tests.feeds import landed_feed
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def feed(spark):
    return staged(landed_feed(spark), "feed")


def landed_on(feed, first, last):
    return feed.where((F.col("batch_id") >= first * 10) & (F.col("batch_id") < last * 10))


@pytest.mark.parametrize("chunk_rows", [1 << 20, 25])
def test_refreshes_add_what_a_whole_run_would(spark, feed, chunk_rows):
    layout = Layout(chunk_rows=chunk_rows, halo_rows=20)
    folders = [run_folder(spark, "run") for _ in range(5)]
    parts = [refresh.first_run(landed_on(feed, 0, 20), folders[0], layout)]
    for run, (start, end) in enumerate([(20, 21), (21, 21), (21, 55), (55, 60)], 1):
        parts.append(refresh.refresh(landed_on(feed, start, end), landed_on(feed, 0, start), folders[run - 1], folders[run], layout))
    assert parts[2].count() == 0
    seen = None
    for end, part in zip([20, 21, 21, 55, 60], parts):
        expected = all_features(clean_bars(landed_on(feed, 0, end)))
        new = expected if seen is None else expected.join(seen, KEY, "left_anti")
        assert_same_rows(part.toPandas(), new.select(*part.columns).toPandas(), keys=KEY)
        seen = expected.select(*KEY)


def test_bars_in_date_order_need_no_history(spark, feed):
    """A history that can't be read fails the run as soon as it is."""
    on_time = feed.where("ticker = 'CCC'")
    first, second = run_folder(spark, "run"), run_folder(spark, "run")
    refresh.first_run(landed_on(on_time, 0, 30), first)
    unreadable = feed.withColumn("ticker", F.raise_error(F.lit("the history was read")).cast("string"))
    assert refresh.refresh(landed_on(on_time, 30, 60), unreadable, first, second).count() > 20


def used_and_late(feed):
    """Kept bars by whether an earlier delivery held a later one of the same ticker, by a plain loop."""
    rows = valid_bars(first_arrivals(feed)).toPandas().sort_values(["landed_at", "date"])
    late, reached = [], {}
    for _, delivery in rows.groupby("landed_at"):
        late += [date < reached.get(ticker, date) for ticker, date in zip(delivery["ticker"], delivery["date"])]
        for ticker, date in zip(delivery["ticker"], delivery["date"]):
            reached[ticker] = max(date, reached.get(ticker, date))
    return rows[[not x for x in late]], rows[late]


@pytest.mark.parametrize("steps", [[60], [1, 2, 30, 60]])
def test_live_features_don_t_depend_on_the_number_of_deliveries_at_a_time(spark, feed, steps):
    source, folder = run_folder(spark, "deliveries"), run_folder(spark, "live")
    before = None
    for start, end in zip([0, *steps], steps):
        landed_on(feed, start, end).coalesce(1).write.mode("append").parquet(source)
        features, late = live.live_features(spark, source, folder)
        found = features.toPandas()
        if before is not None:
            kept = found.merge(before[KEY], on=KEY)
            assert_same_rows(kept, before, rel=0, keys=KEY)
        before = found
    used, behind = used_and_late(feed)
    assert len(behind) > 0
    expected = all_features(spark.createDataFrame(used[BAR_COLUMNS], features.select(*BAR_COLUMNS).schema))
    assert_same_rows(found, expected.toPandas(), keys=KEY)
    assert_same_rows(late.toPandas(), behind[BAR_COLUMNS], keys=KEY)


def test_a_replayed_batch_changes_nothing(spark, feed):
    folder = run_folder(spark, "live")
    live.publish_batch(landed_on(feed, 0, 30), 0, folder)
    tables = [os.path.join(folder, t) for t in ("features", "late", "decided")]
    for _ in range(2):
        live.publish_batch(landed_on(feed, 30, 60), 1, folder)
        counts = [spark.read.parquet(t).count() for t in tables]
        assert counts[0] + 14 * 4 <= counts[2] and counts == (counts if _ == 0 else first)
        first = counts
