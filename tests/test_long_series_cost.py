"""Long tickers don't make the cleaning of all the others run again."""

import datetime as dt
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import functions as F

from barlab import jobs
from barlab.operators.cleaning import clean_bars
from barlab.operators.folding import fold
from barlab.operators.series import Layout, series_parts
from barlab.plans.features import all_features, feed_layout
from barlab.schema import BAR_SCHEMA
from tests.feeds import landed_feed


def counted_bars(spark):
    """Made-up bars, one ticker of 400 rows and one of 50; the same behind a step that counts the short one's rows."""
    start = dt.datetime(2024, 1, 1)
    rows = [(t, start + dt.timedelta(hours=i), 9.0, 9.5, 8.5, 9.0 + i % 3, 5.0) for t, n in (("LONG", 400), ("SHORT", 50)) for i in range(n)]
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(sum(t == "SHORT" for t in batch.column("ticker").to_pylist()))
            yield batch

    table = spark.createDataFrame(rows, BAR_SCHEMA)
    return table, table.mapInArrow(count, table.schema), seen


def test_steps_that_only_long_tickers_need_leave_the_others_alone(spark):
    table, slow, seen = counted_bars(spark)
    layout = Layout(chunk_rows=100, halo_rows=30, counted=table.select("ticker"))
    short, long = series_parts(table, layout)
    assert {r.ticker for r in short.select("ticker").distinct().collect()} == {"SHORT"}
    assert {r.ticker for r in long.select("ticker").distinct().collect()} == {"LONG"}
    features = all_features(slow, layout=layout)
    assert features.where(F.col("ticker") == "SHORT").count() == 36
    assert seen.value <= 2 * 50


def test_a_fold_reads_short_tickers_no_more_often(spark):
    table, slow, seen = counted_bars(spark)

    def number(rows, state):
        first = state or 0
        places = pa.array(range(first + 1, first + rows.num_rows + 1), pa.int64())
        return pa.record_batch([rows.column("ticker"), places], ["ticker", "place"]), first + rows.num_rows

    layout = Layout(chunk_rows=100, halo_rows=30, counted=table.select("ticker"))
    numbered = fold(slow, number, "ticker STRING, place LONG", layout)
    assert {(r.ticker, r.last) for r in numbered.groupBy("ticker").agg(F.max("place").alias("last")).collect()} == {("LONG", 400), ("SHORT", 50)}
    assert seen.value <= 2 * 50


def test_signal_performance_looks_along_stored_feature_rows(spark, tmp_path):
    landed_feed(spark).write.parquet(f"{tmp_path}/landed_bars.parquet")
    result = jobs.signal_performance(spark, str(tmp_path))
    assert "MapInArrow" not in result._jdf.queryExecution().toString()
    bars = {signal: sum(r.bars for r in result.collect() if r.signal == signal) for signal in ("ma_cross", "mean_reversion")}
    assert bars["ma_cross"] == bars["mean_reversion"] > 0


def test_bars_of_short_tickers_are_sent_to_other_tasks_once(spark, tmp_path):
    landed_feed(spark).write.parquet(f"{tmp_path}/landed_bars.parquet")
    for job in (jobs.dx, jobs.all_features, jobs.features_as_of, jobs.signal_flips, jobs.conform_to_table):
        plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1, job.__name__


def test_features_are_the_same_wherever_bars_are_cleaned(spark):
    landed = landed_feed(spark)
    bars = clean_bars(landed)
    sizes = sorted(r["count"] for r in landed.groupBy("ticker").count().collect())
    assert sizes[-1] > 60
    for chunk_rows in (60, 1 << 20):
        layout = replace(feed_layout(landed), chunk_rows=chunk_rows, halo_rows=30)
        found, expected = (sorted(map(repr, all_features(bars, layout=x).collect())) for x in (layout, Layout(chunk_rows, 30)))
        assert found == expected and found
