"""Runnable jobs over a folder of landed tables.

Each job takes a session and the folder holding ``landed_bars``,
``text_bars``, ``wide_snapshot``, ``stored_prices`` and ``symbols`` (one
Parquet file or folder each) and returns a lazy DataFrame; nothing is
collected.  Jobs that write to the stored price table live in
``barlab.plans.loads`` and take the table as an argument.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import adjustment, cleaning, lookup
from barlab.operators.indicators import series_indicators
from barlab.operators.indicators import typical_price as add_typical_price
from barlab.operators.series import Layout, bars_by_length
from barlab.plans import analysis, backtest, loads, reports
from barlab.plans import features as feat
from barlab.schema import BAR_COLUMNS, KEY
from barlab.session import run_folder, staged
from barlab.sources import price_table, raw_snapshot, readers, snapshot

# Fixed parameters of the point-in-time, refresh and range jobs.
FEATURES_AS_OF = "2024-06-30 00:00:00"
HORIZON_AS_OF = "2025-12-31"
SCAN_START = "2024-01-01 00:00:00"
SCAN_END = "2025-01-01 00:00:00"
# As-of time and months of the loads whose ranges are listed: month ends, a leap day, midnight.
LOOKBACK_LOADS = [
    (dt.datetime(2024, 3, 31, 18), 1),
    (dt.datetime(2024, 2, 29, 23, 30), 12),
    (dt.datetime(2023, 5, 31), 3),
    (dt.datetime(2025, 12, 31, 18), 12),
]

# EMA spans and Wilder periods of the moving-average study.
SWEEP_FAST = [3, 5, 8, 13, 21]
SWEEP_SLOW = [34, 55, 89, 144]


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_landed_bars(spark, readers.table_path(folder, "landed_bars"))


def text(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_text_bars(spark, readers.table_path(folder, "text_bars"))


def wide(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_wide_snapshot(spark, readers.table_path(folder, "wide_snapshot"))


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_stored_prices(spark, readers.table_path(folder, "stored_prices"))


def symbols(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_symbols(spark, readers.table_path(folder, "symbols"))


def halted(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bars of a snapshot in long form whose instruments may be halted."""
    long_bars = spark.read.parquet(readers.table_path(folder, "halted_snapshot"))
    return cleaning.clean_snapshot(long_bars).select(*BAR_COLUMNS)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_bars(landed(spark, folder))


def feed_layout(spark: SparkSession, folder: str) -> Layout:
    return feat.feed_layout(landed(spark, folder))


def features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.all_features(cleaned(spark, folder), layout=feed_layout(spark, folder))


# Cleaning and audits of the landed feed.


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.null_audit(landed(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete(landed(spark, folder))


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_audit(landed(spark, folder))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_keep_first(landed(spark, folder))


def valid_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_bars(landed(spark, folder))


def sort_chronological(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sort_chronological(cleaned(spark, folder))


def quarantine_bad_bars(spark: SparkSession, folder: str) -> DataFrame:
    _, quarantine = loads.land_feed(landed(spark, folder), run_folder(spark, "landed-feed"))
    return quarantine


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.feed_quality_report(landed(spark, folder))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.ignored_corrections(landed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrivals(landed(spark, folder))


def text_bars_typed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.type_text_bars(text(spark, folder))


def clean_text_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_text_bars(text(spark, folder))


# Reports.


def ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticker_summary(cleaned(spark, folder))


def new_keys_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_keys_by_ticker(cleaned(spark, folder), stored(spark, folder))


def restated_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restated_keys(cleaned(spark, folder), stored(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.symbol_coverage(symbols(spark, folder), landed(spark, folder))


def vendor_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vendor_price_mismatch(
        cleaning.clean_text_bars(text(spark, folder)), cleaned(spark, folder)
    )


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    bars, layout = cleaned(spark, folder), feed_layout(spark, folder)
    counted = reduce(DataFrame.unionByName, bars_by_length(bars, layout))
    return reports.load_report(counted, feat.all_features(bars, layout=layout), stored(spark, folder))


def stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    raw = landed(spark, folder)
    bars, layout = cleaning.clean_bars(raw), feed_layout(spark, folder)
    counted = reduce(DataFrame.unionByName, bars_by_length(bars, layout))
    return reports.stage_metrics(raw, counted, feat.all_features(bars, layout=layout))


def backfill_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backfill_horizon(symbols(spark, folder), stored(spark, folder), HORIZON_AS_OF)


def lookback_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lookback_ranges(symbols(spark, folder), LOOKBACK_LOADS)


def snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches each tracked ticker's bars over its look-back range into a stored snapshot."""
    fetched = reports.bars_to_fetch(landed(spark, folder), backfill_horizon(spark, folder))
    return raw_snapshot.replace_snapshot(
        fetched, f"raw_snapshot_{uuid.uuid4().hex[:12]}", run_folder(spark, "raw-snapshot")
    )


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.missing_trading_days(staged(cleaned(spark, folder).select(*KEY), "bar-days"))


def scan_bars_range(spark: SparkSession, folder: str) -> DataFrame:
    return readers.scan_bars_range(
        landed(spark, folder), readers.tracked_tickers(symbols(spark, folder)), SCAN_START, SCAN_END
    )


# Wide snapshots.


def snapshot_to_long(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.snapshot_to_long(wide(spark, folder))


def clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_snapshot(snapshot.snapshot_to_long(wide(spark, folder)))


def long_to_wide_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    source = wide(spark, folder)
    return snapshot.write_snapshot(
        snapshot.snapshot_to_long(source), run_folder(spark, "wide-snapshot"), list(snapshot.snapshot_columns(source))
    )


# Features and screens.


def all_features(spark: SparkSession, folder: str) -> DataFrame:
    return features(spark, folder)


def features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return feat.features_as_of(cleaned(spark, folder), FEATURES_AS_OF, layout=feed_layout(spark, folder))


def latest_signals(spark: SparkSession, folder: str) -> DataFrame:
    return feat.latest_signals(features(spark, folder))


def signal_flips(spark: SparkSession, folder: str) -> DataFrame:
    return feat.signal_flips(cleaned(spark, folder), layout=feed_layout(spark, folder))


def trend_screen(spark: SparkSession, folder: str) -> DataFrame:
    return feat.trend_screen(feat.latest_signals(features(spark, folder)))


def oversold_screen(spark: SparkSession, folder: str) -> DataFrame:
    return feat.oversold_screen(features(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return feat.market_breadth(features(spark, folder))


def volume_spike_screen(spark: SparkSession, folder: str) -> DataFrame:
    return feat.volume_spike_screen(cleaned(spark, folder), layout=feed_layout(spark, folder))


def weekly_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.all_features(analysis.weekly_bars(cleaned(spark, folder)), layout=Layout(counted=landed(spark, folder).select("ticker")))


def signal_performance(spark: SparkSession, folder: str) -> DataFrame:
    rows = staged(features(spark, folder).select(*KEY, "close", "ma_cross", "mean_reversion"), "features")
    return analysis.signal_performance(rows)


def ma_cross_sweep(spark: SparkSession, folder: str) -> DataFrame:
    bars = staged(cleaned(spark, folder).select(*KEY, "close"), "closes")
    return backtest.ma_cross_sweep(bars, SWEEP_FAST, SWEEP_SLOW)


def batch_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.price_jumps(spark.read.parquet(readers.table_path(folder, "feature_batch")), stored(spark, folder))


def trailing_stop_trades(spark: SparkSession, folder: str) -> DataFrame:
    rows = staged(features(spark, folder).select(*KEY, "close", "atr", "ma_cross"), "features")
    return backtest.trailing_stop_trades(rows)


def full_pipeline_second_clean(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.rows_without_vwap(feat.all_features(halted(spark, folder)))


def adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    return adjustment.adjusted_bars(spark.read.parquet(readers.table_path(folder, "halted_snapshot")))


def trading_halts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.trading_halts(halted(spark, folder))


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    return price_table.conform_to_table(features(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return price_table.check_constraints(features(spark, folder))


# Single indicators and series primitives on the cleaned bars (no warm-up trim).


def _indicator(spark: SparkSession, folder: str, outputs: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or KEY
    return series_indicators(cleaned(spark, folder), outputs, keep=keep, layout=feed_layout(spark, folder)).select(
        *keep, *outputs
    )


def ma_cross(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["ma_cross"])


def mean_reversion(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["mean_reversion"])


def warmup_trim(spark: SparkSession, folder: str) -> DataFrame:
    out = series_indicators(cleaned(spark, folder), ["mean_reversion"], layout=feed_layout(spark, folder))
    return out.where(out["_rn"] > 14).select(*BAR_COLUMNS, "mean_reversion")


def relative_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["relative_volume"])


def true_range(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["true_range"])


def atr(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["atr"])


def directional_index(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["plus_di", "minus_di"])


def dx(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["dx"])


def adx(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["adx"])


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["rsi"])


def htf_ema(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["htf_ema"])


def daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["daily_vwap"])


def series_lag(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["prev_close"], keep=[*KEY, "close"])


def series_diff(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["close_change"])


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["close_mean_14"])


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["volume_sum_20"])


def ema(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["ema_5"])


def wilder_smooth(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["smma_14"])


def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["log_return"])


def typical_price(spark: SparkSession, folder: str) -> DataFrame:
    return add_typical_price(cleaned(spark, folder)).select(*KEY, "typical_price", "pv")


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["gain", "loss"])


def directional_movement(spark: SparkSession, folder: str) -> DataFrame:
    return _indicator(spark, folder, ["plus_dm", "minus_dm"])
