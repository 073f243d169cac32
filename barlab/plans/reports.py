"""Operational reports on the feed, the stored table and the symbol list.

Each report is a short chain of aggregations and equi-joins; joins go through
Spark's planner, so AQE picks broadcast or shuffle from runtime sizes and
splits skewed keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import to_stored_decimal, to_stored_volume, utc_calendar_date
from barlab.functions.dates import (
    FIRST_LOAD_MONTHS,
    REPEAT_LOAD_MONTHS,
    date_literal,
    lookback_range,
    months_before,
)
from barlab.schema import FEATURE_COLUMNS, KEY, PRICE_FIELDS, VALUE_FIELDS

# A bar is late when it lands more than this many calendar days after its date.
LATE_AFTER_DAYS = 3


def late_arrivals(landed: DataFrame, lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivery batch: rows, rows that landed more than ``lag_days`` late, longest delay.

    The delay is the UTC calendar date of ``landed_at`` minus the calendar date
    of the bar.
    """
    delay = F.datediff(utc_calendar_date("landed_at"), F.to_date("date"))
    return (
        landed.select("batch_id", delay.alias("delay_days"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("delay_days") > lag_days).alias("late_rows"),
            F.max("delay_days").cast(T.IntegerType()).alias("max_delay_days"),
        )
        .select("batch_id", F.col("row_count").cast(T.LongType()), F.col("late_rows").cast(T.LongType()), "max_delay_days")
    )


def ticker_summary(bars: DataFrame) -> DataFrame:
    """Per ticker: bars, first and last date, lowest low, highest high, total volume."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.sum("volume").alias("total_volume"),
    )


def new_keys_by_ticker(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ticker: cleaned bars whose key is not stored yet, and their date span."""
    new = bars.select(*KEY).join(stored.select(*KEY), KEY, "left_anti")
    return new.groupBy("ticker").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("new_keys"),
        F.min("date").alias("first_new_date"),
        F.max("date").alias("last_new_date"),
    )


def restated_keys(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose prices or volume no longer match the cleaned feed.

    A stored price differs when it is not the feed price rounded half away
    from zero to 4 places; a stored volume differs when it is not the feed
    volume rounded half to even.
    """
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in VALUE_FIELDS])
    joined = bars.join(s, KEY)
    differs = F.lit(False)
    for c in PRICE_FIELDS:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(to_stored_decimal(c))
    differs = differs | ~F.col("s_volume").eqNullSafe(to_stored_volume("volume"))
    return joined.where(differs).select(
        *KEY,
        F.col("s_close").alias("stored_close"),
        F.col("close").alias("feed_close"),
        F.col("s_volume").alias("stored_volume"),
        F.col("volume").alias("feed_volume"),
    )


def symbol_coverage(symbols: DataFrame, landed: DataFrame) -> DataFrame:
    """Every ticker string of the symbol list or the feed, matched exactly.

    ``in_symbols``; ``tracked`` (any of its symbol rows tracked, NULL when not
    listed); ``landed_rows`` (0 when it has no bars).
    """
    listed = symbols.groupBy("ticker").agg(F.bool_or("tracked").alias("tracked"))
    fed = landed.groupBy("ticker").agg(F.count(F.lit(1)).alias("landed_rows"))
    both = listed.withColumn("_listed", F.lit(True)).join(fed, "ticker", "full_outer")
    return both.select(
        "ticker",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_symbols"),
        "tracked",
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast(T.LongType()).alias("landed_rows"),
    )


def vendor_price_mismatch(text_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Keys in both cleaned sources, one row per field whose values differ."""
    t = text_bars.select(*KEY, *[F.col(c).alias(f"t_{c}") for c in VALUE_FIELDS])
    joined = feed_bars.join(t, KEY)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col(c).alias("feed_value"), F.col(f"t_{c}").alias("text_value"))
            for c in VALUE_FIELDS
        ]
    )
    exploded = joined.select(*KEY, F.explode(pairs).alias("p"))
    return exploded.where(F.col("p.feed_value") != F.col("p.text_value")).select(
        *KEY, "p.field", "p.feed_value", "p.text_value"
    )


def load_report(bars: DataFrame, features: DataFrame, stored: DataFrame, warmup_rows: int = 14) -> DataFrame:
    """Per ticker, where its cleaned bars go in a feed load.

    ``warmup`` (trimmed by the feature job), ``incomplete`` (feature rows with a
    NULL value, dropped before loading), ``already_stored`` and ``new_rows``;
    they add up to ``clean_rows``.
    """
    clean = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("clean_rows"))
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    stored_keys = stored.select(*KEY).withColumn("_stored", F.lit(True))
    tagged = features.select(*KEY, complete.alias("_complete")).join(stored_keys, KEY, "left")
    per = tagged.groupBy("ticker").agg(
        F.count_if(~F.col("_complete")).alias("incomplete"),
        F.count_if(F.col("_complete") & F.col("_stored").isNotNull()).alias("already_stored"),
        F.count_if(F.col("_complete") & F.col("_stored").isNull()).alias("new_rows"),
    )
    out = clean.join(per, "ticker", "left")
    return out.select(
        "ticker",
        F.col("clean_rows").cast(T.LongType()),
        F.least(F.col("clean_rows"), F.lit(warmup_rows)).cast(T.LongType()).alias("warmup"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c) for c in ["incomplete", "already_stored", "new_rows"]],
    )


def stage_counts(stage: str, df: DataFrame) -> DataFrame:
    """``stage, row_count, tickers`` of one dataset (exact distinct count)."""
    return df.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("row_count"),
        F.count_distinct("ticker").cast(T.LongType()).alias("tickers"),
    ).select(F.lit(stage).alias("stage"), "row_count", "tickers")


def stage_metrics(raw: DataFrame, cleaned: DataFrame, features: DataFrame) -> DataFrame:
    """Row and ticker counts of the raw, cleaned and feature stages."""
    return (
        stage_counts("raw", raw)
        .unionByName(stage_counts("cleaned", cleaned))
        .unionByName(stage_counts("features", features))
    )


def backfill_horizon(symbols: DataFrame, stored: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per tracked symbol: months to fetch (12 if nothing is stored for its ticker, else 1)
    and the resulting ``[start_date, end_date]``, ``end_date = as_of``."""
    seen = stored.select("ticker").distinct().withColumn("_seen", F.lit(True))
    tracked = symbols.where(F.col("tracked")).select("symbol_id", "ticker")
    months = F.when(F.col("_seen").isNotNull(), F.lit(REPEAT_LOAD_MONTHS)).otherwise(F.lit(FIRST_LOAD_MONTHS))
    end = date_literal(as_of)
    return (
        tracked.join(seen, "ticker", "left")
        .withColumn("months", months.cast(T.IntegerType()))
        .select(
            "symbol_id",
            "ticker",
            "months",
            months_before(end, F.col("months")).alias("start_date"),
            end.alias("end_date"),
        )
    )


def lookback_ranges(symbols: DataFrame, loads: list[tuple[dt.datetime, int]]) -> DataFrame:
    """Per tracked symbol and load (an as-of time and a number of months), the days it fetches.

    ``start_date`` is included, ``end_date``, the calendar day of the as-of time, is not.
    """
    ranges = []
    for as_of, months in loads:
        start, end = lookback_range(as_of.date(), months)
        ranges.append(
            F.struct(
                F.lit(as_of.isoformat(" ")).cast(T.TimestampNTZType()).alias("as_of"),
                F.lit(months).alias("months"),
                start.alias("start_date"),
                end.alias("end_date"),
            )
        )
    return symbols.where(F.col("tracked")).select("symbol_id", "ticker", F.inline(F.array(*ranges)))


def bars_to_fetch(landed: DataFrame, horizon: DataFrame) -> DataFrame:
    """Landed rows, unchanged, whose ticker and date lie in a range of ``backfill_horizon``."""
    ranges = horizon.select("ticker", "start_date", "end_date").distinct()
    earliest = ranges.agg(F.min("start_date").alias("start"), F.max("end_date").alias("end")).first()
    near = landed.where((F.col("date") >= F.lit(earliest["start"])) & (F.col("date") < F.lit(earliest["end"])))
    return (
        near.join(ranges, "ticker")
        .where((F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("end_date")))
        .select(*landed.columns)
    )
