"""Analyses built on cleaned bars and their features.

Looks along a ticker's rows go through the chunked layout of
``barlab.operators.series``, so a very long ticker is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.operators.indicators import DEFAULTS, series_indicators
from barlab.operators.series import RN, Layout, drop_halo, lag, series_layout, trailing
from barlab.schema import BAR_COLUMNS, KEY
from barlab.session import staged


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar week with rows, dated at the week's Monday.

    First open, last close, highest high, lowest low and summed volume.
    """
    day = F.to_date("date")
    monday = F.date_sub(day, F.weekday(day)).cast(T.TimestampNTZType())
    return (
        bars.groupBy("ticker", monday.alias("_week"))
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .withColumnRenamed("_week", "date")
        .select(*BAR_COLUMNS)
    )


def signal_performance(features: DataFrame, horizon: int = 5, layout: Layout | None = None) -> DataFrame:
    """How prices moved over the ``horizon`` rows after each state of the two signals.

    Per ``signal`` (``ma_cross``, ``mean_reversion``) and ``state``: the rows that
    have a row ``horizon`` later, their mean log return up to it and the share that
    rose.  A row's outcome is computed at the later row, by looking back.
    """
    laid = series_layout(features.select(*KEY, "close", "ma_cross", "mean_reversion"), layout)
    moves = drop_halo(
        laid.withColumns({f"_{c}": lag(c, horizon) for c in ("close", "ma_cross", "mean_reversion")})
    ).where(F.col(RN) > horizon)
    signals = F.array(
        *[
            F.struct(F.lit(c).alias("signal"), F.col(f"_{c}").cast(T.IntegerType()).alias("state"))
            for c in ("ma_cross", "mean_reversion")
        ]
    )
    return (
        moves.select(
            F.inline(signals),
            F.log(F.col("close") / F.col("_close")).alias("_return"),
            (F.col("close") > F.col("_close")).cast(T.DoubleType()).alias("_up"),
        )
        .groupBy("signal", "state")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.avg("_return").alias("mean_return"),
            F.avg("_up").alias("up_share"),
        )
    )


def rows_without_vwap(features: DataFrame) -> DataFrame:
    """Per ticker, the feature rows that a load drops because no volume traded in the VWAP window."""
    return (
        features.where(F.col("daily_vwap").isNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("removed_rows"))
        .select("ticker", F.lit("no_vwap").alias("reason"), "removed_rows")
    )


def trading_halts(bars: DataFrame, min_bars: int = DEFAULTS.vwap_window, layout: Layout | None = None) -> DataFrame:
    """Unbroken runs of ``min_bars`` or more bars without volume, per ticker.

    ``first_date``, ``last_date`` and ``bars`` of the run, ``resumed_on`` (the next
    bar, NULL if there is none), and ``rsi`` and ``adx`` on the run's last bar.

    A run is noticed at its ``min_bars``-th bar and ends at the next bar with volume,
    both by looking back over ``min_bars`` rows; only these two rows of each halt
    are then matched.
    """
    rated = series_indicators(bars, ["rsi", "adx"], keep=[*KEY, "volume"], layout=layout)
    laid = series_layout(staged(rated.drop(RN), "rated-bars"), layout)
    idle = F.count_if(F.col("volume") == 0)
    seen = drop_halo(
        laid.withColumns(
            {
                "_idle": trailing(idle, min_bars),
                "_idle_before": trailing(idle, min_bars, include_current=False),
                "_volume_before": lag("volume", min_bars),
                "_first": lag("date", min_bars - 1),
                **{f"_last_{c}": lag(c) for c in ("date", "rsi", "adx")},
            }
        )
    )
    begins = (F.col("_idle") == min_bars) & (F.col("_volume_before").isNull() | (F.col("_volume_before") != 0))
    ends = (F.col("_idle_before") == min_bars) & (F.col("volume") != 0)
    edges = seen.where(begins | ends).withColumn("_begins", begins)

    def next_edge(c: str) -> Column:
        return F.lead(c).over(Window.partitionBy("ticker").orderBy("date"))

    halts = edges.select(
        "ticker",
        "_begins",
        F.col("_first").alias("first_date"),
        (F.col(RN) - min_bars + 1).alias("_from"),
        next_edge(RN).alias("_to"),
        next_edge("date").alias("resumed_on"),
        *[next_edge(f"_last_{c}").alias(f"_last_{c}") for c in ("date", "rsi", "adx")],
    ).where("_begins")
    # A halt that goes on to the ticker's last bar has no later row to end it.
    final = laid.groupBy("ticker").agg(
        F.max(RN).alias("_final_rn"), *[F.max_by(c, "date").alias(f"_final_{c}") for c in ("date", "rsi", "adx")]
    )
    open_ended = F.col("_to").isNull()

    def last(c: str) -> Column:
        return F.when(open_ended, F.col(f"_final_{c}")).otherwise(F.col(f"_last_{c}"))

    return halts.join(final, "ticker").select(
        "ticker",
        "first_date",
        last("date").alias("last_date"),
        (F.when(open_ended, F.col("_final_rn") + 1).otherwise(F.col("_to")) - F.col("_from")).alias("bars"),
        "resumed_on",
        last("rsi").alias("rsi"),
        last("adx").alias("adx"),
    )


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Stretches of trading days on which a daily ticker has no bar between its first and last.

    Daily tickers have all their bars at midnight; trading days are those on which
    any of them has a bar.  Per stretch: ``first_missing``, ``last_missing`` and
    ``missing_days``.
    """
    midnight = F.col("date") == F.to_date("date").cast(T.TimestampNTZType())
    intraday = bars.where(~midnight).select("ticker").distinct()
    daily = bars.select(*KEY).join(intraday, "ticker", "left_anti")
    # As long as the calendar, however many tickers there are.
    days = daily.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date")))
    by_ticker = Window.partitionBy("ticker").orderBy("_day")
    gaps = (
        daily.join(days, "date")
        .select("ticker", (F.lag("_day").over(by_ticker) + 1).alias("_first"), (F.col("_day") - 1).alias("_last"))
        .where("_first <= _last")
    )
    return (
        gaps.join(days.select(F.col("_day").alias("_first"), F.col("date").alias("first_missing")), "_first")
        .join(days.select(F.col("_day").alias("_last"), F.col("date").alias("last_missing")), "_last")
        .select(
            "ticker",
            "first_missing",
            "last_missing",
            (F.col("_last") - F.col("_first") + 1).cast(T.LongType()).alias("missing_days"),
        )
    )
