"""Technical indicators per ticker, without look-ahead.

Each value uses only its ticker's rows up to its own, in date order.  Rows,
not calendar days, count.  The work runs in three steps over the chunked
series layout (see ``barlab.operators.series``):

1. ``series_parts`` numbers each ticker's rows (``_rn``) and chunks long
   tickers;
2. Spark windows over ``(ticker, _chunk)`` compute lags, trailing frames and
   the inputs of the recursive smoothers, all JVM-side;
3. one ``mapInArrow`` pass runs the recursions (``barlab.operators.smoothing``).

A history may start later than row 1: ``start_row`` masks earlier rows out of
every indicator except the moving-average state and mean reversion.  The
feature job uses this to restart six indicators after the warm-up trim
without a second shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.operators.series import (
    CHUNK,
    HALO,
    RN,
    Layout,
    drop_halo,
    lag,
    series_parts,
    trailing,
)
from barlab.operators.smoothing import STATE, KernelSpec, apply_kernel, ema_alpha, wilder_alpha
from barlab.schema import BAR_COLUMNS, KEY


@dataclass(frozen=True)
class Periods:
    """Indicator parameters, with the project's defaults."""

    ema_span: int = 5
    smma_period: int = 89
    reversion_window: int = 14
    volume_period: int = 20
    adx_period: int = 14
    rsi_period: int = 14
    vwap_window: int = 20

    @property
    def htf_span(self) -> int:
        """Span of the long EMA: ten times the VWAP window."""
        return 10 * self.vwap_window


DEFAULTS = Periods()


def true_range(high: Column, low: Column, prev_close: Column) -> Column:
    """Largest of high - low, |high - prev close|, |low - prev close|; NULL without a previous close."""
    return F.when(
        prev_close.isNotNull(),
        F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)),
    )


def directional_movement(high: Column, low: Column, prev_high: Column, prev_low: Column) -> tuple[Column, Column]:
    """(+DM, -DM): the larger positive move, 0 for the other; ties and row 1 give 0."""
    up = high - prev_high
    down = prev_low - low
    plus = F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0))
    minus = F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0))
    return plus, minus


def gain_loss(close: Column, prev_close: Column) -> tuple[Column, Column]:
    """(gain, loss) of the change in close, both >= 0, both 0 on row 1."""
    d = close - prev_close
    return (
        F.when(d > 0, d).otherwise(F.lit(0.0)),
        F.when(d < 0, -d).otherwise(F.lit(0.0)),
    )


def typical_price(df: DataFrame) -> DataFrame:
    """``typical_price = (high + low + close) / 3`` and ``pv = typical_price * volume``."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    return df.withColumns({"typical_price": tp, "pv": tp * F.col("volume")})


def relative_volume(volume: Column, prev_mean: Column, rn: Column, period: int) -> Column:
    """Volume over the mean of the previous ``period`` volumes, to 1 place, ties to even.

    0 on the first ``period`` rows and for 0/0; +Infinity for positive/0.
    """
    ratio = F.rint((volume / prev_mean) * 10) / 10
    return (
        F.when(rn <= period, F.lit(0.0))
        .when(prev_mean > 0, ratio)
        .when(volume > 0, F.lit(float("inf")))
        .otherwise(F.lit(0.0))
    )


ALL_OUTPUTS = frozenset(
    {
        "prev_close",
        "close_change",
        "log_return",
        "close_mean_14",
        "volume_sum_20",
        "typical_price",
        "pv",
        "gain",
        "loss",
        "plus_dm",
        "minus_dm",
        "true_range",
        "mean_reversion",
        "relative_volume",
        "daily_vwap",
        "ema_5",
        "smma_14",
        "htf_ema",
        "ma_cross",
        "prev_ma_cross",
        "atr",
        "plus_di",
        "minus_di",
        "dx",
        "adx",
        "rsi",
    }
)
KERNEL_OUTPUTS = {
    "ema_5",
    "smma_14",
    "htf_ema",
    "ma_cross",
    "prev_ma_cross",
    "atr",
    "plus_di",
    "minus_di",
    "dx",
    "adx",
    "rsi",
}


def series_indicators(
    bars: DataFrame,
    outputs: list[str],
    *,
    start_row: int = 1,
    periods: Periods = DEFAULTS,
    layout: Layout | None = None,
    keep: list[str] | None = None,
    states: bool = False,
) -> DataFrame:
    """Bars with the requested indicator columns added.

    ``bars`` must be unique on ``(ticker, date)``.  Rows before ``start_row``
    of each ticker are left out of every indicator except ``ma_cross`` and
    ``mean_reversion``; on them, the others are meaningless.  The result
    carries ``_rn`` (the row's position within its ticker), ``keep`` (default:
    the bar columns) and ``outputs``.  With ``states`` it also has ``_state``, from which
    ``laid_out_indicators`` can go on later; each ticker's last row has one.
    """
    keep = list(keep or BAR_COLUMNS)
    parts = series_parts(bars.select(*dict.fromkeys([*KEY, *keep, *BAR_COLUMNS])), layout)
    return reduce(
        DataFrame.unionByName,
        [laid_out_indicators(p, outputs, start_row=start_row, periods=periods, keep=keep, states=states) for p in parts],
    )


def laid_out_indicators(
    laid: DataFrame,
    outputs: list[str],
    *,
    start_row: int = 1,
    periods: Periods = DEFAULTS,
    keep: list[str] | None = None,
    seeds: DataFrame | None = None,
    states: bool = False,
) -> DataFrame:
    """``series_indicators`` over rows that have their chunk, halo flag and position.

    ``seeds`` gives the states from which chunks go on, instead of searching for them.
    """
    wanted = set(outputs)
    unknown = wanted - ALL_OUTPUTS
    if unknown:
        raise ValueError(f"unknown indicators: {sorted(unknown)}")
    keep = list(keep or BAR_COLUMNS)
    p = periods
    rn = F.col(RN)
    in_hist = rn >= start_row
    first_hist = rn == start_row
    close, high, low, vol = F.col("close"), F.col("high"), F.col("low"), F.col("volume")

    def needs(*names: str) -> bool:
        return bool(wanted.intersection(names))

    cols: dict[str, Column] = {}
    pc, ph, pl = lag("close"), lag("high"), lag("low")
    if needs("prev_close"):
        cols["prev_close"] = pc
    if needs("close_change"):
        cols["close_change"] = close - pc
    if needs("log_return"):
        cols["log_return"] = F.log(close / pc)
    if needs("close_mean_14"):
        cols["close_mean_14"] = F.when(trailing(F.count(close), 14) == 14, trailing(F.avg(close), 14))
    if needs("volume_sum_20"):
        cols["volume_sum_20"] = trailing(F.sum(vol), 20)
    if needs("typical_price", "pv", "daily_vwap"):
        tp = (high + low + close) / 3
        cols["typical_price"] = tp
        cols["pv"] = tp * vol
    if needs("mean_reversion"):
        w = p.reversion_window
        cols["mean_reversion"] = F.when(rn > w, F.signum(lag("close", w) - close))
    if needs("relative_volume"):
        prev_mean = trailing(F.avg(vol), p.volume_period, include_current=False)
        cols["relative_volume"] = relative_volume(vol, prev_mean, rn - start_row + 1, p.volume_period)
    if needs("true_range", "atr", "plus_di", "minus_di", "dx", "adx"):
        cols["true_range"] = F.when(in_hist & ~first_hist, true_range(high, low, pc))
    if needs("plus_dm", "minus_dm", "atr", "plus_di", "minus_di", "dx", "adx"):
        plus, minus = directional_movement(high, low, ph, pl)
        cols["plus_dm"] = F.when(first_hist, F.lit(0.0)).when(in_hist, plus)
        cols["minus_dm"] = F.when(first_hist, F.lit(0.0)).when(in_hist, minus)
    if needs("gain", "loss", "rsi"):
        gain, loss = gain_loss(close, pc)
        cols["gain"] = F.when(first_hist, F.lit(0.0)).when(in_hist, gain)
        cols["loss"] = F.when(first_hist, F.lit(0.0)).when(in_hist, loss)
    if needs("htf_ema"):
        cols["_htf_close"] = F.when(in_hist, close)

    staged = laid.withColumns(cols) if cols else laid
    if needs("daily_vwap"):
        w = p.vwap_window
        masked_pv = F.when(in_hist, F.col("pv"))
        masked_vol = F.when(in_hist, vol)
        staged = staged.withColumn(
            "daily_vwap", F.try_divide(trailing(F.sum(masked_pv), w), trailing(F.sum(masked_vol), w))
        )

    kernel_wanted = wanted & KERNEL_OUTPUTS
    if kernel_wanted:
        plain = []
        if "ema_5" in kernel_wanted:
            plain.append(("ema_5", "close", ema_alpha(5)))
        if "smma_14" in kernel_wanted:
            plain.append(("smma_14", "close", wilder_alpha(14)))
        if "htf_ema" in kernel_wanted:
            plain.append(("htf_ema", "_htf_close", ema_alpha(p.htf_span)))
        spec = KernelSpec(
            plain=tuple(plain),
            ma=("close", ema_alpha(p.ema_span), wilder_alpha(p.smma_period)) if kernel_wanted & {"ma_cross", "prev_ma_cross"}
            else None,
            dmi=(wilder_alpha(p.adx_period), "true_range", "plus_dm", "minus_dm")
            if kernel_wanted & {"atr", "plus_di", "minus_di", "dx", "adx"}
            else None,
            rsi=(wilder_alpha(p.rsi_period), "gain", "loss") if "rsi" in kernel_wanted else None,
        )
        window_outputs = [c for c in staged.columns if c in wanted and c not in KERNEL_OUTPUTS]
        passthrough = list(dict.fromkeys(keep + [RN, HALO, CHUNK] + window_outputs))
        staged = apply_kernel(staged, spec, passthrough, seeds=seeds, states=states)

    result = drop_halo(staged)
    return result.select(*dict.fromkeys(keep + [RN] + list(outputs) + ([STATE] if states else [])))
