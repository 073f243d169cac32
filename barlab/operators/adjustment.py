"""Prices adjusted for dividends, so that a payout doesn't look like a fall in price.

Each dividend lowers all earlier prices of its ticker by its share of the last close
before it.  This is a running product from the ticker's last row back to its first.  To
keep a long ticker out of a single task, its rows are cut into months: each month gets the
last close before it and the product of all dividends after it from small tables with
one row per ticker and month, and its own running product goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions.columns import nan_to_null
from barlab.schema import KEY, PRICE_FIELDS, VALUE_FIELDS

MONTH = ["ticker", "_month"]


def adjusted_bars(bars: DataFrame) -> DataFrame:
    """One row per row of ``bars`` (unique on ticker and date), with past prices adjusted.

    ``bars`` has a column ``dividends``; a row pays one if it is above 0.  Its factor is
    ``1 - dividends / c``, where ``c`` is the unadjusted close of the ticker's latest earlier row with
    a close above 0; without such a row, or if the dividend is ``c`` or more, it changes nothing.
    Prices are multiplied by the factors of all later dividends.  Volume and dividends stay, and NaN
    becomes NULL.
    """
    rows = bars.select(*KEY, *[nan_to_null(c).alias(c) for c in [*VALUE_FIELDS, "dividends"]], F.trunc("date", "month").alias("_month"))
    traded = F.when(F.col("close") > 0, F.col("close"))
    up, down = (Window.partitionBy(*MONTH).orderBy(o) for o in ("date", F.desc("date")))
    months_up, months_down = (Window.partitionBy("ticker").orderBy(o) for o in ("_month", F.desc("_month")))

    def before(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    closes = rows.groupBy(*MONTH).agg(F.max_by("close", F.when(F.col("close") > 0, F.col("date"))).alias("_last"))
    closes = closes.select(*MONTH, F.last("_last", ignorenulls=True).over(before(months_up)).alias("_earlier_close"))
    last_close = F.coalesce(F.last(traded, ignorenulls=True).over(before(up)), "_earlier_close")
    pays = (F.col("dividends") > 0) & (F.col("dividends") < F.col("_close"))
    paid = rows.join(closes, MONTH).withColumn("_close", last_close)
    paid = paid.withColumn("_factor", F.when(pays, 1 - F.col("dividends") / F.col("_close")).otherwise(F.lit(1.0)))

    later = paid.groupBy(*MONTH).agg(F.product("_factor").alias("_product"))
    later = later.select(*MONTH, F.product("_product").over(before(months_down)).alias("_later"))
    factor = F.coalesce(F.product("_factor").over(before(down)), F.lit(1.0)) * F.coalesce("_later", F.lit(1.0))
    adjusted = paid.join(later, MONTH).withColumn("_all", factor)
    return adjusted.select(*KEY, *[(F.col(c) * F.col("_all")).alias(c) for c in PRICE_FIELDS], "volume", "dividends")
