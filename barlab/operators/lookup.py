"""Looking up the latest earlier row of the same ticker (an as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.schema import KEY


def latest_before(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Each distinct ``ticker, date`` of ``keys`` with ``found``: the ticker's row of ``rows`` with the greatest earlier date.

    ``rows`` must be unique on ``(ticker, date)``; ``found`` is a struct of its columns, or NULL.
    Both sides meet month by month, so a ticker with a long history is spread over tasks.  What the months
    before have to offer comes from a small table with one row per ticker and month.
    """
    month = F.trunc("date", "month").alias("_month")
    found = F.struct(*rows.columns)
    asked = keys.select(*KEY).distinct().select(*KEY, month, F.lit(None).cast(rows.select(found).schema[0].dataType).alias("_row"))
    both = asked.unionByName(rows.select(*KEY, month, found.alias("_row")))
    months = both.groupBy("ticker", "_month").agg(F.max_by("_row", F.when(F.col("_row").isNotNull(), F.col("date"))).alias("_last"))
    earlier = Window.partitionBy("ticker").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("ticker", "_month", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # On equal dates the asked key comes first, so a row of its own date isn't found.
    order = Window.partitionBy("ticker", "_month").orderBy("date", F.col("_row").isNotNull())
    within = F.last("_row", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    met = both.join(months, ["ticker", "_month"]).withColumn("found", F.coalesce(within, "_before"))
    return met.where("_row is null").select(*KEY, "found")


def price_jumps(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Every row of ``batch`` with its ticker's latest earlier stored price, to spot splits and wrong units.

    Columns ``seq, ticker, date, close, stored_date, stored_close, jump``, where ``jump`` is
    ``close / stored_close``.  The last three are NULL without an earlier stored row, and ``jump``
    also where the stored close is 0.  Tickers compare exactly.
    """
    prices = latest_before(batch, stored.select(*KEY, "close"))
    found = prices.select(*KEY, F.col("found.date").alias("stored_date"), F.col("found.close").alias("stored_close"))
    jump = F.try_divide(F.col("close").cast("double"), F.col("stored_close").cast("double"))
    return batch.select("seq", *KEY, "close").join(found, KEY, "left").select("seq", *KEY, "close", "stored_date", "stored_close", jump.alias("jump"))
