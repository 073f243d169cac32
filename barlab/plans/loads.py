"""Whole jobs that end in the stored price table.

Every load runs the same tail: the second clean (feature rows with any
missing value are dropped, which removes rows whose VWAP is undefined), then
``PriceTable.insert_if_absent``, which converts, checks every constraint and
appends only unseen keys, all or nothing.

The feature job first counts rows per ticker to plan its chunks.  The feed load
counts them in the feed itself and cleans most bars where their features are
computed.  In the other loads, cleaned bars are written once under the session's
checkpoint folder, read back before the features are computed, and removed after
the load.  Reading the written bars keeps that count from recomputing the
cleaning, and a lost executor later in the job costs a re-read, not a re-clean.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.dates import lookback_range
from barlab.operators.cleaning import clean_bars, clean_snapshot, clean_text_bars, classify_landed, expand_copies
from barlab.plans.features import all_features, feed_layout
from barlab.plans.reports import restated_keys, stage_metrics
from barlab.schema import BAR_COLUMNS
from barlab.session import work_folder
from barlab.sources.price_table import LoadRejected, PriceTable
from barlab.sources.snapshot import snapshot_to_long


QUARANTINE_COLUMNS = ["seq", "batch_id", "ticker", "date", "reason"]


def second_clean(features: DataFrame) -> DataFrame:
    """Feature rows with no missing value in any column."""
    return features.na.drop("any")


def load_features(features: DataFrame, table: PriceTable) -> DataFrame:
    """Second clean, then insert the rows whose key is not stored; returns them."""
    return table.insert_if_absent(second_clean(features)).appended


def load_bars(bars: DataFrame, table: PriceTable) -> DataFrame:
    """Features of cleaned ``bars`` into ``table``; returns the appended rows."""
    spark = bars.sparkSession
    with work_folder(spark, "cleaned-bars") as folder:
        bars.write.parquet(folder)
        return load_features(all_features(spark.read.schema(bars.schema).parquet(folder)), table)


def feed_full_load(landed: DataFrame, table: PriceTable) -> DataFrame:
    """Landed feed -> cleaned bars -> features -> new keys appended to ``table``."""
    return load_features(all_features(clean_bars(landed), layout=feed_layout(landed)), table)


def snapshot_bars(wide: DataFrame) -> DataFrame:
    """Cleaned long bars of a wide snapshot (extra fields dropped after cleaning)."""
    return clean_snapshot(snapshot_to_long(wide)).select(*BAR_COLUMNS)


def snapshot_full_load(wide: DataFrame, table: PriceTable) -> DataFrame:
    """Wide snapshot -> long bars -> clean -> features -> clean again -> new keys."""
    return load_bars(snapshot_bars(wide), table)


def text_full_load(text: DataFrame, table: PriceTable) -> DataFrame:
    """CSV drops -> cleaned typed bars -> features -> new keys appended to ``table``."""
    return load_bars(clean_text_bars(text), table)


def written_tickers(rows: DataFrame, folder: str) -> DataFrame:
    """The distinct tickers of ``rows``, written to ``folder`` and read back.

    Spark then knows how few they are before it joins bars with them, and leaves the bars
    where they are.  Dealt by ticker, all bars of a long one would meet in one task.
    """
    rows.select("ticker").distinct().write.parquet(folder)
    return rows.sparkSession.read.schema("ticker STRING").parquet(folder)


def incremental_refresh(
    landed: DataFrame, table: PriceTable, as_of: str | dt.date, months: int = 1
) -> DataFrame:
    """Repeat run: tickers with a cleaned bar in ``[as_of - months, as_of)`` are
    recomputed over their whole retained history before ``as_of`` (warm-up
    included), and only their new keys are appended.

    The slice bounds come from ``as_of``, never from the clock.  Tickers with no
    landed row in the slice are left out before anything is cleaned.
    """
    start, end = lookback_range(as_of, months)
    history = landed.where(F.col("date") < end)
    spark = landed.sparkSession
    with work_folder(spark, "refresh-candidates") as folder:
        landed_lately = written_tickers(history.where(F.col("date") >= start), f"{folder}/landed-lately")
        clean = clean_bars(history.join(landed_lately, "ticker", "left_semi"))
        clean.write.parquet(f"{folder}/bars")
        clean = spark.read.schema(clean.schema).parquet(f"{folder}/bars")
        affected = written_tickers(clean.where(F.col("date") >= start), f"{folder}/affected")
        return load_features(all_features(clean.join(affected, "ticker", "left_semi")), table)


def rebuild_restated_tickers(landed: DataFrame, table: PriceTable) -> DataFrame:
    """Recomputes tickers whose stored prices no longer match the feed; returns the table.

    All stored rows of such a ticker give way to its feature rows from the feed,
    for all tickers or, if one row breaks a constraint, for none.
    """
    spark = landed.sparkSession
    with work_folder(spark, "rebuild") as folder:
        stored_tickers = written_tickers(table.read(), f"{folder}/stored-tickers")
        clean = clean_bars(landed.join(stored_tickers, "ticker", "left_semi"))
        clean.write.parquet(f"{folder}/bars")
        clean = spark.read.schema(clean.schema).parquet(f"{folder}/bars")
        restated = written_tickers(restated_keys(clean, table.read()), f"{folder}/restated-tickers")
        batch = second_clean(all_features(clean.join(restated, "ticker", "left_semi")))
        table.replace_tickers(restated, batch)
    return table.read()


def write_outcomes(classified: DataFrame, cleaned_path: str, quarantine_path: str) -> None:
    """Writes classified rows: kept bars to one folder, rejected rows with reasons to the other."""
    classified = classified.persist()
    kept = classified.where(F.col("reason").isNull())
    kept.select(*BAR_COLUMNS).write.mode("overwrite").parquet(cleaned_path)
    rejected = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "copies")
    expand_copies(rejected).write.mode("overwrite").parquet(quarantine_path)
    classified.unpersist()


def land_feed(landed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Splits the feed into ``folder/cleaned`` and ``folder/quarantine``; returns both as read back.

    Every landed row ends in one of them.
    """
    write_outcomes(classify_landed(landed), f"{folder}/cleaned", f"{folder}/quarantine")
    read = landed.sparkSession.read
    return read.parquet(f"{folder}/cleaned"), read.parquet(f"{folder}/quarantine")


@dataclass
class StagedBuild:
    raw: DataFrame
    cleaned: DataFrame
    features: DataFrame
    metrics: DataFrame
    stored: DataFrame | None
    rejected: LoadRejected | None


def staged_build(spark: SparkSession, landed: DataFrame, table: PriceTable, folder: str) -> StagedBuild:
    """Raw, cleaned, feature and stored datasets, each written separately.

    There is no second clean: if a feature row has a missing VWAP or an
    infinite relative volume, the stored stage fails and writes nothing, while
    the three earlier stages and their row counts are still written under ``folder``.
    """
    landed.write.parquet(f"{folder}/raw")
    raw = spark.read.parquet(f"{folder}/raw")
    clean_bars(raw).write.parquet(f"{folder}/cleaned")
    cleaned = spark.read.parquet(f"{folder}/cleaned")
    all_features(cleaned).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    stage_metrics(raw, cleaned, features).write.parquet(f"{folder}/metrics")
    metrics = spark.read.parquet(f"{folder}/metrics")
    try:
        stored = table.insert_if_absent(features).appended
        rejected = None
    except LoadRejected as err:
        stored, rejected = None, err
    return StagedBuild(raw, cleaned, features, metrics, stored, rejected)
