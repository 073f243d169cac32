"""Publishing each bar's indicators once, when it arrives, and never revising them.

A delivery is all rows that landed on one UTC day.  A bar is late if an earlier
delivery held a bar of its ticker with a later date.  Late bars go to a table of their own.
All others come in date order, so each micro-batch goes on from the state that the one
before it saved (see ``barlab.plans.refresh``) and reads no history.

Every micro-batch writes into folders named after its number, which a replay overwrites.
So a stopped stream goes on without lost or repeated rows.  A micro-batch must hold whole
deliveries: land each as one file, or run the stream when a delivery is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlab.functions.columns import utc_calendar_date, valid_bar
from barlab.operators.cleaning import first_arrivals
from barlab.operators.indicators import series_indicators
from barlab.operators.series import RN
from barlab.plans.refresh import KEY_SCHEMA, WARM_UP, advance, no_state, read_state, resume
from barlab.schema import BAR_COLUMNS, BAR_SCHEMA, FEATURE_COLUMNS, FEATURE_SCHEMA, INDICATORS, KEY
from barlab.session import staged
from barlab.streaming.landing import BATCH, _run, read_landed_stream


def newly_decided(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """First complete rows of keys that no earlier batch decided, with their delivery; also kept in ``folder``."""
    spark = batch.sparkSession
    firsts = first_arrivals(batch)
    if batch_id:
        span = batch.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
        decided = spark.read.schema(KEY_SCHEMA).parquet(f"{folder}/decided")
        decided = decided.where((F.col(BATCH) < batch_id) & F.col("date").between(span["first"], span["last"]))
        firsts = firsts.join(decided.select(*KEY), KEY, "left_anti")
    rows = firsts.select(*BAR_COLUMNS, utc_calendar_date("landed_at").alias("delivery"), valid_bar().alias("valid"))
    path = f"{folder}/decided/{BATCH}={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Writes one micro-batch's feature rows, its late bars and the state for the next one."""
    spark = batch.sparkSession
    state = read_state(spark, f"{folder}/state/{batch_id - 1}") if batch_id else no_state(spark)
    bars = newly_decided(batch, batch_id, folder).where("valid")
    earlier = Window.partitionBy("ticker").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    reached = bars.groupBy("ticker", "delivery").agg(F.max("date").alias("last"))
    reached = reached.select("ticker", "delivery", F.max("last").over(earlier).alias("reached"))
    dated = bars.join(reached, ["ticker", "delivery"]).join(state.tickers.select("ticker", "last_date"), "ticker", "left")
    late = F.coalesce(F.col("date") < F.greatest("reached", "last_date"), F.lit(False))
    dated = staged(dated.select(*BAR_COLUMNS, late.alias("late")), "dated-bars")
    dated.where("late").select(*BAR_COLUMNS).write.mode("overwrite").parquet(f"{folder}/late/{BATCH}={batch_id}")
    on_time = dated.where("not late").select(*BAR_COLUMNS)
    if batch_id:
        computed = resume(on_time, state)
    else:
        computed = series_indicators(on_time, INDICATORS, start_row=WARM_UP + 1, states=True)
    computed = staged(computed, "live-features")
    features = computed.where(F.col(RN) > WARM_UP).select(*FEATURE_COLUMNS)
    features.write.mode("overwrite").parquet(f"{folder}/features/{BATCH}={batch_id}")
    advance(state, computed, spark.createDataFrame([], KEY_SCHEMA)).write(f"{folder}/state/{batch_id}")


def live_features(spark: SparkSession, source: str, folder: str, *, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Publishes everything new in the ``source`` folder; gives all published features and all late bars so far."""
    for table, schema in (("features", FEATURE_SCHEMA), ("late", BAR_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{table}/{BATCH}=-1")
    stream = read_landed_stream(spark, source, files_per_batch=files_per_batch)
    _run(stream, lambda batch, batch_id: publish_batch(batch, batch_id, folder), f"{folder}/_checkpoint")
    features = spark.read.schema(FEATURE_SCHEMA).parquet(f"{folder}/features").select(*FEATURE_COLUMNS)
    return features, spark.read.schema(BAR_SCHEMA).parquet(f"{folder}/late").select(*BAR_COLUMNS)
