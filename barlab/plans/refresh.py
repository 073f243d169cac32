"""Feature runs that go on where the last one ended, instead of rereading the history.

After a run, a state is saved per ticker: how many bars it has, its last 20 bars and the
exact state of every smoother.  That is all that the indicators of its next bars
depend on.  A refresh reads this state and the newly landed rows.  Only a ticker with a
late bar, dated before bars that are already counted, is computed again from the start.

A state is a folder of three small tables.  Each run reads the state of the last one and
writes its own to a new folder, so a run that failed can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import valid_bar
from barlab.operators.cleaning import clean_bars, drop_incomplete, first_arrivals
from barlab.operators.indicators import DEFAULTS, laid_out_indicators, series_indicators
from barlab.operators.series import CHUNK, HALO, OPENS, RN, Layout, series_window
from barlab.operators.smoothing import SEED, STATE
from barlab.schema import BAR_COLUMNS, BAR_SCHEMA, FEATURE_COLUMNS, INDICATORS, KEY
from barlab.session import staged

WARM_UP = DEFAULTS.reversion_window
# Rows that the longest trailing frame looks back over.
RECENT_BARS = 20
KEY_SCHEMA = T.StructType(BAR_SCHEMA.fields[:2])
# Set on rows that an earlier run has already given out.
PUBLISHED = "_published"


@dataclass
class FeatureState:
    """What a run leaves for the next one.

    ``tickers``: ``ticker, bars, last_date, first_feature`` (date of its first row after the
    warm-up) and ``smoothers``.  ``recent``: each ticker's last 20 bars with their position.
    ``invalid``: keys after a ticker's last bar whose first complete row was no valid bar; later
    rows of such a key don't count.
    """

    tickers: DataFrame
    recent: DataFrame
    invalid: DataFrame

    def write(self, folder: str) -> None:
        for table in fields(self):
            getattr(self, table.name).write.mode("overwrite").parquet(f"{folder}/{table.name}")


TICKER_SCHEMA = "ticker STRING, bars LONG, last_date TIMESTAMP_NTZ, first_feature TIMESTAMP_NTZ, smoothers BINARY"
RECENT_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField(RN, T.LongType())])


def read_state(spark: SparkSession, folder: str) -> FeatureState:
    read = spark.read
    return FeatureState(
        read.schema(TICKER_SCHEMA).parquet(f"{folder}/tickers"),
        read.schema(RECENT_SCHEMA).parquet(f"{folder}/recent"),
        read.schema(KEY_SCHEMA).parquet(f"{folder}/invalid"),
    )


def no_state(spark: SparkSession) -> FeatureState:
    """The state before the first bar."""
    return FeatureState(*(spark.createDataFrame([], schema) for schema in (TICKER_SCHEMA, RECENT_SCHEMA, KEY_SCHEMA)))


def resume(bars: DataFrame, state: FeatureState) -> DataFrame:
    """All indicators of ``bars``, each dated after its ticker's last bar in ``state``.

    Adds ``_rn``, the bar's position within its ticker, and ``_state``, the smoothers after some
    rows, a ticker's last among them.  The recent bars go before the new ones, so that lags and
    trailing frames find their history; the smoothers start from their saved state.
    """
    tickers = bars.select("ticker").distinct()
    counted = bars.join(state.tickers.select("ticker", "bars"), "ticker", "left")
    position = F.coalesce("bars", F.lit(0)) + F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    new = counted.select(*BAR_COLUMNS, position.cast("long").alias(RN), F.lit(False).alias(HALO))
    recent = state.recent.join(tickers, "ticker", "left_semi").withColumn(HALO, F.lit(True))
    laid = new.unionByName(recent).withColumn(CHUNK, F.lit(0).cast("long"))
    laid = laid.withColumn(OPENS, ~F.col(HALO) & F.lag(HALO, 1, False).over(series_window()))
    seeds = state.tickers.select("ticker", F.lit(0).cast("long").alias("_chunk"), F.col("smoothers").alias(SEED))
    return laid_out_indicators(laid, INDICATORS, start_row=WARM_UP + 1, seeds=seeds, states=True)


def advance(state: FeatureState, computed: DataFrame, invalid: DataFrame) -> FeatureState:
    """The state after ``computed``, the rows of ``resume`` or of whole tickers.

    ``invalid`` holds newly decided keys without a valid bar.  Tickers without new rows keep their state.
    """
    ends = computed.groupBy("ticker").agg(
        F.max(RN).alias("bars"),
        F.max("date").alias("last_date"),
        F.min(F.when(F.col(RN) == WARM_UP + 1, F.col("date"))).alias("new_first"),
        F.max_by(STATE, F.when(F.col(STATE).isNotNull(), F.col(RN))).alias("smoothers"),
        F.min(RN).alias("first_row"),
    )
    ends = ends.join(state.tickers.select("ticker", "first_feature"), "ticker", "left").withColumn(
        "first_feature", F.coalesce("new_first", "first_feature")
    )
    kept = state.tickers.join(ends, "ticker", "left_anti")
    tickers = kept.unionByName(ends.select(*kept.columns))
    # Rows before the first computed one are still as they were.
    before = state.recent.join(ends.select("ticker", "first_row"), "ticker", "left").where(F.coalesce(F.col(RN) < F.col("first_row"), F.lit(True)))
    rows = before.select(*RECENT_SCHEMA.names).unionByName(computed.select(*RECENT_SCHEMA.names))
    recent = rows.join(tickers.select("ticker", "bars"), "ticker").where(F.col(RN) > F.col("bars") - RECENT_BARS)
    keys = state.invalid.unionByName(invalid.select(*KEY)).distinct()
    later = keys.join(tickers.select("ticker", "last_date"), "ticker", "left").where("last_date is null or date > last_date")
    return FeatureState(tickers, recent.select(*RECENT_SCHEMA.names), later.select(*KEY))


def _finish(computed: DataFrame, state: FeatureState, invalid: DataFrame, folder: str) -> DataFrame:
    """Writes the new feature rows and the state after them; gives the feature rows."""
    computed = staged(computed, "computed-features")
    features = computed.where((F.col(RN) > WARM_UP) & ~F.col(PUBLISHED)).select(*FEATURE_COLUMNS)
    features.write.parquet(f"{folder}/features")
    advance(state, computed, invalid).write(f"{folder}/state")
    return computed.sparkSession.read.schema(features.schema).parquet(f"{folder}/features")


def first_run(landed: DataFrame, folder: str, layout: Layout | None = None) -> DataFrame:
    """All features of the feed, into ``folder/features``, and the state after them, into ``folder/state``."""
    decided = staged(first_arrivals(landed).withColumn("valid", valid_bar()), "decided-keys")
    computed = series_indicators(decided.where("valid"), INDICATORS, start_row=WARM_UP + 1, layout=layout, states=True)
    spark = landed.sparkSession
    return _finish(computed.withColumn(PUBLISHED, F.lit(False)), no_state(spark), decided.where("not valid"), folder)


def refresh(new: DataFrame, history: DataFrame, last_run: str, folder: str, layout: Layout | None = None) -> DataFrame:
    """The feature rows that newly landed rows add; they and the next state go to ``folder``.

    ``last_run`` is the folder of the run before.  ``history`` holds all rows landed before
    ``new``.  It is read only if bars come late, and then for their tickers: first to leave out
    corrections of keys that are already decided, then for the tickers that are left.  Tickers with more new bars
    than a chunk holds are computed from the start too, as that spreads their rows over tasks.
    """
    spark, layout = new.sparkSession, layout or Layout()
    state = read_state(spark, f"{last_run}/state")
    firsts = first_arrivals(new).join(state.invalid, KEY, "left_anti").withColumn("valid", valid_bar())
    firsts = staged(firsts.join(state.tickers.select("ticker", "last_date"), "ticker", "left"), "decided-keys")
    valid = firsts.where("valid")
    early = valid.where("date <= last_date")
    many = valid.where("last_date is null or date > last_date").groupBy("ticker").count().where(F.col("count") > layout.chunk_rows)
    again = many.select("ticker")
    if not early.isEmpty():
        known = drop_incomplete(history.join(early.select(*KEY), KEY, "left_semi")).select(*KEY)
        again = again.union(early.join(known, KEY, "left_anti").select("ticker")).distinct()
    again = staged(again, "tickers-to-repeat")
    on_time = valid.where("last_date is null or date > last_date").join(again, "ticker", "left_anti")
    computed = resume(on_time, state).withColumn(PUBLISHED, F.lit(False))
    if not again.isEmpty():
        computed = computed.unionByName(_from_the_start(valid, history, again, state, layout))
    return _finish(computed, state, firsts.where("not valid"), folder)


def _from_the_start(valid: DataFrame, history: DataFrame, tickers: DataFrame, state: FeatureState, layout: Layout) -> DataFrame:
    """The whole series of some tickers; rows that earlier runs gave out are marked."""
    landed = history.join(tickers, "ticker", "left_semi")
    old = clean_bars(landed).withColumn("_old", F.lit(True))
    new = valid.join(tickers, "ticker", "left_semi").join(drop_incomplete(landed).select(*KEY), KEY, "left_anti")
    bars = staged(old.unionByName(new.select(*BAR_COLUMNS, F.lit(False).alias("_old"))), "repeated-tickers")
    computed = series_indicators(bars, INDICATORS, start_row=WARM_UP + 1, layout=layout, keep=[*BAR_COLUMNS, "_old"], states=True)
    published = F.col("_old") & F.coalesce(F.col("date") >= F.col("first_feature"), F.lit(False))
    return computed.join(state.tickers.select("ticker", "first_feature"), "ticker", "left").withColumn(PUBLISHED, published).drop("_old", "first_feature")
