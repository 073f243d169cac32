"""Cleaning of landed bars: audits, de-duplication, validation and quarantine.

The feed is dirty: a file may land twice (rows equal in every column), a key
``(ticker, date)`` may come again later with other values (a correction),
values may be NULL or NaN and some bars break the bar rules.  Cleaning keeps,
for each key, its first complete arrival (smallest ``seq``) if that row is a
valid bar; every other row is rejected with a reason.

All steps are aggregations or joins keyed by ``(ticker, date)``.  Copies are
collapsed with map-side partial aggregation before any shuffle, so a group of
copies, however large, never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import (
    any_missing,
    date_from_text,
    extreme_rows,
    is_missing,
    number_from_text,
    valid_bar,
)
from barlab.schema import BAR_COLUMNS, KEY, VALUE_FIELDS

INCOMPLETE = "incomplete"
REPEATED_KEY = "repeated_key"
INVALID = "invalid"
REASONS = [INCOMPLETE, REPEATED_KEY, INVALID]

# Largest number of copies one output row is expanded into inside one task;
# larger counts are first split into parts spread over the cluster.
EXPAND_PART_ROWS = 1 << 16


def null_audit(df: DataFrame) -> DataFrame:
    """Missing values per column: ``column_name, missing, any_missing``.

    NULL counts as missing everywhere, NaN too for floating-point columns.
    One pass over the data; repeated rows count each time.
    """
    counts = df.agg(
        *[
            F.count_if(is_missing(f.name, f.dataType)).alias(f"c{i}")
            for i, f in enumerate(df.schema.fields)
        ]
    )
    pairs = ", ".join(f"'{f.name}', c{i}" for i, f in enumerate(df.schema.fields))
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, missing)").select(
        "column_name",
        F.col("missing").cast(T.LongType()).alias("missing"),
        (F.col("missing") > 0).alias("any_missing"),
    )


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no NULL and no NaN in any (or the given) column; copies kept."""
    return df.where(~any_missing(df.schema, columns))


def duplicate_audit(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies``.

    Rows are equal when every column is equal; NULL equals NULL and NaN equals
    NaN here, as in Spark grouping.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def has_duplicates(df: DataFrame) -> bool:
    """True when some row occurs twice (runs one small job)."""
    return not duplicate_audit(df).isEmpty()


def dedup_keep_first(df: DataFrame, keys: list[str] = KEY, order: str = "seq") -> DataFrame:
    """The row with the smallest ``order`` value of each key, columns unchanged.

    Rows tied on ``order`` are assumed to be copies.  Partial aggregation keeps
    one candidate per key and map task before the shuffle.
    """
    return extreme_rows(df, keys, order)


def valid_bars(df: DataFrame) -> DataFrame:
    """Rows that obey the bar rules; no de-duplication."""
    return df.where(valid_bar())


def first_arrivals(landed: DataFrame) -> DataFrame:
    """``seq`` and the bar columns of each key's first complete arrival, which decides the key.

    Further columns of ``landed`` that are complete keep their names.
    """
    others = [c for c in landed.columns if c not in ("seq", "batch_id", *BAR_COLUMNS)]
    return dedup_keep_first(drop_incomplete(landed).select("seq", *others, *BAR_COLUMNS))


def clean_bars(landed: DataFrame, *, by_ticker: bool = False) -> DataFrame:
    """Cleaned long bars: ``ticker, date, open, high, low, close, volume``.

    (1) drop rows with a missing value in any column, (2) keep each key's first
    complete arrival, (3) keep it only if it is a valid bar.  A key whose first
    complete row is invalid disappears even if a later row would pass.

    With ``by_ticker``, all rows of a ticker are sent to one task first.  Steps along
    its series then find them in place, but a long ticker would burden that task.
    """
    complete = drop_incomplete(landed).select("seq", *BAR_COLUMNS)
    first = dedup_keep_first(complete.repartition("ticker") if by_ticker else complete)
    return valid_bars(first).select(*BAR_COLUMNS)


def sort_chronological(bars: DataFrame) -> DataFrame:
    """Bars in date order, then ticker (binary string order), for presentation."""
    return bars.orderBy("date", "ticker")


def classify_landed(landed: DataFrame) -> DataFrame:
    """Every landed row with the reason cleaning rejects it, copies collapsed.

    Columns: ``seq, batch_id, ticker, date, open..volume, reason, copies``,
    where ``copies`` identical rows share one output row and ``reason`` is NULL
    for the one row of each key that cleaning keeps.  Reasons, first that
    applies: ``incomplete`` (a missing value), ``repeated_key`` (an earlier
    complete row of the key exists, or it is a further copy of the kept row),
    ``invalid`` (first complete row of its key but not a valid bar).
    """
    cols = ["seq", "batch_id", *BAR_COLUMNS]
    missing = any_missing(landed.schema)
    by_seq = ["ticker", "date", "seq"]
    rows = landed.groupBy(*by_seq).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in landed.columns if c not in by_seq]
    )
    firsts = landed.where(~missing).groupBy(*KEY).agg(F.min("seq").alias("_first_seq"))
    is_first = F.col("seq") == F.col("_first_seq")
    no_reason = F.lit(None).cast(T.StringType())

    def outcome(reason: Column, copies: Column) -> Column:
        return F.struct(reason.alias("reason"), copies.cast(T.LongType()).alias("copies"))

    # The deciding copy of a key's first row is kept or invalid; its further copies
    # and all later rows repeat the key.
    deciding = outcome(F.when(~valid_bar(), F.lit(INVALID)).otherwise(no_reason), F.lit(1))
    copies = F.col("copies")
    outcomes = (
        F.when(missing, F.array(outcome(F.lit(INCOMPLETE), copies)))
        .when(is_first & (copies > 1), F.array(deciding, outcome(F.lit(REPEATED_KEY), copies - 1)))
        .when(is_first, F.array(deciding))
        .otherwise(F.array(outcome(F.lit(REPEATED_KEY), copies)))
    )
    return (
        rows.join(firsts, KEY, "left")
        .select(*cols, F.explode(outcomes).alias("_o"))
        .select(*cols, "_o.reason", "_o.copies")
    )


def expand_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per copy, so no single task emits an unbounded number of rows.

    Rows with at most ``EXPAND_PART_ROWS`` copies are expanded where they
    are.  Larger counts are split into parts of that size, the parts are
    spread over the cluster, and only then expanded; only those rare rows
    are shuffled.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    small = df.where((n > 0) & (n <= EXPAND_PART_ROWS)).withColumn("_n", n.cast("int"))
    last_part = ((n - 1) / EXPAND_PART_ROWS).cast(T.LongType())
    large = (
        df.where(n > EXPAND_PART_ROWS)
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast(T.LongType()), last_part)))
        .withColumn(
            "_n",
            F.least(F.lit(EXPAND_PART_ROWS).cast(T.LongType()), n - F.col("_part") * EXPAND_PART_ROWS).cast("int"),
        )
        .repartition(*cols, "_part")
        .drop("_part")
    )
    parts = small.unionByName(large)
    return parts.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*cols)


def quarantine_bad_bars(landed: DataFrame) -> DataFrame:
    """One row per rejected landed row: ``seq, batch_id, ticker, date, reason``.

    Input rows = cleaned rows + quarantined rows.
    """
    rejected = classify_landed(landed).where(F.col("reason").isNotNull())
    return expand_copies(rejected.select("seq", "batch_id", "ticker", "date", "reason", "copies"))


def feed_quality_report(landed: DataFrame) -> DataFrame:
    """Per ticker: landed rows, rows per rejection reason, and kept rows."""
    classified = classify_landed(landed)
    agg = classified.groupBy("ticker").agg(
        F.sum("copies").alias("landed_rows"),
        *[
            F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("copies"))), F.lit(0)).alias(r)
            for r in REASONS
        ],
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("copies"))), F.lit(0)).alias("kept"),
    )
    return agg.select(
        "ticker", *[F.col(c).cast(T.LongType()).alias(c) for c in ["landed_rows", *REASONS, "kept"]]
    )


def ignored_corrections(landed: DataFrame) -> DataFrame:
    """Later complete rows of a key whose values differ from the kept (first) row.

    The kept row is the key's complete row with the smallest ``seq``; validity
    is not checked.  One row per later ``seq`` (copies collapse).
    """
    complete = drop_incomplete(landed)
    kept = dedup_keep_first(complete.select("seq", *BAR_COLUMNS)).select(
        "ticker", "date", F.struct("seq", *VALUE_FIELDS).alias("k")
    )
    later = complete.groupBy("ticker", "date", "seq").agg(*[F.first(c).alias(c) for c in VALUE_FIELDS])
    joined = later.join(kept, ["ticker", "date"]).where(F.col("seq") > F.col("k.seq"))
    differs = F.lit(False)
    for c in VALUE_FIELDS:
        differs = differs | (F.col(c) != F.col(f"k.{c}"))
    return joined.where(differs).select(
        "ticker",
        "date",
        F.col("k.seq").alias("kept_seq"),
        F.col("seq").alias("later_seq"),
        F.col("k.close").alias("kept_close"),
        F.col("close").alias("later_close"),
    )


def type_text_bars(text: DataFrame) -> DataFrame:
    """Typed bars from text: ``seq, ticker, date, open..volume``.

    Dates are ``YYYY-MM-DD`` at midnight (any other non-NULL text fails the
    job); numbers that are not plain decimal text become NULL.  Tickers are
    copied as given.
    """
    return text.select(
        "seq",
        "ticker",
        date_from_text("date").alias("date"),
        *[number_from_text(c).alias(c) for c in VALUE_FIELDS],
    )


def clean_text_bars(text: DataFrame) -> DataFrame:
    """Clean CSV drops the way landed bars are cleaned.

    (1) drop lines with a NULL in any column (empty text is not NULL), (2) keep
    the first line per ``(ticker, date)`` text, (3) type it, (4) keep valid bars.

    Numbers are converted before the de-duplication (conversion is per row, so
    the result is the same) while the date stays text, the key as written;
    with only fixed-width values left, the first line per key is taken by a
    hash aggregate and the shuffle carries numbers, not text.
    """
    complete = text.where(~any_missing(text.schema))
    numbers = complete.select("seq", "ticker", "date", *[number_from_text(c).alias(c) for c in VALUE_FIELDS])
    first = dedup_keep_first(numbers)
    typed = first.select("ticker", date_from_text("date").alias("date"), *VALUE_FIELDS)
    # No date is NULL here.  The filter makes Spark parse dates before it drops invalid bars.
    return valid_bars(typed.where("date is not null")).select(*BAR_COLUMNS)


def clean_snapshot(long_bars: DataFrame) -> DataFrame:
    """Drop rows with any missing value (extra columns included), keep valid bars.

    A snapshot has one row per ``(ticker, date)``, so nothing is de-duplicated.
    """
    return valid_bars(drop_incomplete(long_bars))
