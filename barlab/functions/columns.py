"""Column expressions used by cleaning, indicators and the stored-table sink.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  NaN and NULL both mean "missing" in the feeds;
Spark treats ``NaN > 0`` as true, so every predicate converts NaN to NULL
before comparing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.schema import STORED_DECIMAL, STORED_DECIMAL_LIMIT

# A number as text: optional sign, digits with an optional decimal part and an
# optional exponent, e.g. 12, 77.84, 1.23e+06.  Anything else is not a number.
NUMBER_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A calendar date as text, YYYY-MM-DD.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, or NULL where it is NaN."""
    return F.nanvl(col(c), F.lit(None).cast(T.DoubleType()))


def is_missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """True where the value is NULL, or NaN for floating-point columns."""
    c = col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(schema: T.StructType, columns: Iterable[str] | None = None) -> Column:
    """True where any of the given columns (default: all) is missing."""
    names = list(columns) if columns is not None else schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    cond = F.lit(False)
    for name in names:
        cond = cond | is_missing(name, types[name])
    return cond


def valid_bar(
    open_: str | Column = "open",
    high: str | Column = "high",
    low: str | Column = "low",
    close: str | Column = "close",
    volume: str | Column = "volume",
) -> Column:
    """The ten bar rules; false when any value is NULL or NaN.

    All four prices are positive, high is at least low, open and close, low is
    at most open and close, and volume is not negative.  Flat bars and zero
    volume pass.
    """
    o, h, lo, c, v = (nan_to_null(x) for x in (open_, high, low, close, volume))
    rules = (
        (o > 0)
        & (h > 0)
        & (lo > 0)
        & (c > 0)
        & (h >= lo)
        & (h >= o)
        & (h >= c)
        & (lo <= o)
        & (lo <= c)
        & (v >= 0)
    )
    return F.coalesce(rules, F.lit(False))


def number_from_text(c: str | Column) -> Column:
    """DOUBLE value of decimal text; NULL unless the whole text is a number."""
    c = col(c)
    return F.when(c.rlike(NUMBER_TEXT_PATTERN), c.try_cast(T.DoubleType()))


def date_from_text(c: str | Column) -> Column:
    """Midnight of a ``YYYY-MM-DD`` text date; NULL stays NULL.

    Any other text fails the job: a bad date is a broken file, not a missing
    value.
    """
    c = col(c)
    # by way of DATE, so that no session time zone moves or skips midnight
    parsed = F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast(T.DateType())).cast(T.TimestampNTZType())
    return F.when(c.isNull(), F.lit(None).cast(T.TimestampNTZType())).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit("date is not YYYY-MM-DD: "), c))
    ).otherwise(parsed).cast(T.TimestampNTZType())


def to_stored_decimal(c: str | Column) -> Column:
    """DECIMAL(12,4), rounded half away from zero; NULL if it cannot be stored.

    NaN, infinities and magnitudes of 1e8 or more after rounding become NULL.
    """
    return nan_to_null(col(c).cast(T.DoubleType())).try_cast(STORED_DECIMAL)


def to_stored_volume(c: str | Column) -> Column:
    """BIGINT volume, rounded half to even; NULL if it cannot be stored."""
    return F.rint(nan_to_null(col(c).cast(T.DoubleType()))).try_cast(T.LongType())


def decimal_out_of_range(c: str | Column) -> Column:
    """True for infinities and values whose 4-place rounding reaches 1e8."""
    x = col(c).cast(T.DoubleType())
    rounded = F.abs(F.round(x, 4))
    return (~F.isnan(x)) & ((F.abs(x) == float("inf")) | (rounded >= STORED_DECIMAL_LIMIT))


def utc_calendar_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / micros_per_day).cast("int"))


_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType,
)


def extreme_rows(df: DataFrame, keys: list[str], order: str, *, largest: bool = False) -> DataFrame:
    """Per group of ``keys``, the row with the smallest (or largest) ``order``.

    Rows tied on ``order`` must be copies.  When every other column is
    fixed-width, each is taken by its own ``min_by``/``max_by``, so the
    aggregate runs as a hash aggregate with map-side combine; ties are copies,
    so the columns still come from one row.  Otherwise the row is taken as one
    struct, which Spark aggregates by sorting.  Columns keep ``df``'s order.
    """
    pick = F.max_by if largest else F.min_by
    others = [c for c in df.columns if c not in keys]
    if all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in others):
        return df.groupBy(*keys).agg(*[pick(c, F.col(order)).alias(c) for c in others]).select(*df.columns)
    row = pick(F.struct(*others), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, "_row.*").select(*df.columns)
