"""CSV drops whose files write dates differently.

Nothing but the dates themselves tells how a file writes them.  A file is read in the one
format that fits all its dates; if several or none do, its dates stay unread rather than guessed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import number_from_text
from barlab.schema import VALUE_FIELDS

# Each format's pattern, and how its parts make a date that Spark reads.
DATE_FORMATS = {
    "YYYY-MM-DD": (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$1-$2-$3"),
    "DD/MM/YYYY": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
    "MM/DD/YYYY": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"),
}
AMBIGUOUS, NONE = "ambiguous", "none"


def date_in_format(text: Column, name: str) -> Column:
    """The date that a text names in a format; NULL if it isn't one."""
    pattern, parts = DATE_FORMATS[name]
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, parts).try_cast(T.DateType()))


def read_mixed_dates(lines: DataFrame, file: list[str]) -> DataFrame:
    """Typed bars from text lines: ``seq, ticker, date_format, date, open..volume``, one row per line.

    Lines with equal ``file`` columns, NULLs included, are one file.  ``date_format`` is the format that
    alone fits every date of the file, ``ambiguous`` if several do (as for a file without dates) or
    ``none``.  ``date`` is NULL in the last two cases.  Numbers are read as in ``type_text_bars``.
    """
    text = F.col("date")
    fits = {name: F.every(text.isNull() | date_in_format(text, name).isNotNull()).alias(name) for name in DATE_FORMATS}
    names = F.filter(F.array(*[F.when(F.col(f"`{name}`"), F.lit(name)) for name in DATE_FORMATS]), lambda n: n.isNotNull())
    chosen = F.when(F.size(names) == 1, names[0]).when(F.size(names) > 1, AMBIGUOUS).otherwise(NONE)
    files = lines.groupBy(*[F.col(c).alias(f"_{c}") for c in file]).agg(*fits.values())
    files = files.select(*[f"_{c}" for c in file], chosen.alias("date_format"))
    same_file = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in file])
    date = F.coalesce(*[F.when(F.col("date_format") == name, date_in_format(text, name)) for name in DATE_FORMATS])
    return lines.join(files, same_file).select(
        "seq", "ticker", "date_format", date.cast(T.TimestampNTZType()).alias("date"), *[number_from_text(c).alias(c) for c in VALUE_FIELDS]
    )
