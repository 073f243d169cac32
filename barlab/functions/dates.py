"""Date arithmetic for load horizons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months to fetch for a ticker with no stored rows, and for one with some.
FIRST_LOAD_MONTHS = 12
REPEAT_LOAD_MONTHS = 1


def date_literal(value: str | dt.date) -> Column:
    return F.to_date(F.lit(str(value)))


def months_before(as_of: Column, months: Column | int) -> Column:
    """``as_of`` minus whole calendar months, clamped to the month end.

    2024-03-31 minus one month is 2024-02-29.
    """
    m = months if isinstance(months, Column) else F.lit(months)
    return F.add_months(as_of, -m)


def lookback_range(as_of: str | dt.date, months: int) -> tuple[Column, Column]:
    """``(start, end)`` dates of a load that looks back ``months`` from ``as_of``."""
    end = date_literal(as_of)
    return months_before(end, months), end
