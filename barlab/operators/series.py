"""Per-ticker ordered series, laid out so no ticker has to fit in one task.

Indicators look back along each ticker's rows in date order (lags, trailing
row frames, recursive smoothing).  The obvious plan, a window partitioned by
ticker, sends a whole ticker to one task; a single instrument sampled every
few seconds can hold a large share of all rows, and that task would bound the
whole job.

``series_layout`` therefore cuts long tickers into chunks of about
``chunk_rows`` consecutive rows.  Every chunk after the first also receives
the last ``halo_rows`` (or more) rows of the chunk before it, flagged as halo; a
chunk that has fewer is joined to the next.
Windows and recurrences then run per ``(ticker, chunk)``; halo rows give the
lags and trailing frames their exact history and the recursive smoothers a
first guess at their state (see ``barlab.operators.smoothing``), and are
dropped from the output.  Each row also gets its global 1-based position
``_rn`` within its ticker, so warm-up rules stay exact.

Chunks are built from whole calendar days.  The chunk plan needs per-day
counts of long tickers only; short tickers (the usual case) take chunk 0 with
no halo and no join at all.  ``series_parts`` keeps the two kinds apart: the bars
of long tickers, which several steps read, are written once, and those steps
never touch the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.session import staged

SERIES_KEY = "ticker"
SERIES_ORDER = "date"
CHUNK = "_chunk"
HALO = "_halo"
RN = "_rn"
BASE = "_base"
OPENS = "_opens"

# About one million rows per chunk: a few seconds of work for one task.
DEFAULT_CHUNK_ROWS = 1 << 20
# Halo length.  The slowest smoother forgets its start at a rate of 2/201 per
# row, so after 6,000 rows of moving prices its state no longer depends on where
# it began.  A shorter halo costs repeated passes, never exactness.
DEFAULT_HALO_ROWS = 6000


@dataclass(frozen=True)
class Layout:
    """Chunk and halo lengths, and optionally cheaper frames for parts of the work.

    ``counted`` has a ``ticker`` column and at least as many rows of each ticker
    as the bars, such as the feed they were cleaned from.  Only tickers that are long
    there are counted in the bars themselves.  ``by_ticker`` gives the same bars as the
    job's own, with all rows of a ticker in one task.  Short tickers are taken from it, so
    that their rows are not sent to other tasks a second time.
    """

    chunk_rows: int = DEFAULT_CHUNK_ROWS
    halo_rows: int = DEFAULT_HALO_ROWS
    counted: DataFrame | None = None
    by_ticker: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.halo_rows < 20:
            raise ValueError("halo_rows must cover the longest trailing frame (20 rows)")
        if self.chunk_rows <= self.halo_rows:
            raise ValueError("chunk_rows must exceed halo_rows")


def series_window(*order: str) -> Window:
    """Rows of one chunk of one ticker, in date order."""
    return Window.partitionBy(SERIES_KEY, CHUNK).orderBy(*(order or (SERIES_ORDER,)))


def _chunk_plan(bars: DataFrame, layout: Layout) -> DataFrame:
    """Per (ticker, day): chunk, halo membership and row offsets."""
    day = F.to_date(SERIES_ORDER)
    days = bars.groupBy(SERIES_KEY, day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    # Days per ticker are bounded by the calendar, so these windows stay small.
    by_day = Window.partitionBy(SERIES_KEY).orderBy("_day")
    before = F.coalesce(
        F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast(T.LongType())
    days = days.withColumn("_before", before)
    days = days.withColumn(CHUNK, F.floor(F.col("_before") / F.lit(layout.chunk_rows)).cast(T.LongType()))
    in_chunk = Window.partitionBy(SERIES_KEY, CHUNK)
    # After a very large day a chunk may be shorter than the history that the next one
    # needs.  It then becomes the beginning of that next chunk.
    closes = (F.lead(CHUNK).over(by_day) != F.col(CHUNK)) & (F.col("_rows") >= layout.halo_rows)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_rows", F.sum("_n").over(in_chunk)).withColumn("_closes", closes)
    days = days.withColumn(CHUNK, F.coalesce(F.count_if("_closes").over(earlier), F.lit(0)).cast(T.LongType()))
    days = days.withColumn("_next", F.lead(CHUNK).over(by_day)).withColumn(
        "_prev", F.lag(CHUNK).over(by_day)
    )
    days = days.withColumn(
        "_rows_after",
        F.max(F.col("_before") + F.col("_n")).over(in_chunk) - F.col("_before") - F.col("_n"),
    ).withColumn(
        "_next_chunk", F.max(F.when(F.col("_next") != F.col(CHUNK), F.col("_next"))).over(in_chunk)
    )
    days = days.withColumn(
        "_is_src", F.col("_next_chunk").isNotNull() & (F.col("_rows_after") < layout.halo_rows)
    ).withColumn(
        "_halo_base", F.min(F.when(F.col("_is_src"), F.col("_before"))).over(in_chunk)
    )
    first_day = F.col("_prev").isNull() | (F.col("_prev") != F.col(CHUNK))
    days = days.withColumn("_prev_halo_base", F.lag("_halo_base").over(by_day))
    days = days.withColumn(
        BASE,
        F.coalesce(
            F.max(F.when(first_day, F.col("_prev_halo_base"))).over(in_chunk),
            F.min("_before").over(in_chunk),
        ),
    )
    return days.select(SERIES_KEY, "_day", CHUNK, BASE, "_is_src", "_next_chunk", "_halo_base")


def _longer_than(rows: int, bars: DataFrame) -> list[str]:
    """Tickers with more rows; there is at most one for that many rows of input."""
    counts = bars.where(F.col(SERIES_KEY).isNotNull()).groupBy(SERIES_KEY).count()
    return [r[SERIES_KEY] for r in counts.where(F.col("count") > rows).collect()]


def _numbered(laid: DataFrame) -> DataFrame:
    return laid.withColumn(RN, (F.col(BASE) + F.row_number().over(series_window())).cast(T.LongType())).drop(BASE)


def _short_series(bars: DataFrame) -> DataFrame:
    start = F.lit(0).cast(T.LongType())
    return _numbered(bars.withColumns({CHUNK: start, BASE: start, HALO: F.lit(False)}))


def _long_series(bars: DataFrame, layout: Layout) -> DataFrame:
    plan = staged(_chunk_plan(bars, layout), "chunk-plan")
    joined = bars.withColumn("_day", F.to_date(SERIES_ORDER)).join(plan, [SERIES_KEY, "_day"])
    own = F.struct(F.col(CHUNK), F.col(BASE), F.lit(False).alias(HALO))
    halo = F.when(
        F.col("_is_src"),
        F.struct(F.col("_next_chunk").alias(CHUNK), F.col("_halo_base").alias(BASE), F.lit(True).alias(HALO)),
    )
    targets = F.filter(F.array(own, halo), lambda t: t.isNotNull())
    laid = joined.withColumn("_t", F.explode(targets)).select(
        *bars.columns, *[F.col(f"_t.{c}").alias(c) for c in (CHUNK, BASE, HALO)]
    )
    return _numbered(laid.withColumn(OPENS, ~F.col(HALO) & F.lag(HALO, 1, False).over(series_window())))


def bars_by_length(bars: DataFrame, layout: Layout) -> list[DataFrame]:
    """The bars of short tickers and, if there are any, those of long ones.

    Jobs that read the bars beside their series take them from here too, as Spark then
    sends those of short tickers to other tasks once for both.
    """
    long_tickers = _longer_than(layout.chunk_rows, bars if layout.counted is None else layout.counted)
    short = bars if layout.by_ticker is None else layout.by_ticker.select(*bars.columns)
    if not long_tickers:
        return [short]
    # Spark carries a list of values, unlike a join, through the steps that made the bars down to their scan.
    is_long = F.coalesce(F.col(SERIES_KEY).isin(long_tickers), F.lit(False))
    return [short.where(~is_long), bars.where(is_long)]


def series_parts(bars: DataFrame, layout: Layout | None = None) -> list[DataFrame]:
    """The bars of short tickers and, if there are any, those of long ones, each laid out.

    Adds ``_chunk``, ``_halo`` and ``_rn`` (position within the ticker), to long tickers
    also ``_opens`` (first own row after a chunk's halo).  Rows of chunks after the first
    are preceded, within their chunk, by halo copies of the previous chunk's last rows.
    ``bars`` must be unique on ``(ticker, date)``.  Runs one small job to find tickers
    longer than a chunk; only their bars are written and counted by day.
    """
    layout = layout or Layout()
    short, *long = bars_by_length(bars, layout)
    return [_short_series(short), *[_long_series(staged(b, "long-series"), layout) for b in long]]


def series_layout(bars: DataFrame, layout: Layout | None = None) -> DataFrame:
    """All parts of ``series_parts`` in one frame."""
    short, *long = series_parts(bars, layout)
    return short.unionByName(long[0].drop(OPENS)) if long else short


def drop_halo(df: DataFrame) -> DataFrame:
    """Removes halo rows and the layout columns."""
    return df.where(~F.col(HALO)).drop(CHUNK, HALO, OPENS)


def lag(c: str | Column, n: int = 1) -> Column:
    """Value ``n`` rows earlier in the same ticker; NULL on its first ``n`` rows."""
    return F.lag(c, n).over(series_window())


def trailing(agg: Column, rows: int, *, include_current: bool = True) -> Column:
    """An aggregate over the trailing ``rows`` rows (current row optional)."""
    w = series_window()
    frame = w.rowsBetween(1 - rows, 0) if include_current else w.rowsBetween(-rows, -1)
    return agg.over(frame)
