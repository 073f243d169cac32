"""Any function over a ticker's rows in date order that carries a state from row to row.

A long ticker comes in chunks (see ``barlab.operators.series``), and all chunks run at once.
Each starts from the state that the rows before it lead to from scratch.  For a
function that soon forgets where it began, this is the true state.  Where it is not,
the first wrong chunk of each ticker runs again from the end of the chunk before it,
until every chunk starts where its predecessor ended.  So results are those of one
unbroken pass, and no chunk runs more than twice, whatever the function remembers.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.operators.series import CHUNK, HALO, OPENS, Layout, series_parts
from barlab.operators.smoothing import EDGE_FIELDS, SEED, _edge_row, _in_order, _pieces, _with_seeds
from barlab.session import staged

Step = Callable[[pa.RecordBatch, Any], tuple[pa.RecordBatch, Any]]


def _rows(step: Step, chunked: bool):
    def run(batches):
        state = None
        for rows, starts in _pieces(batches, chunked, apart=True):
            state = None if starts[0] else state
            if chunked and rows.column(OPENS)[0].as_py():
                state = pickle.loads(rows.column(SEED)[0].as_py())
            out, state = step(rows, state)
            if not rows.column(HALO)[0].as_py():
                yield out

    return run


def _edges(step: Step):
    """Each chunk's state before and after its own rows, pickled."""

    def run(batches):
        state = edge = None
        for rows, starts in _pieces(batches, True, apart=True):
            if starts[0]:
                if edge:
                    yield _edge_row(edge)
                state, edge = None, {"ticker": rows.column("ticker")[0].as_py(), "_chunk": rows.column(CHUNK)[0].as_py()}
            if rows.column(OPENS)[0].as_py():
                edge["_start"] = rows.column(SEED)[0].as_py() or pickle.dumps(state)
                state = pickle.loads(edge["_start"])
            _, state = step(rows, state)
            edge["_end"] = pickle.dumps(state)
        if edge:
            yield _edge_row(edge)

    return run


def _seeds(rows: DataFrame, step: Step) -> DataFrame:
    """The state before each later chunk of a long ticker: ``ticker, _chunk, _seed``."""
    edges = staged(_in_order(rows.withColumn(SEED, F.lit(None).cast("binary"))).mapInArrow(_edges(step), EDGE_FIELDS), "fold-edges")
    before = F.lag("_end").over(Window.partitionBy("ticker").orderBy(CHUNK))
    while True:
        chained = edges.withColumn(SEED, before).where(F.col(SEED).isNotNull())
        wrong = chained.where(F.col(SEED) != F.col("_start")).groupBy("ticker")
        first = wrong.agg(F.min(CHUNK).alias(CHUNK), F.min_by(SEED, CHUNK).alias(SEED))
        if first.isEmpty():
            return chained.select("ticker", CHUNK, SEED)
        again = _in_order(_with_seeds(rows, first, "inner")).mapInArrow(_edges(step), EDGE_FIELDS)
        edges = staged(edges.join(first, ["ticker", CHUNK], "left_anti").unionByName(again), "fold-edges")


def fold(bars: DataFrame, step: Step, fields: str, layout: Layout | None = None) -> DataFrame:
    """Calls ``step(rows, state)`` for consecutive rows of each ticker, in date order.

    ``state`` is what the call for the rows before returned, and None at a ticker's start.
    It must not depend on how rows are cut into calls.  ``step`` returns rows with the given
    ``fields``, any number of them, and the new state.  ``bars`` must be unique on ``(ticker, date)``.
    """
    short, *long = series_parts(bars, layout)
    folded = _in_order(short).mapInArrow(_rows(step, False), fields)
    for laid in long:
        seeded = _with_seeds(laid, _seeds(laid, step), "left")
        folded = folded.unionByName(_in_order(seeded).mapInArrow(_rows(step, True), fields))
    return folded
