"""Recursive exponential smoothing, the one computation Spark has no window for.

``E(x, a)`` is NULL until the first present ``x``, which becomes its value;
after that each present ``x`` moves it by ``y + a * (x - y)``.  A missing
``x`` repeats the previous value, and the next present ``x`` after ``g``
missing ones is weighted ``a / ((1 - a) ** (g + 1) + a)`` instead of ``a``.
Two flavours are used: EMA with ``a = 2 / (span + 1)`` and Wilder smoothing
(SMMA) with ``a = 1 / period``.

The kernel runs in ``mapInArrow`` over partitions sorted by
``(ticker, _chunk, date)``: one Arrow batch at a time, state carried across
batches and reset when the series changes, so memory stays at one batch.
Every step is taken as written above, in row order.  Rearranged sums (a prefix
scan, say) lose the ratio of two averages that both fade towards zero, as RSI
and the directional indicators do while a price stands still.

A long ticker comes in chunks.  ``chunk_seeds`` finds the state each chunk
starts from, and the results equal those of one unbroken pass bit for bit.
The kernel is shipped to workers by value (see ``barlab``).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.operators.series import OPENS
from barlab.session import staged

SEED = "_seed"
STATE = "_state"
# State of a smoother that has seen no value: no average, no gap to count.
UNSEEN = (float("nan"), -1)


def ema_alpha(span: float) -> float:
    """Smoothing factor of an EMA with the given span."""
    return 2 / (span + 1)


def wilder_alpha(period: float) -> float:
    """Smoothing factor of Wilder's smoothing (SMMA) with the given period."""
    return 1 / period


@dataclass(frozen=True)
class KernelSpec:
    """What one pass computes.

    ``plain``: ``(output, input, alpha)`` smoothers published as they are.
    ``ma``: ``(input, fast_alpha, slow_alpha)``; publishes ``ma_cross`` and
    ``prev_ma_cross``, the state of the previous row of the series.
    ``dmi``: ``(alpha, tr, plus_dm, minus_dm)``; publishes ``atr, plus_di,
    minus_di, dx, adx``.  ``rsi``: ``(alpha, gain, loss)``; publishes ``rsi``.
    """

    plain: tuple[tuple[str, str, float], ...] = ()
    ma: tuple[str, float, float] | None = None
    dmi: tuple[float, str, str, str] | None = None
    rsi: tuple[float, str, str] | None = None

    def inputs(self) -> list[str]:
        """The columns that the smoothers read."""
        names = [source for _, source, _ in self.plain]
        names += self.ma[:1] if self.ma else ()
        names += self.dmi[1:] if self.dmi else ()
        names += self.rsi[1:] if self.rsi else ()
        return list(dict.fromkeys(names))

    def output_fields(self) -> list[T.StructField]:
        fields = [T.StructField(name, T.DoubleType()) for name, _, _ in self.plain]
        if self.ma:
            fields.append(T.StructField("ma_cross", T.IntegerType()))
            fields.append(T.StructField("prev_ma_cross", T.IntegerType()))
        if self.dmi:
            fields += [T.StructField(n, T.DoubleType()) for n in ("atr", "plus_di", "minus_di", "dx", "adx")]
        if self.rsi:
            fields.append(T.StructField("rsi", T.DoubleType()))
        return fields


def smooth(x: np.ndarray, a: float, starts: np.ndarray, state: tuple[float, int]) -> tuple[np.ndarray, tuple]:
    """``E(x, a)`` over one batch and the state after it; NaN where there is no value yet.

    ``starts`` flags rows that begin a new series; without one on the first
    row, the batch continues from ``state``, the average and the number of
    missing values since the last present one.
    """
    y, gap = state
    values = x.tolist()
    out = []
    push = out.append
    for lo, hi in pairwise([0, *(np.flatnonzero(starts[1:]) + 1).tolist(), len(values)]):
        if starts[lo]:
            y, gap = UNSEEN
        holes = np.flatnonzero(np.isnan(x[lo:hi]))
        # From the second value after the last missing one on, every step is the plain one.
        plain = lo + (int(holes[-1]) + 2 if len(holes) else 1)
        for v in values[lo : min(plain, hi)]:
            if v != v:
                if gap >= 0:
                    gap += 1
            elif gap == 0:
                y += a * (v - y)
            elif gap < 0:
                y, gap = v, 0
            else:
                y += a / ((1.0 - a) ** (gap + 1) + a) * (v - y)
                gap = 0
            push(y)
        out += [y := y + a * (v - y) for v in values[plain:hi]]
    return np.array(out), (y, gap)


def _ratio100(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """``100 * (num / den)``; NaN where either is missing or ``den`` is 0."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        return np.where(den != 0, 100 * (num / den), np.nan)


def _floats(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(np.float64)


def _nullable(values: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.float64(), mask=np.isnan(values))


def _outputs(spec: KernelSpec, batch: pa.RecordBatch, starts: np.ndarray, state: dict) -> dict[str, pa.Array]:
    """The published columns for one batch; ``state`` moves to the batch's end."""

    def run(name: str, x: np.ndarray, a: float) -> np.ndarray:
        y, state[name] = smooth(x, a, starts, state.get(name, UNSEEN))
        return y

    out = {name: _nullable(run(name, _floats(batch, source), a)) for name, source, a in spec.plain}
    if spec.ma:
        source, fast, slow = spec.ma
        x = _floats(batch, source)
        cross = np.where(run("ma_fast", x, fast) > run("ma_slow", x, slow), 1, -1).astype(np.int32)
        last, _ = state.get("ma_cross", (0, 0))
        before = np.concatenate([[last], cross[:-1]]).astype(np.int32)
        state["ma_cross"] = (int(cross[-1]), 0)
        out["ma_cross"] = pa.array(cross)
        out["prev_ma_cross"] = pa.array(before, mask=starts)
    if spec.dmi:
        a, *sources = spec.dmi
        tr, plus, minus = (run(source, _floats(batch, source), a) for source in sources)
        plus_di, minus_di = _ratio100(plus, tr), _ratio100(minus, tr)
        dx = _ratio100(np.abs(plus_di - minus_di), plus_di + minus_di)
        out["atr"] = pa.array(np.nan_to_num(tr, posinf=np.inf))
        out["plus_di"], out["minus_di"], out["dx"] = _nullable(plus_di), _nullable(minus_di), _nullable(dx)
        out["adx"] = pa.array(np.nan_to_num(run("adx", dx, a)))
    if spec.rsi:
        a, gain, loss = spec.rsi
        g, l = run(gain, _floats(batch, gain), a), run(loss, _floats(batch, loss), a)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            strength = 100 - 100 / (1 + g / l)
        out["rsi"] = pa.array(np.where(l > 0, strength, np.where((l == 0) & (g > 0), 100.0, 0.0)))
    return out


def _pack(state: dict) -> bytes:
    """A state as bytes that are equal only if every average is, to the last bit."""
    return np.array([v for name in sorted(state) for v in state[name]], dtype=np.float64).tobytes()


def _unpack(packed: bytes, state: dict) -> None:
    """Sets ``state``, whose names are known from earlier rows, to a packed one."""
    values = np.frombuffer(packed).tolist()
    for i, name in enumerate(sorted(state)):
        state[name] = (values[2 * i], int(values[2 * i + 1]))


def _pieces(batches, opens: bool, apart: bool = False):
    """``(rows, starts)``: batches with a flag on each series' first row.

    With ``opens``, batches are also cut where a chunk's own rows begin, and with
    ``apart`` where a series does.
    """
    last = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        ticker, chunk = batch.column("ticker"), batch.column("_chunk")
        starts = np.ones(n, dtype=bool)
        starts[0] = (ticker[0].as_py(), chunk[0].as_py()) != last
        if n > 1:
            other = pc.or_(pc.not_equal(ticker[1:], ticker[:-1]), pc.not_equal(chunk[1:], chunk[:-1]))
            starts[1:] = other.to_numpy(zero_copy_only=False)
        last = (ticker[n - 1].as_py(), chunk[n - 1].as_py())
        cuts = np.flatnonzero(batch.column(OPENS).to_numpy(zero_copy_only=False)).tolist() if opens else []
        cuts += np.flatnonzero(starts).tolist() if apart else []
        for lo, hi in pairwise(sorted({0, *cuts, n})):
            yield batch.slice(lo, hi - lo), starts[lo:hi]


def make_kernel(spec: KernelSpec, passthrough: list[str], seeded: bool = False, states: bool = False):
    """A ``mapInArrow`` function computing ``spec`` over sorted series.

    With ``seeded``, the first own row of a chunk carries the state to go on from.
    With ``states``, some rows, a series' last among them, carry the state after them.
    """

    def run(batches):
        state: dict = {}
        for rows, starts in _pieces(batches, seeded, states):
            if seeded and rows.column(OPENS)[0].as_py():
                _unpack(rows.column(SEED)[0].as_py(), state)
            out = _outputs(spec, rows, starts, state)
            if states:
                out[STATE] = pa.array([None] * (rows.num_rows - 1) + [_pack(state)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in passthrough] + list(out.values()), names=[*passthrough, *out]
            )

    return run


EDGE_FIELDS = "ticker string, _chunk long, _start binary, _end binary"


def make_edges(spec: KernelSpec):
    """A ``mapInArrow`` function giving each chunk's state before and after its own rows.

    A chunk starts from its ``_seed``, or where that is NULL from what its
    halo rows lead to; a ticker's first chunk has no start.
    """

    def run(batches):
        state: dict = {}
        edge = None
        for rows, starts in _pieces(batches, True):
            cuts = [0, *(np.flatnonzero(starts[1:]) + 1).tolist(), rows.num_rows]
            for lo, hi in pairwise(cuts):
                part = rows.slice(lo, hi - lo)
                if starts[lo]:
                    if edge:
                        yield _edge_row(edge)
                    edge = {"ticker": part.column("ticker")[0].as_py(), "_chunk": part.column("_chunk")[0].as_py()}
                if part.column(OPENS)[0].as_py():
                    seed = part.column(SEED)[0].as_py()
                    if seed is not None:
                        _unpack(seed, state)
                    edge["_start"] = _pack(state)
                _outputs(spec, part, starts[lo:hi], state)
                edge["_end"] = _pack(state)
        if edge:
            yield _edge_row(edge)

    return run


def _edge_row(edge: dict) -> pa.RecordBatch:
    types = {"ticker": pa.string(), "_chunk": pa.int64(), "_start": pa.binary(), "_end": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([edge.get(c)], t) for c, t in types.items()], names=list(types))


def _with_seeds(rows: DataFrame, seeds: DataFrame, how: str) -> DataFrame:
    """Rows with their chunk's seed on the first own row and NULL elsewhere."""
    joined = rows.join(seeds, ["ticker", "_chunk"], how)
    return joined.withColumn(SEED, F.when(F.col(OPENS), F.col(SEED)))


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("ticker", "_chunk", "date")


def chunk_seeds(rows: DataFrame, spec: KernelSpec) -> DataFrame:
    """The exact state before each later chunk of a long ticker: ``ticker, _chunk, _seed``.

    All chunks run at once, each from the state that its halo rows lead to.
    While prices move, that is the true state to the last bit, because a
    smoother forgets where it began.  Where it is not (a price standing still
    across the cut), the chunk runs again from its predecessor's end, until
    every chunk starts where the one before it ended.
    """
    rows = rows.select("ticker", "_chunk", "date", OPENS, *spec.inputs())
    unseeded = _in_order(rows.withColumn(SEED, F.lit(None).cast("binary")))
    edges = staged(unseeded.mapInArrow(make_edges(spec), EDGE_FIELDS), "chunk-edges")
    before = F.lag("_end").over(Window.partitionBy("ticker").orderBy("_chunk"))
    while True:
        chained = edges.withColumn(SEED, before).where(F.col(SEED).isNotNull())
        wrong = chained.where(F.col(SEED) != F.col("_start")).select("ticker", "_chunk", SEED)
        if wrong.isEmpty():
            return chained.select("ticker", "_chunk", SEED)
        again = _in_order(_with_seeds(rows, wrong, "inner")).mapInArrow(make_edges(spec), EDGE_FIELDS)
        edges = staged(edges.join(wrong, ["ticker", "_chunk"], "left_anti").unionByName(again), "chunk-edges")


def apply_kernel(
    df: DataFrame, spec: KernelSpec, passthrough: list[str], *, seeds: DataFrame | None = None, states: bool = False
) -> DataFrame:
    """``passthrough`` columns and the kernel's outputs for every row of ``df``.

    ``df`` must be partitioned by ``(ticker, _chunk)``.  Where it has a column
    ``_opens`` (true on the first own row of a chunk after a ticker's first),
    those chunks go on from where the one before ended, or from ``seeds``
    (``ticker, _chunk, _seed``) if given.  With ``states``, ``_state`` is set on some rows,
    each chunk's last among them.
    """
    seeded = OPENS in df.columns
    rows = df.select(*dict.fromkeys(["ticker", "_chunk", "date", *([OPENS] if seeded else []), *passthrough, *spec.inputs()]))
    if seeded:
        rows = _with_seeds(rows, chunk_seeds(df, spec) if seeds is None else seeds, "left")
    fields = [df.schema[c] for c in passthrough] + spec.output_fields()
    fields += [T.StructField(STATE, T.BinaryType())] if states else []
    return _in_order(rows).mapInArrow(make_kernel(spec, passthrough, seeded, states), T.StructType(fields))
