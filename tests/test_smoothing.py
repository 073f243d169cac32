"""The smoothing kernel against a plain row-by-row evaluation.

Series are made up for the test: random walks with missing values, series
that start missing, are all missing, are one row long or stay flat, cut into
Arrow batches at arbitrary points (inside series and on their boundaries).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from barlab.operators.smoothing import KernelSpec, ema_alpha, make_kernel, wilder_alpha

SPEC = KernelSpec(
    plain=(("ema", "x", ema_alpha(5)), ("smma", "x", wilder_alpha(14)), ("long", "x", ema_alpha(200))),
    ma=("x", ema_alpha(5), wilder_alpha(89)),
    dmi=(wilder_alpha(14), "tr", "pdm", "mdm"),
    rsi=(wilder_alpha(14), "gain", "loss"),
)
PASS = ["ticker", "_chunk", "i"]


def step(y, g, x, a):
    """One row of the smoother, evaluated directly from its definition."""
    if x is None or x != x:
        return (None, 0) if y is None else (y, g + 1)
    if y is None:
        return x, 0
    w = a / ((1.0 - a) ** (g + 1) + a) if g else a
    return y + w * (x - y), 0


def ratio100(num, den):
    if num is None or den is None or den == 0:
        return None
    return 100 * (num / den)


def sequential(rows):
    """Expected outputs per row, one series at a time."""
    out = []
    key = None
    for r in rows:
        if (r["ticker"], r["_chunk"]) != key:
            key = (r["ticker"], r["_chunk"])
            s = {n: (None, 0) for n in ("ema", "smma", "long", "f", "sl", "tr", "p", "m", "dx", "g", "l")}
            last = None
        o = {}
        for name, _, a in SPEC.plain:
            s[name] = step(*s[name], r["x"], a)
            o[name] = s[name][0]
        s["f"] = step(*s["f"], r["x"], SPEC.ma[1])
        s["sl"] = step(*s["sl"], r["x"], SPEC.ma[2])
        f, sl = s["f"][0], s["sl"][0]
        state = 1 if (f is not None and sl is not None and f > sl) else -1
        o["ma_cross"], o["prev_ma_cross"], last = state, last, state
        a = SPEC.dmi[0]
        for n, c in (("tr", "tr"), ("p", "pdm"), ("m", "mdm")):
            s[n] = step(*s[n], r[c], a)
        p, m = ratio100(s["p"][0], s["tr"][0]), ratio100(s["m"][0], s["tr"][0])
        dx = ratio100(abs(p - m), p + m) if p is not None and m is not None else None
        s["dx"] = step(*s["dx"], float("nan") if dx is None else dx, a)
        o["atr"] = s["tr"][0] if s["tr"][0] is not None else 0.0
        o["plus_di"], o["minus_di"], o["dx"] = p, m, dx
        o["adx"] = s["dx"][0] if s["dx"][0] is not None else 0.0
        s["g"] = step(*s["g"], r["gain"], SPEC.rsi[0])
        s["l"] = step(*s["l"], r["loss"], SPEC.rsi[0])
        gy, ly = s["g"][0], s["l"][0]
        if gy is None or ly is None:
            o["rsi"] = 0.0
        elif ly > 0:
            o["rsi"] = 100 - (100 / (1 + gy / ly))
        else:
            o["rsi"] = 100.0 if gy > 0 else 0.0
        out.append(o)
    return out


def made_up_rows(seed):
    rng = np.random.default_rng(seed)
    rows = []
    shapes = ["walk", "walk", "missing_start", "all_missing", "one_row", "flat", "flat_then_walk", "gappy"]
    for t, shape in enumerate(shapes):
        n = 1 if shape == "one_row" else int(rng.integers(2, 700))
        x = 100 + np.cumsum(rng.normal(0, 1, n))
        if shape in ("flat", "flat_then_walk"):
            x[: n if shape == "flat" else n // 2] = 42.0
        missing = rng.random(n) < (0.4 if shape == "gappy" else 0.05)
        if shape == "missing_start":
            missing[: min(n, 5)] = True
        if shape == "all_missing":
            missing[:] = True
        for chunk in range(2 if shape == "walk" else 1):
            for i in range(n):
                xv = None if missing[i] else float(x[i])
                d = float(rng.normal(0, 1))
                rows.append(
                    {
                        "ticker": f"T{t}",
                        "_chunk": chunk,
                        "i": i,
                        "x": xv,
                        "tr": None if missing[i] else abs(d) + (0.0 if shape == "flat" else 0.5),
                        "pdm": 0.0 if shape == "flat" else max(d, 0.0),
                        "mdm": 0.0 if shape == "flat" else max(-d, 0.0),
                        "gain": 0.0 if shape == "flat" else max(d, 0.0),
                        "loss": 0.0 if shape == "flat" else max(-d, 0.0),
                    }
                )
    return rows, rng


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def batched(rows, rng, pieces):
    """The rows as Arrow batches cut at random places."""
    table = pa.Table.from_pylist(rows)
    cuts = sorted(set(rng.integers(1, len(rows), pieces).tolist()) | {0, len(rows)})
    return [table.slice(a, b - a).to_batches()[0] for a, b in zip(cuts, cuts[1:]) if b > a]


def run_kernel(batches):
    return pa.Table.from_batches(list(make_kernel(SPEC, PASS)(iter(batches))))


def assert_equals_row_by_row(rows, rng, pieces):
    got = run_kernel(batched(rows, rng, pieces)).to_pylist()
    expected = sequential(rows)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for name, value in e.items():
            if name in ("ma_cross", "prev_ma_cross"):
                assert g[name] == value, (g, e, name)
            else:
                assert close(g[name], value), (g, e, name)


@pytest.mark.parametrize("pieces", [12, 400])
@pytest.mark.parametrize("seed", range(6))
def test_kernel_equals_row_by_row(seed, pieces):
    assert_equals_row_by_row(*made_up_rows(seed), pieces)


@pytest.mark.parametrize("moving", [300, 16_500])
def test_averages_keep_their_ratio_while_a_price_stands_still(moving):
    """After the last move RSI and the directional indicators stay where they were."""
    rng = np.random.default_rng(moving)
    x = np.concatenate([100 + np.cumsum(rng.normal(0, 1, moving)), np.zeros(5000)])
    x[moving:] = x[moving - 1]
    d = np.diff(x, prepend=x[0])
    up, down = np.maximum(d, 0.0).tolist(), np.maximum(-d, 0.0).tolist()
    rows = [
        {"ticker": "T", "_chunk": 0, "i": i, "x": float(v), "tr": abs(float(m)), "pdm": u, "mdm": w, "gain": u, "loss": w}
        for i, (v, m, u, w) in enumerate(zip(x, d, up, down))
    ]
    assert_equals_row_by_row(rows, rng, 9)
    last = run_kernel(batched(rows, rng, 9)).to_pylist()
    for name in ("rsi", "plus_di", "minus_di"):
        assert last[-1][name] == pytest.approx(last[moving][name], rel=1e-9)
        assert 0 < last[-1][name] < 100


@pytest.mark.parametrize("seed", range(3))
def test_batching_does_not_change_a_bit(seed):
    rows, rng = made_up_rows(seed)
    few = run_kernel(batched(rows, rng, 3))
    many = run_kernel(batched(rows, rng, 40))
    assert few.equals(many)
