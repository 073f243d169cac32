"""Removal of long byte strings that occur more than once in a corpus.

A suffix array by prefix doubling ranks positions by their first bytes and
doubles that length until ranks are unique or long enough.  Here Spark does the
first round only at anchors: of the 50-byte strings in every window of the
wanted length, the one with the smallest fingerprint.  Equal windows have equal
anchors, so a window whose anchor occurs once is unique and takes no further
part.  The other windows meet by anchor in the second shuffle, where their ranks
are sorted at 50, 100 and then all bytes, and unique ones leave after each sort.

Windows of an anchor that occurs very often are not gathered.  Each slice of the
corpus sends the fingerprint of every different one once, and learns which of them
are repeated.  So a passage in most documents costs one entry per slice.

Texts are known by a hash throughout, so exact copies cost one text's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.llm.tables import shuffle_partitions, stored
from barlab.llm.text import Prefixes, mix, text_slices

ANCHOR = 50
_U = np.uint64
_WINDOWS_AT_ONCE = 1_000_000
_OFTEN = 1_000


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least (or largest) of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _window_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint at every position, and the anchor fingerprint of the window that starts there.

    A start without a whole window in its document has anchor 0.
    """
    prints = Prefixes(data).rolling(ANCHOR) | _U(1)
    starts = len(data) - length + 1
    if starts <= 0:
        return prints, np.zeros(0, _U)
    anchors = _sliding(prints, length - ANCHOR + 1, np.minimum)
    step = np.zeros(len(data) + 1, np.int8)
    sizes = np.diff(offsets)
    whole = sizes >= length
    step[offsets[:-1][whole]] += 1
    step[offsets[1:][whole] - length + 1] -= 1
    return prints, anchors * np.cumsum(step[:starts], dtype=np.int8).astype(_U)


def _dealt(anchor: np.ndarray, parts: int) -> np.ndarray:
    return ((mix(anchor) >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)


def _cuts(groups: np.ndarray) -> list[tuple[int, int]]:
    """First and end index of every run of equal values."""
    first = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)).tolist() if len(groups) else []
    return list(zip(first, [*first[1:], len(groups)]))


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values are there more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _repeated_anchors(keyed: DataFrame, length: int, parts: int) -> DataFrame:
    """``key, often, anchors``: the anchors of each text that also occur elsewhere; several rows per text.

    Those that occur over ``_OFTEN`` times have rows of their own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part, data, offsets in text_slices(batches):
            prints, anchors = _window_anchors(data, offsets, length)
            if not anchors.any():
                continue
            around = np.zeros(len(prints) + length - ANCHOR, _U)
            around[length - ANCHOR : length - ANCHOR + len(anchors)] = anchors
            at = np.flatnonzero(_sliding(around, length - ANCHOR + 1, np.maximum) == prints)
            owner = np.searchsorted(offsets, at, "right") - 1
            keys = part.column("key").to_pylist()
            new = np.array([not (k in seen or seen.add(k)) for k in keys])
            at, owner = at[new[owner]], owner[new[owner]]
            where = _dealt(prints[at], parts)
            order = np.argsort(where, kind="stable")
            at, owner, where = at[order], owner[order], where[order]
            key = np.array(keys, np.int64)[owner]
            place = (at - offsets[owner]).astype(np.int32)
            rows = [(int(where[a]), prints[at[a:b]].tobytes(), key[a:b].tobytes(), place[a:b].tobytes()) for a, b in _cuts(where)]
            if rows:
                kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["part", "anchors", "keys", "places"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, keys, places = [], [], []
        for batch in batches:
            for _, a, k, p in zip(*[c.to_pylist() for c in batch.columns]):
                anchors.append(np.frombuffer(a, _U)), keys.append(np.frombuffer(k, np.int64)), places.append(np.frombuffer(p, np.int32))
        if not anchors:
            return
        anchor, key, place = map(np.concatenate, (anchors, keys, places))
        keep = _repeated(anchor)
        anchor, key, place = anchor[keep], key[keep], place[keep]
        order = np.lexsort((place, key, anchor))
        anchor, key, place = anchor[order], key[order], place[order]
        other = np.ones(len(anchor), bool)  # a copy of a text adds nothing to the text itself
        other[1:] = (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1]) | (place[1:] != place[:-1])
        anchor, key = anchor[other], key[other]
        times = np.array([b - a for a, b in _cuts(anchor)], np.int64)
        times = np.repeat(times, times)
        for often, keep in ((False, (times > 1) & (times <= _OFTEN)), (True, times > _OFTEN)):
            order = np.argsort(key[keep], kind="stable")
            values, owner = anchor[keep][order], key[keep][order]
            runs = _cuts(owner)
            for i in range(0, len(runs), 10_000):
                some = runs[i : i + 10_000]
                lists = [values[a:b].tobytes() for a, b in some]
                columns = [pa.array(owner[[a for a, _ in some]]), pa.array([often] * len(some)), pa.array(lists, pa.binary())]
                yield pa.record_batch(columns, ["key", "often", "anchors"])

    packed = keyed.mapInArrow(find, "part int, anchors binary, keys binary, places binary")
    return packed.repartition(parts, "part").mapInArrow(repeated, "key long, often boolean, anchors binary")


def _spans(text: np.ndarray, start: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """``key, start, end`` of every run of window starts that follow one another in a text."""
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] > start[:-1] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(text)) - 1 if len(text) else heads
    for i in range(0, len(heads), 50_000):
        h, t = heads[i : i + 50_000], tails[i : i + 50_000]
        columns = [pa.array(text[h]), pa.array(start[h].astype(np.int64)), pa.array(start[t].astype(np.int64) + length)]
        yield pa.record_batch(columns, ["key", "start", "end"])


def _repeated_windows(anchored: DataFrame, length: int, parts: int) -> DataFrame:
    """``key, starts, ends``: runs of window starts whose window also starts elsewhere; several rows per text."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            _, anchors = _window_anchors(data, offsets, length)
            rows = []
            for i, (key, lists) in enumerate(zip(part.column("key").to_pylist(), part.column("anchors").to_pylist())):
                own = anchors[offsets[i] : max(offsets[i], offsets[i + 1] - length + 1)]
                runs = np.array(_cuts(own)).reshape(-1, 2)
                runs = runs[np.isin(own[runs[:, 0]], np.frombuffer(b"".join(lists), _U))]
                rows += [(own[a], key, a, offsets[i] + a, offsets[i] + b + length - 1) for a, b in runs.tolist()]
            if not rows:
                continue
            anchor, key, place, first, end = (np.array(c, t) for c, t in zip(zip(*rows), (_U, np.int64, np.int32, np.int64, np.int64)))
            where = _dealt(anchor, parts)
            order = np.argsort(where, kind="stable")
            where = where[order]
            packed = []
            for a, b in _cuts(where):
                own = order[a:b]
                joined = b"".join([data[x:y].tobytes() for x, y in zip(first[own].tolist(), end[own].tolist())])
                sizes = (end[own] - first[own]).astype(np.int32)
                packed.append((int(where[a]), anchor[own].tobytes(), key[own].tobytes(), place[own].tobytes(), sizes.tobytes(), joined))
            names = ["part", "anchors", "keys", "places", "sizes", "bytes"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*packed), [pa.int32()] + [pa.binary()] * 5)], names)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, keys, places, sizes, texts = [], [], [], [], []
        for batch in batches:
            for _, a, k, p, s, t in zip(*[c.to_pylist() for c in batch.columns]):
                anchors.append(np.frombuffer(a, _U)), keys.append(np.frombuffer(k, np.int64)), places.append(np.frombuffer(p, np.int32))
                sizes.append(np.frombuffer(s, np.int32)), texts.append(t)
        if not anchors:
            return
        anchor, key, place, size = map(np.concatenate, (anchors, keys, places, sizes))
        data = np.frombuffer(b"".join(texts), np.uint8)
        del texts
        first = np.cumsum(size, dtype=np.int64) - size
        order = np.argsort(anchor, kind="stable")
        windows = np.cumsum(size[order] - length + 1)
        group_ends = np.append(np.flatnonzero(np.diff(anchor[order])) + 1, len(order))
        at = 0
        while at < len(order):
            want = np.searchsorted(windows, (windows[at - 1] if at else 0) + _WINDOWS_AT_ONCE)
            end = int(group_ends[min(np.searchsorted(group_ends, max(want, at + 1)), len(group_ends) - 1)])
            own = order[at:end]
            at = end
            joined = np.concatenate([data[a:b] for a, b in zip(first[own].tolist(), (first[own] + size[own]).tolist())])
            begin = np.cumsum(size[own], dtype=np.int64) - size[own]
            found = _repeats_by_doubling(joined, begin, size[own], length)
            of = np.searchsorted(begin, found, "right") - 1
            text, start = key[own][of], place[own][of] + (found - begin[of])
            yield from _spans(text, start, length)

    packed = anchored.mapInArrow(contexts, "part int, anchors binary, keys binary, places binary, sizes binary, bytes binary")
    return packed.repartition(parts, "part").mapInArrow(repeated, "key long, start long, end long")


def _windows_met_often(anchored: DataFrame, length: int, parts: int) -> DataFrame:
    """The same as ``_repeated_windows``, by counts of whole windows' fingerprints per slice of the corpus."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            _, anchors = _window_anchors(data, offsets, length)
            keys = part.column("key").to_pylist()
            found = []
            for i, lists in enumerate(part.column("anchors").to_pylist()):
                own = anchors[offsets[i] : max(offsets[i], offsets[i + 1] - length + 1)]
                found.append(np.flatnonzero(np.isin(own, np.frombuffer(b"".join(lists), _U))))
            sizes = np.array([len(f) for f in found])
            start = np.concatenate(found)
            at = start + np.repeat(offsets[:-1], sizes)
            row = (np.repeat(np.array(keys, np.int64), sizes), start.astype(np.int32), Prefixes(data).of(at, at + length))
            # texts are there once, so the first one's key names the slice
            yield pa.record_batch([pa.array(keys[:1], pa.int64()), *[pa.array([c.tobytes()], pa.binary()) for c in row]], ["slice", "keys", "starts", "prints"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, prints in zip(*[c.to_pylist() for c in batch.columns]):
                values, times = np.unique(np.frombuffer(prints, _U), return_counts=True)
                where = _dealt(values, parts)
                order = np.argsort(where, kind="stable")
                values, several, where = values[order], times[order] > 1, where[order]
                rows = [(int(where[a]), name, values[a:b].tobytes(), several[a:b].tobytes()) for a, b in _cuts(where)]
                if rows:
                    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["part", "slice", "prints", "several"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])]
        if not rows:
            return
        prints = np.frombuffer(b"".join(r[2] for r in rows), _U)
        keep = _repeated(prints) | np.frombuffer(b"".join(r[3] for r in rows), bool)
        end = 0
        for _, name, own, _ in rows:
            begin, end = end, end + len(own) // 8
            if keep[begin:end].any():
                told = prints[begin:end][keep[begin:end]].tobytes()
                yield pa.record_batch([pa.array([name], pa.int64()), pa.array([told], pa.binary())], ["slice", "repeated"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, starts, prints, lists in zip(*[c.to_pylist() for c in batch.columns]):
                keep = np.isin(np.frombuffer(prints, _U), np.frombuffer(b"".join(lists), _U))
                yield from _spans(np.frombuffer(keys, np.int64)[keep], np.frombuffer(starts, np.int32)[keep], length)

    slices = stored(anchored.mapInArrow(windows, "slice long, keys binary, starts binary, prints binary"), "repeat-slices")
    packed = slices.select("slice", "prints").mapInArrow(counts, "part int, slice long, prints binary, several binary")
    told = packed.repartition(parts, "part").mapInArrow(repeated, "slice long, repeated binary")
    told = told.groupBy("slice").agg(F.collect_list("repeated").alias("repeated"))
    return slices.join(told, "slice").select("keys", "starts", "prints", "repeated").mapInArrow(spans, "key long, start long, end long")


def _repeats_by_doubling(data: np.ndarray, begin: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Starts of windows, each inside one of the given stretches, whose bytes are there more than once."""
    prints = Prefixes(data)
    counts = size.astype(np.int64) - length + 1
    starts = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    reach = ANCHOR
    rank = prints.of(starts, starts + reach)
    while len(starts):
        keep = _repeated(rank)
        starts, rank = starts[keep], rank[keep]
        if reach == length:
            break
        step = min(reach, length - reach)
        rank = mix(rank * _U(3) + prints.of(starts + step, starts + step + reach))
        reach += step
    return starts


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of every text without its repeated strings: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts count as UTF-8 bytes.  Each byte under a ``length``-byte string that also
    starts anywhere else in the input, in the same document or another, is removed.
    ``kept`` holds the remaining bytes, which need not be whole characters at the
    cuts.  One row per input row; a null text counts as empty.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    parts = shuffle_partitions(docs)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_key().alias("key"))
    anchors = stored(_repeated_anchors(keyed.select("key", "text"), length, parts), "repeat-anchors")

    def anchored(often: bool) -> DataFrame:
        lists = anchors.where(F.col("often") == often).groupBy("key").agg(F.collect_list("anchors").alias("anchors"))
        return keyed.select("key", "text").dropDuplicates(["key"]).join(lists, "key")

    windows = _repeated_windows(anchored(False), length, parts)
    if not anchors.where("often").isEmpty():
        windows = windows.union(_windows_met_often(anchored(True), length, parts))
    copies = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("end"))
    copies = copies.where((F.col("n") > 1) & (F.col("end") >= length)).select("key", F.lit(0).cast("long").alias("start"), "end")
    spans = stored(windows.union(copies), "repeat-spans").groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            sizes, removed, runs, kept = [], [], [], []
            for i, spans_of in enumerate(part.column("spans").to_pylist()):
                own = data[offsets[i] : offsets[i + 1]]
                step = np.zeros(len(own) + 1, np.int64)
                for span in spans_of or ():
                    step[span["start"]] += 1
                    step[span["end"]] -= 1
                gone = np.cumsum(step[:-1]) > 0
                sizes.append(len(own)), removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                kept.append(own[~gone].tobytes())
            counts = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
            yield pa.record_batch([part.column("doc_id"), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = keyed.join(spans, "key", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
