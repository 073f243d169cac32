"""Removal of lines that a corpus already has, exactly or up to a few edits.

How many edits are allowed grows with the line.  Short lines are joined by edit
distance over segments.  With one segment more than the edits allowed, at least one
survives in any line close enough; here one more is cut, so two survive, and lines
that share only a stock phrase do not meet.  Each line looks its substrings up among
the segments of lines of equal or slightly smaller length, only where that many edits
can have moved them.

Long lines are cut where their words end, and meet by runs of three words, rarest
first.  An edit changes at most four runs, so of two close lines' runs in that order,
the first common one stands among the first ``4 * edits + 1`` of both, and at nearly
the same place in the line.  A stock sentence that many lines share comes last in the
order and seldom counts.  Lines of few words meet by substrings instead, chosen so that
any stretch that so few edits must leave whole holds one.

Pairs whose characters differ too much to be close are left out, the others verified
with a banded edit distance.  Every line is compared with the
earliest that shares a key first, and only lines that this leaves open with the others,
so a large group of near copies costs about one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.llm.tables import COUNTERS, class_counts, shuffle_partitions, stored
from barlab.llm.text import Prefixes, mix, text_slices

MOST_BROADCAST = 1_000_000
_RUN_WORDS = 3
_RUNS_AN_EDIT = _RUN_WORDS + 1
_U = np.uint64


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, doc, line_no, line, h`` of the lines that are not blank; ``doc`` tells rows with one id apart."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return rows.where(F.col("line").rlike(r"\S")).withColumn("h", F.xxhash64("line"))


def _segment_keys(most_edits: int) -> Column:
    """Pairs of the line's own segments, and every pair of substrings that can be one in a close line not longer."""
    keys, count = [], most_edits + 2
    moves = range(-most_edits, most_edits + 1)
    for shorter, i, j, a, b in product(range(most_edits + 1), range(count), range(count), moves, moves):
        # edits before, between and after two untouched segments account for how far those have moved
        if i >= j or abs(a) + abs(b - a) + abs(shorter - b) > most_edits:
            continue
        if (i == 0 and a) or (j == i + 1 and a != b) or (j == count - 1 and b != shorter):
            continue
        length = F.length("line") - shorter
        base, longer = F.floor(length / count).cast("int"), (length % count).cast("int")
        start = [base * k + F.greatest(F.lit(0), longer - (count - k)) for k in range(count + 1)]
        runs = [(i, j + 1, a)] if j == i + 1 else [(i, i + 1, a), (j, j + 1, b)]
        parts = [F.substring("line", start[k] + move + 1, start[end] - start[k]) for k, end, move in runs]
        key = F.xxhash64(length, F.lit(i), F.lit(j), *parts)
        keys.append(F.struct(key.alias("key"), F.lit(shorter == a == b == 0).alias("segment")))
    return F.array(*keys)


def _short_members(lines: DataFrame, most_edits: int) -> DataFrame:
    """``key, h, length, place, segment`` of lines that share a key which is a segment in one of them."""
    keys = lines.select("h", F.length("line").alias("length"), F.explode(_segment_keys(most_edits)).alias("k"))
    keys = keys.select("k.key", "h", "length", F.lit(0).alias("place"), "k.segment")
    shared = keys.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high"), F.max("segment").alias("segment"))
    shared = stored(shared.where("low != high and segment").select("key"), "line-shared")
    return keys.join(_few(shared), "key").distinct()


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words end, as indexes of their last bytes.

    A word ends with any ASCII character but letters and digits, and with any character
    of three bytes and more, so scripts without spaces have words too.
    """
    ends = (data < 48) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128))
    for first, last, more in ((0xE0, 0xEF, 2), (0xF0, 0xFF, 3)):
        at = np.flatnonzero((data >= first) & (data <= last)) + more
        ends[at[at < len(data)]] = True
    ends[offsets[1:] - 1] = True
    return np.flatnonzero(ends)


def _word_runs(data: np.ndarray, offsets: np.ndarray, prints: Prefixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, line and first byte of every run of three words."""
    ends = _word_ends(data, offsets)
    starts = np.insert(ends[:-1] + 1, 0, 0)
    words, line = prints.of(starts, ends + 1), np.searchsorted(offsets, starts, "right") - 1
    n = max(0, len(words) - _RUN_WORDS + 1)
    run = np.zeros(n, _U)
    for i, factor in enumerate(mix(np.arange(1, _RUN_WORDS + 1, dtype=_U)) | _U(1)):
        run += words[i : i + n] * factor
    whole = line[:n] == line[len(line) - n :]
    return mix(run)[whole], line[:n][whole], starts[:n][whole]


def _substrings(grams: np.ndarray, window: int) -> np.ndarray:
    """The indexes of the least fingerprint in every window of a line."""
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1) + np.arange(len(grams) - window + 1))


def _halves(numbers: np.ndarray) -> bytes:
    """The lower halves of 32-bit numbers, then the upper ones, which compress to nothing where numbers are small."""
    return numbers.astype(np.uint32).view(np.uint16).reshape(-1, 2).T.tobytes()


def _from_halves(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint16).reshape(2, -1).T).view(np.int32).ravel()


def _long_members(lines: DataFrame, chars_per_edit: int) -> DataFrame:
    """``key, h, length, place, segment`` of long lines that share an early run of words, or a substring."""
    # so many bytes in a row are left whole by the edits that a long line allows
    whole = 2 * (chars_per_edit - 1) // 3
    gram = max(1, whole // 3)
    ranges = shuffle_partitions(lines)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(batches, "line"):
            yield _word_runs(data, offsets, Prefixes(data))[0]

    frequency = lines.sparkSession.sparkContext.broadcast(class_counts(lines.select("line"), runs))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "line"):
            prints, h = Prefixes(data), part.column("h").to_numpy()
            chars = np.insert(np.cumsum((data & 0xC0) != 0x80), 0, 0)
            length = np.diff(chars[offsets])
            run, line, start = _word_runs(data, offsets, prints)
            order = np.lexsort((run, frequency.value[run & _U(COUNTERS - 1)], line))
            count = np.bincount(line, minlength=len(h))
            most = _RUNS_AN_EDIT * (length // chars_per_edit)
            early = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) <= most[line]
            picked = order[early]
            found = [(run[picked], line[picked], start[picked])]
            few = np.flatnonzero(count <= most)
            grams = prints.rolling(gram) if len(few) else None
            for i in few.tolist():
                at = _substrings(grams[offsets[i] : offsets[i + 1] - gram + 1], whole - gram + 1) + offsets[i]
                found.append((grams[at], np.full(len(at), i), at))
            key, line, start = map(np.concatenate, zip(*found))
            place = (chars[start] - chars[offsets[line]]).astype(np.int32)
            where = ((key >> _U(32)) * _U(ranges) >> _U(32)).astype(np.int64)
            order = np.lexsort((line, where))
            cuts = np.searchsorted(where[order], np.arange(ranges + 1))
            packed = []
            for r in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[r] : cuts[r + 1]]
                of, times = np.unique(line[own], return_counts=True)
                packed.append((r, key[own].astype(np.uint32).tobytes(), _halves(place[own]), h[of].tobytes(), _halves(length[of]), _halves(times)))
            if packed:
                names = ["range", "keys", "places", "lines", "lengths", "times"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*packed), [pa.int32()] + [pa.binary()] * 5)], names)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for r, k, p, h, n, t in zip(*[c.to_pylist() for c in batch.columns]):
                times = _from_halves(t)
                # the range stands for the upper half of the keys
                whole_keys = np.frombuffer(k, np.uint32).astype(_U) | _U(r << 32)
                rows.append((whole_keys, _from_halves(p), np.repeat(np.frombuffer(h, np.int64), times), np.repeat(_from_halves(n), times)))
        if not rows:
            return
        key, place, h, length = map(np.concatenate, zip(*rows))
        rows.clear()
        group = key
        for distance in (0, 1, 0):
            by = (place, length)[distance]
            order = np.lexsort((by, group))
            key, place, h, length, group, by = (x[order] for x in (key, place, h, length, group, by))
            first = np.insert(group[1:] != group[:-1], 0, True)
            at = np.flatnonzero(first)
            most = np.repeat(np.maximum.reduceat(length, at) // chars_per_edit, np.diff(at, append=len(group)))
            # lines further apart than the edits allowed cannot be close
            first[1:] |= by[1:] - by[:-1] > most[1:]
            at = np.flatnonzero(first)
            sizes = np.diff(at, append=len(group))
            several = np.repeat(np.minimum.reduceat(h, at) != np.maximum.reduceat(h, at), sizes)
            group = np.repeat(np.arange(len(at)), sizes)[several]
            key, place, h, length = key[several], place[several], h[several], length[several]
            if not len(key):
                return
        key = mix(key + mix(group.astype(_U))).view(np.int64)
        for at in range(0, len(key), 100_000):
            part = slice(at, at + 100_000)
            yield pa.record_batch([pa.array(c[part]) for c in (key, h, length, place)], ["key", "h", "length", "place"])

    packed = lines.select("h", "line").mapInArrow(keys, "range int, keys binary, places binary, lines binary, lengths binary, times binary")
    members = packed.repartitionById(ranges, "range").mapInArrow(shared, "key long, h long, length int, place int")
    return members.distinct().withColumn("segment", F.lit(True))


def _with_letters(lines: DataFrame) -> DataFrame:
    """``h, line, letters``: for each of 64 classes of characters, whether the line has an odd number of them.

    An edit changes at most two of these bits.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "line"):
            # the last byte of a character tells most about it
            last = np.flatnonzero(np.append((data[1:] & 0xC0) != 0x80, True))
            line = np.searchsorted(offsets, last, "right") - 1
            odd = np.bincount(line * 64 + (data[last] & 63), minlength=64 * len(part)) & 1
            letters = np.packbits(odd.astype(np.uint8).reshape(-1, 64), axis=1).view(np.int64).ravel()
            yield pa.record_batch([part.column("h"), part.column("line"), pa.array(letters)], ["h", "line", "letters"])

    return lines.select("h", "line").mapInArrow(add, "h long, line string, letters long")


def _few(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def lines_close_to_earlier(lines: DataFrame, firsts: DataFrame, most_edits: int, chars_per_edit: int) -> DataFrame:
    """The hashes ``h`` of lines with a different, close line before them.

    ``lines`` has ``h, line``; ``firsts`` has ``h`` and, as ``first``, where each line stands first.
    """

    def edits(length: Column) -> Column:
        return F.greatest(F.lit(most_edits), F.floor(length / chars_per_edit).cast("int"))

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(texts.select(F.col("h").alias("before"), F.col("line").alias("line_before")), "before").join(texts, "h")
        most = edits(F.least(F.length("line"), F.length("line_before")))
        return both.where(F.call_function("levenshtein", "line", "line_before", most) >= 0).select("h").distinct()

    # a line just long enough can be close to one that is not
    long, length = (most_edits + 1) * chars_per_edit, F.length("line")
    short = _short_members(lines.where(length < long + most_edits), most_edits)
    shared = stored(short.unionByName(_long_members(lines.where(length >= long), chars_per_edit)), "line-keys")
    wanted = stored(shared.select("h").distinct(), "line-wanted")
    texts = stored(_with_letters(lines.select("h", "line").join(_few(wanted), "h").dropDuplicates(["h"])), "line-texts")
    members = stored(shared.join(texts.select("h", "letters").join(firsts.select("h", "first"), "h"), "h"), "line-members")

    earliest = members.groupBy("key").agg(F.min(F.struct("first", "h", "length", "place", "letters")).alias("e"))
    earliest = earliest.select("key", F.col("e.h").alias("before"), *[F.col(f"e.{c}").alias(f"{c}_before") for c in ("length", "place", "letters")])
    most = edits(F.least("length", "length_before"))
    near = (F.abs(F.col("length") - F.col("length_before")) <= most) & (F.abs(F.col("place") - F.col("place_before")) <= most)
    near &= F.bit_count(F.col("letters").bitwiseXOR(F.col("letters_before"))) <= 2 * most
    found = stored(verified(members.join(earliest, "key").where(near & (F.col("h") != F.col("before"))).select("h", "before")), "line-close")
    rest = members.join(found, "h", "left_anti").join(earliest.select("key", F.col("before").alias("seen")), "key")
    others = members.select("key", *[F.col(c).alias(f"{c}_before") for c in ("first", "length", "place", "letters", "segment")], F.col("h").alias("before"))
    open_pairs = rest.join(others, "key").where(near & F.expr("first_before < first and before != seen and (segment or segment_before)"))
    return found.union(verified(open_pairs.select("h", "before")))


def drop_known_lines(docs: DataFrame, most_edits: int = 1, least_chars: int = 20, chars_per_edit: int = 50) -> DataFrame:
    """The documents without lines that came before: the columns of the input, then ``n_lines, n_removed``.

    Columns of those two names in the input are replaced.

    A line goes if the same line, or a close one, stands earlier in the corpus by
    ``doc_id`` and line number.  Close lines are ``most_edits`` edits apart, or one for
    every ``chars_per_edit`` characters of the shorter line if that is more.  Lines under ``least_chars`` characters go only if they are
    the same, and blank lines always stay.  One row per input row: equal rows are treated
    alike, a null text stays null with no lines, and a text of known lines only becomes
    empty.
    """
    lines = _lines(docs)
    long = lines.where(F.length(F.trim("line")) >= least_chars)
    place = F.struct("doc_id", "doc", "line_no")
    firsts = stored(lines.groupBy("h").agg(F.min(place).alias("first"), F.count("*").alias("n")), "line-firsts")
    later = stored(lines_close_to_earlier(long, firsts, most_edits, chars_per_edit), "line-later")
    known = firsts.where("n > 1").join(later, "h", "left_anti").select("h", "first")
    known = known.union(later.select("h", F.lit(None).cast(firsts.schema["first"].dataType)))
    gone = lines.select("doc_id", "doc", "line_no", "h").join(known, "h").where(F.col("first").isNull() | (F.col("first") != place))
    gone = gone.groupBy("doc").agg(F.collect_set("line_no").alias("gone"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("doc")).join(gone, "doc", "left")
    rows = rows.select("row", "gone", F.split("row.text", "\n").alias("every"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("every") - 1), "gone")
    left = F.array_join(F.transform(kept, lambda i: F.get("every", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(left)
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    sizes = [F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)) for c in ("every", "gone")]
    return rows.select(*columns, sizes[0].alias("n_lines"), sizes[1].alias("n_removed"))
