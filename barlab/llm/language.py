"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters
in order.  A document gets the language whose profile puts the document's own
most frequent n-grams least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.llm.scoring import fold
from barlab.llm.text import text_slices

PROFILE = 400
UNDETERMINED = "und"
_BITS = np.uint64(21)
_GRAMS_KEPT = 2_000_000


def _lower_letters() -> np.ndarray:
    """For each code point its lower-case form, or 0 where it is no letter; none lies beyond the table."""
    table = np.zeros(0x34000, np.uint64)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


class NGrams:
    """Cuts texts into n-grams; what is no letter counts as a gap between words."""

    def __init__(self) -> None:
        self._letters = _lower_letters()

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """All n-grams in a slice of documents, and each document's range in them."""
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        letters = self._letters[np.minimum(codes, len(self._letters) - 1)]
        padded = np.zeros(len(letters) + 2 * len(chars), np.uint64)
        shift = 2 * np.repeat(np.arange(len(chars) - 1), np.diff(chars)) + 1
        padded[np.arange(len(letters)) + shift] = letters
        one, two, three = padded[:-2], padded[1:-1], padded[2:]
        pairs = (one << _BITS) | two
        grams = np.column_stack([two, pairs, (pairs << _BITS) | three])
        # a gap alone, twice, or in the middle says nothing
        grams[:, 1][(one == 0) & (two == 0)] = 0
        grams[:, 2][two == 0] = 0
        bounds = chars + 2 * np.arange(len(chars))
        return grams, list(zip(bounds[:-1].tolist(), np.minimum(bounds[1:], len(grams)).tolist()))


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in code order, and their counts."""
    own = np.sort(grams, axis=None)
    own = own[np.searchsorted(own, 1) :]
    first = np.flatnonzero(np.diff(own, prepend=np.uint64(0)))
    return own[first], np.diff(first, append=len(own))


def language_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of every language, most frequent first, over all rows ``text, lang``."""
    ngrams = NGrams()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in totals.items():
                gram, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

        for part, data, offsets in text_slices(batches):
            grams, ranges = ngrams.of(data, offsets)
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, (a, b) in zip(part.column("lang").to_pylist(), ranges):
                by_lang.setdefault(lang, []).append(grams[a:b])
            for lang, own in by_lang.items():
                counted = _counted(np.concatenate(own))
                totals.setdefault(lang, []).append(counted)
                held += len(counted[0])
            if held > _GRAMS_KEPT:
                yield from rows()
                totals, held = {}, 0
        yield from rows()

    counts = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = counts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row.

    The score is the share of the greatest possible distance that the best profile
    saves.  A text that is null or has no letter is ``und`` with score 0, and so is
    any text if no language was learned.  Ties go to the first name.
    """
    ngrams = NGrams()
    names = sorted(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.uint64)]))
    ranks = np.full((len(known), len(names)), size, np.int32)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            grams, ranges = ngrams.of(data, offsets)
            found, scores = [], []
            for a, b in ranges:
                gram, n = _counted(grams[a:b])
                if not len(gram) or not names:
                    found.append(UNDETERMINED), scores.append(0.0)
                    continue
                if len(n) > size:
                    often = np.flatnonzero(n >= np.partition(n, len(n) - size)[len(n) - size])
                    gram, n = gram[often], n[often]
                gram = gram[np.argsort(-n, kind="stable")[:size]]
                at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                place = np.where((known[at] == gram)[:, None], ranks[at], size)
                away = np.abs(place - np.arange(len(gram))[:, None])
                away[place == size] = size
                distance = away.sum(0)
                best = int(distance.argmin())
                found.append(names[best]), scores.append(1.0 - distance[best] / (size * len(gram)))
            yield pa.record_batch([part.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learned from the ``lang`` of the documents outside the held-out fold."""
    held_out = fold(3) == 1
    found = identify_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
