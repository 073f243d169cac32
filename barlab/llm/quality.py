"""Quality classifier: kernel ridge regression on document statistics.

Each text becomes a short row of statistics: shares of letters, digits and
marks, word and line lengths, repetition.  Random Fourier features stand in for
a Gaussian kernel over these rows.  Every partition sums its part of the
normal equations, and an isotonic fit on labelled rows that the ridge fit
has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.llm.scoring import bounded_sample, fold, isotonic_steps
from barlab.llm.tables import stored
from barlab.llm.text import Prefixes, text_slices, word_bounds, LOWER_VALUES

FEATURES = 256
RIDGE = 1e-3
MOST_LABELLED = 200_000
_SUM_TASKS = 16

_CLASS = np.full(256, 7, np.uint8)  # marks
_CLASS[128:192] = 6  # later bytes of a character
_CLASS[192:] = 5
_CLASS[48:58] = 4
_CLASS[97:123] = 3
_CLASS[65:91] = 2
_CLASS[10] = 1
_CLASS[[32, 9, 11, 12, 13]] = 0
STATISTICS = 15


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per document; zeros for an empty one."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n, dtype=np.int64) * 8, np.diff(offsets))
    kinds = np.bincount(owner + _CLASS[data], minlength=8 * n).reshape(n, 8).astype(float)
    chars = np.maximum(kinds.sum(1) - kinds[:, 6], 1)
    letters = np.maximum(kinds[:, 2] + kinds[:, 3] + kinds[:, 5], 1)
    starts, ends, firsts = word_bounds(data, offsets)
    prints = Prefixes(data, LOWER_VALUES).of(starts, ends)
    lengths = (ends - starts).astype(float)
    sums = np.concatenate([[0.0], np.cumsum(lengths)])
    squares = np.concatenate([[0.0], np.cumsum(lengths**2)])
    last_mark = np.concatenate([[0], np.cumsum(_CLASS[data[ends - 1]] == 7)])
    alone = np.concatenate([[0], np.cumsum((lengths == 1) & (_CLASS[data[starts]] == 7))])
    words = np.diff(firsts)
    some = np.maximum(words, 1)
    mean = (sums[firsts[1:]] - sums[firsts[:-1]]) / some
    spread = np.sqrt(np.maximum((squares[firsts[1:]] - squares[firsts[:-1]]) / some - mean**2, 0))
    pairs = np.zeros(len(prints), np.uint64)
    pairs[:-1] = prints[:-1] * np.uint64(3) + prints[1:]
    distinct, distinct_pairs = np.ones(n), np.ones(n)
    for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        if b - a > 1:
            own = np.sort(prints[a:b])
            distinct[i] = (1 + np.count_nonzero(own[1:] != own[:-1])) / (b - a)
            own = np.sort(pairs[a : b - 1])
            distinct_pairs[i] = (1 + np.count_nonzero(own[1:] != own[:-1])) / (b - a - 1)
    return np.column_stack([
        np.log1p(words), mean, spread, np.log1p(words / (kinds[:, 1] + 1)),
        kinds[:, 0] / chars, kinds[:, 1] / chars, kinds[:, 2] / letters, kinds[:, 4] / chars, kinds[:, 5] / letters,
        kinds[:, 7] / chars, np.sqrt((last_mark[firsts[1:]] - last_mark[firsts[:-1]]) / some),
        np.sqrt((alone[firsts[1:]] - alone[firsts[:-1]]) / some), distinct, distinct_pairs, np.minimum(words, 5) / 5.0,
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics of each whole text, and ``text_hash``, its ``xxhash64``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            values = pa.array(_statistics(data, offsets).ravel())
            ends = pa.array(np.arange(0, len(values) + 1, STATISTICS, dtype=np.int32))
            columns = [part.column("doc_id"), pa.ListArray.from_arrays(ends, values), part.column("text_hash")]
            yield pa.record_batch(columns, ["doc_id", "statistics", "text_hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(rows, f"doc_id {kind}, statistics array<double>, text_hash long")


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.sqrt(2.0 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.column_stack([waves, z, np.ones(len(z))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.fourier(statistics) @ self.weights, *self.steps), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def fit_quality(labelled: DataFrame, most: int = MOST_LABELLED, seed: int = 11) -> QualityModel:
    """Fits on rows ``doc_id, statistics, label``; of more than ``most`` rows, on a hash sample of about that many.

    Every fifth row is kept for the calibration.  Without labelled rows every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    rows = stored(bounded_sample(labelled.where("label is not null"), most, "doc_id").repartition(_SUM_TASKS, "doc_id"), "quality-labelled")
    moments = rows.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    model = QualityModel(
        np.array([m[1] for m in moments] or [0.0] * STATISTICS),
        np.array([m[2] or 1.0 for m in moments] or [1.0] * STATISTICS),
        rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES)),
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + STATISTICS + 1),
        (np.array([0.0]), np.array([0.5])),
    )
    if not moments:
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            z = model.fourier(_matrix(batch.column("statistics")))
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            total = total + z.T @ np.column_stack([z, y])
        if not np.isscalar(total):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["part"])

    kept = fold(5) == 0
    parts = rows.where(~kept).select("statistics", "label").mapInArrow(sums, "part binary").collect()
    size = len(model.weights)
    if parts:
        total = sum(np.frombuffer(p[0]).reshape(size, size + 1) for p in parts)
        model.weights = np.linalg.solve(total[:, :size] + RIDGE * np.trace(total[:, :size]) / size * np.eye(size), total[:, size])
    held = rows.where(kept).select("statistics", "label").toArrow()
    if held.num_rows:
        raw = model.fourier(_matrix(held["statistics"].combine_chunks())) @ model.weights
        model.steps = isotonic_steps(raw, held["label"].to_numpy().astype(float))
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document: ``doc_id, held_out, score, predicted, text_hash``.

    The model learns only from labels of documents outside the held-out fold.
    Null and empty texts get the score of an empty text; repeated labels of
    a document count once, by their largest value.  ``text_hash`` is the text's
    ``xxhash64`` and tells rows with one id apart.
    """
    statistics = stored(document_statistics(docs), "quality-statistics")
    held_out = fold(3) == 1
    truth = labels.where(~held_out & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    model = fit_quality(statistics.join(truth, "doc_id"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(_matrix(batch.column(1)))), batch.column(2)], ["doc_id", "score", "text_hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = statistics.mapInArrow(scores, f"doc_id {kind}, score double, text_hash long")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_hash")
