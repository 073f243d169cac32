"""Toxicity: a small convolutional text classifier.

Words are hashed to rows of an embedding table.  Filters one, two and three words
wide run over the whole text, the largest answer of each filter is kept, and a
logistic layer weighs those.  Every labelled text takes part: four of five train the
network, the fifth sets its thresholds.  The training texts are packed into parts of
bounded size.  The first part gives the start, then all parts go on from there at the
same time, and their networks are averaged after each round.

The threshold is calibrated for each language; a text's language is the one that
most of its words were seen in during training, so scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.llm.scoring import fold
from barlab.llm.tables import stored
from barlab.llm.text import text_slices, word_prints

BUCKETS = 1 << 20
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PART_CHARS = 24_000_000
_STEPS = 4_000
_ROUNDS = 2
_PASSES = 2
_BLOCKS = 64
_BINS = 100
_BATCH = 16
_RATE = 0.02


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words, letters only matter as bytes, and each document's first word."""
    prints, firsts = word_prints(np.where(_MARKS[data], 32, data).astype(np.uint8), offsets)
    return (prints >> np.uint64(44)).astype(np.int32), firsts


_MARKS = np.zeros(256, bool)
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _filled(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero(table.reshape(BUCKETS, -1).any(1)).astype(np.int32)
    return rows, table[rows]


def _whole(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    table = np.zeros((BUCKETS, *values.shape[1:]), np.float32)
    table[rows] = values
    return table


@dataclass
class ToxicityModel:
    words: np.ndarray
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    def __getstate__(self) -> dict:
        """Sent to the tasks without the rows of words that say nothing."""
        return self.__dict__ | {"words": _filled(self.words)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"words": _whole(*state["words"])}

    def strongest(self, ids: np.ndarray, ranges: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The largest answer of every filter in each text, not below 0, and the first word of where it was."""
        found = np.zeros((len(ranges), len(self.weights)), np.float32)
        where = np.full(found.shape, -1, np.int64)
        x = self.words[ids]
        for k, (width, filters, shifts) in enumerate(zip(WIDTHS, self.filters, self.shifts)):
            n = len(ids) - width + 1
            if n <= 0:
                continue
            answers = sum((x[j : j + n] @ filters[j] for j in range(width)), start=shifts)
            columns = np.arange(FILTERS)
            for i, (a, b) in enumerate(ranges):
                if b - a >= width:
                    at = answers[a : b - width + 1].argmax(0)
                    best = answers[a + at, columns]
                    found[i, k * FILTERS : (k + 1) * FILTERS] = np.maximum(best, 0)
                    where[i, k * FILTERS : (k + 1) * FILTERS] = np.where(best > 0, a + at, -1)
        return found, where

    def language(self, ids: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
        """The language with most known words in each text; 0 if none is known."""
        seen = self.languages[ids]
        count = len(self.thresholds)
        return np.array([np.bincount(np.append(seen[a:b], 0), minlength=count)[1:].argmax() + 1 if seen[a:b].any() else 0 for a, b in ranges], np.int64)

    def score(self, ids: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
        raw = self.strongest(ids, ranges)[0] @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(raw - self.thresholds[self.language(ids, ranges)], -30, 30).astype(float)))


@dataclass
class Training:
    """A network between two rounds, with what its step lengths depend on."""

    model: ToxicityModel
    toxic: float
    step: int = 0
    squares: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))

    def __post_init__(self) -> None:
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.dense()]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"squares": _filled(self.squares)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"squares": _whole(*state["squares"])}

    def dense(self) -> list[np.ndarray]:
        return [*self.model.filters, *self.model.shifts, self.model.weights]

    def small(self) -> np.ndarray:
        """All numbers but those of single words."""
        arrays = [*self.dense(), *[a for pair in self.moments for a in pair]]
        return np.concatenate([*[a.ravel() for a in arrays], [self.model.bias, self.step]])

    def set_small(self, numbers: np.ndarray) -> None:
        at = 0
        for a in [*self.dense(), *[a for pair in self.moments for a in pair]]:
            a[...] = numbers[at : at + a.size].reshape(a.shape)
            at += a.size
        self.model.bias, self.step = float(numbers[at]), int(numbers[at + 1])


def _train(texts: list[np.ndarray], labels: np.ndarray, training: Training, rng: np.random.Generator, passes: int) -> None:
    """Adam on the logistic loss, both labels weighing the same; only the strongest places pass gradients on."""
    model, dense, moments, squares, step = training.model, training.dense(), training.moments, training.squares, training.step
    share = np.where(labels == 1, 0.5 / max(training.toxic, 1e-6), 0.5 / max(1 - training.toxic, 1e-6))
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), _BATCH):
            own = order[at : at + _BATCH]
            ids = np.concatenate([texts[i] for i in own])
            ends = np.cumsum([len(texts[i]) for i in own])
            ranges = list(zip((ends - [len(texts[i]) for i in own]).tolist(), ends.tolist()))
            pooled, where = model.strongest(ids, ranges)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30)))
            error = ((p - labels[own]) * share[own] / len(own)).astype(np.float32)
            back = error[:, None] * model.weights * (where >= 0)
            slopes = [np.zeros_like(q) for q in dense]
            slopes[-1] = pooled.T @ error
            touched, pushes = [], []
            for k, width in enumerate(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                doc, column = np.nonzero(where[:, part] >= 0)
                place, push = where[:, part][doc, column], back[:, part][doc, column]
                np.add.at(slopes[len(WIDTHS) + k], column, push)
                for j in range(width):
                    np.add.at(slopes[k][j].T, column, push[:, None] * model.words[ids[place + j]])
                    touched.append(ids[place + j]), pushes.append(push[:, None] * model.filters[k][j].T[column])
            step += 1
            for q, slope, (m, v) in zip(dense, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                q -= _RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            model.bias -= _RATE * float(error.sum())
            if touched:
                rows, place = np.unique(np.concatenate(touched), return_inverse=True)
                slope = np.zeros((len(rows), SIZE), np.float32)
                np.add.at(slope, place, np.concatenate(pushes))
                squares[rows] += (slope**2).mean(1)
                model.words[rows] -= 0.1 * slope / (np.sqrt(squares[rows]) + 1e-6)[:, None]
    training.step = step


def _packed(rows: DataFrame, names: list[str]) -> DataFrame:
    """``part, words, sizes, labels, langs, trains``: the hashed words of all texts, a row for every part."""
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // PART_CHARS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        for batch, data, offsets in text_slices(batches):
            ids, firsts = _hashed_words(data, offsets)
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "label", "lang", "trains")]
            found.append((ids.astype(np.int32), np.diff(firsts).astype(np.int32), *[c.astype(np.int32) for c in columns]))
        if found:
            ids, sizes, part, *rest = map(np.concatenate, zip(*found))
            packed = [pa.array([c.tobytes()], pa.binary()) for c in (ids, sizes, *rest)]
            yield pa.record_batch([pa.array([part[0]], pa.int32()), *packed], ["part", "words", "sizes", "labels", "langs", "trains"])

    place = F.xxhash64("doc_id")
    lang = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("lang")), F.lit(0)) if names else F.lit(0)
    dealt = rows.select("text", "label", lang.cast("int").alias("lang"), place.alias("place"), F.pmod(place, F.lit(parts)).cast("int").alias("part"))
    dealt = dealt.withColumn("trains", (F.pmod(F.xxhash64("place"), F.lit(5)) != 0).cast("int"))
    dealt = dealt.repartitionById(parts, "part").sortWithinPartitions("place", F.xxhash64("text"))
    return stored(dealt.mapInArrow(pack, "part int, words binary, sizes binary, labels binary, langs binary, trains binary"), "toxicity-parts")


def _unpacked(batches: Iterator[pa.RecordBatch], trains: int | None) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """Part, texts, labels, languages and whether they train, of the texts that do, do not, or of all."""
    for batch in batches:
        for i in range(len(batch)):
            ids, sizes, labels, langs, own = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int32) for c in range(1, 6))
            ends = np.cumsum(sizes)
            kept = np.flatnonzero((own == trains) | (trains is None))
            if len(kept):
                yield batch.column(0)[i].as_py(), [ids[ends[k] - sizes[k] : ends[k]] for k in kept], labels[kept], langs[kept], own[kept]


def _learn_words(parts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Sets the language that each word is most frequent in; returns which words two training texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, _, langs, trains in _unpacked(batches, None):
            for lang in np.unique(langs):
                both = [np.zeros(BUCKETS, np.int64) for _ in range(2)]
                for i in np.flatnonzero(langs == lang):
                    both[trains[i]][np.unique(texts[i])] += 1
                word = np.flatnonzero(both[0] + both[1])
                columns = [pa.array(word), pa.array(np.full(len(word), lang, np.int64)), pa.array((both[0] + both[1])[word]), pa.array(both[1][word])]
                yield pa.record_batch(columns, ["word", "lang", "texts", "training"])

    counts = parts.mapInArrow(count, "word long, lang long, texts long, training long").groupBy("word", "lang").agg(F.sum("texts").alias("texts"), F.sum("training").alias("training"))
    most = F.max(F.when(F.col("lang") > 0, F.struct("texts", (-F.col("lang")).alias("lang"))))
    words = counts.groupBy("word").agg((-F.coalesce(most["lang"], F.lit(0))).alias("lang"), (F.sum("training") > 1).alias("known")).toArrow()
    word = words["word"].to_numpy()
    model.languages[word] = words["lang"].to_numpy()
    known = np.zeros(BUCKETS, bool)
    known[word] = words["known"].to_numpy()
    return known


def _round(parts: DataFrame, training: Training, seed: int, passes: int | None = None) -> None:
    """Trains on every part from the same start and takes the mean; a word's is over the parts that have it."""
    shared = parts.sparkSession.sparkContext.broadcast(training)
    width = BUCKETS // _BLOCKS

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, labels, _, _ in _unpacked(batches, 1):
            own = deepcopy(shared.value)
            _train(texts, labels.astype(np.float32), own, np.random.default_rng([seed, part]), passes or -(-_STEPS * _BATCH // len(texts)))
            words = np.unique(np.concatenate(texts))
            numbers = np.hstack([own.model.words[words], own.squares[words, None]])
            cuts = np.searchsorted(words, np.arange(_BLOCKS + 1) * width)
            rows = [(b, part, (words[i:j] - b * width).tobytes(), numbers[i:j].astype(float).tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
            rows.append((_BLOCKS, part, np.zeros(1, np.int32).tobytes(), own.small().astype(float).tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["block", "part", "words", "numbers"])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, _, words, numbers in zip(*[c.to_pylist() for c in batch.columns]):
                at = np.frombuffer(words, np.int32)
                new = np.frombuffer(numbers).reshape(len(at), -1)
                total, times = sums.setdefault(block, (np.zeros((width if block < _BLOCKS else 1, new.shape[1])), np.zeros(width)))
                total[at] += new
                times[at] += 1
        for block, (total, times) in sums.items():
            at = np.flatnonzero(times)
            row = (block, at.astype(np.int32).tobytes(), (total[at] / times[at, None]).tobytes())
            yield pa.record_batch([pa.array([c]) for c in row], ["block", "words", "numbers"])

    learned = parts.mapInArrow(learn, "block int, part int, words binary, numbers binary")
    learned = learned.repartition("block").sortWithinPartitions("block", "part")
    for block, words, numbers in learned.mapInArrow(mean, "block long, words binary, numbers binary").collect():
        at = np.frombuffer(words, np.int32)
        new = np.frombuffer(numbers).reshape(len(at), -1)
        if block == _BLOCKS:
            training.set_small(new[0])
        else:
            training.model.words[at + block * width], training.squares[at + block * width] = new[:, :-1], new[:, -1]
    shared.destroy()


def fit_toxicity(labelled: DataFrame, seed: int = 5) -> ToxicityModel:
    """Learns from all rows ``doc_id, text, lang, label``; every fifth text only sets the thresholds.

    With one label only, or none, every score is near 0.5.
    """
    rng = np.random.default_rng(seed)
    names = [r["lang"] for r in labelled.where("lang is not null").select("lang").distinct().orderBy("lang").limit(250).collect()]
    model = ToxicityModel(
        rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
        [rng.normal(0, 0.4, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        np.abs(rng.normal(0, 0.3, FILTERS * len(WIDTHS))).astype(np.float32) * np.tile([1, -1], FILTERS * len(WIDTHS) // 2).astype(np.float32),
        0.0,
        np.zeros(BUCKETS, np.uint8),
        np.zeros(len(names) + 1, np.float32),
    )
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return model
    parts = _packed(labelled, names)
    known = _learn_words(parts, model)
    model.words[~known] = 0  # a word seen in one text only says nothing yet
    training = Training(model, sizes.get(1, 0) / sum(sizes.values()))
    first = parts.agg(F.min("part")).first()[0]
    _round(parts.where(F.col("part") == first), training, seed)
    if parts.count() > 1:
        for i in range(_ROUNDS):
            _round(parts, training, seed + 1 + i, _PASSES)
    model.words[~known] = 0
    _calibrate(parts, model)
    return model


def _calibrate(parts: DataFrame, model: ToxicityModel) -> None:
    """Sets each language's threshold where it parts the labels best, clean texts weighing three times as much."""
    shared = parts.sparkSession.sparkContext.broadcast(model)

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, labels, _, _ in _unpacked(batches, 0):
            for at in range(0, len(texts), 500):
                some = texts[at : at + 500]
                ends = np.cumsum([0, *map(len, some)]).tolist()
                ids, ranges = np.concatenate(some), list(zip(ends[:-1], ends[1:]))
                raw = shared.value.strongest(ids, ranges)[0] @ shared.value.weights + shared.value.bias
                step = np.rint(np.clip(raw, -100, 100) * _BINS).astype(np.int64)
                yield pa.record_batch([pa.array(shared.value.language(ids, ranges)), pa.array(step), pa.array(labels[at : at + 500].astype(np.int64))], ["lang", "step", "label"])

    counts = parts.mapInArrow(answers, "lang long, step long, label long").groupBy("lang", "step")
    table = counts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).toArrow()
    shared.destroy()
    language, step, toxic, clean = (c.to_numpy() for c in table.columns)

    def best(of: np.ndarray) -> float:
        values, place = np.unique(step[of], return_inverse=True)
        missed = np.concatenate([[0], np.cumsum(np.bincount(place, toxic[of]))])
        wrong = 3 * np.concatenate([np.cumsum(np.bincount(place, clean[of])[::-1])[::-1], [0]])
        cut = int(np.argmin(missed + wrong))
        return float(values[max(cut - 1, 0)] + values[min(cut, len(values) - 1)]) / 2 / _BINS

    if len(step):
        model.thresholds[:] = best(np.ones(len(step), bool))
    for k in np.unique(language):
        of = language == k
        if min(toxic[of].sum(), clean[of].sum()) >= 20:
            model.thresholds[k] = best(of)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every whole text: ``doc_id, held_out, score, predicted``.

    Learns from all labelled documents outside the held-out fold.  Null and empty texts get
    the score of a text without words; repeated labels of a document count once, by their
    largest value.
    """
    held_out = fold(5) == 0
    truth = labels.where(~held_out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    labelled = stored(docs.select("doc_id", "text", "lang").join(truth, "doc_id"), "toxicity-labelled")
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(labelled))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            ids, firsts = _hashed_words(data, offsets)
            found = model.value.score(ids, list(zip(firsts[:-1].tolist(), firsts[1:].tolist())))
            yield pa.record_batch([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
