"""Aligns two tokenizers' encodings of the same texts.

Both encodings of a text spell the same bytes, so they can be cut wherever a
token of each ends at the same byte.  Cuts are found by divide and conquer: look
for a common end near the middle of an interval, split there, and go on with both
sides.  An interval without a common end becomes one group of tokens.  All
intervals of a batch of texts are searched at once.

The last tokens of a group end together and are linked.  Counted over a corpus,
links tell which token of one vocabulary stands for which token of the other.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.llm.text import text_slices

# How byte-level vocabularies split a text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken's split gives up on very long runs of spaces or of other characters.
LONG_RUN = re.compile(r"(?<!\S)\S{20000}|(?<!\s)\s{20000}")

LINKS_AT_ONCE = 1 << 18
# Ids are below this.
MOST_IDS = 1 << 17


def _byte_characters() -> dict[str, int]:
    """The visible characters that stand for bytes in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level BPE ``.json`` file and of a SentencePiece ``.model`` file."""

    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level_path: str, pieces_path: str) -> TokenizerFiles:
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        return TokenizerFiles(a.read(), b.read())


class _Vocabulary:
    """The bytes that each id of a tokenizer writes."""

    def __init__(self, entries: dict[int, bytes]):
        self._written = pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.large_binary())
        self.sizes = np.diff(np.frombuffer(self._written.buffers()[1], np.int64))

    def join(self, ids: np.ndarray) -> memoryview:
        return memoryview(self._written.take(pa.array(ids)).buffers()[2] or b"")


class ByteLevel(_Vocabulary):
    """Byte-level BPE.

    tiktoken merges by id, several times as fast as the file's own library.  That gives
    the same ids if the vocabulary's merges are in order of id, which is checked.
    """

    def __init__(self, file: str):
        model = json.loads(file)["model"]
        to_byte = _byte_characters()
        merged = (m if isinstance(m, str) else " ".join(m) for m in model["merges"])
        if any(model["vocab"][pair.replace(" ", "", 1)] != 256 + i for i, pair in enumerate(merged)):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        ordinary = {bytes(map(to_byte.get, entry)): i for entry, i in model["vocab"].items() if i < 256 + len(model["merges"])}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ordinary, special_tokens={})
        self._file = file
        self._plain: tokenizers.Tokenizer | None = None
        super().__init__({i: entry for entry, i in ordinary.items()})

    def encode(self, text: str) -> list[int]:
        if len(text) >= 20_000 and LONG_RUN.search(text):
            if self._plain is None:
                self._plain = tokenizers.Tokenizer.from_str(self._file)
                self._plain.encode_special_tokens = True
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class Pieces(_Vocabulary):
    """SentencePiece; the library adds a space in front of each text."""

    def __init__(self, file: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=file)

        def written(i: int) -> bytes:
            piece = model.id_to_piece(i)
            return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

        super().__init__({i: written(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i))})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose values are in ``b`` as well; both ascend.

    Searches the intervals ``first..last - 1`` of ``a``.  Each is split at the common
    value nearest to its middle; what was passed on the way to it is not searched again.
    """
    found = []
    open_ = first < last
    lo, hi = first[open_], last[open_]
    middle, tried = (lo + hi) // 2, np.zeros(len(lo), np.int64)
    while len(lo):
        # middle, then one to its left, one to its right, two to its left, ...
        away = (tried + 1) // 2
        left = tried % 2 == 1
        at = np.where(left, middle - away, middle + away)
        place = np.searchsorted(b, a[at])
        hit = b[np.minimum(place, len(b) - 1)] == a[at]
        found.append(at[hit])
        below = np.where(left, at, middle - away)[hit]
        above = np.where(left, middle + away, at + 1)[hit]
        go_on = ~hit & (tried + 1 < hi - lo)
        starts = np.concatenate([lo[hit], above])
        ends = np.concatenate([below, hi[hit]])
        some = starts < ends
        starts, ends = starts[some], ends[some]
        lo, hi = np.concatenate([lo[go_on], starts]), np.concatenate([hi[go_on], ends])
        middle = np.concatenate([middle[go_on], (starts + ends) // 2])
        tried = np.concatenate([tried[go_on] + 1, np.zeros(len(starts), np.int64)])
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and where each list begins."""
    starts = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int32, int(starts[-1])), starts


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


@dataclass
class Alignment:
    """Both encodings of some texts: ids one after another, and the cuts between groups.

    ``a_cuts[i]`` and ``b_cuts[i]`` are the last tokens of a group.  The ``starts`` say where each
    text's tokens and groups begin.
    """

    a: np.ndarray
    b: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    group_starts: np.ndarray


def align_texts(texts: list[str | None], byte_level: ByteLevel, pieces: Pieces) -> Alignment:
    texts = [text or "" for text in texts]
    spelled = [f" {text}".encode("utf-8", "replace") if text else b"" for text in texts]
    sides = []
    for vocabulary, found in (
        (byte_level, [byte_level.encode(f" {text}") if text else [] for text in texts]),
        (pieces, pieces.encode(texts)),
    ):
        ids, starts = _flat(found)
        ends = np.concatenate([[0], np.cumsum(vocabulary.sizes[ids])])
        at, joined = ends[starts], vocabulary.join(ids)
        same = [bytes(joined[x:y]) == text for x, y, text in zip(at.tolist(), at[1:].tolist(), spelled)]
        sides.append((ids, np.diff(starts), np.array(same, bool)))
    (a, a_counts, a_same), (b, b_counts, b_same) = sides
    kept = a_same & b_same & np.array([*map(bool, spelled)], bool)
    a, b = a[np.repeat(kept, a_counts)], b[np.repeat(kept, b_counts)]
    a_starts, b_starts = (np.cumsum(np.concatenate([[0], counts * kept])) for counts in (a_counts, b_counts))
    a_ends, b_ends = np.cumsum(byte_level.sizes[a]), np.cumsum(pieces.sizes[b])
    # A text's last tokens end together, so only those before them are searched.
    final = a_starts[1:][kept] - 1
    cuts = np.sort(np.concatenate([common_ends(a_ends, b_ends, a_starts[:-1][kept], final), final]))
    return Alignment(a, b, a_starts, b_starts, cuts, np.searchsorted(b_ends, a_ends[cuts]), np.searchsorted(cuts, a_starts))


def _aligned(docs: DataFrame, files: TokenizerFiles, describe: Callable[[Alignment], dict[str, pa.Array]], fields: str) -> DataFrame:
    """``doc_id`` and what ``describe`` gives for about a megabyte of texts at a time."""
    shared = docs.sparkSession.sparkContext.broadcast((files.byte_level, files.pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_level, pieces = ByteLevel(shared.value[0]), Pieces(shared.value[1])
        for batch, _, _ in text_slices(batches):
            found = describe(align_texts(batch.column("text").to_pylist(), byte_level, pieces))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {fields}")


def align_tokens(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """``doc_id, a, b, a_ends, b_ends`` for every row of ``docs``.

    ``a`` are the byte-level ids of a space and the text, ``b`` its SentencePiece ids.
    Group ``i`` ends after ``a_ends[i]`` tokens of ``a`` and ``b_ends[i]`` of ``b``.
    Special tokens' names in a text are plain text.  All arrays are empty for a text
    that is null, empty, or not spelled byte for byte by both encodings (one that holds
    SentencePiece's mark for a space).  Repeated rows, null ids and other columns change nothing.
    """

    def arrays(of: Alignment) -> dict[str, pa.Array]:
        text = np.repeat(np.arange(len(of.a_starts) - 1), np.diff(of.group_starts))
        return {
            "a": _lists(of.a, of.a_starts),
            "b": _lists(of.b, of.b_starts),
            "a_ends": _lists(of.a_cuts + 1 - of.a_starts[text], of.group_starts),
            "b_ends": _lists(of.b_cuts + 1 - of.b_starts[text], of.group_starts),
        }

    return _aligned(docs, files, arrays, "a array<int>, b array<int>, a_ends array<int>, b_ends array<int>")


def summarise_alignment(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """What ``align_tokens`` finds, in short: ``doc_id, n_a, n_b, n_groups, groups_sha256, linked_a, linked_b``.

    ``groups_sha256`` tells whether two alignments are the same: the SHA-256 in lower-case hex of the
    groups written as ``a1,a2|b1;a3|b2,b3``, and empty for a text without tokens.  ``linked_a``
    and ``linked_b`` are the tokens that end each group.
    """

    def summary(of: Alignment) -> dict[str, pa.Array]:
        written = pa.array(_written_groups(of))
        ends = (of.a_starts + of.b_starts).tolist()
        digests = [_digest(written[start:end]) if end > start else "" for start, end in zip(ends, ends[1:])]
        return {
            "n_a": pa.array(np.diff(of.a_starts)),
            "n_b": pa.array(np.diff(of.b_starts)),
            "n_groups": pa.array(np.diff(of.group_starts)),
            "groups_sha256": pa.array(digests, pa.string()),
            "linked_a": _lists(of.a[of.a_cuts], of.group_starts),
            "linked_b": _lists(of.b[of.b_cuts], of.group_starts),
        }

    numbers = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(MOST_IDS)], pa.large_binary())

    def _digest(order: pa.Array) -> str:
        return hashlib.sha256(memoryview(numbers.take(order).buffers()[2])[:-1]).hexdigest()

    return _aligned(docs, files, summary, "n_a long, n_b long, n_groups long, groups_sha256 string, linked_a array<int>, linked_b array<int>")


def _written_groups(of: Alignment) -> np.ndarray:
    """Both sides' ids in the order in which groups are written, raised by the mark that follows each."""
    out = np.empty(len(of.a) + len(of.b), np.int64)
    a, b = of.a.astype(np.int64), of.b.astype(np.int64)
    a[of.a_cuts] += MOST_IDS
    b[of.b_cuts] += 2 * MOST_IDS
    b_before = np.concatenate([[0], of.b_cuts[:-1] + 1])[: len(of.b_cuts)]
    out[np.arange(len(a)) + np.repeat(b_before, np.diff(of.a_cuts, prepend=-1))] = a
    out[np.arange(len(b)) + np.repeat(of.a_cuts + 1, np.diff(of.b_cuts, prepend=-1))] = b
    return out


def link_counts(linked: DataFrame) -> DataFrame:
    """``a, b, n``: how often two tokens are linked in the whole corpus.

    Of two linked tokens one spells the end of the other, so there are at most as many
    pairs as the entries of both vocabularies have bytes, however large the corpus.
    """
    pairs = linked.select(F.explode(F.arrays_zip("linked_a", "linked_b")).alias("l"))
    return pairs.groupBy(F.col("l.linked_a").alias("a"), F.col("l.linked_b").alias("b")).agg(F.count("*").alias("n"))


def score_links(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """``linked`` with ``n_best`` and ``count_sum`` per row.

    ``n_best`` counts the links whose pair is the most frequent one of its ``b`` token in
    the corpus, ties included; ``count_sum`` adds up the counts of all its links' pairs.
    ``counts`` is broadcast; ``link_counts`` says what bounds it.
    """
    top = counts.groupBy("b").agg(F.max("n").alias("top"))
    table = counts.join(top, "b").select((F.col("b") * (1 << 32) + F.col("a")).alias("pair"), "n", (F.col("n") == F.col("top")).alias("best"))
    table = table.toArrow().sort_by("pair")
    shared = linked.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])
    names = linked.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in _cut_by_links(batches):
            a, b = (batch.column(c) for c in ("linked_a", "linked_b"))
            at = np.searchsorted(pairs, b.flatten().to_numpy().astype(np.int64) * (1 << 32) + a.flatten().to_numpy())
            ends = np.cumsum(np.concatenate([[0], a.value_lengths().to_numpy()]))
            sums = [np.concatenate([[0], np.cumsum(column[at], dtype=np.int64)])[ends] for column in (best, n)]
            yield pa.record_batch([*batch.columns, *(pa.array(np.diff(s)) for s in sums)], [*names, "n_best", "count_sum"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in linked.schema.fields)
    return linked.mapInArrow(score, f"{fields}, n_best long, count_sum long")


def _cut_by_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of up to ``LINKS_AT_ONCE`` links, or of one row."""
    for batch in batches:
        ends = np.cumsum(batch.column("linked_a").value_lengths().to_numpy())
        at = 0
        while at < len(batch):
            passed = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, passed + LINKS_AT_ONCE, "right")))
            yield batch.slice(at, end - at)
            at = end
