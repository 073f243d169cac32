"""SentencePiece encoding and decoding.

The normaliser writes spaces as a visible mark, pieces read runs of characters, and bytes
stand in for characters that no piece covers.  A vocabulary learned by merging pairs allows
exactly one sequence of pieces for a text: the one in which no two neighbours would have
merged otherwise.  It is found by trying the longest piece first and going back where two
neighbours would have merged.

No piece reaches over a space into the next word, so encodings are found per word and
remembered while a Python worker lives.
"""

from __future__ import annotations

import math
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MARK = "▁"
_REMEMBERED = 600_000
_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol buffer message, by number."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or varint()
        yield tag >> 3, data[at : at + size]
        at += size


@dataclass(frozen=True)
class PieceModel:
    """Pieces with their scores, by id; ``bytes_at`` is the id of byte 0, and ``prefix`` adds a space in front."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    prefix: bool

    @property
    def bytes_at(self) -> int:
        return self.kinds.index(6)


def read_model(path: str) -> PieceModel:
    """Reads a ``.model`` file of pair merges with byte fallback and no further normalisation."""
    rows, prefix = [], True
    with open(path, "rb") as file:
        for number, value in _fields(file.read()):
            if number == 1:
                of = dict(_fields(value))
                rows.append((of[1].decode(), struct.unpack("<f", of.get(2, bytes(4)))[0], of.get(3, 1)))
            elif number == 2 and dict(_fields(value)).get(3, 1) != 2:
                raise ValueError("the model was not learned by merging pairs")
            elif number == 3:
                of = dict(_fields(value))
                prefix = bool(of.get(3, 1))
                if of.get(2) or of.get(4, 1):
                    raise ValueError("the model's normaliser changes more than spaces")
    return PieceModel(*map(tuple, zip(*rows)), prefix)


class PieceSearch(dict):
    """Maps a word to the ids of its pieces, as the bytes of 32-bit numbers."""

    def __init__(self, model: PieceModel):
        self._ids = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == 1}
        self._scores = {p: model.scores[i] for p, i in self._ids.items()}
        self._bytes_at = model.bytes_at
        self._longest: dict[str, int] = {}  # of the pieces that begin with these one or two characters
        for piece in self._ids:
            self._longest[piece[:2]] = max(self._longest.get(piece[:2], 1), len(piece))
        self._prefix = MARK if model.prefix else ""
        self._older: dict[str, bytes] = {}
        self._apart: dict[tuple[str, str], bool] = {}
        self._written = pa.array(
            [
                bytes([i - self._bytes_at]) if kind == 6 else p.replace(MARK, " ").encode() if kind == 1 else b""
                for i, (p, kind) in enumerate(zip(model.pieces, model.kinds))
            ],
            pa.large_binary(),
        )

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the joined text of two pieces gives just these two."""
        known = self._apart.get((a, b))
        if known is None:
            known = self._merge_apart(a, b)
            if len(self._apart) >= _REMEMBERED:
                self._apart.clear()
            self._apart[a, b] = known
        return known

    def _merge_apart(self, a: str, b: str) -> bool:
        """Merges neighbours, best first, until nothing merges or a merge joins the end of ``a`` to ``b``."""
        score, none = self._scores.get, -math.inf
        parts, border = list(a + b), len(a) - 1
        joined = [score(x + y, none) for x, y in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > none:
            k = joined.index(best)
            if k == border:
                return False
            border -= k < border
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del joined[k]
            if k:
                joined[k - 1] = score(parts[k - 1] + parts[k], none)
            if k < len(joined):
                joined[k] = score(parts[k] + parts[k + 1], none)
        return parts == [a, b]

    def _path(self, word: str) -> list[int]:
        """Follows the longest pieces first.

        A finite path to a position is the only one there, so a position without a way on
        is closed for good.
        """
        ids, closed = self._ids, set()
        path: list[str] = []
        before, at, size = "", 0, self._longest.get(word[:2], 1)
        while at < len(word):
            while size:
                piece = word[at : at + size]
                if len(piece) == size and (piece in ids or size == 1) and at + size not in closed:
                    # a character without a piece merges with nothing
                    if before not in ids or piece not in ids or self._stay_apart(before, piece):
                        break
                size -= 1
            if size:
                path.append(piece)
                before, at = piece, at + size
                size = self._longest.get(word[at : at + 2], 1)
            else:
                closed.add(at)
                size = len(path.pop())
                before, at, size = path[-1] if path else "", at - size, size - 1
        found: list[int] = []
        for piece in path:
            own = ids.get(piece)
            found += [own] if own is not None else [self._bytes_at + b for b in piece.encode("utf-8", "replace")]
        return found

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or array("i", self._path(word)).tobytes()
        if len(self) >= _REMEMBERED:
            self._older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The piece ids of a text, as the bytes of 32-bit numbers; none for a null or empty one."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, _WORD.findall(self._prefix + text.replace(" ", MARK))))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts of lists of ids; broken characters become U+FFFD, and null gives an empty text."""
        written = self._written.take(ids.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        at = np.frombuffer(written.buffers()[1], np.int64)[written.offset + ends].tolist()
        joined = memoryview(written.buffers()[2] or b"")
        texts = [str(joined[start:end], "utf-8", "replace") for start, end in zip(at, at[1:])]
        return [text[1:] if self._prefix and text[:1] == " " else text for text in texts]


_searches: dict[PieceModel, PieceSearch] = {}


def _search(model: PieceModel) -> PieceSearch:
    """The worker's own search, with what it remembers from earlier tasks."""
    if model not in _searches:
        _searches.clear()
        _searches[model] = PieceSearch(model)
    return _searches[model]


def _ids_array(found: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, pieces, round_trip`` for every row.

    ``round_trip`` tells whether decoding the pieces gives back the text.  It does
    unless the text holds the mark for spaces itself.  A null text has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search(shared.value)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                texts = batch.column("text").to_pylist()
                ids = _ids_array([search.encode(text) for text in texts])
                same = [back == (text or "") for back, text in zip(search.decode(ids), texts)]
                yield pa.record_batch([batch.column("doc_id"), ids, pa.array(same, pa.bool_())], ["doc_id", "pieces", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, pieces array<int>, round_trip boolean")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, text`` from rows ``doc_id, pieces``; null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search(shared.value)
        for batch in batches:
            texts = search.decode(batch.column("pieces"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(decode, f"doc_id {kind}, text string")
