"""Nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is filed under one of its
leaves.  A query walks the tree best bin first: a priority queue holds the branches
seen so far, and the one with the nearest centre is opened next.  How many leaves a
query visits is calibrated: for some queries the true neighbours are found by a full
scan, and visits widen until enough of those lie in visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlab.llm.scoring import bounded_sample
from barlab.llm.tables import stored
from barlab.llm.vectors import matrix, usable_vectors

SAMPLE = 20_000
BRANCHES = 8
LEAF_ROWS = 400
CALIBRATION_QUERIES = 100
RECALL = 0.97
_PIECE_ROWS = 20_000


@dataclass
class Tree:
    """Centres of a node's branches; a branch is another node or the number of a leaf."""

    centres: np.ndarray
    branches: list[Tree | int] = field(default_factory=list)


def fit_tree(sample: np.ndarray, leaf_rows: float, rng: np.random.Generator, leaves: list[int]) -> Tree | int:
    """Splits the sample by k-means until a branch has few enough rows; ``leaves`` counts the leaves."""
    if len(sample) > max(leaf_rows, BRANCHES):
        centres = sample[rng.choice(len(sample), BRANCHES, replace=False)]
        for _ in range(12):
            near = ((centres**2).sum(1) - 2 * sample @ centres.T).argmin(1)
            centres = np.array([sample[near == k].mean(0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
        near = ((centres**2).sum(1) - 2 * sample @ centres.T).argmin(1)
        held = np.unique(near)
        if len(held) > 1:
            return Tree(centres[held], [fit_tree(sample[near == k], leaf_rows, rng, leaves) for k in held])
    leaves.append(len(leaves))
    return leaves[-1]


def _file(tree: Tree | int, x: np.ndarray) -> np.ndarray:
    """The leaf of every row."""
    if isinstance(tree, int):
        return np.full(len(x), tree, np.int32)
    near = ((tree.centres**2).sum(1) - 2 * x @ tree.centres.T).argmin(1)
    out = np.zeros(len(x), np.int32)
    for k in np.unique(near):
        out[near == k] = _file(tree.branches[k], x[near == k])
    return out


def _visits(tree: Tree | int, query: np.ndarray, most: int) -> list[int]:
    """The first leaves of a walk that always opens the branch with the nearest centre."""
    queue: list[tuple[float, int, Tree | int]] = [(0.0, 0, tree)]
    found, pushed = [], 0
    while queue and len(found) < most:
        _, _, branch = heapq.heappop(queue)
        if not isinstance(branch, int):
            for distance, below in zip(((branch.centres - query) ** 2).sum(1).tolist(), branch.branches):
                pushed += 1
                heapq.heappush(queue, (distance, pushed, below))
        else:
            found.append(branch)
    return found


class _Nearest:
    """The nearest rows seen so far for each query, nearest first and ties by id."""

    def __init__(self, count: int):
        self._count = count
        self._best: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def see(self, query: int, q: np.ndarray, ids: np.ndarray, leaves: np.ndarray, x: np.ndarray) -> None:
        away = np.sqrt(((x - q) ** 2).sum(1))
        away[ids == query] = np.inf
        if len(away) > self._count:
            near = np.flatnonzero(away <= np.partition(away, self._count - 1)[self._count - 1])
            away, ids, leaves = away[near], ids[near], leaves[near]
        if query in self._best:
            away, ids, leaves = (np.concatenate(p) for p in zip((away, ids, leaves), self._best[query]))
        order = np.lexsort((ids, away))[: self._count]
        order = order[np.isfinite(away[order])]
        self._best[query] = away[order], ids[order], leaves[order]

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self._best:
            columns = [np.repeat(list(self._best), [len(b[0]) for b in self._best.values()])]
            columns += [np.concatenate(c) for c in zip(*self._best.values())]
            yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "score", "vec_id", "leaf"])


_FOUND = "query_id long, score double, vec_id long, leaf int"


def _first(found: DataFrame, count: int) -> DataFrame:
    """The nearest over all tasks, with rank from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _full_scan(filed: DataFrame, queries: dict[int, np.ndarray], count: int) -> DataFrame:
    """The true neighbours of a few given queries among all rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = _Nearest(count)
        for batch in batches:
            ids, leaves, x = batch.column("vec_id").to_numpy(), batch.column("leaf").to_numpy(), matrix(batch.column("v"))
            for query, q in queries.items():
                nearest.see(query, q, ids, leaves, x)
        yield from nearest.rows()

    return _first(filed.select("vec_id", "leaf", "v").mapInArrow(scan, _FOUND), count)


def nearest_vectors(embeddings: DataFrame, is_query: Column, count: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest other rows found for each query: ``query_id, rank, vec_id, score``.

    The score is the Euclidean distance in double precision; ties go to the smaller id.
    Unusable vectors take no part, and a repeated row counts once.
    """
    vectors = stored(usable_vectors(embeddings), "search-vectors")
    total = vectors.count()
    sample = matrix(bounded_sample(vectors, SAMPLE, "vec_id").orderBy("vec_id").toArrow().column("v").combine_chunks())
    leaves: list[int] = []
    fitted = fit_tree(sample, LEAF_ROWS * len(sample) / max(total, 1), np.random.default_rng(3), leaves)
    tree = vectors.sparkSession.sparkContext.broadcast(fitted)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = _file(tree.value, matrix(batch.column("v"))) if len(batch) else np.zeros(0, np.int32)
            yield batch.append_column("leaf", pa.array(leaf))

    filed = stored(vectors.select("vec_id", "v").mapInArrow(file, "vec_id long, v array<double>, leaf int"), "search-leaves")
    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), "v")
    some = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION_QUERIES).collect()
    known = {row["query_id"]: np.array(row["v"]) for row in some}
    walks = {query: {leaf: i for i, leaf in enumerate(_visits(fitted, q, len(leaves)))} for query, q in known.items()}
    needed = np.sort([walks[r["query_id"]][r["leaf"]] + 1 for r in _full_scan(filed, known, count).collect()])
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else len(leaves)

    # a leaf with very many rows is searched in pieces
    pieces = {row["leaf"]: -(-row["count"] // _PIECE_ROWS) for row in filed.groupBy("leaf").count().collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("v"))
            stops = [(i, leaf, piece) for i in range(len(x)) for leaf in _visits(tree.value, x[i], visits) for piece in range(pieces.get(leaf, 0))]
            for at in range(0, len(stops), 10_000):
                row, leaf, piece = zip(*stops[at : at + 10_000])
                own = batch.take(pa.array(row))
                columns = [pa.array(leaf, pa.int32()), pa.array(piece, pa.int32()), pa.array([1] * len(row), pa.int32()), *own.columns]
                yield pa.record_batch(columns, ["leaf", "piece", "role", "vec_id", "v"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, place, parts = _Nearest(count), None, []
        rows = rows_leaf = rows_x = None
        for whole in batches:
            leaf, role = whole.column("leaf").to_numpy(), whole.column("role").to_numpy()
            group = (leaf.astype(np.int64) << 32) + whole.column("piece").to_numpy() * 2 + role
            for part in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
                if not len(part):
                    continue
                ids, x = whole.column("vec_id").to_numpy()[part], matrix(whole.column("v").slice(part[0], len(part)))
                if group[part[0]] >> 1 != place:
                    place, parts, rows = group[part[0]] >> 1, [], None
                if not role[part[0]]:
                    parts.append((ids, leaf[part], x))
                    continue
                if rows is None and parts:
                    rows, rows_leaf, rows_x = (np.concatenate(p) for p in zip(*parts))
                for query, q in zip(ids.tolist(), x) if parts else ():
                    nearest.see(query, q, rows, rows_leaf, rows_x)
        yield from nearest.rows()

    spread = F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair]) if pieces else F.create_map(F.lit(0), F.lit(1))
    piece = F.pmod(F.xxhash64("vec_id"), spread[F.col("leaf")]).cast("int")
    members = filed.select("leaf", piece.alias("piece"), F.lit(0).alias("role"), "vec_id", "v")
    stops = queries.mapInArrow(walk, "leaf int, piece int, role int, vec_id long, v array<double>")
    dealt = members.union(stops).repartition("leaf", "piece").sortWithinPartitions("leaf", "piece", "role")
    return _first(dealt.mapInArrow(search, _FOUND), count).select("query_id", "rank", "vec_id", "score")
