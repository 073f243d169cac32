"""Near-duplicate embeddings with a navigable small-world graph per shard.

Equal vectors are one node from the start.  Pivots, drawn from the nodes, cut the space
into cells of a few thousand nodes, and each cell is a shard with its own layered graph.
A node searches its own cell and those whose border is so near that a link may cross it.
How near depends on how the pivots spread; as both ends of a link search, one of them
nearly always reaches the other.  So the work grows with the nodes, not with their square.

A search whose whole beam is similar enough goes on from there to everything that is.
A shard's beam doubles until an audit finds enough of its members by their own vectors.
Links are verified with the cosine in double precision and united to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.llm.tables import connected_components, stored
from barlab.llm.text import mix
from barlab.llm.vectors import matrix, usable_vectors

CELL = 4_000
MOST_PIVOTS = 4_096
MOST_PER_SHARD = 50_000
NEIGHBOURS = 12
BEAM = 32
AUDIT = 0.998
_AT_ONCE = 256
_STEP = 4


class SmallWorld:
    """A layered neighbour graph over unit vectors; higher layers hold ever fewer nodes.

    The first nodes are the top layer, the first ``16 x`` as many the next one, and so on,
    so each layer is a prefix of the nodes and searches go down from the top.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        self.sizes = [n]
        while self.sizes[-1] > 64:
            self.sizes.append(max(16, self.sizes[-1] // 16))
        self.sizes.reverse()
        self.layers = [np.full((size, 2 * NEIGHBOURS), -1, np.int32) for size in self.sizes]
        self.beam = BEAM
        for links, size in zip(self.layers, self.sizes):
            self._fill(links, size)
        self._widen_until_audit()

    def _fill(self, links: np.ndarray, size: int) -> None:
        """Inserts the nodes of a layer in growing batches, each linked to what is there and to one another."""
        at = 0
        while at < size:
            new = np.arange(at, min(size, max(at + 32, min(2 * at, at + _AT_ONCE))))
            inside = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(inside, -2)
            near = np.argsort(-inside, axis=1)[:, : 2 * NEIGHBOURS]
            found, close = new[near].astype(np.int32), np.take_along_axis(inside, near, 1)
            if at:
                start = np.broadcast_to(np.arange(min(at, 16), dtype=np.int32), (len(new), min(at, 16)))
                old, old_close = self._search(links, self.vectors[new], start, BEAM)
                found, close = np.hstack([found, old]), np.hstack([close, old_close])
            chosen = self._spread(found, close, NEIGHBOURS)
            links[new, :NEIGHBOURS] = chosen
            self._link_back(links, new, chosen)
            at = int(new[-1]) + 1

    def _spread(self, found: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates the nearest, without those nearer to a chosen one; then the nearest of the rest."""
        order = np.argsort(-close, axis=1, kind="stable")
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        real = (found >= 0) & (close > -1.5)
        x = self.vectors[found]
        between = np.matmul(x, x.transpose(0, 2, 1))
        taken = np.zeros(found.shape, bool)
        for j in range(found.shape[1]):
            shadowed = ((between[:, j, :] > close[:, j, None]) & taken).any(1)
            taken[:, j] = real[:, j] & ~shadowed & (taken.sum(1) < most)
        rank = np.argsort(np.where(taken, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(real, rank, 1), np.take_along_axis(found, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Links the chosen nodes to the new ones; where one has no room left, its links are chosen afresh."""
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order][target[order] >= 0], target[order][target[order] >= 0]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        for at in range(0, int(count.max(initial=0)), links.shape[1]):
            more = count > at
            own = np.full((int(more.sum()), 2 * links.shape[1]), -1, np.int32)
            own[:, : links.shape[1]] = links[nodes[more]]
            for j in range(at, min(at + links.shape[1], int(count.max()))):
                left = count[more] > j
                own[left, links.shape[1] + j - at] = source[first[more][left] + j]
            own.sort(axis=1)
            own[:, 1:][own[:, 1:] == own[:, :-1]] = -1
            own[own == nodes[more][:, None]] = -1
            own = -np.sort(-own, axis=1)
            full = own[:, links.shape[1]] >= 0
            links[nodes[more][~full]] = own[~full, : links.shape[1]]
            if full.any():
                close = np.matmul(self.vectors[own[full]], self.vectors[nodes[more][full]][:, :, None])[:, :, 0]
                links[nodes[more][full]] = self._spread(own[full], close, links.shape[1])

    def _search(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes found for each query, best first; -1 where there are fewer."""
        count = len(queries)
        found = np.full((count, beam), -1, np.int32)
        close = np.full((count, beam), -2, np.float32)
        done = np.ones((count, beam), bool)
        seen = np.zeros((count, len(links) + 1), bool)
        seen[:, -1] = True
        fresh, active = start, np.arange(count)
        while len(active):
            rows = active[:, None]
            ordered = np.sort(fresh, axis=1)
            ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
            ordered[seen[rows, ordered]] = -1
            seen[rows, ordered] = True
            ordered.sort(axis=1)
            ordered = ordered[:, min(int(np.argmax(ordered.max(0) >= 0)), ordered.shape[1] - 1) :]
            known = ordered < 0
            near = np.matmul(self.vectors.take(ordered, 0, mode="wrap"), queries[active][:, :, None])[:, :, 0]
            near[known] = -2
            all_close = np.hstack([close[active], near])
            top = np.argpartition(-all_close, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(all_close, top, 1)
            nodes = np.take_along_axis(np.hstack([found[active], ordered]), top, 1)
            past = np.take_along_axis(np.hstack([done[active], known]), top, 1)
            # the nearest few that have not been looked around from
            nxt = np.argpartition(np.where(past, 3, -best), min(_STEP, beam) - 1, axis=1)[:, :_STEP]
            fresh = np.where(np.take_along_axis(past, nxt, 1), -1, np.take_along_axis(nodes, nxt, 1))
            np.put_along_axis(past, nxt, True, 1)
            close[active], found[active], done[active] = best, nodes, past
            going = (fresh >= 0).any(1)
            active, fresh = active[going], fresh[going]
            fresh = np.where(fresh[:, :, None] >= 0, links[fresh], -1).reshape(len(active), fresh.shape[1] * links.shape[1])
        order = np.argsort(-close, axis=1, kind="stable")
        return np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Goes down the layers with a narrow beam and searches the lowest with the wide one."""
        start = np.broadcast_to(np.arange(min(16, self.sizes[0]), dtype=np.int32), (len(queries), min(16, self.sizes[0])))
        for links in self.layers[:-1]:
            start = self._search(links, queries, start, 8)[0]
        return self._search(self.layers[-1], queries, start, beam)

    def _widen_until_audit(self) -> None:
        n = len(self.vectors)
        members = np.linspace(0, n - 1, min(n, 1024)).astype(int)
        while self.beam < n:
            hits = 0
            for at in range(0, len(members), _AT_ONCE):
                some = members[at : at + _AT_ONCE]
                hits += int((self.nearest(self.vectors[some], self.beam)[0] == some[:, None]).any(1).sum())
            if hits >= AUDIT * len(members):
                break
            self.beam *= 2

    def within(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and node at least this close, as far as found."""
        beam = min(self.beam, len(self.vectors))
        for at in range(0, len(queries), _AT_ONCE):
            some = queries[at : at + _AT_ONCE]
            found, close = self.nearest(some, beam)
            full = (close[:, -1] >= least) & (beam < len(self.vectors))
            row, column = np.nonzero((close >= least) & ~full[:, None])
            yield at + row, found[row, column]
            for i in np.flatnonzero(full).tolist():
                nodes = self._around(some[i], found[i], least)
                yield np.full(len(nodes), at + i), nodes

    def _around(self, query: np.ndarray, start: np.ndarray, least: float) -> np.ndarray:
        """All nodes at least this close that links lead to from ``start``, through nodes up to a little further away."""
        links, inside, edge = self.layers[-1], [start], start
        seen = np.zeros(len(links) + 1, bool)
        seen[-1] = seen[start] = True
        while len(edge):
            fresh = links[edge].ravel()
            fresh = np.unique(fresh[~seen[fresh]])
            seen[fresh] = True
            close = self.vectors[fresh] @ query
            inside.append(fresh[close >= least])
            edge = fresh[close >= 2 * least - 1]
        return np.concatenate(inside)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Cells:
    """The shards of the space: where a vector belongs, and where its near neighbours may be."""

    def __init__(self, pivots: np.ndarray, least: float):
        self.pivots = pivots
        self.parts = np.ones(len(pivots), np.int64)
        close = np.clip(pivots @ pivots.T, -1, 1)
        apart = close[~np.eye(len(pivots), dtype=bool)]
        # The ends of a link lie up to sqrt(1 - least^2) apart across their direction.  This is the share of it
        # that points from one pivot to another: little where vectors spread over many dimensions.
        share = min(1.0, 1.5 * float(np.sqrt(np.mean(apart**2)))) if len(apart) else 0.0
        self.reach = share * np.sqrt(max(0.0, 1 - least**2)) * np.sqrt(2 - 2 * close) + 1e-9

    def own(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.pivots.T).argmax(1)

    def shard(self, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
        own = self.own(x)
        part = mix(ids.astype(np.int64).view(np.uint64)) % self.parts[own].astype(np.uint64)
        return (np.cumsum(self.parts) - self.parts)[own] + part.astype(np.int64)

    def near(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a shard to search for it."""
        close = x @ self.pivots.T
        own = close.argmax(1)
        row, cell = np.nonzero(close.max(1)[:, None] - close <= self.reach[own])
        times = self.parts[cell]
        part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(row, times), np.repeat((np.cumsum(self.parts) - self.parts)[cell], times) + part


def _cells(nodes: DataFrame, least: float) -> Cells:
    """Cells around a bounded number of nodes, chosen by hash; very full ones are dealt to several shards."""
    wanted = min(MOST_PIVOTS, -(-nodes.count() // CELL))
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).select("v").toArrow().combine_chunks()
    cells = Cells(_unit(matrix(pa.chunked_array(chosen["v"]).combine_chunks())), least)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                yield pa.record_batch([pa.array(cells.own(_unit(matrix(whole.column("v").slice(at, 1000)))))], ["cell"])

    if wanted > 1:
        for cell, count in nodes.select("v").mapInArrow(own, "cell long").groupBy("cell").count().collect():
            cells.parts[cell] = -(-count // MOST_PER_SHARD)
    return cells


def _links(nodes: DataFrame, least: float) -> DataFrame:
    """``a, b``: each node with the nodes it found, both ways where both found each other."""
    if nodes.isEmpty():
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    cells = _cells(nodes, least)
    shards = int(cells.parts.sum())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                x = _unit(matrix(batch.column("v")))
                row, shard = cells.near(x)
                place = np.concatenate([cells.shard(x, batch.column("node").to_numpy()), shard]).astype(np.int32)
                role = np.repeat(np.array([0, 1], np.int32), [len(x), len(row)])
                taken = batch.take(pa.array(np.concatenate([np.arange(len(x)), row])))
                yield pa.record_batch([pa.array(place), pa.array(role), *taken.columns], ["shard", "role", "node", "v"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, graph = None, [], None
        for whole in batches:
            place = whole.column("shard").to_numpy() * 2 + whole.column("role").to_numpy()
            for piece in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place)) + 1):
                if not len(piece):
                    continue
                batch = whole.slice(piece[0], len(piece))
                ids, x = batch.column("node").to_numpy(), _unit(matrix(batch.column("v")))
                if place[piece[0]] % 2 == 0:
                    if place[piece[0]] // 2 != shard:
                        shard, parts, graph = place[piece[0]] // 2, [], None
                    parts.append((ids, x))
                    continue
                if place[piece[0]] // 2 != shard:
                    continue  # a shard without members
                if graph is None:
                    names, vectors = (np.concatenate(p) for p in zip(*parts))
                    graph = SmallWorld(vectors)
                for query, node in graph.within(x.astype(np.float32), least - 1e-5):
                    true = (np.einsum("ij,ij->i", x[query], vectors[node]) >= least) & (ids[query] != names[node])
                    if true.any():
                        yield pa.record_batch([pa.array(ids[query][true]), pa.array(names[node][true])], ["a", "b"])

    dealt = nodes.select("node", "v").mapInArrow(deal, "shard int, role int, node long, v array<double>")
    dealt = dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", "role", F.xxhash64("node"))
    return dealt.mapInArrow(search, "a long, b long")


def near_vector_groups(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """The group of every vector: ``vec_id, n_links, component_id, kept``.

    Vectors with a cosine of at least ``least`` are linked, as far as the graphs find them.
    ``n_links`` counts the other vectors linked directly, equal ones included.  One row
    per input row; an unusable vector is linked with nothing, and a row without an id has
    no component and is not kept.
    """
    vectors = usable_vectors(embeddings).withColumn("key", F.xxhash64("v"))
    vectors = stored(vectors, "vectors")
    nodes = vectors.groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("equal"), F.min_by("v", "vec_id").alias("v"))
    nodes = stored(nodes, "vector-nodes")
    found = stored(_links(nodes.select("node", "v"), least), "vector-links")
    both = found.union(found.select("b", "a")).distinct()
    sizes = nodes.select(F.col("node").alias("b"), "equal")
    others = both.join(sizes, "b").groupBy("a").agg(F.sum("equal").alias("others")).withColumnRenamed("a", "node")
    groups = connected_components(found)
    of_node = nodes.select("key", "node", "equal").join(others, "node", "left").join(groups, "node", "left")
    of_vector = vectors.select("vec_id", "key").join(of_node, "key").groupBy("vec_id").agg(
        F.max(F.col("equal") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", "node")).alias("component")
    )
    rows = embeddings.select("vec_id").join(of_vector, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
