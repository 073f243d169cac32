"""Near-duplicate documents by an exact Jaccard join on word shingles.

All shingles have one global order: rarest first, then by fingerprint.  Two
documents that are similar enough share one of the first shingles of each in
that order, so only those are compared.  The order is cut into ranges that
are joined apart from one another.  Where both stand in the order and a short
parity bitmap of each set bound the overlap from above; that settles most pairs.
For the rest, the whole shingle sets are cut into fragments of the fingerprint
order, the overlap of each fragment is counted on its own, and the counts are
summed per pair.

Documents with equal sets are one node from the start.  Within a group of
documents that share a shingle, all are compared with one of them first; the
last round compares only documents that are not connected yet.  So a large group
of copies costs about one comparison per copy, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.llm.tables import COUNTERS, class_counts, connected_components, shuffle_partitions, stored
from barlab.llm.text import mix, shingle_sets, text_slices

_FRAGMENT_BITS = 3
_STAR_ROUNDS = 2
_U = np.uint64


def _node(own: np.ndarray) -> int:
    """A document's set as one number: equal sets, equal nodes."""
    return int(mix(np.sum(mix(own), keepdims=True, dtype=_U) + _U(len(own))).view(np.int64)[0])


def _parities(own: np.ndarray) -> bytes:
    """For each of about as many hash classes as the set has members, whether it holds an odd number of them.

    Two bitmaps differ in no more places than their sets have members apart.
    """
    classes = max(64, 1 << (len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & _U(classes - 1)).astype(np.int64), minlength=classes) & 1, bitorder="little").tobytes()


def _differences(a: bytes, b: bytes) -> int:
    """In how many places two bitmaps differ, the longer one folded to the shorter one's classes."""
    x, y = np.frombuffer(a, _U), np.frombuffer(b, _U)
    n = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, n), axis=0) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _groups(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every run of equal keys begins, and its length."""
    first = np.flatnonzero(np.insert(sorted_keys[1:] != sorted_keys[:-1], 0, True))
    return first, np.diff(first, append=len(sorted_keys))


def shingle_frequencies(docs: DataFrame, words: int = 5) -> np.ndarray:
    """How many documents hold the shingles of each of a fixed number of hash classes.

    The table has the same size for any input.  It only orders the shingles, so
    what shares a class costs time but never a link.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(batches):
            yield np.concatenate(list(shingle_sets(data, offsets, words)))

    return class_counts(docs.select("text"), shingles)


def document_nodes(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, node, bits`` per row; node and bitmap are null without words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            sets = list(shingle_sets(data, offsets, words))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            nodes = pa.array([_node(s) if len(s) else None for s in sets], pa.int64())
            bits = pa.array([_parities(s) if len(s) else None for s in sets], pa.binary())
            yield pa.record_batch([part.column("doc_id"), sizes, nodes, bits], ["doc_id", "n_shingles", "node", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_shingles long, node long, bits binary")


def _shared_starts(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Who shares an early shingle: ``shingle, node, n, place``, for shingles with several nodes.

    ``place`` counts the node's shingles that come before this one.  Two documents have
    their first common shingle at some places; only what follows those can be shared too.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, words))
    ranges = shuffle_partitions(docs)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, data, offsets in text_slices(batches):
            keys, nodes, sizes, counts = [], [], [], []
            for own in shingle_sets(data, offsets, words):
                n = len(own)
                if not n or (node := _node(own)) in seen:
                    continue
                seen.add(node)
                rank = (frequency.value[own & _U(COUNTERS - 1)].astype(_U) << _U(32)) | (own >> _U(32))
                first = n - -(-n * percent // 100) + 1
                keys.append(own[np.argsort(rank, kind="stable")[:first]])
                nodes.append(node), sizes.append(n), counts.append(first)
            if not keys:
                continue
            key = np.concatenate(keys)
            place = np.concatenate([np.arange(c, dtype=np.int32) for c in counts])
            owner = np.repeat(np.arange(len(nodes)), counts)
            where = ((key >> _U(32)) * _U(ranges) >> _U(32)).astype(np.int64)
            order = np.argsort(where, kind="stable")
            key, place, owner, where = key[order], place[order], owner[order], where[order]
            node, size = np.array(nodes, np.int64), np.array(sizes, np.int32)
            packed = []
            for a, n in zip(*[x.tolist() for x in _groups(where)]):
                new, runs = _groups(owner[a : a + n])
                of = owner[a : a + n][new]
                columns = (key[a : a + n], place[a : a + n], node[of], size[of], runs.astype(np.int32))
                packed.append((int(where[a]), *[c.tobytes() for c in columns]))
            names = ["range", "keys", "places", "nodes", "sizes", "runs"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*packed), [pa.int32()] + [pa.binary()] * 5)], names)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for batch in batches:
            for _, k, p, o, s, r in zip(*[c.to_pylist() for c in batch.columns]):
                runs = np.frombuffer(r, np.int32)
                own = (np.frombuffer(k, _U), np.repeat(np.frombuffer(o, np.int64), runs))
                own += (np.repeat(np.frombuffer(s, np.int32), runs), np.frombuffer(p, np.int32))
                for column, values in zip(columns, own):
                    column.append(values)
        if not columns[0]:
            return
        key, node, size, place = map(np.concatenate, columns)
        order = np.argsort(key, kind="stable")
        members = _groups(key[order])[1]
        order = order[np.repeat(members > 1, members)]
        order = order[np.lexsort((node[order], key[order]))]
        key, node, size, place = key[order], node[order], size[order], place[order]
        if not len(key):
            return
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node, size, place = key[fresh], node[fresh], size[fresh].astype(np.int64), place[fresh]
        # a partner has at least as many shingles before this one as the member with the fewest
        first, members = _groups(key)
        before = np.repeat(np.minimum.reduceat(place, first), members)
        able = 100 * (size - place) >= percent * (size + before)
        key, node, size, place = key[able], node[able], size[able], place[able]
        if not len(key):
            return
        # of shingles with the same members, the earliest stands for all
        first, members = _groups(key)
        group = np.add.reduceat(mix(node.view(_U)), first)
        order = np.lexsort((place[first], group))
        keep = np.zeros(len(first), bool)
        keep[order[_groups(group[order])[0]]] = True
        keep = np.repeat(keep & (members > 1), members)
        key, node, size, place = key[keep], node[keep], size[keep], place[keep]
        for at in range(0, len(key), 100_000):
            part = slice(at, at + 100_000)
            found = [pa.array(c[part]) for c in (key.view(np.int64), node, size.astype(np.int32), place)]
            yield pa.record_batch(found, ["shingle", "node", "n", "place"])

    packed = docs.select("text").mapInArrow(starts, "range int, keys binary, places binary, nodes binary, sizes binary, runs binary")
    return packed.repartitionById(ranges, "range").mapInArrow(shared, "shingle long, node long, n int, place int")


def _next_pairs(members: DataFrame, groups: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """Pairs ``a, b, n_a, n_b`` that share an early shingle and are not connected yet.

    In the star rounds every member is paired with one member of its shingle: the one
    with the least before the shingle, then one chosen by hash.  The last round has all.
    """
    rest = members.withColumn("c", F.col("node"))
    if groups is not None:
        of = groups.select("node", F.col("component").alias("c"))
        rest = members.join(of, "node", "left").withColumn("c", F.coalesce("c", "node"))
    columns = [F.col(c).alias(f"{c}_a") for c in ("node", "n", "place", "c")]
    if turn == _STAR_ROUNDS:
        several = rest.groupBy("shingle").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
        rest = rest.join(several.select("shingle"), "shingle", "left_semi")
        one, apart = rest.select("shingle", *columns), F.col("c_a") < F.col("c")
    else:
        order = F.struct("place", "n", "node") if turn == 0 else F.xxhash64("node", F.lit(turn))
        centre = rest.groupBy("shingle").agg(F.min_by(F.struct("node", "n", "place", "c"), order).alias("m"))
        one, apart = centre.select("shingle", "m.*").select("shingle", *columns), F.col("c_a") != F.col("c")
    most = F.least(F.col("n") - F.col("place"), F.col("n_a") - F.col("place_a"))
    close = 100 * most >= percent * (F.col("n") + F.col("n_a") - most)
    pairs = one.join(rest, "shingle").where(apart & close)
    n_low = F.when(F.col("node") < F.col("node_a"), F.col("n")).otherwise(F.col("n_a"))
    return pairs.select(
        F.least("node", "node_a").alias("a"),
        F.greatest("node", "node_a").alias("b"),
        n_low.alias("n_a"),
        (F.col("n") + F.col("n_a") - n_low).alias("n_b"),
    ).distinct()


def _possible(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b, n_a, n_b`` whose bitmaps do not rule out the similarity."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.to_pydict()
            apart = np.array([_differences(x, y) for x, y in zip(of["bits_a"], of["bits_b"])], np.int64)
            both = np.array(of["n_a"], np.int64) + np.array(of["n_b"], np.int64)
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * both))

    left = known.select(F.col("node").alias("a"), F.col("bits").alias("bits_a"))
    right = known.select(F.col("node").alias("b"), F.col("bits").alias("bits_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
    return both.mapInArrow(keep, "a long, b long, n_a int, n_b int")


def _fragments(docs: DataFrame, known: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the nodes in the pairs, a row for each fragment: ``node, fragment, part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches):
            sets = list(shingle_sets(data, offsets, words))
            every = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            place = (owner << _FRAGMENT_BITS) | (every >> _U(64 - _FRAGMENT_BITS)).astype(np.int64)
            first, _ = _groups(place) if len(place) else (place, place)
            ends = pa.array(np.append(first, len(every)).astype(np.int32))
            node = np.array([_node(s) for s in sets], np.int64)
            fragment = (place[first] & ((1 << _FRAGMENT_BITS) - 1)).astype(np.int32)
            parts = pa.ListArray.from_arrays(ends, pa.array(every.view(np.int64)))
            yield pa.record_batch([pa.array(node[place[first] >> _FRAGMENT_BITS]), pa.array(fragment), parts], ["node", "fragment", "part"])

    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(known.join(ends, "node", "left_semi").select("doc_id"), "shingle-wanted")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text")
    return texts.mapInArrow(cut, "node long, fragment int, part array<long>").dropDuplicates(["node", "fragment"])


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b, n_a, n_b`` whose summed overlaps reach the threshold."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("part").alias("part_a"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("part").alias("part_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"])
    partial = partial.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` of their union; the component is the smallest ``doc_id`` that
    links reach.  One row per input row.  A null or blank text is linked with
    nothing.  Rows without a ``doc_id`` stay alone and have no component.
    Rows that share a ``doc_id`` keep their own rows and sizes.
    """
    nodes = stored(document_nodes(docs, words), "shingle-nodes")
    identified = docs.where("doc_id is not null")
    members = stored(_shared_starts(identified, percent, words), "shingle-starts")
    known = nodes.where("doc_id is not null").join(members.select("node").distinct(), "node", "left_semi")
    known = stored(known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits")), "shingle-known")
    linked, groups = None, None
    for turn in range(_STAR_ROUNDS + 1):
        pairs = stored(_possible(_next_pairs(members, groups, turn, percent), known, percent), "shingle-pairs")
        if pairs.isEmpty():
            continue
        fragments = stored(_fragments(identified, known, pairs, words), "shingle-fragments")
        found = stored(_similar(pairs, fragments, percent), "shingle-links")
        linked = found if linked is None else linked.union(found)
        groups = stored(connected_components(linked), "shingle-groups")
    nodes = nodes.drop("bits")
    if groups is not None:
        nodes = nodes.join(groups, "node", "left").withColumn("node", F.coalesce("component", "node"))
    smallest = nodes.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"))
    whole = nodes.join(smallest, "node", "left")
    return whole.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Rows are told apart by id and text, so different texts that share an id are judged
    each on its own.  A row without an id stays only if its group has no other, and of
    equal rows one stays.  Rows without words are in no group and all stay.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), percent, words).where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("key"), "component_id").agg(F.count("*").alias("copies"))
    members = stored(groups.join(docs.select(key, "doc_id").distinct(), "key"), "shingle-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first"))
    judged = stored(members.join(first, "component_id").select("key", (F.col("key") == F.col("first")).alias("stays"), "copies"), "shingle-judged")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key)
    single = rows.join(judged.where("not stays or copies > 1").select("key"), "key", "left_anti")
    repeated = rows.join(judged.where("stays and copies > 1").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return single.select("row.*").union(repeated.select("row.*"))
