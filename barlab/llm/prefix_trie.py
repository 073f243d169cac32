"""The trie of conversation beginnings: which conversations share how much of their start.

Conversations are sorted by their turns, so those that begin alike lie side by side.
For each row the longest common prefix with the row before is known.  Every
candidate prefix searches its first and its last member in binary steps over a sparse
table of range minima, independently of all others.  Sums over a node's members and
over its subtree are differences of running totals.

The sorted rows are cut into parts that fit a task.  A part also sees the last row
before it and the first one after it, so it knows which of its nodes go on in other
parts; only those few are put together afterwards.  Equal conversations are one row
with a count, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.llm.tables import shuffle_partitions, stored
from barlab.llm.text import mix

# Turns in a part, about; a part takes some 200 bytes of memory for each.
PART_TURNS = 500_000
PART_NODES = (
    "depth long, conv_id long, n_convs long, n_children long, n_leaves long, shared long, before long, "
    "ending array<long>, key array<long>, parent_conv_id long, parent_key array<long>"
)


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows ``conv_id, turn, role, text``.

    ``turns`` holds a fingerprint of 128 bits (``a``, ``b``) and the number of characters of each
    turn, by number, null first; turns with the same number are ordered by fingerprint.  A null
    role or text counts as an empty one, and repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).alias("chars")
    )
    ordered = F.sort_array(F.collect_list(turn))
    return conversations.groupBy("conv_id").agg(F.transform(ordered, lambda t: t.dropFields("turn")).alias("turns"))


@dataclass
class Trie:
    """``nodes`` has one row per distinct prefix, ``ends`` one per conversation.

    Nodes: ``conv_id`` (the smallest member; it and ``depth`` name the node), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved`` (characters that need not be read again if every
    prefix in the subtree is read once) and ``ending``.  ``ends`` has ``conv_id`` and the
    ``ending`` of the node at which it ends; nodes at which none ends have none.
    """

    nodes: DataFrame
    ends: DataFrame


class RangeMin:
    """A sparse table: the minimum of every run of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] + 1 - (1 << k)])
        return out

    def last_from(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far one gets to the right of ``at`` over values of ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            start = np.minimum(at + 1, len(level) - 1)
            at += ((at + 1 < len(level)) & (level[start] >= least)) * (1 << k)
        return at

    def first_from(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The row before the leftmost value of ``least`` or more in a run that ends at ``at``."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            start = at + 1 - (1 << k)
            at -= ((start >= 0) & (self.levels[k][np.maximum(start, 0)] >= least)) * (1 << k)
        return at


def common_turns(prints: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Turns that each row shares with the one before; -1 for the first row."""
    sizes = np.diff(starts)
    common = np.zeros(len(sizes), np.int64)
    common[:1] = -1
    rows = np.arange(1, len(sizes))
    depth = 0
    while len(rows):
        rows = rows[np.minimum(sizes[rows], sizes[rows - 1]) > depth]
        rows = rows[(prints[starts[rows] + depth] == prints[starts[rows - 1] + depth]).all(axis=1)]
        depth += 1
        common[rows] = depth
    return common


def part_nodes(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of one part, whose rows ``path, chars, ending, conv_id, n`` are sorted and distinct.

    Rows of other parts have no count.  A node that may go on there has a ``key``, and a node
    whose parent may has a ``parent_key``.
    """
    path = rows.column("path").combine_chunks()
    prints = path.flatten().to_numpy().reshape(-1, 2).astype(np.uint64)
    starts = np.cumsum(np.concatenate([[0], path.value_lengths().to_numpy() // 2]))
    sizes, count, conv = np.diff(starts), rows.column("n").to_numpy(), rows.column("conv_id").to_numpy()
    own = np.flatnonzero(count)
    first, final = own[0], own[-1]
    common = common_turns(prints, starts)
    minima, smallest = RangeMin(common), RangeMin(conv)

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    chars = running(rows.column("chars").combine_chunks().flatten().to_numpy())
    known = chars[starts[:-1] + np.maximum(common, 0)] - chars[starts[:-1]]
    total = chars[starts[1:]] - chars[starts[:-1]]
    members = running(count)
    shared = running(np.where(count > 0, known + (count - 1) * total, 0))
    leaves = running((count > 0) & (np.append(common[1:], -1) < sizes))
    branches = np.sort(common * len(count) + np.arange(len(count)))

    # Each row's candidates are the prefixes that no row before it in this part has.
    begins = np.where(np.arange(len(count)) == first, 0, common + 1)
    n = (sizes - begins + 1)[own]
    row = np.repeat(own, n)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + begins[row]

    def extent(of_depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return minima.first_from(row, of_depth), minima.last_from(row, of_depth)

    # Positions over all turns, mixed in, make fingerprints of prefixes out of running totals.
    place = np.arange(len(prints)) - np.repeat(starts[:-1], sizes)
    keys = np.zeros((len(prints) + 1, 2), np.uint64)
    np.cumsum(mix(prints + mix(place.astype(np.uint64) + np.uint64(1))[:, None]), axis=0, out=keys[1:])

    def key(of_depth: np.ndarray, goes_on: np.ndarray) -> pa.Array:
        found = (keys[starts[row] + of_depth] - keys[starts[row]])[goes_on].astype(np.int64)
        ends = 2 * running(goes_on)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()), mask=pa.array(~goes_on))

    left, right = extent(depth)
    goes_on = (count[left] == 0) | (count[right] == 0)
    begun_before = left < first
    lo, hi = np.maximum(left, first), np.minimum(right, final)
    children = np.searchsorted(branches, depth * len(count) + hi, "right") - np.searchsorted(branches, depth * len(count) + left, "right")
    above = np.maximum(depth - 1, 0)
    up_left, up_right = extent(above)
    up_goes_on = ((count[up_left] == 0) | (count[up_right] == 0)) & (depth > 0)
    up_conv = smallest.between(np.maximum(up_left, first), np.minimum(up_right, final))
    ends_here = pa.array(np.where(depth == sizes[row], row, -1), mask=depth != sizes[row])
    return pa.record_batch(
        [
            pa.array(depth),
            pa.array(smallest.between(lo, hi)),
            pa.array(members[hi + 1] - members[lo]),
            pa.array(children + (~begun_before & (sizes[lo] > depth))),
            pa.array(leaves[hi + 1] - leaves[lo]),
            pa.array(shared[hi + 1] - shared[lo] - np.where(begun_before, 0, known[lo])),
            pa.array(chars[starts[row] + above] - chars[starts[row]]),
            rows.column("ending").combine_chunks().take(ends_here),
            key(depth, goes_on),
            pa.array(up_conv, mask=depth == 0),
            key(above, up_goes_on),
        ],
        [field.split()[0] for field in PART_NODES.split(", ")],
    )


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Works through the parts of a task, whose size ``PART_TURNS`` bounds."""
    gathered = [batch for batch in batches if len(batch)]
    if gathered:
        rows = pa.Table.from_batches(gathered)
        part = rows.column("part").to_numpy()
        cuts = np.flatnonzero(np.diff(part, prepend=part[0] - 1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(part)]):
            yield part_nodes(rows.slice(start, end - start))


def prefix_trie(paths: DataFrame) -> Trie:
    """The trie of conversations ``conv_id`` (a whole number), ``turns`` (as from ``turn_paths``).

    Rows without a ``conv_id`` belong to no conversation and are left out.  Conversations without
    turns, or with null ones, are members of the root only.  Several rows with one ``conv_id`` count each.
    Without conversations there are no nodes.
    """
    turns = F.coalesce("turns", F.array())
    convs = paths.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.flatten(F.transform(turns, lambda t: F.array(t["a"], t["b"]))).alias("path"),
        F.transform(turns, lambda t: t["chars"].cast("long")).alias("chars"),
    )
    convs = convs.withColumn("ending", F.array(F.xxhash64("path"), F.xxhash64(F.lit(1), "path")))
    distinct = stored(convs.groupBy("path", "chars", "ending").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")), "trie-rows")
    size = distinct.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    parts = max(size // PART_TURNS + 1, shuffle_partitions(paths))
    laid = stored(distinct.repartitionByRange(parts, "path").withColumn("part", F.spark_partition_id()), "trie-parts")

    # One row per part, so this window is small.
    edges = laid.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("part")
    edges = edges.select("part", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("around"))
    others = edges.select("part", F.explode("around").alias("path")).where("path is not null")
    nothing = {"chars": F.expr("array_repeat(0L, int(size(path) div 2))"), "ending": F.lit(None).cast("array<long>"), "conv_id": F.lit(0).cast("long"), "n": F.lit(0).cast("long")}
    rows = laid.unionByName(others.withColumns(nothing))
    highest = (laid.agg(F.max("part")).first()[0] or 0) + 1
    found = rows.repartitionById(highest, "part").sortWithinPartitions("part", "path").mapInArrow(_nodes, PART_NODES)
    return Trie(_joined(stored(found, "trie-nodes")), convs.select("conv_id", "ending"))


def _joined(nodes: DataFrame) -> DataFrame:
    """Puts the nodes together that lie in several parts, and names their children's parent.

    There are at most as many of them as parts times turns of a conversation.
    """
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared")]
    same = [F.max(c).alias(c) for c in ("before", "ending", "parent_key")]
    several = nodes.where("key is not null").groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), *totals, *same)
    several = stored(several.withColumn("parent_conv_id", F.lit(None).cast("long")), "trie-joined")
    whole = nodes.where("key is null").unionByName(several)
    parents = several.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("joined_conv_id"))
    inside = whole.where("parent_key is null").withColumn("joined_conv_id", F.lit(None).cast("long"))
    across = whole.where("parent_key is not null").join(parents, ["parent_key", "depth"], "left")
    return inside.unionByName(across).select(
        "conv_id",
        "depth",
        F.coalesce("joined_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved"),
        "ending",
    )
