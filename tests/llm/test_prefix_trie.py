"""The prefix trie against a dictionary of all prefixes, on conversations made up for the test."""

import random
from collections import defaultdict

import pytest

from barlab.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, part int, n long, ending string"

TURNS = "array<struct<a: long, b: long, chars: int>>"


def build(spark, rows):
    return spark.createDataFrame([(*row, 1, 2, "x") for row in rows], SCHEMA)


def plain_nodes(turns):
    """All columns of every node from conversations ``(conv_id, [(role, text), ...])``."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in turns:
        ends[tuple(path)].append(conv)
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    inner = {node[:-1] for node in members if node}
    out = set()
    for node, own in members.items():
        below = [p for p in members if p[: len(node)] == node]
        children = [p for p in below if len(p) == len(node) + 1]
        leaves = [p for p in below if p not in inner]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), len(children), len(leaves), saved, tuple(sorted(ends[node]))))
    return out


def found_nodes(trie):
    ends = defaultdict(list)
    for row in trie.ends.collect():
        ends[tuple(row.ending)].append(row.conv_id)
    nodes = trie.nodes.collect()
    found = {(*row[:7], tuple(sorted(ends[tuple(row.ending)])) if row.ending else ()) for row in nodes}
    assert len(found) == len(nodes)
    return found


def made_up_rows():
    rng = random.Random(11)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "hello", "ü", ""])) for c in range(120) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "the same words") for c in range(200, 260) for t in range(5)]
    rows += [(300, None, None, None), (300, 1, "user", None), (301, 0, None, "hi"), (301, 0, None, "hi"), (302, 0, "user", "x" * 100_000)]
    return rows + [(303, t, "user", "on and on") for t in range(400)]


@pytest.mark.parametrize("part_turns", [40, 500_000])
def test_nodes_equal_those_of_a_dictionary(spark, monkeypatch, part_turns):
    monkeypatch.setattr(prefix_trie, "PART_TURNS", part_turns)
    rows = made_up_rows()
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    found = prefix_trie.prefix_trie(prefix_trie.turn_paths(build(spark, rows)))
    assert found_nodes(found) == plain_nodes(turns.items())


def test_conversations_without_turns_and_without_ids(spark):
    paths = prefix_trie.turn_paths(build(spark, [(1, 0, "user", "a"), (None, 0, "user", "b")]))
    more = spark.createDataFrame([(2, []), (3, None), (2, [])], f"conv_id long, turns {TURNS}")
    found = found_nodes(prefix_trie.prefix_trie(paths.union(more)))
    assert found == {(1, 0, None, 4, 1, 1, 0, (2, 2, 3)), (1, 1, 1, 1, 0, 1, 0, (1,))}
    assert prefix_trie.prefix_trie(paths.limit(0)).nodes.collect() == []
