"""Embedding operators against all pairs, on made-up vectors with unusable rows among them."""

import numpy as np
from pyspark.sql import functions as F

from barlab.llm import vector_groups
from barlab.llm.vector_groups import Cells, near_vector_groups
from barlab.llm.vector_search import nearest_vectors

rng = np.random.default_rng(1)
GOOD = rng.normal(size=(900, 16))
GOOD[300:400] = GOOD[0] + rng.normal(size=(100, 16)) * 0.1
GOOD[400:440] = GOOD[1]
ODD = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] + [1.0] * 15), (None, GOOD[0].tolist())]


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, label int")


def test_groups_equal_those_of_all_pairs(spark):
    found = {r.vec_id: r for r in near_vector_groups(embeddings(spark, [*enumerate(GOOD.tolist()), *ODD])).collect()}
    unit = GOOD / np.linalg.norm(GOOD, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(900)] == (near.sum(1) - 1).tolist()
    group = np.arange(900)
    for _ in range(20):
        group = np.array([group[row].min() for row in near])
    assert [found[i].component_id for i in range(900)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(2000, 2005)) and not found[None].kept


def test_groups_cut_by_many_cells_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL", 60)
    monkeypatch.setattr(vector_groups, "MOST_PER_SHARD", 50)
    test_groups_equal_those_of_all_pairs(spark)


def test_a_vector_searches_few_shards_and_one_end_of_each_link_the_other():
    x = rng.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = x + rng.normal(size=x.shape) * 0.31 / 8
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cells = Cells(x[:100], 0.95)
    ids = np.arange(len(x))
    searched = [set(zip(*(a.tolist() for a in cells.near(z)))) for z in (x, y)]
    assert sum(map(len, searched)) < 0.1 * 2 * len(x) * 100
    met = [(i, a) in searched[1] or (i, b) in searched[0] for i, a, b in zip(ids.tolist(), cells.shard(x, ids).tolist(), cells.shard(y, ids).tolist())]
    assert np.mean(met) >= 0.998


def test_search_finds_most_true_neighbours(spark):
    found = nearest_vectors(embeddings(spark, [*enumerate(GOOD.tolist()), *ODD]), F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for q in range(0, 900, 10):
        away = np.sqrt(((GOOD - GOOD[q]) ** 2).sum(1))
        away[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(900), away))[:10].tolist()))
    assert len(found) == 900 and hits >= 0.9 * 900


def test_empty_and_single(spark):
    assert near_vector_groups(embeddings(spark, [])).count() == 0
    assert nearest_vectors(embeddings(spark, []), F.lit(True)).count() == 0
    assert nearest_vectors(embeddings(spark, [(1, [1.0, 2.0])]), F.lit(True)).count() == 0
