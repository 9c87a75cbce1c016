"""Vector search and vector duplicates against brute force on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import links, pivot_index
from matchday.llm.multi_index import nearest_vectors
from matchday.llm.pivot_index import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(None, [1.0] * 16, 0), (900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [1.0], 0), (905, [], 0)]


def vectors(count: int, seed: int) -> np.ndarray:
    """Random directions, with groups of near and exact copies."""
    random = np.random.default_rng(seed)
    table = random.normal(size=(count, 16))
    table[1 : count // 3] = table[0] + random.normal(size=(count // 3 - 1, 16)) * 0.12
    table[5] = table[7] = table[40]
    return table.astype(np.float32)


def as_rows(table: np.ndarray) -> list[tuple]:
    return [(i, [float(x) for x in v], 1) for i, v in enumerate(table)]


@pytest.fixture(scope="module")
def table():
    return vectors(240, 3)


def test_neighbours_equal_brute_force_up_to_recall(spark, table):
    rows = spark.createDataFrame(as_rows(table) + as_rows(table)[:3] + ODD, SCHEMA).repartition(3)
    found = nearest_vectors(rows, F.col("id") % 5 == 0, 10).orderBy("query_id", "rank").collect()
    exact = table.astype(float)
    hits = 0
    for query in range(0, 240, 5):
        own = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        scores = (exact * exact[query]).sum(axis=1)
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        best = [i for i in np.lexsort([np.arange(240), -scores]) if i != query][:10]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 480


def test_visiting_all_cells_gives_the_exact_neighbours(spark, table):
    found = nearest_vectors(spark.createDataFrame(as_rows(table) + ODD, SCHEMA), F.col("id") % 20 == 0, 10, visited=1.0)
    near = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    exact = table.astype(float)
    for query in range(0, 240, 20):
        best = [int(i) for i in np.lexsort([np.arange(240), -(exact * exact[query]).sum(axis=1)]) if i != query][:10]
        assert [near[query, rank] for rank in range(1, 11)] == best


@pytest.mark.parametrize("noise", [0.0, 0.02])
def test_a_large_group_of_copies_leaves_the_recall_of_others(spark, noise):
    random = np.random.default_rng(2)
    table = random.normal(size=(2000, 64))
    table /= np.linalg.norm(table, axis=1)[:, None]
    table[1200:] = table[1200] + random.normal(size=(800, 64)) * noise / 8
    table = table.astype(np.float32)
    found = nearest_vectors(spark.createDataFrame(as_rows(table), SCHEMA), (F.col("id") < 1200) & (F.col("id") % 4 == 0), 20).collect()
    exact, hits = table.astype(float), 0
    near = {query: {r.vec_id for r in found if r.query_id == query} for query in range(0, 1200, 4)}
    for query, own in near.items():
        scores = (exact * exact[query]).sum(axis=1)
        hits += len(own & {i for i in np.lexsort([np.arange(2000), -scores])[:21] if i != query})
    assert hits >= 0.9 * 20 * len(near)


def test_few_vectors_give_all_neighbours(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.0, 2.0], 0)], SCHEMA)
    found = nearest_vectors(rows, F.col("id") >= 0, 20).orderBy("query_id", "rank")
    assert [(r.query_id, r.vec_id, r.score) for r in found.collect()] == [(0, 1, 1.0), (0, 2, 0.0), (1, 0, 1.0), (1, 2, 0.0), (2, 0, 0.0), (2, 1, 0.0)]
    assert nearest_vectors(rows.limit(0), F.col("id") >= 0).count() == 0


@pytest.mark.parametrize("block", [2048, 30])
def test_duplicates_equal_brute_force(spark, table, monkeypatch, block):
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    rows = spark.createDataFrame(as_rows(table) + as_rows(table)[:3] + ODD, SCHEMA).repartition(3)
    found = {r.vec_id: r for r in near_duplicate_vectors(rows).collect()}
    units = table.astype(float) / np.linalg.norm(table.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    group = links.lowest_reachable(240, *np.nonzero(linked))
    assert sum(found[i].n_links for i in range(240)) >= 0.99 * linked.sum()
    assert all(found[i].n_links <= linked[i].sum() for i in range(240))
    assert np.mean([found[i].component_id == group[i] for i in range(240)]) > 0.99
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in ODD)
    assert len(found) == 240 + len(ODD)


def test_components_of_chains_and_an_empty_table(spark):
    rows = [(i, i + 1) for i in range(1, 40)] + [(100, 99), (100, 98), (7, 7)]
    frame = spark.createDataFrame(rows, "a long, b long")
    assert {r.id: r.component for r in links.components(frame).collect()} == {**dict.fromkeys(range(1, 41), 1), 98: 98, 99: 98, 100: 98}
    assert links.components(frame.limit(0)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
