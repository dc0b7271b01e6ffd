"""Graph operators: the fixture graphs for k = 1..4 and brute-force checks."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tests.conftest import edge_table
from textloom.operators import graph

TRIANGLE = [(1, 2), (2, 3), (3, 1)]
TWO_WAY = [(1, 2), (2, 1), (2, 3), (3, 2), (3, 1), (1, 3)]
PARALLEL = [(1, 2), (1, 2), (2, 3), (3, 1)]
SELF_LOOP = [(1, 1), (1, 2), (2, 1)]
FIGURE_EIGHT = [(1, 2), (2, 1), (1, 3), (3, 1)]
CHAIN = [(1, 2), (2, 3)]
COMPLETE = [(a, b) for a in range(1, 5) for b in range(1, 5) if a != b]

# walks / closed walks / cycle sets for k = 1, 2, 3, 4
TABLE = {
    "triangle": (TRIANGLE, [(3, 0, 0), (3, 0, 0), (3, 3, 1), (3, 0, 0)]),
    "two_way": (TWO_WAY, [(6, 0, 0), (12, 6, 3), (24, 6, 1), (48, 18, 0)]),
    "parallel": (PARALLEL, [(4, 0, 0), (5, 0, 0), (6, 6, 1), (8, 0, 0)]),
    "self_loop": (SELF_LOOP, [(3, 1, 1), (5, 3, 1), (8, 4, 0), (13, 7, 0)]),
    "figure_eight": (FIGURE_EIGHT, [(4, 0, 0), (6, 4, 2), (8, 0, 0), (12, 8, 0)]),
    "chain": (CHAIN, [(2, 0, 0), (1, 0, 0), (0, 0, 0), (0, 0, 0)]),
    "complete": (COMPLETE, [(12, 0, 0), (36, 12, 6), (108, 24, 4), (324, 84, 1)]),
}


@pytest.mark.parametrize("name", sorted(TABLE))
def test_fixture_graphs(spark, name):
    edges, expected = TABLE[name]
    e = edge_table(spark, edges)
    counts = {r.k: r.n_cycles for r in graph.count_cycles(e, [1, 2, 3, 4]).collect()}
    for k, (walks, closed, sets) in enumerate(expected, start=1):
        assert graph.k_hop_walks(e, k).count() == walks, (name, k)
        assert graph.closed_walks(e, k).count() == closed, (name, k)
        assert counts[k] == sets, (name, k)
        assert graph.closed_walk_vertex_sets(e, k).count() == sets, (name, k)


def test_chain_vertices_and_messages(spark):
    e = edge_table(spark, CHAIN)
    assert sorted(tuple(r) for r in graph.graph_vertices(e).collect()) == [(1, True), (2, True), (3, False)]
    from pyspark.sql import functions as F

    v = graph.graph_vertices(e)
    msgs = graph.aggregate_messages(v, e, F.col("src_id"), F.collect_list)
    assert sorted((r.id, list(r.value)) for r in msgs.collect()) == [(2, [1]), (3, [2])]
    src = graph.in_neighbor_sources(edge_table(spark, PARALLEL + [(3, 3)])).collect()
    assert sorted((r.id, r.n_in, list(r.sources)) for r in src) == [(1, 1, [3]), (2, 2, [1, 1]), (3, 2, [2, 3])]


def _random_graph(seed, n=12, m=45):
    rnd = random.Random(seed)
    return [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]


def _adj_power_counts(edges, k):
    walks = [[e] for e in edges]
    for _ in range(k - 1):
        walks = [w + [e] for w in walks for e in edges if e[0] == w[-1][1]]
    return walks


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_match_brute_force(spark, seed):
    edges = _random_graph(seed)
    e = edge_table(spark, edges)
    for k in (1, 2, 3):
        walks = _adj_power_counts(edges, k)
        starts = Counter(w[0][0] for w in walks)
        closed = Counter(w[0][0] for w in walks if w[-1][1] == w[0][0])
        assert {r.id: r.n_walks for r in graph.walk_counts(e, k).collect()} == dict(starts)
        assert {r.id: r.n_closed for r in graph.closed_walk_counts(e, k).collect()} == dict(closed)
        reach = {}
        for j in range(1, k + 1):
            for w in _adj_power_counts(edges, j):
                reach.setdefault(w[0][0], set()).add(w[-1][1])
        assert {r.id: r.n_reach for r in graph.k_hop_reach_counts(e, k).collect()} == {
            s: len(t) for s, t in reach.items()
        }


def test_out_edges_of_a_busy_vertex_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(graph, "OUT_EDGES_PER_BLOCK", 3)
    edges = [(v, 0) for v in range(1, 5)] + [(0, v) for v in range(1, 12)] + [(0, 1), (5, 5)]
    e = edge_table(spark, edges)
    walks = _adj_power_counts(edges, 3)
    listed = Counter((r.src, r.dst, tuple(r.path)) for r in graph.k_hop_walks(e, 3).collect())
    assert listed == Counter((w[0][0], w[-1][1], tuple(a for a, _ in w)) for w in walks)
    closed = Counter(w[0][0] for w in walks if w[-1][1] == w[0][0])
    assert {r.id: r.n_closed for r in graph.closed_walk_counts(e, 3).collect()} == dict(closed)
    reach = {}
    for w in [*_adj_power_counts(edges, 1), *_adj_power_counts(edges, 2), *walks]:
        reach.setdefault(w[0][0], set()).add(w[-1][1])
    assert {r.id: r.n_reach for r in graph.k_hop_reach_counts(e, 3).collect()} == {s: len(t) for s, t in reach.items()}


@pytest.mark.parametrize("seed", [4, 5, 6, 7])
def test_pruned_cycle_sets_equal_definition(spark, seed):
    edges = _random_graph(seed, n=9, m=40)
    e = edge_table(spark, edges)
    for k in (2, 3, 4, 5):
        fast = sorted(tuple(r.vertices) for r in graph.cycle_vertex_sets(e, k).collect())
        slow = sorted(tuple(r.vertices) for r in graph.closed_walk_vertex_sets(e, k).collect())
        assert fast == slow, k
    per_vertex = {r.id: r.n_sets for r in graph.cycles_per_vertex(e, 3).collect()}
    tri = [tuple(r.vertices) for r in graph.cycle_vertex_sets(e, 3).collect()]
    assert sum(per_vertex.values()) == 3 * len(tri)


def test_cycle_counts_survive_relabelling_and_duplication(spark):
    edges = _random_graph(11, n=10, m=50)
    mapping = {v: 1000 - 7 * v for v in range(10)}
    relabelled = [(mapping[a], mapping[b]) for a, b in edges]
    relabelled += relabelled[:10]
    a = [tuple(r) for r in graph.count_cycles(edge_table(spark, edges)).collect()]
    b = [tuple(r) for r in graph.count_cycles(edge_table(spark, relabelled)).collect()]
    assert sorted(a) == sorted(b)


def test_degrees_and_bad_k(spark):
    e = edge_table(spark, SELF_LOOP)
    assert sorted(tuple(r) for r in graph.vertex_degrees(e).collect()) == [(1, 2, 2), (2, 1, 1)]
    with pytest.raises(ValueError):
        graph.cycle_vertex_sets(e, 0)
    with pytest.raises(ValueError):
        graph.k_hop_walks(e, -1)


def test_approx_triangles_with_one_color_is_exact(spark):
    edges = [(a, b) for a, b in itertools.permutations(range(6), 2) if (a + b) % 3]
    e = edge_table(spark, edges)
    exact = graph.cycle_vertex_sets(e, 3).count()
    est = graph.approx_triangle_sets(e, colors=1).first()
    assert est.n_sets_est == exact


def test_page_rank_solves_its_equations(spark):
    import numpy as np

    edges = _random_graph(5, n=30, m=70) + [(100, 101), (101, 100), (100, 100), (100, 101), (200, 201)]
    ids = sorted({v for e in edges for v in e})
    place = {v: i for i, v in enumerate(ids)}
    passed = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        passed[place[dst], place[src]] += 1
    passed /= np.maximum(passed.sum(axis=0), 1)
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15))
    got = {r.id: r.page_rank for r in graph.page_rank(edge_table(spark, edges)).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[v] for v in ids], exact, rtol=2e-4, atol=0)
    assert graph.page_rank(edge_table(spark, [])).count() == 0
