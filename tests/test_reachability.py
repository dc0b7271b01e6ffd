"""Strongly connected components, related documents, phrases and long cycles against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tests.conftest import edge_table, line_table

from textloom.operators import graph, phrases
from textloom.operators.cores import core_numbers
from textloom.operators.index import tfidf, tokenize_terms
from textloom.operators.reachability import strongly_connected_components
from textloom.operators.temporal import temporal_walks
from textloom.plans import jobs


def reachable(edges):
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    found = {}
    for v in {v for e in edges for v in e}:
        seen, todo = {v}, [v]
        while todo:
            for w in after[todo.pop()] - seen:
                seen.add(w)
                todo.append(w)
        found[v] = seen
    return found


LOOP = [(i, (i + 1) % 200) for i in range(200)]
rnd = random.Random(4)
GRAPHS = {
    "random": [(rnd.randrange(40), rnd.randrange(40)) for _ in range(70)] + [(3, 3), (50, 50), (60, 61), (60, 61)],
    "chain": [(i, i + 1) for i in range(60)],
    "giant cycle against the ids": [(b, a) for a, b in LOOP],
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_components_equal_mutual_reachability(spark, name):
    edges = GRAPHS[name]
    reach = reachable(edges)
    want = {v: min(w for w in reach[v] if v in reach[w]) for v in reach}
    got = strongly_connected_components(edge_table(spark, [*edges, (1, None), (None, 2)])).collect()
    assert len(got) == len(want) and {r.id: r.component for r in got} == want


def test_components_of_no_edges(spark):
    assert strongly_connected_components(edge_table(spark, [])).count() == 0


def test_half_paths_find_long_cycles(spark):
    r = random.Random(9)
    edges = edge_table(spark, [(r.randrange(9), r.randrange(9)) for _ in range(32)])
    for k in (5, 6):
        fast = sorted(tuple(r.vertices) for r in graph.cycle_vertex_sets(edges, k).collect())
        assert fast == sorted(tuple(r.vertices) for r in graph.closed_walk_vertex_sets(edges, k).collect()), k


def test_phrases_stay_within_a_line(spark):
    lines = [(1, 1, 7, "to be or not to be"), (1, 2, 7, "be to"), (1, 3, 8, "aa aa aa"), (1, 4, None, "")]
    docs = spark.createDataFrame(lines, "file_name long, line_no long, doc_id long, text string")
    asked = [" To  BE!", "to be", "aa aa", "be be", "be", "to unheard be", "not to be or", None, "?!"]
    requests = spark.createDataFrame([(i, q) for i, q in enumerate(asked)], "lookup_id long, query_text string")
    line = ["file_name", "line_no"]
    got = Counter(map(tuple, phrases.phrase_search(tokenize_terms(docs, line), requests, line).collect()))
    assert got == Counter([("to be", 7, 2), ("aa aa", 8, 2), ("be", 7, 3)])


def test_jobs_set_rejected_lines_aside_and_count_them(spark, tmp_path):
    lines = line_table(spark, ["1 1 2", "2 2 3 9", "3 3 1", "x y", "", "5 a 7", "6 b 7"])
    out = str(tmp_path / "edges")
    assert {r.k: r.n_cycles for r in jobs.cycle_count_job(lines, [1, 3], out).collect()} == {1: 0, 3: 1}
    assert sorted(r.line_no for r in spark.read.parquet(out).collect()) == [4, 5, 6, 7]
    counts = {r.reason: r.n_lines for r in spark.read.parquet(f"{out}-counts").collect()}
    assert counts == {"too_few_fields": 1, "blank": 1, "bad_endpoint": 2}
    with pytest.raises(ValueError):
        jobs.cycle_count_job(lines, [3, 0])
    out = str(tmp_path / "documents")
    kept = jobs.read_documents_job(line_table(spark, ["1 a b", "doc2 c", "", "0003 d"]), out)
    assert sorted((r.line_no, r.doc_id) for r in kept.where(F.col("doc_id").isNotNull()).collect()) == [(1, 1), (4, 3)]
    assert [(r.line_no, r.value) for r in spark.read.parquet(out).collect()] == [(2, "doc2 c")]
    assert [tuple(r) for r in spark.read.parquet(f"{out}-counts").collect()] == [("bad document id", 1)]


def test_core_numbers_equal_peeling(spark):
    r = random.Random(6)
    edges = [(r.randrange(12), r.randrange(12)) for _ in range(45)] + [(r.randrange(60), r.randrange(60)) for _ in range(60)]
    edges += [(99, 99), (0, 98), (98, 0)]
    near = {v: {b for a, b in edges + [(b, a) for a, b in edges] if a == v and b != v} for e in edges for v in e}
    want, k = {}, 0
    while near:
        v = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[v]))
        want[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    assert {r.id: r.core_number for r in core_numbers(edge_table(spark, edges)).collect()} == want
    assert core_numbers(edge_table(spark, [])).count() == 0


def test_temporal_walks_on_the_edges_of_buckets(spark):
    day, r = 86400, random.Random(3)
    at = [0, 1, day - 1, day, day + 1, 2 * day, 3 * day]
    links = [(i, r.randrange(4), r.randrange(4), r.choice(at)) for i in range(40)] + [(99, 1, None, 5)]
    df = spark.createDataFrame(links, "link_id long, src long, dst long, at long")
    got = temporal_walks(df.withColumn("created_at", F.timestamp_seconds("at")), 3).collect()
    follows = lambda a, b: b[1] == a[2] and 0 < b[3] - a[3] <= day
    want = [
        ((a[0], b[0], c[0]), (a[1], b[1], c[1], c[2]))
        for a in links for b in links if follows(a, b) for c in links[:40] if follows(b, c)
    ]
    assert want and Counter((tuple(r.link_ids), tuple(r.path)) for r in got) == Counter(want)


def test_phrases_longer_than_one_piece(spark):
    line = ["file_name", "line_no"]
    words = "a b c d e f g h i a b c d e f g h a b c d e f x g h".split()
    docs = spark.createDataFrame([("f", 1, 5, " ".join(words)), ("f", 2, 6, "o " * 20)], "file_name string, line_no bigint, doc_id bigint, text string")
    asked = ["a b c d e f g h", "A b c d e f", "a b c d e f g i", "o " * 15, "g h"]
    requests = spark.createDataFrame([(t,) for t in asked], "query_text string")
    got = {(r.phrase, r.doc_id): r.n for r in phrases.phrase_search(tokenize_terms(docs, line), requests, line).collect()}
    assert got == {("a b c d e f g h", 5): 2, ("a b c d e f", 5): 3, (" ".join("o" * 15), 6): 6, ("g h", 5): 3}
