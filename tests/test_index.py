"""TF-IDF index: golden cases, posting files and rankings."""

from __future__ import annotations

import glob
import math
import os

import pytest

from tests.conftest import line_table
from textloom.operators import index as ix
from textloom.sources import documents_from_lines, read_index, read_index_lines, write_index

CORPUS = ["1 Apple banana, apple.", "2 banana cherry", "10 apple-cherry cherry 42", "3 !!!"]

EXPECTED = {
    ("42", 10): 0.6020599913279624,
    ("apple", 1): 0.6020599913279624,
    ("apple", 10): 0.3010299956639812,
    ("banana", 1): 0.3010299956639812,
    ("banana", 2): 0.3010299956639812,
    ("cherry", 2): 0.3010299956639812,
    ("cherry", 10): 0.6020599913279624,
}


def _docs(spark, values):
    return documents_from_lines(line_table(spark, values))


def test_golden_index(spark):
    docs = _docs(spark, CORPUS)
    assert ix.corpus_size(docs).first().n_docs == 4
    got = {(r.term, r.doc_id): r.weight for r in ix.postings(docs).collect()}
    assert got.keys() == EXPECTED.keys()
    for key, w in EXPECTED.items():
        assert got[key] == pytest.approx(w, rel=1e-12)


def test_zero_weights_are_kept(spark):
    rows = ix.tfidf(_docs(spark, ["1 a", "2 a"])).collect()
    assert sorted((r.doc_id, r.weight) for r in rows) == [(1, 0.0), (2, 0.0)]


def test_repeated_id_merges_and_counts_twice_in_n(spark):
    rows = ix.tfidf(_docs(spark, ["1 a", "1 a"])).collect()
    assert [(r.tf, r.df) for r in rows] == [(2, 1)]
    assert rows[0].weight == pytest.approx(2 * math.log10(2))


def test_blank_line_counts_in_n(spark):
    assert ix.corpus_size(_docs(spark, ["1 a", "", "2 b"])).first().n_docs == 3


def test_laws_on_table(spark, data_dir):
    from textloom.plans import warehouse

    docs = warehouse._docs(spark, f"{data_dir}/sf0.001")
    tf = ix.tfidf(docs)
    n = ix.corpus_size(docs).first().n_docs
    stats = tf.agg({"df": "max", "weight": "min", "tf": "sum"}).first()
    assert stats["max(df)"] <= n
    assert stats["min(weight)"] >= 0
    assert stats["sum(tf)"] == ix.tokenize_terms(docs).count()


def test_index_files_layout_and_round_trip(spark, tmp_path):
    docs = _docs(spark, CORPUS + [f"{i} common word{i % 7}" for i in range(100, 160)])
    postings = ix.postings(docs)
    out = str(tmp_path / "index")
    write_index(postings, out, 4)
    files = glob.glob(os.path.join(out, "part-*"))
    assert 1 <= len(files) <= 4
    lines = read_index_lines(spark, out).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r)
    term_files = {}
    for f, rows in by_file.items():
        rows.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r.term.encode("utf-8"), r.doc_id) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            term_files.setdefault(r.term, set()).add(f)
    assert all(len(fs) == 1 for fs in term_files.values())
    got = sorted((r.term, r.doc_id, r.weight) for r in read_index(spark, out).collect())
    assert got == sorted(tuple(r) for r in postings.collect())
    with pytest.raises(Exception):
        write_index(postings, out, 4)


def test_inverted_index_orders_numerically(spark):
    rows = ix.inverted_index(ix.postings(_docs(spark, CORPUS))).collect()
    apple = sorted((r.rank, r.doc_id) for r in rows if r.term == "apple")
    assert apple == [(1, 1), (2, 10)]


def test_posting_lists_and_top_lists(spark):
    docs = _docs(spark, CORPUS)
    lists = {r.term: (r.df, [(p.doc_id, p.weight) for p in r.postings]) for r in ix.posting_lists(ix.tfidf(docs)).collect()}
    assert lists["cherry"][0] == 2 and [d for d, _ in lists["cherry"][1]] == [2, 10]
    top = ix.term_top_documents(ix.tfidf(docs), 1).collect()
    assert {(r.term, r.doc_id) for r in top} == {("42", 10), ("apple", 1), ("banana", 1), ("cherry", 10)}
    kw = ix.document_top_terms(ix.postings(docs), 2).collect()
    assert [(r.rank, r.term) for r in sorted(kw, key=lambda r: r.rank) if r.doc_id == 10] == [(1, "42"), (2, "cherry")]


def test_near_equal_weights_tie_on_term(spark):
    # 2 * log10(20) and log10(400) are equal in exact arithmetic
    rows = spark.createDataFrame(
        [("b", 1, 2 * math.log10(20)), ("a", 1, math.log10(400)), ("c", 1, 1.0)],
        "term string, doc_id bigint, weight double",
    )
    out = sorted(ix.document_top_terms(rows, 3).collect(), key=lambda r: r.rank)
    assert [r.term for r in out] == ["a", "b", "c"]


def test_vocabulary_stats(spark):
    stats = {r.term: (r.df, r.cf) for r in ix.vocabulary_stats(_docs(spark, CORPUS)).collect()}
    assert stats["apple"] == (2, 3) and stats["42"] == (1, 1)
