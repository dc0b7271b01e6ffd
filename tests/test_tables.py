"""Every table job with reference SQL equals that SQL on the small tables.

The SQL (``textloom/plans/sql``) states each result directly from the
definitions; DuckDB runs it over the same Parquet files.  ``odd`` is a copy
of the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duckdb_for
from textloom.plans import warehouse
from textloom.plans.sql import reference_sql

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_reference_sql(spark, folder, name):
    result = getattr(warehouse, name)(spark, folder)
    got = result.toPandas()
    want = duckdb_for(folder).execute(SQL[name]).df()
    problem = diff(got, want, result.columns)
    assert problem is None, f"{name} on {os.path.basename(folder)}: {problem}"


def test_written_index_files_keep_their_laws(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = warehouse.write_index_files(spark, folder).collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r)
    owner = {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
        keys = [(r.term.encode("utf-8"), r.doc_id) for r in lines]
        assert keys == sorted(keys)
        for r in lines:
            assert owner.setdefault(r.term, name) == name
    assert len(files) <= warehouse.INDEX_FILES
    postings = sorted(tuple(r) for r in warehouse.tfidf(spark, folder).select("term", "doc_id", "weight").collect())
    assert sorted((r.term, r.doc_id, r.weight) for r in rows) == postings


def test_written_frequencies_are_in_total_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = warehouse.write_relative_frequency_files(spark, folder).collect()
    ordered = [(r.word, r.neighbor, r.freq) for r in sorted(rows, key=lambda r: (r.file_name, r.line_no))]
    keyed = [(w.encode("utf-8"), -f, u.encode("utf-8")) for w, u, f in ordered]
    assert keyed == sorted(keyed)
    ranked = warehouse.relative_frequency_job(spark, folder).collect()
    expect = {(r.word, r.neighbor): r.rank for r in warehouse.sort_relative_frequency(spark, folder).collect()}
    assert {(r.word, r.neighbor): r.rank for r in ranked} == expect


def test_near_duplicate_groups_join_all_chains(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    leader = {}

    def find(v):
        while leader.setdefault(v, v) != v:
            v = leader[v]
        return v

    for r in warehouse.document_near_duplicates(spark, folder).collect():
        a, b = find(r.id_a), find(r.id_b)
        leader[max(a, b)] = min(a, b)
    got = [tuple(r) for r in warehouse.near_duplicate_groups(spark, folder).collect()]
    assert leader and sorted(got) == sorted((v, find(v)) for v in leader)
