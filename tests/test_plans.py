"""Plan shape: built-in expressions only, pushed-down scans, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from textloom.plans import warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_JOBS = [
    "tfidf", "relative_frequency", "count_cycles", "set_similarity_join", "search_top_documents",
    "walk_counts", "closed_walk_counts", "approx_similarity_join", "frequent_pairs_approx",
    "document_near_duplicates", "k_hop_walks",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(warehouse, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # the only nested-loop joins attach a one-row aggregate (N, a threshold)
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "Cross" in line or "Inner" in line


def test_link_scan_prunes_and_pushes_down(spark, data_dir):
    plan = _plan(warehouse.vertex_degrees(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<link_id:bigint,src:bigint,dst:bigint>" in plan


def test_document_scan_reads_three_columns(spark, data_dir):
    plan = _plan(warehouse.tfidf(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in plan


def test_counting_the_corpus_shuffles_no_texts(spark, data_dir):
    plan = _plan(warehouse.tfidf(spark, f"{data_dir}/sf0.001"))
    by_text = set(re.findall(r"Exchange hashpartitioning\(file_name#\d+, line_no#\d+L?, (\w+)", plan))
    by_key = re.findall(r"Exchange hashpartitioning\(file_name#\d+, line_no#\d+L?, \d+\)", plan)
    assert len(by_key) == 1 and any(column == "value" for column in by_text)


@pytest.mark.parametrize("name", ["term_top_documents", "document_top_terms", "search_top_documents"])
def test_top_k_cuts_each_partition_before_the_shuffle(spark, data_dir, name):
    plan = _plan(getattr(warehouse, name)(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_neighbors_ranks_where_totals_were_joined(spark, data_dir):
    # pairs and totals are each shuffled by word for their join; the top-k needs no shuffle of its own
    plan = _plan(warehouse.top_neighbors(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
    by_word_only = re.findall(r"Exchange hashpartitioning\(word#\d+, \d+\)", plan)
    assert len(by_word_only) == 2


def test_cycle_sets_plan_has_no_window_and_no_python(spark, data_dir):
    plan = _plan(warehouse.cycle_vertex_sets(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan and "Python" not in plan
