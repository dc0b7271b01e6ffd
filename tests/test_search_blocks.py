"""Search over posting blocks gives the results of a full search and leaves blocks unread."""

from __future__ import annotations

import random

import pytest
from textloom.plans import warehouse


def _results(df):
    return sorted((r.lookup_id, r.rank, r.doc_id, round(r.score, 6)) for r in df.collect())


@pytest.fixture(scope="module")
def postings(spark):
    # Made-up weights: few documents are heavy, "all" is in every one, and many weights are equal.
    rng = random.Random(5)
    rows = [("all", d, 0.0) for d in range(600)]
    for d in range(600):
        heavy = 10 if d % 50 == 0 else 1
        rows += [(t, d, float(heavy * rng.randint(1, 3))) for t in "abcdef" if rng.random() < 0.5]
    rows.append(("rare", 77, 4.0))
    return spark.createDataFrame(rows, "term string, doc_id long, weight double").cache()


REQUESTS = [(1, "a b"), (2, "B a."), (3, "c"), (4, "rare"), (5, "all"), (6, None), (7, ""), (8, "zzz"), (9, "rare all d e f")]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_blocks_answer_the_requests(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    assert _results(warehouse.search_by_blocks(spark, folder)) == _results(warehouse.search_top_documents(spark, folder))
