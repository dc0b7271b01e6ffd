from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose, texts
from textloom.llm import language_id, mixing, nearest, ngram_model, quality
from textloom.llm.common import LOWER, UPPER

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_scores_count_the_whole_corpus_and_beat_single_tokens(spark):
    docs = documents(spark)
    got = ngram_model.score_texts(docs, F.col("doc_id") % 20 == 0).collect()
    tokens = lambda t: WORD.findall((t or "").translate(str.maketrans(UPPER, LOWER))) + [None]
    learned = Counter(w for i, t in texts() if i is not None and i % 20 == 0 for w in tokens(t))
    total, types = sum(learned.values()), len(learned)
    want = sorted((str(i), len(tokens(t)), sum(w in learned for w in tokens(t))) for i, t in texts())
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in got) == want
    base = sum(np.log10((learned[w] + 1) / (total + types + 1)) for _, t in texts() for w in tokens(t))
    assert abs(base - sum(r.base_score for r in got)) < 1e-6 * abs(base) and {r.train_tokens for r in got} == {total}
    unseen = [r for r in got if not r.learn]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) and all(r.score <= 0 for r in got)
    assert ngram_model.score_texts(documents(spark, []), F.lit(True)).count() == 0
    assert ngram_model.score_texts(docs, F.lit(False)).count() == len(texts())


def test_counts_above_32_bits(spark, monkeypatch):
    # every block reports its counts 2^31 times over, as a very large corpus would
    plain, times = ngram_model._unpacked, 2**31
    many = lambda data, dtype="<u4": plain(data, dtype).astype(np.int64) * times if dtype == "<u4" else plain(data, dtype)
    monkeypatch.setattr(ngram_model, "_unpacked", many)
    rows = [(i, "a a a b") for i in range(40)]
    got = ngram_model.score_texts(documents(spark, rows), F.lit(True)).collect()
    total = 40 * 5 * times
    want = sum(np.log10((n * times + 1) / (total + 3 + 1)) for n in (120, 120, 120, 40, 40))
    assert {r.train_tokens for r in got} == {total} and {r.n_known for r in got} == {5}
    assert all(abs(r.base_score - want) < 1e-9 and want < r.score <= 0 for r in got)


def test_languages_of_unseen_and_mixed_texts(spark):
    docs = documents(spark)
    profiles = language_id.fit_profiles(docs.where("doc_id < 200"))
    mixed = (900, prose("en", 300, 5) + "\n" + prose("de", 150, 6))
    got = {r.doc_id: r for r in language_id.identify_languages(documents(spark, [*texts(), mixed]), profiles).collect()}
    assert all(got[i].lang_pred == ("en" if i // 10 % 2 else "de") for i in range(200, 300, 10))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (305, 306, 307, 308))
    assert set(got[900].languages) == {"en", "de"} and 0.5 < got[900].score < 0.8
    nothing = language_id.fit_profiles(documents(spark, []))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_grades_follow_the_ratings(spark):
    # made-up ratings: "awful" marks grade 0 and shouting grade 1
    text = lambda i: [prose("en", 30, i) + " awful", prose("en", 30, i).upper() + " !!", prose("en", 30, i)][i % 3]
    docs = documents(spark, [(i, text(i)) for i in range(240)] + [(None, None), (999, "")])
    rated = spark.createDataFrame([(i, i % 3) for i in range(150)] + [(151, None)], "doc_id long, grade int")
    got = quality.grade_documents(docs, quality.learn_grades(rated, docs)).collect()
    unseen = [r for r in got if r.doc_id is not None and 151 <= r.doc_id < 240]
    assert np.mean([r.selected == (r.doc_id % 3 == 2) for r in unseen]) > 0.95
    means = [np.mean([r.expected_grade for r in unseen if r.doc_id % 3 == g]) for g in range(3)]
    assert means == sorted(means) and len(got) == 242
    nothing = quality.learn_grades(rated.where("false"), docs)
    assert quality.grade_documents(docs, nothing).count() == 242


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * (1 + i * 7 % 50)) for i in range(3000)] + [(None, None), (5, "word")]
    got = mixing.mix_sources(documents(spark, rows), [3, 1, 2], 1.5, 2).collect()
    assert len(got) == len(rows)
    sizes = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [3, 1, 2, 3]))
    targets, rest = {}, 1.5 * sum(sizes.values())
    while over := [s for s in sizes if s not in targets and rest * weights[s] > 2 * sizes[s] * sum(
        w for t, w in weights.items() if t not in targets)]:
        targets |= {s: 2 * sizes[s] for s in over}
        rest = 1.5 * sum(sizes.values()) - sum(targets.values())
    free = sum(w for s, w in weights.items() if s not in targets)
    for s in sizes:
        target = targets.get(s, rest * weights[s] / free if free else 0)
        assert abs(target - next(r.target for r in got if r.source == s)) < 1e-6 * target
        assert abs(target - sum(r.taken for r in got if r.source == s)) <= 50
    assert all(r.taken <= 2 * r.size for r in got)
    assert mixing.mix_sources(documents(spark, []), [3, 1, 2]).count() == 0


def test_mix_takes_nothing_from_a_source_without_words(spark):
    rows = [(0, "word " * 30), (1, None), (2, "word"), (3, "a b"), (4, " \n"), (5, "c"), (6, "d e"), (9, "f")]
    docs = documents(spark, rows).withColumn("source", F.when(F.col("doc_id").isin(1, 4), "empty").otherwise("full"))
    got = mixing.mix_sources(docs, [3, 1, 2], 1.5, 2).collect()
    assert len(got) == len(rows) and {(r.target, r.taken) for r in got if r.source == "empty"} == {(0.0, 0)}
    assert sum(r.taken for r in got) > 0


def test_nearest_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    r = np.random.default_rng(3)
    x = r.standard_normal((600, 24))
    x[100:140] = x[100]  # many equal vectors, so ties go by id
    rows = [(i, v.tolist(), "z") for i, v in enumerate(x)]
    odd = [(700, None, "z"), (720, [0.0] * 24, "z"), (740, [None, 1.0], "z"), (760, [float("nan")] * 24, "z"), (None, x[0].tolist(), "z")]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, score string")
    got = nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20).collect()
    found = {}
    for row in sorted(got, key=lambda g: (g.query_id, g["rank"])):
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, ids in found.items():
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:20]) & set(ids))
    assert hits >= 0.99 * 20 * len(found)
    assert nearest.nearest_neighbours(df.where("false"), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(df.where("vec_id < 5"), F.lit(True), 20).count() == 20


def test_neighbours_of_vectors_of_any_size(spark):
    r = np.random.default_rng(5)
    x = r.standard_normal((300, 16)) * np.array([1e-200, 1e25, 1.0, 1e200, 1e-320])[np.arange(300) % 5, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(df, F.col("vec_id") % 7 == 0, 10).collect()
    found = {(g.query_id, g["rank"]): (g.vec_id, g.score) for g in got}
    right = 0
    for q in range(0, 300, 7):
        exact = [float("-inf") if i == q else nearest.inner_products(v[None], x[q])[0] for i, v in enumerate(x)]
        for rank, i in enumerate(np.lexsort((np.arange(300), -np.array(exact)))[:10], 1):
            right += found[q, rank] == (i, exact[i])
    assert right >= 0.99 * len(found) and len(found) == 10 * 43


def test_few_vectors_are_multiplied_exactly(monkeypatch):
    x, sizes = np.random.default_rng(6).standard_normal((4000, 64)), []
    plain = nearest.inner_products
    monkeypatch.setattr(nearest, "inner_products", lambda v, q: sizes.append(len(v)) or plain(v, q))
    ids = np.arange(len(x))
    got = nearest.nearest_in_block(ids, x, ids[:100], x[:100], 20, nearest.rotation(nearest.LEAST_BITS, 64))
    scores = x[:100] @ x.T
    scores[ids[:100], ids[:100]] = -np.inf
    best = {(q, i) for q in range(100) for i in np.argsort(-scores[q])[:20]}
    assert len(best & set(zip(got["query_id"], got["vec_id"]))) >= 0.98 * len(best)
    assert np.mean(sizes) < 0.1 * len(x)
