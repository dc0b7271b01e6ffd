from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose, texts


def test_stages_hand_on_documents(spark, tmp_path):
    docs = documents(spark).select(corpus_pipeline.COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS
        if name == "language ID":
            assert not {305, 306, 307, 308} & {r.doc_id for r in docs.collect()}
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "ids"] and encoded.count() == docs.count()


def test_copies_go_and_others_stay(spark, tmp_path):
    docs = documents(spark).select(corpus_pipeline.COLUMNS)
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()}
    assert not {301, 302} & kept and {*range(0, 300, 10), None} <= kept


def test_one_row_stays_of_repeated_rows_and_rows_without_ids(spark, tmp_path):
    a, b, c = prose("en", 60, 1), prose("de", 60, 2), prose("en", 60, 3)
    docs = documents(spark, [(7, a), (7, a), (None, a), (5, a), (None, b), (None, b), (9, c), (None, None), (3, None)])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(5, a), (None, b), (9, c), (3, None)], key=str)


def test_language_is_taken_from_the_text(spark, tmp_path):
    docs = documents(spark).where("doc_id < 300").withColumn("lang", F.when(F.col("doc_id") % 30 > 0, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.lang for r in kept} == {i: "en" if i // 10 % 2 else "de" for i in range(0, 300, 10)}


def test_no_documents(spark, tmp_path):
    documents(spark, []).select(corpus_pipeline.COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_with_letters_stay_without_known_labels(spark, tmp_path):
    want = sorted(str(i) for i, t in texts() if any(c.isalpha() for c in t or ""))
    for label in (None, "und"):
        docs = documents(spark).withColumn("lang", F.lit(label).cast("string"))
        kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
        assert sorted(str(r.doc_id) for r in kept) == want
