"""The training-data operators applied to a folder of Parquet tables.

Each function takes ``(spark, folder)``, runs one operator with production
settings over a whole table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import (
    alignment,
    bpe,
    language_id,
    line_dedup,
    merkle,
    mixing,
    nearest,
    ngram_model,
    paragraph_sketch,
    prefix_counts,
    quality,
    quality_rules,
    simhash,
)
from textloom.llm.common import id_share, lower_ascii, read_table, tokenizer_bytes, tokenizer_file

CONTEXT_TOKENS = 1024


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.token_digests(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return prefix_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json"), CONTEXT_TOKENS).drop("text")


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the digest of its text without repeated lines."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights 3, 1, 2 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, weights=[3, 1, 2], total_share=1.5, most_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4, radius=4)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = id_share(F.col("doc_id"), 5) == 0
    profiles = language_id.fit_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def grade_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document.

    Ratings: 0 toxic, 1 of low quality, 2 good.  A fifth of the documents is
    never learned from, so that the grades can be judged on it.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_share(F.col("doc_id"), 5) == 0
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    rated = read_table(spark, folder, "labels").where(~held_out).groupBy("doc_id").agg(F.min(grade).alias("grade"))
    model = quality.learn_grades(rated, docs)
    return quality.grade_documents(docs, model).withColumn("held_out", held_out).drop("text")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth embedding."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under an n-gram model of six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = ngram_model.score_texts(docs, id_share(F.col("doc_id"), 7) != 2)
    counts = ["n_tokens", "n_known", "train_tokens"]
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *counts, "base_score", "score")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraph fingerprints of every document and of an edited version, with their likeness."""
    return paragraph_sketch.fingerprint_versions(read_table(spark, folder, "documents"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest of the corpus, and whether its text is still the one recorded.

    The check is made on changed texts too: a fifth of the documents claims a
    lower-cased text, which the manifest must refuse where it differs.
    """
    docs = read_table(spark, folder, "documents")
    fields = lambda text: [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    leaf = merkle.leaf_digest(*fields(F.col("text")))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    claimed = F.when(altered, merkle.leaf_digest(*fields(lower_ascii(F.col("text")))))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), claimed.alias("claimed"))
    manifest = merkle.build_manifest(rows, "source", "doc_id")
    asked = manifest.leaves.withColumn("claimed", F.coalesce("claimed", "leaf"))
    checked = merkle.check_leaves(manifest, asked, "claimed")
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether rules learned from the labels keep it.

    Documents labelled toxic or of low quality are the bad ones.  A fifth of the
    documents is never learned from, so that the rules can be judged on it.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_share(F.col("doc_id"), 5) == 0
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", bad.alias("bad"))
    judged = quality_rules.judge_documents(docs, *quality_rules.fit_rules(docs, labels))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule", held_out.alias("held_out"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up on every document, scored by the whole corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = tokenizer_bytes("piece_bpe_32k.model")
    return alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), model).documents
