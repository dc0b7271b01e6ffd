"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``;
results are written as Parquet between the stages, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import bpe, language_id, line_dedup, mixing, simhash
from textloom.llm.common import read_table, tokenizer_file
from textloom.session import work_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the main language of every text and drop texts in which none can be told.

    Those are texts without a letter.  Without any label no language can be
    learned; then every text with a letter stays, its ``lang`` as it is.
    """
    profiles = language_id.fit_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language_id.identify_languages(docs, profiles)
    return found.where(F.size("languages") > 0).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of a document that an earlier one holds."""
    kept = line_dedup.drop_repeated_lines(docs.select(COLUMNS))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest ``doc_id``, one without an id only if no row has one.

    Rows are told apart by a number of their own, so repeated rows and rows
    without an id are compared like any others.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    path = work_path(spark, "numbered-documents")
    docs.select(*COLUMNS, key.alias("key")).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicate_groups(numbered.select(F.col("key").alias("doc_id"), "text"), shingle=4, radius=4)
    firsts = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("row"))
    return numbered.join(firsts, numbered["key.row"] == firsts["row"], "left_semi").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight; one that is taken twice gives two rows."""
    mixed = mixing.mix_sources(docs, weights=[3, 1, 2], total_share=1.5, most_repeats=2)
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, for training."""
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
