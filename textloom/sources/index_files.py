"""Posting files: ``term<TAB>doc_id,weight`` text lines.

The writer hash-partitions postings by term, so every term lies in exactly
one file, and sorts each file by term (code point order) and numeric
document id.  Files carry no order among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import parse_long
from textloom.sources.lines import read_numbered_lines

# term (any characters, Unicode line separators too), the last tab, then "doc_id,weight": an integer and a decimal number
POSTING_LINE = r"(?s)^(.*)\t([+-]?[0-9]+),([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def format_postings(postings: DataFrame) -> DataFrame:
    """One ``value`` column holding ``term<TAB>doc_id,weight``.

    Doubles are printed with enough digits to read back as the same value.
    """
    return postings.select(
        F.concat(
            F.col("term"),
            F.lit("\t"),
            F.col("doc_id").cast("string"),
            F.lit(","),
            F.col("weight").cast("string"),
        ).alias("value")
    )


def write_index(postings: DataFrame, path: str, num_files: int = 8) -> None:
    """Write ``(term, doc_id, weight)`` postings as at most ``num_files`` files.

    Fails if ``path`` exists.  The shuffle is by term alone, so one term's
    postings meet in one task and one file; the sort inside each task is
    the secondary sort on ``(term, doc_id)``.
    """
    if num_files < 1:
        raise ValueError(f"num_files must be at least 1, got {num_files}")
    ordered = postings.repartition(num_files, "term").sortWithinPartitions("term", "doc_id")
    format_postings(ordered).write.mode("errorifexists").text(path)


def parse_posting_lines(lines: DataFrame) -> DataFrame:
    """Typed postings from a table of raw lines (column ``value``).

    A line is kept when it holds a tab and the part after its last tab is
    exactly ``integer,number``; other lines are dropped.  Other columns of
    ``lines`` are kept.
    """
    v = F.col("value")
    ok = v.rlike(POSTING_LINE)
    return (
        lines.filter(ok)
        .withColumn("term", F.regexp_extract(v, POSTING_LINE, 1))
        .withColumn("doc_id", parse_long(F.regexp_extract(v, POSTING_LINE, 2)))
        .withColumn("weight", F.regexp_extract(v, POSTING_LINE, 3).cast("double"))
        .filter(F.col("doc_id").isNotNull())
        .drop("value")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Postings ``(term, doc_id, weight)`` from posting files; bad lines dropped."""
    lines = spark.read.text(path)
    return parse_posting_lines(lines).select("term", "doc_id", "weight")


def read_index_lines(spark: SparkSession, path: str) -> DataFrame:
    """Postings with their place in the files.

    Returns ``(file_name, line_no, term, doc_id, weight)``; useful to check
    the file layout.
    """
    lines = read_numbered_lines(spark, path).withColumnRenamed("text", "value")
    return parse_posting_lines(lines).select("file_name", "line_no", "term", "doc_id", "weight")
