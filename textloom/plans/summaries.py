"""Corpus sizes per file, per day and overall, from small stored summaries.

A summary holds the exact line and term counts of one file and day, and two
sketches: one of its distinct terms, one of its distinct document ids.  Counts
add up and sketches merge, so every report is made from the summaries alone and
a new file never means reading an old one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import split_terms
from textloom.sources.batch_tables import latest_batch, read_log, write_batch
from textloom.sources.documents import parse_document_lines
from textloom.sources.lines import distinct_lines

SUMMARY_SCHEMA = (
    "file_name string, day string, n_lines bigint, n_terms bigint, terms binary, docs binary"
)
# 2^14 registers: a relative standard error of 0.8 %, and 16 KB at most for a sketch.
SKETCH_SIZE = 14
MICROS_PER_DAY = 86_400_000_000


def summarize_lines(lines: DataFrame) -> DataFrame:
    """One summary row per file and UTC day of arrival of a raw ``doc_id text`` line table.

    Copies of a line count once and lines with a bad id not at all.  A line
    without a document id has no terms.
    """
    parsed = parse_document_lines(distinct_lines(lines, ["file_name", "line_no", "value", "ingested_at"]))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / MICROS_PER_DAY).cast("int")).cast("string")
    terms = F.when(F.col("doc_id").isNotNull(), split_terms("text"))
    words = parsed.where("accepted").select("file_name", day.alias("day"), "doc_id", F.posexplode_outer(terms).alias("pos", "term"))
    return words.groupBy("file_name", "day").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_lines"),
        F.count("term").alias("n_terms"),
        F.hll_sketch_agg("term", SKETCH_SIZE).alias("terms"),
        F.hll_sketch_agg("doc_id", SKETCH_SIZE).alias("docs"),
    )


def roll_up(summaries: DataFrame) -> DataFrame:
    """``(level, name, n_lines, n_terms, terms_est, docs_est)`` for every file, every day and everything.

    ``level`` is ``file``, ``day`` or ``all``.  Without any summary there are no rows.
    """
    estimate = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")
    level = F.expr("CASE grouping_id() WHEN 1 THEN 'file' WHEN 2 THEN 'day' ELSE 'all' END")
    name = F.expr("CASE grouping_id() WHEN 1 THEN file_name WHEN 2 THEN day ELSE 'all' END")
    file_name, day = F.col("file_name"), F.col("day")
    totals = summaries.groupingSets([[file_name], [day], []], file_name, day).agg(
        level.alias("level"),
        name.alias("name"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_terms").alias("n_terms"),
        estimate("terms").alias("terms_est"),
        estimate("docs").alias("docs_est"),
    )
    return totals.where("n_lines > 0").drop("file_name", "day")


class CorpusSummaryStore:
    """Stored summaries below ``root``, extended file by file."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, lines: DataFrame) -> None:
        """Summarize the files of ``lines`` that the store doesn't hold yet; each must be there in full."""
        known = self.summaries().select("file_name").distinct()
        last = latest_batch(self.spark, self.root)
        fresh = summarize_lines(lines.join(known, "file_name", "left_anti"))
        write_batch(fresh, self.root, 0 if last is None else last + 1)

    def summaries(self) -> DataFrame:
        return read_log(self.spark, self.root, SUMMARY_SCHEMA)

    def report(self) -> DataFrame:
        """The rows of :func:`roll_up` over all stored summaries."""
        return roll_up(self.summaries())
