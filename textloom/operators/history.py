"""Corpus statistics as they stood at a given time.

A running count has one step for every time at which something arrived.  A
question is put among the steps at its own time and reads off the count so far.
Steps and questions are sorted together over all tasks; each task sums up its
own rows, and the totals of earlier tasks are carried over, so a long history of
one term is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.operators.index import idf, tokenize_terms
from textloom.operators.search import request_terms
from textloom.session import stored


def counts_as_of(steps: DataFrame, questions: DataFrame, group: str) -> DataFrame:
    """``questions`` with ``total``: the sum of ``n`` over the steps of their group up to their ``time``.

    ``steps`` has ``group, time, n``; ``questions`` has ``group, time, id``.  A
    step at the very time of a question counts.
    """
    rows = steps.select(group, "time", "n", F.lit(None).cast("bigint").alias("id")).unionByName(
        questions.select(group, "time", F.lit(0).cast("bigint").alias("n"), "id")
    )
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [group, "time", "id"]
    placed = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "history")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part", group).agg(F.sum("n").alias("sum"))
    carried = F.coalesce(F.sum("sum").over(before(Window.partitionBy(group).orderBy("part"))), F.lit(0))
    totals = totals.select("part", group, carried.alias("carried"))
    # NULL ids, those of steps, come first among equal times
    here = F.sum("n").over(Window.partitionBy("part", group).orderBy("time", "id").rowsBetween(Window.unboundedPreceding, 0))
    counted = placed.withColumn("here", here).where("id IS NOT NULL").join(totals, ["part", group])
    return counted.select(group, "time", "id", (F.col("here") + F.col("carried")).alias("total"))


def statistics_as_of(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """``(lookup_id, term, n_docs, df, idf)`` of every requested term when the request was issued.

    ``docs`` has ``doc_id, text, ingested_at``, one row for each line;
    ``requests`` has ``lookup_id, query_text, issued_at``.  ``idf`` is NULL
    for a term that had not occurred yet.
    """
    terms = request_terms(requests).join(requests.select("lookup_id", F.col("issued_at").alias("time")), "lookup_id")
    asked = terms.select("term", "time", F.col("lookup_id").alias("id"))
    # a document counts for a term from its first line with the term on
    found = tokenize_terms(docs, ["ingested_at"]).join(asked.select("term").distinct(), "term", "left_semi")
    first = found.groupBy("term", "doc_id").agg(F.min("ingested_at").alias("time"))
    df = counts_as_of(first.groupBy("term", "time").agg(F.count(F.lit(1)).alias("n")), asked, "term")
    lines = docs.groupBy(F.lit(0).alias("corpus"), F.col("ingested_at").alias("time")).agg(F.count(F.lit(1)).alias("n"))
    issued = asked.select(F.lit(0).alias("corpus"), "time", "id").distinct()
    sizes = counts_as_of(lines, issued, "corpus").select("id", F.col("total").alias("n_docs"))
    both = df.withColumnRenamed("total", "df").join(sizes, "id")
    known = F.when(F.col("df") > 0, idf("n_docs", F.greatest("df", F.lit(1))))
    return both.select(F.col("id").alias("lookup_id"), "term", "n_docs", "df", known.alias("idf"))
