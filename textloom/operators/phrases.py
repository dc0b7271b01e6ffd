"""Phrase search over postings with positions.

A phrase occurs where its terms stand side by side, in order, in one line.  So
each position is looked at together with those that follow it, and the runs of
terms that start there are looked up among the phrases.  That takes the same
work however many phrases begin with the same words or hold a common one.

Runs have at most ``PIECE`` terms.  A longer phrase is cut into pieces, and is
found where all of them stand at their places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions import split_terms
from textloom.session import stored

# The most terms that are looked up at once.
PIECE = 6


def phrases_of(requests: DataFrame, text_col: str = "query_text") -> DataFrame:
    """``(phrase, terms)``: the distinct term sequences that were asked for, joined by spaces."""
    terms = requests.select(split_terms(text_col).alias("terms")).where(F.size("terms") > 0).distinct()
    return terms.select(F.array_join("terms", " ").alias("phrase"), "terms")


def _pieces(asked: DataFrame) -> DataFrame:
    """``(phrase, pieces, offset, run)``: each phrase's terms from ``offset`` on, at most ``PIECE`` of them."""
    offsets = F.sequence(F.lit(0), F.size("terms") - 1, F.lit(PIECE))
    cut = asked.select("phrase", "terms", F.size(offsets).alias("pieces"), F.explode(offsets).alias("offset"))
    return cut.select("phrase", "pieces", "offset", F.array_join(F.slice("terms", F.col("offset") + 1, PIECE), " ").alias("run"))


def phrase_search(positions: DataFrame, requests: DataFrame, line: list[str], text_col: str = "query_text") -> DataFrame:
    """``(phrase, doc_id, n)``: the documents with each phrase, and at how many places it starts.

    ``positions`` has ``doc_id, term, pos`` and the columns ``line`` that name a
    line, within which ``pos`` counts all terms.  Overlapping occurrences all count.
    Requests without terms ask for nothing, and equal sequences are one phrase.
    """
    # stored, the phrases have a known size and are sent to the positions if they are few
    pieces = stored(_pieces(phrases_of(requests, text_col)), "phrases")
    following = Window.partitionBy(*line, "doc_id").orderBy("pos").rowsBetween(0, PIECE - 1)
    ahead = positions.select(*line, "doc_id", "pos", F.collect_list("term").over(following).alias("ahead"))
    runs = F.transform(F.sequence(F.lit(1), F.size("ahead")), lambda n: F.array_join(F.slice("ahead", F.lit(1), n), " "))
    met = ahead.select(*line, "doc_id", "pos", F.explode(runs).alias("run")).join(pieces, "run")
    whole = met.where("pieces = 1").select("phrase", "doc_id")
    start = (F.col("pos") - F.col("offset")).alias("start")
    cut = met.where("pieces > 1").groupBy("phrase", "pieces", *line, "doc_id", start).agg(F.count(F.lit(1)).alias("n_met"))
    places = whole.unionAll(cut.where("n_met = pieces").select("phrase", "doc_id"))
    return places.groupBy("phrase", "doc_id").agg(F.count(F.lit(1)).alias("n"))
