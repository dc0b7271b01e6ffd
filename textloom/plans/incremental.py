"""Incremental maintenance of the TF-IDF index and of pair counts.

Stored state is the additive part of each result:

* index: ``tf (term, doc_id, tf)`` and ``n (n_docs)``; ``df`` and weights
  are derived from them;
* co-occurrence: ``counts (word, neighbor, n)`` and ``totals (word, total)``.

An update tokenizes only the new lines, merges their counts into the stored
ones with a union and an aggregate (one shuffle of stored plus new rows,
never a re-read of old text), and rewrites the derived table.  A change of
``N`` moves every weight, so the index table is rewritten as a whole; the
counts it is built from never are recomputed from text.

State lives in versioned folders (see :mod:`textloom.sources.batch_tables`), so
the same functions serve a one-off update and a streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import cooccurrence as co
from textloom.operators import index as ix
from textloom.session import stored
from textloom.sources.batch_tables import read_snapshot, write_batch

TF_SCHEMA = "term string, doc_id bigint, tf bigint"
N_SCHEMA = "n_docs bigint"
INDEX_SCHEMA = "term string, doc_id bigint, tf bigint, df bigint, weight double"
TOTALS_SCHEMA = "word string, total bigint"
FREQ_SCHEMA = "word string, neighbor string, n bigint, total bigint, freq double"


# ------------------------------------------------------------------ index


def index_from_counts(tf: DataFrame, n: DataFrame) -> DataFrame:
    """``(term, doc_id, tf, df, weight)`` from stored term counts and ``N``."""
    return ix.tfidf_from_counts(tf, ix.document_frequency_of(tf), n).select(
        "term", "doc_id", "tf", "df", "weight"
    )


def merge_index_counts(
    tf: DataFrame | None, n: DataFrame | None, new_docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stored ``(tf, n)`` plus the counts of ``new_docs``; None means empty state."""
    new_tf = ix.term_frequency(new_docs)
    new_n = ix.corpus_size(new_docs)
    if tf is not None:
        new_tf = (
            tf.unionByName(new_tf)
            .groupBy("term", "doc_id")
            .agg(F.sum("tf").cast("long").alias("tf"))
        )
    if n is not None:
        new_n = n.unionByName(new_n).agg(F.sum("n_docs").cast("long").alias("n_docs"))
    return new_tf, new_n


class IndexStore:
    """A TF-IDF index kept in versioned folders below ``root``.

    ``update(docs, version)`` merges accepted document records into the
    newest state older than ``version`` and writes state and index as
    ``version``; running it again for the same version gives the same
    result, which makes it safe to replay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def update(self, docs: DataFrame, version: int) -> None:
        tf = read_snapshot(self.spark, self._path("tf"), TF_SCHEMA, before=version)
        n = read_snapshot(self.spark, self._path("n"), N_SCHEMA, before=version)
        new_tf, new_n = merge_index_counts(tf, n, docs)
        tf_path = write_batch(new_tf, self._path("tf"), version)
        n_path = write_batch(new_n, self._path("n"), version)
        stored_tf = self.spark.read.schema(TF_SCHEMA).parquet(tf_path)
        stored_n = self.spark.read.schema(N_SCHEMA).parquet(n_path)
        write_batch(index_from_counts(stored_tf, stored_n), self._path("index"), version)

    def index(self) -> DataFrame:
        """The newest stored index ``(term, doc_id, tf, df, weight)``."""
        snap = read_snapshot(self.spark, self._path("index"), INDEX_SCHEMA)
        return snap if snap is not None else self.spark.createDataFrame([], INDEX_SCHEMA)


# ----------------------------------------------------------- co-occurrence


def merge_pair_counts(
    counts: DataFrame | None, totals: DataFrame | None, new_words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stored ``(counts, totals)`` plus the pairs of new line word arrays."""
    new_words = stored(new_words.select("words"), "line-words")
    # stored counts join the new pairs on their way, so none is shuffled twice
    new_counts = co.count_pairs(new_words, counts)
    new_totals = co.word_totals(new_words)
    if totals is not None:
        new_totals = (
            totals.unionByName(new_totals)
            .groupBy("word")
            .agg(F.sum("total").cast("long").alias("total"))
        )
    return new_counts, new_totals


def frequencies_from_counts(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``(word, neighbor, n, total, freq)`` from stored pair counts and totals."""
    return co.with_frequency(counts.join(totals, "word")).select(
        "word", "neighbor", "n", "total", "freq"
    )


class PairCountStore:
    """Pair counts and relative frequencies kept in versioned folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def update(self, words: DataFrame, version: int) -> None:
        # the frequencies hold the counts, so these need no table of their own
        freqs = read_snapshot(self.spark, self._path("freq"), FREQ_SCHEMA, before=version)
        counts = None if freqs is None else freqs.select("word", "neighbor", "n")
        totals = read_snapshot(self.spark, self._path("totals"), TOTALS_SCHEMA, before=version)
        new_counts, new_totals = merge_pair_counts(counts, totals, words)
        t_path = write_batch(new_totals, self._path("totals"), version)
        stored_t = self.spark.read.schema(TOTALS_SCHEMA).parquet(t_path)
        write_batch(frequencies_from_counts(new_counts, stored_t), self._path("freq"), version)

    def frequencies(self) -> DataFrame:
        """The newest stored ``(word, neighbor, n, total, freq)``."""
        snap = read_snapshot(self.spark, self._path("freq"), FREQ_SCHEMA)
        return snap if snap is not None else self.spark.createDataFrame([], FREQ_SCHEMA)
