"""TF-IDF inverted index over document records.

Input is a DataFrame of document records with at least ``doc_id`` and
``text``; a record is usually one accepted line of a ``doc_id text`` file,
and records that share an id merge into one document.  Records with a NULL
id (blank lines) have no terms but still count in ``N``.

``idf = log10(N / df)`` in floating point, base 10 and unsmoothed; the
weight is ``tf * idf`` with the raw occurrence count ``tf``.  Zero weights
(terms in every document) are kept.

Plan shape: tokenizing is a narrow ``posexplode``; ``tf`` is one hash
aggregate with map-side combining; ``df`` aggregates the (much smaller)
``tf`` rows; ``N`` is a one-row aggregate joined by broadcast.  ``df`` is
joined back rather than computed with a window, so a common term never
forces all its postings through a single task: adaptive execution either
broadcasts ``df`` (when the vocabulary is small) or splits skewed term
partitions of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions import split_terms
from textloom.operators.ranking import rank_within_groups, top_with_ties


def tokenize_terms(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per term occurrence: ``(*keep, pos, doc_id, term)``.

    ``pos`` is the 0-based index of the term in its record.  Records with
    a NULL ``doc_id`` have no terms.  ``keep`` names extra columns to carry
    (for example ``file_name`` and ``line_no``).
    """
    keep = list(keep or [])
    return docs.filter(F.col("doc_id").isNotNull()).select(
        *keep, "doc_id", F.posexplode(split_terms("text")).alias("pos", "term")
    ).select(*keep, F.col("pos").cast("int").alias("pos"), "doc_id", "term")


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row ``(n_docs)``: the number of document records, NULL ids included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def term_frequency(docs: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)``: occurrences of each term per document id."""
    return (
        tokenize_terms(docs)
        .groupBy("term", "doc_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequency_of(tf: DataFrame) -> DataFrame:
    """``(term, df)`` from term-frequency rows (one row per term and document).

    The count reads the ``tf`` column on purpose: the optimizer then keeps
    the ``tf`` aggregate intact under this branch, and the join in
    :func:`tfidf_from_counts` reuses its shuffle instead of tokenizing twice.
    """
    return tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("df"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """``(term, df)``: number of distinct document ids containing each term."""
    return document_frequency_of(term_frequency(docs))


def idf(n_docs: F.Column | str, df: F.Column | str) -> F.Column:
    """``log10(N / df)``, base 10, unsmoothed."""
    n = F.col(n_docs) if isinstance(n_docs, str) else n_docs
    d = F.col(df) if isinstance(df, str) else df
    return F.log10(n.cast("double") / d.cast("double"))


def tfidf_from_counts(tf: DataFrame, df: DataFrame, n: DataFrame) -> DataFrame:
    """Join stored counts into ``(term, doc_id, tf, df, idf, weight)``.

    ``n`` is a one-row DataFrame with column ``n_docs``.
    """
    return (
        tf.join(df, "term")
        .crossJoin(F.broadcast(n))
        .select(
            "term",
            "doc_id",
            "tf",
            "df",
            idf("n_docs", "df").alias("idf"),
        )
        .withColumn("weight", F.col("tf") * F.col("idf"))
    )


def tfidf(docs: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """``(term, doc_id, tf, df, idf, weight)`` for every term of every document.

    ``records``, if given, has one row per record of ``docs`` and is counted in
    its place, which spares the texts a second shuffle where ``docs`` is costly.
    """
    tf = term_frequency(docs)
    return tfidf_from_counts(tf, document_frequency_of(tf), corpus_size(docs if records is None else records))


def postings(docs: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """``(term, doc_id, weight)``: the TF-IDF postings of ``docs``, see :func:`tfidf`."""
    return tfidf(docs, records).select("term", "doc_id", "weight")


def inverted_index(postings: DataFrame) -> DataFrame:
    """Postings with ``rank``, their 1-based place in the term's list by numeric id.

    A term found in every document has ``N`` postings, so the numbering is
    done by a range-partitioned sort that splits such a term over several
    tasks (see :func:`textloom.operators.ranking.rank_within_groups`), not
    by a window that would give the whole term to one task.
    """
    ranked = rank_within_groups(postings.select("term", "doc_id", "weight"), "term", ["doc_id"])
    return ranked.select("term", "doc_id", "weight", "rank")


def posting_lists(tfidf_rows: DataFrame) -> DataFrame:
    """One row per term: ``(term, df, postings)``.

    ``postings`` is the term's array of ``(doc_id, weight)`` structs in
    ascending id order.  The list is built by a hash aggregate with partial
    merging; one row holds one whole list, which is the point of this form.
    """
    return tfidf_rows.groupBy("term").agg(
        F.first("df").alias("df"),
        F.array_sort(F.collect_list(F.struct("doc_id", "weight"))).alias("postings"),
    )


def term_top_documents(tfidf_rows: DataFrame, k: int = 10) -> DataFrame:
    """For every term its ``k`` heaviest documents ``(term, rank, doc_id, weight)``.

    Within one term the idf is constant, so weight order is ``tf`` order;
    ties go to the smaller id.  The rank filter becomes a per-partition
    group limit ahead of the shuffle, so a common term ships at most ``k``
    rows per input partition.
    """
    w = Window.partitionBy("term").orderBy(F.col("tf").desc(), F.col("doc_id"))
    return (
        tfidf_rows.select("term", "doc_id", "tf", "weight", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("term", F.col("rank").cast("int").alias("rank"), "doc_id", "weight")
    )


def document_top_terms(postings: DataFrame, k: int = 10) -> DataFrame:
    """For every document its ``k`` heaviest terms ``(doc_id, rank, term, weight)``.

    Weights equal within a relative 1e-9 tie and go by term order, so
    ``2 log10 x`` and ``log10 x**2`` rank as equals.
    """
    best = top_with_ties(postings.select("doc_id", "term", "weight"), "doc_id", "weight", "term", k)
    return best.select("doc_id", "rank", "term", "weight")


def vocabulary_stats(docs: DataFrame) -> DataFrame:
    """``(term, df, cf, idf)``: document frequency, total occurrences and idf."""
    tf = term_frequency(docs)
    stats = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf")
    )
    return stats.crossJoin(F.broadcast(corpus_size(docs))).select(
        "term", "df", "cf", idf("n_docs", "df").alias("idf")
    )
