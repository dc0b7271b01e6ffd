"""End-to-end batch jobs: raw lines in, files or tables out.

Each job composes the operators into one lazy plan per output and writes
with Spark's default "error if exists" mode, so pointing a job at an
existing folder fails before anything is overwritten.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions import as_fraction
from textloom.operators import cooccurrence as co
from textloom.operators import graph
from textloom.operators import index as ix
from textloom.operators import similarity as sim
from textloom.sources.documents import parse_document_lines
from textloom.sources.edges import edges_from_lines, parse_edge_lines
from textloom.sources.frequency_files import write_relative_frequency
from textloom.sources.index_files import write_index
from textloom.sources.lines import distinct_lines


def tfidf_index_job(
    lines: DataFrame, output_path: str, num_files: int = 8, quarantine_path: str | None = None
) -> None:
    """Build the TF-IDF index of a ``doc_id text`` line table and write posting files.

    ``lines`` has ``file_name, line_no, value``; copies of a line count
    once.  Lines with a bad id go to ``quarantine_path`` (Parquet) when one
    is given and never into the index.  Postings are written as at most
    ``num_files`` text files of ``term<TAB>doc_id,weight`` lines, every
    term in one file, each file sorted by term and numeric id.
    """
    parsed = parse_document_lines(distinct_lines(lines))
    docs = parsed.filter("accepted").select("file_name", "line_no", "doc_id", "text")
    if quarantine_path is not None:
        parsed.filter(~F.col("accepted")).select("file_name", "line_no", "value").write.mode(
            "errorifexists"
        ).parquet(quarantine_path)
    write_index(ix.postings(docs), output_path, num_files)


def relative_frequency_job(lines: DataFrame, output_path: str) -> None:
    """Relative frequencies of later words in a free-text line table, written sorted.

    Output lines are ``word neighbor freq``; read in file-name order they
    run by word, then frequency descending, then neighbor.
    """
    words = co.line_words(distinct_lines(lines), text_col="value")
    write_relative_frequency(co.ordered_relative_frequency(words), output_path, ordered=True)


def _set_aside(rejected: DataFrame, path: str) -> None:
    """Write rejected lines to ``path`` and how many there are, by reason, to ``path``-counts."""
    rejected.write.mode("errorifexists").parquet(path)
    written = rejected.sparkSession.read.schema(rejected.schema).parquet(path)
    written.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines")).write.mode("errorifexists").parquet(f"{path}-counts")


def read_documents_job(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """``(file_name, line_no, doc_id, text)`` of the accepted ``doc_id text`` lines.

    Rejected lines are written to ``quarantine_path`` (Parquet, with ``reason``)
    and counted in ``quarantine_path``-counts.
    """
    parsed = parse_document_lines(distinct_lines(lines))
    rejected = parsed.filter(~F.col("accepted"))
    _set_aside(rejected.select("file_name", "line_no", "value", F.lit("bad document id").alias("reason")), quarantine_path)
    return parsed.filter("accepted").select("file_name", "line_no", "doc_id", "text")


def read_edges_job(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """``(file_name, line_no, src, dst)`` of the accepted edge-list lines.

    Rejected lines are written to ``quarantine_path`` (Parquet, with ``reason``)
    and counted in ``quarantine_path``-counts.
    """
    parsed = parse_edge_lines(lines)
    rejected = parsed.filter(F.col("reason").isNotNull())
    _set_aside(rejected.select("file_name", "line_no", "value", "reason"), quarantine_path)
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", "src", "dst")


def cycle_count_job(lines: DataFrame, k: int | list[int] = 3, quarantine_path: str | None = None) -> DataFrame:
    """``(k, n_cycles)`` for an edge-list line table, one row for each ``k`` asked for.

    With a ``quarantine_path`` rejected lines are set aside and counted as in
    :func:`read_edges_job`.  Repeated lines are parallel edges.
    """
    ks = k if isinstance(k, list) else [k]
    for one in ks:
        if not isinstance(one, int) or one < 1:
            raise ValueError(f"k must be an integer >= 1, got {one!r}")
    edges = edges_from_lines(lines) if quarantine_path is None else read_edges_job(lines, quarantine_path)
    return graph.count_cycles(edges.select("src", "dst"), ks)


def set_similarity_join_job(
    records: DataFrame,
    output_path: str,
    threshold: float | str | Fraction = 0.8,
    id_col: str = "set_id",
    items_col: str = "items",
) -> None:
    """Write all record pairs with Jaccard similarity at least ``threshold``.

    Output is Parquet ``(id_a, id_b, similarity)`` with ``id_a < id_b``.
    The threshold must lie in (0, 1].
    """
    t = as_fraction(threshold)
    sets = sim.normalize_sets(records, id_col, items_col)
    sim.set_similarity_join(sets, t).write.mode("errorifexists").parquet(output_path)
