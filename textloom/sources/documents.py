"""Document lines: ``doc_id text`` records, one per line.

A line is split at its first space.  The part before it must be an optional
sign and decimal digits that fit a signed 64-bit integer (``0007`` is
document 7).  A line made only of term delimiters (empty, blank, punctuation)
is kept with a NULL id because it still counts in the corpus size.  Every
other line is rejected and belongs in a quarantine, never in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import only_term_delimiters, parse_long
from textloom.sources.lines import distinct_lines, read_numbered_lines


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc_id``, ``text`` and ``accepted`` to a line table.

    ``lines`` needs a ``value`` column; all other columns are kept.
    """
    value = F.col("value")
    space = F.instr(value, " ")
    id_field = F.substring_index(value, " ", 1)
    body = F.when(space > 0, F.expr("substr(value, instr(value, ' ') + 1)")).otherwise(F.lit(""))
    doc_id = parse_long(id_field)
    return (
        lines.withColumn("doc_id", doc_id)
        .withColumn("text", body)
        .withColumn(
            "accepted", F.col("doc_id").isNotNull() | only_term_delimiters(value)
        )
    )


def documents_from_lines(lines: DataFrame) -> DataFrame:
    """Accepted document lines ``(file_name, line_no, doc_id, text)``.

    ``lines`` is a raw line table; copies of a line count once.
    """
    parsed = parse_document_lines(distinct_lines(lines))
    return parsed.filter("accepted").select("file_name", "line_no", "doc_id", "text")


def document_keys(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no)`` of the accepted lines, each once; the texts are not shuffled."""
    return parse_document_lines(lines).filter("accepted").select("file_name", "line_no").distinct()


def document_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected document lines ``(file_name, line_no, value)``, value unchanged."""
    parsed = parse_document_lines(distinct_lines(lines))
    return parsed.filter(~F.col("accepted")).select("file_name", "line_no", "value")


def read_documents(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Document records from ``doc_id text`` text files.

    Returns ``(file_name, line_no, doc_id, text)``.  With ``strict`` a
    rejected line raises a ``ValueError`` when the check runs (one extra
    scan); otherwise rejected lines are dropped.
    """
    lines = read_numbered_lines(spark, path).withColumnRenamed("text", "value")
    parsed = parse_document_lines(lines)
    if strict:
        bad = parsed.filter(~F.col("accepted")).select("file_name", "line_no", "value").take(1)
        if bad:
            row = bad[0]
            raise ValueError(f"bad document id in {row.file_name}:{row.line_no}: {row.value!r}")
    return parsed.filter("accepted").select("file_name", "line_no", "doc_id", "text")
