"""Edge lists: ``edge_id src dst`` lines, and the link log.

Fields lie between single tab or space characters, so two spaces in a row
make an empty field.  Field 0 and everything after field 2 are ignored.  A
line needs at least three fields and two 64-bit integer endpoints; other
lines go to a quarantine with the reason ``blank``, ``too_few_fields`` or
``bad_endpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import parse_long
from textloom.sources.lines import read_numbered_lines


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst`` and ``reason`` (NULL when accepted) to a line table."""
    line = F.regexp_replace(F.col("value"), "\r\\z", "")
    fields = F.split(line, "[\t ]")
    src = parse_long(F.get(fields, 1))
    dst = parse_long(F.get(fields, 2))
    reason = (
        F.when(line == "", F.lit("blank"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(src.isNull() | dst.isNull(), F.lit("bad_endpoint"))
    )
    return lines.withColumn("src", src).withColumn("dst", dst).withColumn("reason", reason)


def edges_from_lines(lines: DataFrame) -> DataFrame:
    """Accepted edges ``(file_name, line_no, src, dst)``; one per accepted line."""
    return (
        parse_edge_lines(lines)
        .filter(F.col("reason").isNull())
        .select("file_name", "line_no", "src", "dst")
    )


def edge_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected edge lines ``(file_name, line_no, value, reason)``."""
    return (
        parse_edge_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "value", "reason")
    )


def read_edges(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Edges ``(src, dst)`` from edge-list text files.

    With ``strict`` a rejected line raises ``ValueError``; otherwise it is
    dropped.
    """
    lines = read_numbered_lines(spark, path).withColumnRenamed("text", "value")
    if strict:
        bad = edge_quarantine(lines).take(1)
        if bad:
            row = bad[0]
            raise ValueError(
                f"bad edge line {row.file_name}:{row.line_no} ({row.reason}): {row.value!r}"
            )
    return edges_from_lines(lines).select("src", "dst")


def edges_from_links(links: DataFrame) -> DataFrame:
    """Graph edges ``(src, dst)`` of a link log.

    One edge per distinct ``link_id`` whose ``dst`` is not NULL: repeated
    deliveries of a link count once, while parallel links (other ids, same
    endpoints) stay separate edges.  The NULL filter is pushed into the
    scan before the de-duplication shuffle.
    """
    return (
        links.filter(F.col("dst").isNotNull())
        .select("link_id", "src", "dst")
        .dropDuplicates(["link_id"])
        .select("src", "dst")
    )
