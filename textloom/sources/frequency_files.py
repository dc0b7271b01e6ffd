"""Relative-frequency files: ``word neighbor freq`` text lines in total order.

Reading the part files in name order and their lines in order gives word
ascending, then frequency descending, then neighbor ascending.  The order
comes from a range-partitioned global sort, not from a single writer task, or
from partitions that are in this order already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.sources.lines import read_numbered_lines


def write_relative_frequency(freqs: DataFrame, path: str, ordered: bool = False) -> None:
    """Write ``(word, neighbor, freq)`` rows as sorted text lines; fails if ``path`` exists.

    ``ordered`` rows are in total order already, as those of
    :func:`textloom.operators.cooccurrence.ordered_relative_frequency`.
    """
    if not ordered:
        freqs = freqs.orderBy(F.col("word"), F.col("freq").desc(), F.col("neighbor"))
    freqs.select(
        F.concat_ws(" ", "word", "neighbor", F.col("freq").cast("string")).alias("value")
    ).write.mode("errorifexists").text(path)


def _parse(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), " ")
    return (
        lines.withColumn("word", F.get(parts, 0))
        .withColumn("neighbor", F.get(parts, 1))
        .withColumn("freq", F.get(parts, 2).try_cast("double"))
        .filter((F.size(parts) == 3) & F.col("freq").isNotNull())
        .drop("value")
    )


def read_relative_frequency(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(word, neighbor, freq)`` from relative-frequency files."""
    return _parse(spark.read.text(path)).select("word", "neighbor", "freq")


def read_relative_frequency_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(file_name, line_no, word, neighbor, freq)`` with each line's place."""
    lines = read_numbered_lines(spark, path).withColumnRenamed("text", "value")
    return _parse(lines).select("file_name", "line_no", "word", "neighbor", "freq")
