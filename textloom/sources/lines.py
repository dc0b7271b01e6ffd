"""Line-oriented text: raw line tables and plain text files.

Two shapes of line input exist:

* a *line table* with columns ``file_name, line_no, value`` (for example a
  log of ingested text files).  Rows that agree on ``(file_name, line_no)``
  are copies of one line; :func:`distinct_lines` keeps one of each.
* plain text files, read by Spark's text source.  :func:`read_lines` returns
  one row per line; :func:`read_numbered_lines` also recovers each line's
  file and 1-based line number without funnelling a file through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(file_name, line_no)`` of a line table.

    Repeated deliveries of a line are identical rows, so de-duplicating on
    the selected columns (``file_name, line_no, value`` unless ``columns``
    says otherwise) keeps exactly one copy.  ``distinct`` plans as a hash
    aggregate without buffers, where ``dropDuplicates`` on a key would keep
    ``first(value)`` in a sort-based aggregate.  Copies in one input split
    collapse before the shuffle.
    """
    cols = list(columns or [*LINE_KEY, "value"])
    return lines.select(*cols).distinct()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(text)`` per line of the text files at ``path``.

    Lines end at LF, CR LF or CR; blank lines are rows, and a final line
    terminator adds no row.  ``path`` may be a file, a folder or a glob.
    """
    return spark.read.text(path).select(F.col("value").alias("text"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(file_name, line_no, text)`` for the text files at ``path``.

    Spark splits large files into blocks that different tasks read.  Within
    one task the generated row id increases by one per line, so a line's
    number is its distance from the first line of its block plus the number
    of lines in the file's earlier blocks.  Only one small row per block is
    aggregated and windowed; the lines themselves are never shuffled.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("text"),
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))
    )
    return raw.join(F.broadcast(blocks), ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_row") + F.col("lines_before") + 1).alias("line_no"),
        "text",
    )
