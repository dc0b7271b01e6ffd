"""Removal of lines that repeat across documents.

Each line of some length becomes a row of hashes.  The rows are
range-partitioned and sorted by hash, document and position, so a line found
in a third of all documents is spread over many tasks.  Every task streams
its sorted rows and keeps the document of a hash's first occurrence in mind;
for a hash that began in an earlier task, that document comes from a table
with one row per task.  The result is a compressed bitmap of kept lines per
document; text is read again only by whoever applies the bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import SPACES, lower_ascii, text_or_empty
from textloom.session import checkpoint_dir

# Documents without an id take part as if they came last.
NO_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select("_doc", "_text_hash", F.posexplode(F.split("_text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
    # two 64-bit hashes: one alone would meet by chance among 10^10 different lines
    return lines.select(
        F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2"), "_doc", "_text_hash", "pos"
    )


def _identified(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumns(
        {
            "_text": text_or_empty(text),
            "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
            "_text_hash": F.xxhash64(text_or_empty(text)),
        }
    )


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one task's sorted stream whose line already stood in an earlier document."""
    key, first = None, None
    for batch in batches:
        if batch.empty:
            continue
        lines, docs = batch[["hash", "hash2"]].to_numpy(), batch["_doc"].to_numpy()
        starts = np.r_[True, (lines[1:] != lines[:-1]).any(axis=1)]
        firsts = docs[starts]
        if key is None:
            firsts[0] = batch["opened_by"].iloc[0]
        elif (lines[0] == key).all():
            firsts[0] = first
        first_of_row = firsts[np.cumsum(starts) - 1]
        key, first = lines[-1], first_of_row[-1]
        yield batch.loc[docs != first_of_row, ["_doc", "_text_hash", "pos"]]


def pack(dropped: np.ndarray) -> bytes:
    """Compressed bitmap with bit 0 for each dropped line; lines past its end are kept."""
    keep = np.ones((int(max(dropped)) // 8 + 1) * 8, np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def unpack(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Whether each of ``n_lines`` lines is kept."""
    keep = np.ones(n_lines, bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines]
    keep[: len(bits)] = bits
    return keep


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, text: str = "text") -> DataFrame:
    """Bitmaps of the lines to keep, for the documents that lose any.

    A line is compared by :func:`line_key`; keys of at least ``min_chars`` code
    points that stand in several documents keep only the lines of the smallest
    ``doc_id``.  Returns ``_doc, _text_hash, keep``: the document's id, the
    hash of its text (rows with an equal id may differ in text) and the
    bitmap as :func:`pack` writes it.  Equal rows share one bitmap.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    line, order = ["hash", "hash2"], ["hash", "hash2", "_doc", "pos"]
    ordered = (
        _hashed_lines(_identified(docs, text), min_chars)
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    # A task's first line may have begun in an earlier task: find that line's first document.
    # There is one such line per task, so both tables are small enough to broadcast.
    openings = ordered.groupBy("task").agg(F.min(F.struct(*line)).alias("low")).select("task", "low.*")
    openers = (
        ordered.join(F.broadcast(openings.select(*line).distinct()), line)
        .groupBy(*line)
        .agg(F.min("_doc").alias("opened_by"))
        .join(openings, line)
        .select("task", "opened_by")
    )
    repeats = ordered.join(F.broadcast(openers), "task").mapInPandas(_repeats, "_doc long, _text_hash long, pos int")

    @F.pandas_udf("binary")
    def packed(positions: pd.Series) -> pd.Series:
        return positions.map(pack)

    return (
        repeats.groupBy("_doc", "_text_hash").agg(F.collect_list("pos").alias("pos")).select(
            "_doc", "_text_hash", packed("pos").alias("keep")
        )
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with the text rid of lines that an earlier document holds.

    Adds ``n_lines`` (before) and ``n_dropped``; every row and every other
    column stays.  A NULL or empty text is one empty line; lines with fewer
    than ``min_chars`` characters are never dropped; rows with equal ``doc_id``
    count as one document; rows without an id as one that comes last.
    """
    marks = ["_doc", "_text_hash"]

    @F.pandas_udf("kept string, n_dropped long")
    def apply_bitmap(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        rows = []
        for value, bitmap in zip(texts, bitmaps):
            if bitmap is None:
                rows.append((value, 0))
                continue
            lines = value.split("\n")
            keep = unpack(bitmap, len(lines))
            rows.append(("\n".join([x for x, k in zip(lines, keep) if k]), int((~keep).sum())))
        return pd.DataFrame(rows, columns=["kept", "n_dropped"])

    own = docs.select([F.col(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped", "keep", *marks)] + [text])
    joined = _identified(own, text).join(keep_bitmaps(docs, min_chars, text), marks, "left")
    applied = joined.withColumn("_applied", apply_bitmap(text_or_empty(text), "keep"))
    n_lines = F.length(text_or_empty(text)) - F.length(F.replace(text_or_empty(text), F.lit("\n"))) + 1
    rest = [F.col(c) for c in own.columns if c != text]
    return applied.select(
        *rest,
        F.col("_applied.kept").alias(text),
        n_lines.cast("long").alias("n_lines"),
        F.col("_applied.n_dropped").alias("n_dropped"),
    )
