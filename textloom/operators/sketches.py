"""Approximate statistics with bounded memory.

* Distinct counts use Spark's built-in HyperLogLog sketches (Apache
  DataSketches): each task builds a sketch, sketches merge in the shuffle,
  and memory per group is capped by ``2**lg_k`` registers.  Small groups
  stay in the sketch's exact coupon mode, so small counts come out exact.
* Heavy co-occurring pairs use the a-priori principle: a pair occurring at
  least ``f * T`` times needs a first word that starts at least ``f * T``
  pairs and a second word that ends as many.  There are at most ``1 / f``
  such words on each side, which bounds the broadcast word lists, and only
  pairs of those words are generated and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(values: DataFrame, column: str, lg_k: int = 16) -> DataFrame:
    """One row ``(n_est)``: estimated number of distinct values of ``column``.

    ``lg_k = 16`` gives a relative standard error near 0.4 %.
    """
    return values.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double").alias("n_est")
    )


def approx_distinct_by(values: DataFrame, key: str, column: str, lg_k: int = 14) -> DataFrame:
    """``(key, n_est)``: estimated distinct ``column`` values per ``key``.

    Memory per key is at most ``2**lg_k`` one-byte registers; below about
    ``2**(lg_k - 3)`` distinct values the sketch keeps exact coupons.
    """
    return values.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double").alias("n_est")
    )


def frequent_pairs(words: DataFrame, fraction: float = 1e-4) -> DataFrame:
    """``(word, neighbor, n_est)`` for pairs occurring at least ``fraction * T`` times.

    ``T`` is the total number of pairs and ``words`` is a table of line
    word arrays (column ``words``) whose other columns identify the line
    (for example ``file_name, line_no, sub_line``).  Counts of returned
    pairs are exact.  At most ``1 / fraction`` words can start (or end)
    that many pairs, so the two word lists are bounded no matter how large
    the corpus grows.  The line key is taken from the data rather than
    generated, so a recomputed task regroups exactly the same words.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    key = [c for c in words.columns if c != "words"]
    if not key:
        raise ValueError("words needs columns besides 'words' that identify each line")
    lines = words.select(F.struct(*key).alias("line_id"), "words")
    occ = lines.select(
        "line_id", F.size("words").alias("n"), F.posexplode("words").alias("pos", "word")
    )
    starts = occ.groupBy("word").agg(F.sum(F.col("n") - 1 - F.col("pos")).alias("starts"))
    ends = occ.groupBy("word").agg(F.sum("pos").alias("ends"))
    total = lines.agg(
        F.sum(F.size("words").cast("long") * (F.size("words") - 1) / 2).cast("long").alias("t")
    )
    cut = total.select((F.col("t") * F.lit(fraction)).alias("cut"))
    heavy_start = starts.crossJoin(F.broadcast(cut)).filter(F.col("starts") >= F.col("cut")).select(
        "word", F.lit(True).alias("is_start")
    )
    heavy_end = ends.crossJoin(F.broadcast(cut)).filter(F.col("ends") >= F.col("cut")).select(
        "word", F.lit(True).alias("is_end")
    )
    heavy = heavy_start.join(heavy_end, "word", "full").select(
        "word",
        F.coalesce("is_start", F.lit(False)).alias("is_start"),
        F.coalesce("is_end", F.lit(False)).alias("is_end"),
    )
    kept = occ.join(F.broadcast(heavy), "word")
    # Keep the heavy words of each line in order; other words cannot take part.
    reduced = kept.groupBy("line_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "word", "is_start", "is_end"))).alias("ws")
    )
    starts_only = reduced.select(
        F.transform(F.col("ws"), lambda x: F.when(x["is_start"], x["word"])).alias("first_words"),
        F.transform(F.col("ws"), lambda x: F.when(x["is_end"], x["word"])).alias("second_words"),
    )
    pairs = starts_only.select(
        "second_words",
        F.posexplode("first_words").alias("i", "word"),
    ).filter(F.col("word").isNotNull())
    pairs = pairs.select(
        "word",
        F.explode(
            F.slice("second_words", F.col("i") + 2, F.size("second_words") - F.col("i") - 1)
        ).alias("neighbor"),
    ).filter(F.col("neighbor").isNotNull())
    counts = pairs.groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("n_est"))
    return (
        counts.crossJoin(F.broadcast(cut))
        .filter(F.col("n_est") >= F.col("cut"))
        .select("word", "neighbor", "n_est")
    )


def pair_total(words: DataFrame) -> DataFrame:
    """One row ``(t)``: the total number of co-occurring pairs."""
    return words.agg(
        F.sum(F.size("words").cast("long") * (F.size("words") - 1) / 2).cast("long").alias("t")
    )

