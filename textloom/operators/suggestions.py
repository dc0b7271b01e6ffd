"""New links worth suggesting: where most of a vertex's link targets lead.

A vertex ``w`` is reached from ``u`` by every ``v`` with links ``u -> v -> w``.
A busy ``v`` gives as many such paths as the product of its in- and out-links,
so its out-links are cut into blocks that meet its in-links in separate tasks.
Paths are counted before the shuffle, and only counts travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Out-links of one vertex that meet its in-links in one task.
OUT_LINKS_PER_BLOCK = 1_000


def suggested_links(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rank, suggested, n_via)``: the ``k`` vertices that most link targets of ``id`` link to.

    ``edges`` has ``src, dst``.  Parallel links count once; self-loops and links
    without a target count nothing.  A vertex that ``id`` links to already is
    never suggested, nor is ``id`` itself.  Equal ``n_via`` go by the smaller vertex.
    """
    links = edges.where("src <> dst").select("src", "dst").distinct()
    blocks = links.groupBy(F.col("src").alias("via")).agg(
        F.ceil(F.count(F.lit(1)) / OUT_LINKS_PER_BLOCK).cast("int").alias("blocks")
    )
    first = links.select(F.col("src").alias("id"), F.col("dst").alias("via")).join(blocks, "via")
    first = first.select("id", "via", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    second = links.select(F.col("src").alias("via"), F.col("dst").alias("suggested")).join(blocks, "via")
    second = second.select("via", "suggested", F.pmod(F.xxhash64("suggested"), "blocks").cast("int").alias("block"))
    counts = (
        first.join(second, ["via", "block"])
        .where("id <> suggested")
        .groupBy("id", "suggested")
        .agg(F.count(F.lit(1)).alias("n_via"))
    )
    known = links.select(F.col("src").alias("id"), F.col("dst").alias("suggested"))
    best = Window.partitionBy("id").orderBy(F.desc("n_via"), "suggested")
    ranked = counts.join(known, ["id", "suggested"], "left_anti").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "suggested", "n_via")
