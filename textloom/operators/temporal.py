"""Walks along links that were made one soon after the other.

Each next link must leave where the last one ended and be younger by at most
``within``.  Joining on the vertex alone would pair all links that enter a busy
vertex with all that leave it.  Time is therefore cut into buckets as long as
``within``: a link's followers lie in its own bucket or the next one, so links
are joined on vertex and bucket, and only nearby times are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def temporal_walks(links: DataFrame, k: int, within: int = 24 * 3600) -> DataFrame:
    """``(link_ids, path)``: all walks of ``k`` links, each made later than the one before by at most ``within`` seconds.

    ``links`` has ``link_id, src, dst, created_at``, one row for each link.
    ``path`` holds the ``k + 1`` vertices in order; vertices may repeat.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    links = links.where("dst IS NOT NULL").select("link_id", "src", "dst", F.unix_micros("created_at").alias("time"))
    span = within * 1_000_000
    bucket = lambda time: F.floor(time / span)
    walks = links.select(F.array("link_id").alias("link_ids"), F.array("src", "dst").alias("path"), F.col("dst").alias("at"), "time")
    following = links.select(
        F.col("src").alias("at"), bucket(F.col("time")).alias("bucket"), "link_id", "dst", F.col("time").alias("next_time")
    )
    for _ in range(k - 1):
        here = bucket(F.col("time"))
        due = walks.withColumn("bucket", F.explode(F.array(here, here + 1)))
        met = due.join(following, ["at", "bucket"]).where("next_time > time").where(F.col("next_time") - F.col("time") <= span)
        walks = met.select(
            F.array_append("link_ids", F.col("link_id")).alias("link_ids"), F.array_append("path", F.col("dst")).alias("path"),
            F.col("dst").alias("at"), F.col("next_time").alias("time"),
        )
    return walks.select("link_ids", "path")
