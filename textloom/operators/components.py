"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex that can reach a smaller one.

    ``links`` has columns ``a, b`` of one orderable type.  Returns ``vertex,
    component``; the smallest vertex of a component has no row of its own.

    Large-star and small-star rounds hang every vertex below ever smaller
    ones until each component is one star; their number grows with the
    logarithm of the largest component.  Minima are aggregates and are joined
    back, so a star's centre with very many links is no single task's work
    (adaptive execution splits its partition).
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while True:
        # large star: neighbours above a vertex move to its smallest neighbour
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # small star: a vertex and its smaller neighbours move to the smallest of them
        links = links.checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = moved.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        if (after := _state(links)) == state:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        state = after


def linked_groups(links: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex that has a link to another one.

    A component is named by its smallest vertex, which has a row as well.
    """
    found = connected_components(links)
    return found.union(found.select("component", "component").distinct())
