"""Core numbers of an undirected graph.

The core number of a vertex is the largest ``k`` for which it lies in a group
whose members have at least ``k`` neighbours inside the group.

Every vertex starts with its number of neighbours as an upper bound.  In each
round it takes the h-index of its neighbours' bounds: the largest ``h`` such that
``h`` neighbours have a bound of at least ``h``.  Bounds only fall and end at the
exact core numbers (Lue, Zhou, Zhang and Stanley, 2016).

The h-index needs no list of neighbours.  Their bounds, cut at the vertex's own
one, are counted by value first, so a vertex with very many neighbours sends one
row for each value and map task, and its window holds counts and not neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import stored


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(id, core_number)`` for every endpoint of ``edges (src, dst)``.

    Direction, parallel edges and self-loops don't count; a vertex with
    self-loops only has 0.  Edges with a NULL end are ignored.
    """
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    ends = edges.select("src", "dst").union(edges.select("dst", "src")).distinct()
    everyone = ends.select(F.col("src").alias("id")).distinct()
    near = stored(ends.where("src <> dst"), "neighbors")
    bounds = stored(near.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("bound")), "cores")
    before = None
    while (total := bounds.agg(F.sum("bound")).first()[0]) != before:
        before = total
        own, theirs = bounds.toDF("src", "bound"), bounds.toDF("dst", "value")
        values = near.join(own, "src").join(theirs, "dst").groupBy("src", "bound", F.least("bound", "value").alias("value"))
        counts = values.agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("src").orderBy(F.desc("value")))
        # with n neighbours at this value or above, h is the smaller of the two
        reached = counts.select("src", F.least(at_least, "value").alias("h"))
        bounds = stored(reached.groupBy(F.col("src").alias("id")).agg(F.max("h").alias("bound")), "cores")
    return everyone.join(bounds, "id", "left").select("id", F.coalesce("bound", F.lit(0)).cast("int").alias("core_number"))
