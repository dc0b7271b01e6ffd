"""Strongly connected components of a directed graph.

Two vertices share a component if each reaches the other.  Vertices are put in a
random order, drawn anew each round, and a round learns two things about each:
the first vertex in that order that reaches it, and the first one that it
reaches.  Vertices of one component agree on both, so edges between vertices
that don't are cut.  Where both answers are the same vertex, the component of
that vertex is found and leaves the graph.  A random order cuts what is left, a
long chain for example, into pieces of about half its length, so the number of
rounds grows with the logarithm of the graph.

The first vertex is passed on along the edges.  A vertex that knows who reaches
it also takes over what that one knows, which doubles the distance covered, so
a long cycle needs few steps as well.

Every step is a join and an aggregate over edge and vertex tables in the shared folder.
Minima are combined before the shuffle, and adaptive execution splits a vertex
with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import stored


def _search(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, source, target)``: the least place among the vertices that reach each one, and among those it reaches.

    Both searches run in one table; ``back`` marks the one against the edges.
    """
    forth = edges.select(F.lit(False).alias("back"), "src", "dst")
    edges = stored(forth.union(edges.select(F.lit(True), "dst", "src")), "ways")
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("back")
    known, before = vertices.select(both, "id", "place", F.col("place").alias("first")), None
    while True:
        passed = edges.join(known.select("back", F.col("id").alias("src"), "first"), ["back", "src"])
        passed = passed.groupBy("back", F.col("dst").alias("id")).agg(F.min("first").alias("passed"))
        further = known.select("back", F.col("place").alias("first"), F.col("first").alias("further"))
        known = known.join(passed, ["back", "id"], "left").join(further, ["back", "first"])
        # least() skips NULL: a vertex may have no edge that enters it
        known = stored(known.select("back", "id", "place", F.least("first", "passed", "further").alias("first")), "reached")
        after = known.agg(F.sum(F.col("first").cast("decimal(38,0)"))).first()[0]
        if after == before:
            break
        before = after
    least = [F.min(F.when(F.col("back") == way, F.col("first"))).alias(name) for way, name in ((False, "source"), (True, "target"))]
    return known.groupBy("id").agg(*least)


def _on_both_sides(edges: DataFrame) -> DataFrame:
    """Edges without those that can't lie on a cycle, as nothing enters their start or leaves their end."""
    entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
    return edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every endpoint of ``edges (src bigint, dst bigint)``.

    ``component`` is the smallest id of the vertex's component, its own id if no
    cycle passes through it.  Parallel edges and self-loops change nothing;
    edges with a NULL end are ignored.
    """
    edges = stored(edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst").distinct(), "edges")
    everyone = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    left, found, draw = stored(_on_both_sides(edges.where("src <> dst")), "edges"), [], 0
    while not left.isEmpty():
        draw += 1
        # the hash of one 64-bit number is a permutation, so no two vertices share a place
        place = F.xxhash64(F.col("id").bitwiseXOR(F.xxhash64(F.lit(draw)))).alias("place")
        vertices = left.select(F.explode(F.array("src", "dst")).alias("id")).distinct().select("id", place)
        reach = stored(_search(vertices, left), "reach")
        whole = reach.where("source = target")
        names = whole.groupBy("source").agg(F.min("id").alias("component"))
        found.append(whole.join(names, "source").select("id", "component"))
        ends = reach.where("source <> target").select("id", F.struct("source", "target").alias("mark"))
        kept = left.join(ends.toDF("src", "from"), "src").join(ends.toDF("dst", "to"), "dst").where("from = to")
        left = stored(_on_both_sides(kept), "edges")
    components = everyone.withColumn("component", F.lit(None).cast("bigint"))
    for part in found:
        components = components.unionByName(part)
    return components.groupBy("id").agg(F.coalesce(F.min("component"), F.col("id")).alias("component"))
