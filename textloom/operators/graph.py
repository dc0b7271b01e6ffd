"""Directed graph operators on an edge DataFrame ``(src, dst)``.

The graph is a multigraph: parallel edges are separate edges and self-loops
are allowed.  Vertices are the endpoints of edges.

Walks and cycles follow one definition.  A *k-walk* is a sequence of ``k``
edges, each starting where the previous one ended; its ``path`` lists the
``k`` start vertices and it ends at the last edge's ``dst``.  A walk is
*closed* when it ends at its first vertex.  A *cycle vertex set* is the set
of start vertices of a closed k-walk that has exactly ``k`` distinct
members, so ``k = 1`` finds self-loops, ``k = 2`` reciprocal pairs and
``k = 3`` directed triangles, each set once however many cycles use it.

Plans:

* Walk enumeration (:func:`k_hop_walks`) is a chain of equi-joins of the
  walk's end to ``edges.src``; the output is every walk, so its size is the
  answer's size.
* Counting (:func:`walk_counts`, :func:`closed_walk_counts`) never lists
  walks: it multiplies aggregated count tables, one join and aggregate per
  hop, on the adjacency with multiplicities.
* Walks that arrive at a vertex meet all its out-edges.  Those of a busy vertex
  are cut into blocks, and each block meets the walks in a task of its own.
* Cycle sets for ``k = 3`` and ``k = 4`` use a degree ordering of vertices
  (degree, then id).  Each triangle is found once, from its lowest-ranked
  vertex along edges oriented towards higher rank; each 4-cycle from its
  highest-ranked vertex.  A vertex has at most ``sqrt(2E)`` neighbors of
  higher rank, so the intermediate wedges stay near ``O(E^1.5)`` even when
  one vertex holds a large share of all edges.
* Longer cycles are put together from two half-paths below their
  highest-ranked vertex.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.session import checkpoint_dir, stored

# Message rounds of an iterative job between two checkpoints.
ROUNDS_PER_CHECKPOINT = 4
# Out-edges of one vertex that meet the walks arriving there in one task.
OUT_EDGES_PER_BLOCK = 10_000


def _check_k(k: int) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")


# ---------------------------------------------------------------- vertices


def graph_vertices(edges: DataFrame) -> DataFrame:
    """``(id, is_source)`` for every endpoint; destination-only vertices get false."""
    ends = edges.select(F.col("src").alias("id"), F.lit(True).alias("s")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(False).alias("s"))
    )
    return ends.groupBy("id").agg(F.bool_or("s").alias("is_source"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)``; parallel edges count, a self-loop adds to both."""
    ends = edges.select(
        F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")
    ).unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def aggregate_messages(
    vertices: DataFrame,
    edges: DataFrame,
    message: Column,
    agg: Callable[[Column], Column],
) -> DataFrame:
    """One message round: ``(id, value)`` per vertex with at least one in-edge.

    ``message`` is evaluated on every edge joined to its source vertex; the
    vertex's columns are available with the prefix ``src_`` (``src_id`` and
    so on) next to the edge's ``src`` and ``dst``.  ``agg`` turns the
    message column into an aggregate, for example ``F.collect_list``.
    """
    v = vertices.select(*[F.col(c).alias(f"src_{c}") for c in vertices.columns])
    joined = edges.join(v, edges["src"] == v["src_id"])
    return joined.groupBy(F.col("dst").alias("id")).agg(agg(message).alias("value"))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(id, page_rank)``: every vertex passes its rank on along its out-links.

    The ranks solve ``rank(v) = 1 - damping + damping * sum(rank(u) / out_degree(u))``
    over the edges ``u -> v`` and each lies within ``tolerance`` (relative) of
    the solution.  Parallel edges and self-loops count; a vertex without
    out-edges passes nothing on.

    Only the last round's gain travels, so ranks grow towards the solution.
    If no vertex gains more than ``r`` times what it gained a round earlier,
    that holds for all later rounds, which bounds what is still to come by a
    geometric series; so does the total gain, which shrinks by ``damping``.
    """
    checkpoint_dir(edges.sparkSession)
    links = adjacency(edges).checkpoint()
    base = F.lit(1 - damping)
    ranks = vertex_degrees(edges).select("id", "out_degree", base.alias("rank"), base.alias("gain"), base.alias("before"))
    passed_on = F.lit(damping) * F.col("src_gain") * F.col("mult") / F.col("src_out_degree")
    while True:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            received = aggregate_messages(ranks.where("gain > 0"), links, passed_on, F.sum)
            gain = F.coalesce("value", F.lit(0.0))
            ranks = ranks.join(received, "id", "left").select(
                "id", "out_degree", (F.col("rank") + gain).alias("rank"), gain.alias("gain"), F.col("gain").alias("before")
            )
        ranks = ranks.checkpoint()
        share, growth, total = ranks.agg(
            F.max(F.col("gain") / F.col("rank")),
            F.max(F.when(F.col("gain") > 0, F.col("gain") / F.col("before"))),
            F.sum("gain"),
        ).first()
        by_growth = share is None or growth is None or (growth < 1 and share * growth / (1 - growth) <= tolerance)
        if by_growth or total * damping / (1 - damping) <= tolerance * (1 - damping):
            return ranks.select("id", F.col("rank").alias("page_rank"))


def in_neighbor_sources(edges: DataFrame) -> DataFrame:
    """``(id, n_in, sources)``: the source of every in-edge, sorted, repeats kept."""
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("n_in"), F.sort_array(F.collect_list("src")).alias("sources")
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """``(src, dst, mult)``: distinct directed edges with their multiplicity."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


# ------------------------------------------------------------------- walks


def _one_hop_on(walks: DataFrame, end: str, steps: DataFrame) -> DataFrame:
    """``walks`` with the columns of each of the ``steps (via, to, ...)`` that leave the vertex in ``end``.

    Few vertices have more out-edges than fit one block, at most one for every
    ``OUT_EDGES_PER_BLOCK`` steps, so their table is broadcast.
    """
    sizes = steps.groupBy("via").agg(F.ceil(F.count(F.lit(1)) / OUT_EDGES_PER_BLOCK).cast("int").alias("blocks"))
    busy = F.broadcast(sizes.where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    arriving = walks.join(busy.withColumnRenamed("via", end), end, "left")
    arriving = arriving.select(*walks.columns, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    block = F.pmod(F.xxhash64("to"), blocks).cast("int").alias("block")
    leaving = steps.join(busy, "via", "left").select(F.col("via").alias(end), *[c for c in steps.columns if c != "via"], block)
    # a small block may stand for many walks, so blocks are dealt out evenly, whatever their size
    parts = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arriving, leaving = (side.repartition(parts, end, "block") for side in (arriving, leaving))
    return arriving.join(leaving, [end, "block"]).drop("block")


def k_hop_walks(edges: DataFrame, k: int) -> DataFrame:
    """Every k-walk as ``(src, dst, path)``; a bag, parallel edges multiply rows."""
    _check_k(k)
    e = edges.select("src", "dst")
    if k > 1:
        e = stored(e, "edges")
    walks = e.select("src", "dst", F.array("src").alias("path"))
    steps = e.toDF("via", "to")
    for _ in range(k - 1):
        walks = _one_hop_on(walks, "dst", steps).select(
            "src", F.col("to").alias("dst"), F.array_append("path", F.col("dst")).alias("path")
        )
    return walks


def closed_walks(edges: DataFrame, k: int) -> DataFrame:
    """Closed k-walks ``(src, path)``; each rotation and parallel edge is its own row.

    The last hop joins on both ends at once, so walks that cannot close are
    never materialised.
    """
    _check_k(k)
    e = edges.select("src", "dst")
    if k == 1:
        return e.filter(F.col("src") == F.col("dst")).select("src", F.array("src").alias("path"))
    open_walks = k_hop_walks(edges, k - 1)
    last = e.select(F.col("src").alias("via"), F.col("dst").alias("home"))
    return open_walks.join(
        last, (open_walks["dst"] == last["via"]) & (open_walks["src"] == last["home"])
    ).select("src", F.array_append("path", F.col("via")).alias("path"))


def _walk_count_tables(adj: DataFrame, hops: int) -> DataFrame:
    """``(s, v, c)``: number of ``hops``-walks from ``s`` to ``v`` (``hops >= 1``)."""
    m = adj.select(F.col("src").alias("s"), F.col("dst").alias("v"), F.col("mult").alias("c"))
    steps = adj.select(F.col("src").alias("via"), F.col("dst").alias("to"), "mult")
    for _ in range(hops - 1):
        m = (
            _one_hop_on(m, "v", steps)
            .groupBy("s", F.col("to").alias("v"))
            .agg(F.sum(F.col("c") * F.col("mult")).alias("c"))
        )
    return m


def walk_counts(edges: DataFrame, k: int) -> DataFrame:
    """``(id, n_walks)``: number of k-walks starting at each vertex.

    Counts flow backwards one hop at a time: ``c_1(v)`` is the out-degree and
    ``c_t(v) = sum over edges v->w of c_(t-1)(w)``.  Each hop joins the
    aggregated adjacency with a per-vertex count table.
    """
    _check_k(k)
    adj = adjacency(edges)
    c = adj.groupBy(F.col("src").alias("id")).agg(F.sum("mult").alias("n"))
    for _ in range(k - 1):
        c = (
            adj.join(c, adj["dst"] == c["id"])
            .groupBy(adj["src"].alias("id"))
            .agg(F.sum(F.col("mult") * F.col("n")).alias("n"))
        )
    return c.select("id", F.col("n").cast("long").alias("n_walks"))


def closed_walk_counts(edges: DataFrame, k: int) -> DataFrame:
    """``(id, n_closed)``: number of closed k-walks at each vertex.

    Meet in the middle: walks of ``a = ceil(k/2)`` hops from ``s`` to ``v``
    are joined with walks of ``k - a`` hops from ``v`` back to ``s`` on both
    ends.  This is the diagonal of the k-th power of the adjacency count
    matrix, computed without listing walks.
    """
    _check_k(k)
    adj = adjacency(edges)
    if k == 1:
        return adj.filter(F.col("src") == F.col("dst")).select(
            F.col("src").alias("id"), F.col("mult").cast("long").alias("n_closed")
        )
    adj = stored(adj, "adjacency")
    a = (k + 1) // 2
    out = _walk_count_tables(adj, a)
    back = _walk_count_tables(adj, k - a).select(
        F.col("s").alias("b_from"), F.col("v").alias("b_to"), F.col("c").alias("b_c")
    )
    joined = out.join(back, (out["v"] == back["b_from"]) & (out["s"] == back["b_to"]))
    return joined.groupBy(F.col("s").alias("id")).agg(
        F.sum(F.col("c") * F.col("b_c")).cast("long").alias("n_closed")
    )


def k_hop_reach_counts(edges: DataFrame, k: int) -> DataFrame:
    """``(id, n_reach)``: distinct vertices reachable by a walk of 1 to k edges.

    Breadth-first over distinct ``(source, vertex)`` pairs: each hop extends
    only the pairs first reached in the previous hop, which are stored for the
    next one.  The pairs of the last hop are only counted.
    """
    _check_k(k)
    reached = frontier = stored(edges.select(F.col("src").alias("s"), F.col("dst").alias("v")).distinct(), "neighbors")
    steps = reached.toDF("via", "to")
    for hop in range(2, k + 1):
        ends = _one_hop_on(frontier, "v", steps).select("s", F.col("to").alias("v"))
        if hop == k:
            reached = reached.unionByName(ends).distinct()
        else:
            frontier = stored(ends.distinct().join(reached, ["s", "v"], "left_anti"), "reached")
            reached = reached.unionByName(frontier)
    return reached.groupBy(F.col("s").alias("id")).agg(F.count(F.lit(1)).alias("n_reach"))


# ------------------------------------------------------------------ cycles


def _undirected(edges: DataFrame) -> DataFrame:
    """``(a, b, ab, ba)`` per unordered pair ``a < b`` joined by an edge.

    ``ab`` says that ``a -> b`` exists, ``ba`` that ``b -> a`` exists.
    Self-loops and parallel edges are dropped: they never take part in a
    cycle of ``k >= 2`` distinct vertices.
    """
    simple = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("fwd"),
    )
    return simple.groupBy("a", "b").agg(
        F.bool_or("fwd").alias("ab"), F.bool_or(~F.col("fwd")).alias("ba")
    )


def _oriented(edges: DataFrame) -> DataFrame:
    """Undirected edges oriented from lower to higher rank.

    Rows ``(lo, hi, lo_deg, hi_deg, up, down)``: rank is ``(degree, id)``
    with the undirected simple degree; ``up`` means ``lo -> hi`` exists and
    ``down`` means ``hi -> lo`` exists.
    """
    return _orient(_undirected(edges))


def _orient(und: DataFrame) -> DataFrame:
    deg = (
        und.select(F.col("a").alias("v"))
        .unionByName(und.select(F.col("b").alias("v")))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("deg"))
    )
    da = deg.select(F.col("v").alias("a"), F.col("deg").alias("deg_a"))
    db = deg.select(F.col("v").alias("b"), F.col("deg").alias("deg_b"))
    ranked = und.join(da, "a").join(db, "b")
    a_low = F.struct("deg_a", "a") < F.struct("deg_b", "b")
    return ranked.select(
        F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("hi"),
        F.when(a_low, F.col("deg_a")).otherwise(F.col("deg_b")).alias("lo_deg"),
        F.when(a_low, F.col("deg_b")).otherwise(F.col("deg_a")).alias("hi_deg"),
        F.when(a_low, F.col("ab")).otherwise(F.col("ba")).alias("up"),
        F.when(a_low, F.col("ba")).otherwise(F.col("ab")).alias("down"),
    )


def _self_loop_sets(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("src") == F.col("dst"))
        .select(F.col("src").alias("v"))
        .distinct()
        .select(F.array("v").alias("vertices"))
    )


def _reciprocal_sets(und: DataFrame) -> DataFrame:
    return und.filter(F.col("ab") & F.col("ba")).select(F.array("a", "b").alias("vertices"))


def _triangle_sets(o: DataFrame) -> DataFrame:
    """Vertex sets of directed triangles, each found once from its lowest rank.

    ``o`` is the oriented edge table of :func:`_oriented`.
    """
    e1 = o.select(
        F.col("lo").alias("x"), F.col("hi").alias("y"), F.col("up").alias("xy"), F.col("down").alias("yx")
    )
    e2 = o.select(
        F.col("lo").alias("y2"), F.col("hi").alias("z"), F.col("up").alias("yz"), F.col("down").alias("zy")
    )
    wedges = e1.join(e2, e1["y"] == e2["y2"]).filter(
        (F.col("xy") & F.col("yz")) | (F.col("yx") & F.col("zy"))
    )
    e3 = o.select(
        F.col("lo").alias("x3"), F.col("hi").alias("z3"), F.col("up").alias("xz"), F.col("down").alias("zx")
    )
    tri = wedges.join(e3, (wedges["x"] == e3["x3"]) & (wedges["z"] == e3["z3"]))
    directed = (F.col("xy") & F.col("yz") & F.col("zx")) | (F.col("xz") & F.col("zy") & F.col("yx"))
    return tri.filter(directed).select(F.array_sort(F.array("x", "y", "z")).alias("vertices"))


def _four_cycle_sets(o: DataFrame) -> DataFrame:
    """Vertex sets of directed 4-cycles, found from their highest-ranked vertex.

    A wedge ``u - v - w`` has ``v`` and ``w`` below ``u`` in rank.  A wedge
    is *forward* if ``u -> v -> w`` exists and *backward* if ``w -> v -> u``
    exists; a forward and a backward wedge with the same ends and different
    middles close the directed cycle ``u -> v1 -> w -> v2 -> u``.  ``o`` is
    the oriented edge table of :func:`_oriented`.
    """
    # oriented edge v (lower) -> u (higher)
    down_edges = o.select(
        F.col("lo").alias("v"),
        F.col("hi").alias("u"),
        F.col("hi_deg").alias("u_deg"),
        F.col("down").alias("uv"),
        F.col("up").alias("vu"),
    )
    # every incidence v - w, in both orientations, with w's rank
    inc = o.select(
        F.col("lo").alias("v2"), F.col("hi").alias("w"), F.col("hi_deg").alias("w_deg"),
        F.col("up").alias("vw"), F.col("down").alias("wv"),
    ).unionByName(
        o.select(
            F.col("hi").alias("v2"), F.col("lo").alias("w"), F.col("lo_deg").alias("w_deg"),
            F.col("down").alias("vw"), F.col("up").alias("wv"),
        )
    )
    wedges = (
        down_edges.join(inc, down_edges["v"] == inc["v2"])
        .filter(F.struct("w_deg", "w") < F.struct("u_deg", "u"))
        .select(
            "u",
            "v",
            "w",
            (F.col("uv") & F.col("vw")).alias("fwd"),
            (F.col("wv") & F.col("vu")).alias("bwd"),
        )
        .filter(F.col("fwd") | F.col("bwd"))
    )
    fwd = wedges.filter("fwd").select("u", "w", F.col("v").alias("v1"))
    bwd = wedges.filter("bwd").select(F.col("u").alias("u2"), F.col("w").alias("w2"), F.col("v").alias("v2"))
    cyc = fwd.join(bwd, (fwd["u"] == bwd["u2"]) & (fwd["w"] == bwd["w2"])).filter(
        F.col("v1") != F.col("v2")
    )
    return cyc.select(F.array_sort(F.array("u", "v1", "w", "v2")).alias("vertices")).distinct()


def _half_paths(steps: DataFrame, length: int) -> DataFrame:
    """``(top, end, inner)``: paths of ``length`` steps from a vertex over lower-ranked ones only.

    ``steps`` has ``s, s_rank, t, t_rank``.  ``inner`` holds the vertices between
    the two ends, ascending: paths over the same vertices count once.
    """
    no_vertex = F.array().cast("array<bigint>")
    paths = steps.where("t_rank < s_rank").select(
        F.col("s").alias("top"), F.col("s_rank").alias("top_rank"), no_vertex.alias("inner"), F.col("t").alias("end")
    )
    for _ in range(length - 1):
        paths = paths.join(steps.select(F.col("s").alias("end"), "t", "t_rank"), "end")
        paths = paths.where((F.col("t_rank") < F.col("top_rank")) & ~F.array_contains("inner", F.col("t")))
        inner = F.array_sort(F.array_append("inner", F.col("end"))).alias("inner")
        paths = paths.select("top", "top_rank", inner, F.col("t").alias("end")).distinct()
    return paths.select("top", "end", "inner")


def _long_cycle_sets(o: DataFrame, k: int) -> DataFrame:
    """Vertex sets of simple directed k-cycles for any ``k >= 4``, by halves that meet in the middle.

    A cycle is cut at its highest-ranked vertex and at the one opposite.  One
    half runs along the edges and the other against them, so only paths of half
    the length are listed, and halves over the same vertices are one.  ``o`` is
    the oriented edge table of :func:`_oriented`.
    """
    lo, hi = F.struct("lo_deg", "lo"), F.struct("hi_deg", "hi")
    up = o.where("up").select(F.col("lo").alias("s"), lo.alias("s_rank"), F.col("hi").alias("t"), hi.alias("t_rank"))
    down = o.where("down").select(F.col("hi").alias("s"), hi.alias("s_rank"), F.col("lo").alias("t"), lo.alias("t_rank"))
    # ranks as structs of one type, so that both tables fit together
    rank = "struct<deg: bigint, id: bigint>"
    steps = up.union(down).select("s", F.col("s_rank").cast(rank).alias("s_rank"), "t", F.col("t_rank").cast(rank).alias("t_rank"))
    out = _half_paths(steps, k - k // 2)
    back = _half_paths(steps.toDF("t", "t_rank", "s", "s_rank").select("s", "s_rank", "t", "t_rank"), k // 2)
    met = out.join(back.withColumnRenamed("inner", "others"), ["top", "end"]).where(~F.arrays_overlap("inner", "others"))
    return met.select(F.array_sort(F.concat(F.array("top", "end"), "inner", "others")).alias("vertices")).distinct()


def cycle_vertex_sets(edges: DataFrame, k: int) -> DataFrame:
    """``(vertices)``: each distinct k-vertex set carrying a directed k-cycle, ascending."""
    _check_k(k)
    return _cycle_sets(edges, k, None, None)


def _cycle_sets(edges: DataFrame, k: int, und: DataFrame | None, o: DataFrame | None) -> DataFrame:
    if k == 1:
        return _self_loop_sets(edges)
    if k == 2:
        return _reciprocal_sets(und if und is not None else _undirected(edges))
    if k == 3:
        return _triangle_sets(o if o is not None else _oriented(edges))
    if k == 4:
        return _four_cycle_sets(o if o is not None else _oriented(edges))
    return _long_cycle_sets(o if o is not None else _oriented(edges), k)


def closed_walk_vertex_sets(edges: DataFrame, k: int) -> DataFrame:
    """Cycle vertex sets straight from the definition, by listing closed walks.

    Exponential in ``k`` and meant as a cross-check of :func:`cycle_vertex_sets`.
    """
    walks = closed_walks(edges, k)
    return (
        walks.select(F.array_sort(F.array_distinct("path")).alias("vertices"))
        .filter(F.size("vertices") == k)
        .distinct()
    )


def count_cycles(edges: DataFrame, ks: int | list[int] = (1, 2, 3, 4)) -> DataFrame:
    """``(k, n_cycles)`` for each requested ``k``; 0 where there are none."""
    ks = [ks] if isinstance(ks, int) else list(ks)
    for k in ks:
        _check_k(k)
    spark = edges.sparkSession
    # The simple undirected and the degree-oriented edge tables serve several
    # k; checkpointing them to the shared folder builds each once (at most E
    # rows) instead of re-reading and de-duplicating the input per branch.
    und = o = None
    if any(k >= 2 for k in ks):
        checkpoint_dir(spark)
        und = _undirected(edges).checkpoint()
        if any(k >= 3 for k in ks):
            o = _orient(und).checkpoint()
    counts = None
    for k in ks:
        c = _cycle_sets(edges, k, und, o).agg(F.count(F.lit(1)).alias("n_cycles")).select(
            F.lit(k).alias("k"), "n_cycles"
        )
        counts = c if counts is None else counts.unionByName(c)
    wanted = spark.createDataFrame([(k,) for k in ks], "k int")
    return wanted.join(counts, "k", "left").select(
        F.col("k").cast("int").alias("k"), F.coalesce("n_cycles", F.lit(0)).cast("long").alias("n_cycles")
    )


def cycles_per_vertex(edges: DataFrame, k: int = 3) -> DataFrame:
    """``(id, n_sets)``: number of k-cycle vertex sets that contain each vertex."""
    sets = cycle_vertex_sets(edges, k)
    return sets.select(F.explode("vertices").alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_sets")
    )


def approx_triangle_sets(edges: DataFrame, colors: int = 4, seed: int = 7) -> DataFrame:
    """Estimate the number of directed-triangle vertex sets by color sampling.

    Every vertex gets one of ``colors`` colors from a hash; only edges whose
    two ends share a color are kept, which keeps each triangle with
    probability ``1 / colors**2`` and shrinks the edge set about
    ``colors``-fold.  Triangles of the sample are counted exactly and the
    count is scaled back (an unbiased estimator, after Pagh and Tsourakakis,
    "Colorful triangle counting and a MapReduce implementation", 2012).
    Returns ``(n_sets_est, sampled_sets, colors)``.
    """
    if colors < 1:
        raise ValueError("colors must be >= 1")

    def color(c: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), c), F.lit(colors))

    kept = edges.filter(color(F.col("src")) == color(F.col("dst")))
    n = _triangle_sets(_oriented(kept)).agg(F.count(F.lit(1)).alias("sampled_sets"))
    return n.select(
        (F.col("sampled_sets") * F.lit(float(colors * colors))).alias("n_sets_est"),
        "sampled_sets",
        F.lit(colors).alias("colors"),
    )
