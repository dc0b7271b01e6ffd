"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Every row is a leaf.  The leaves of a group (a source) form a tree with up to
``FAN_OUT`` children a node, and the groups' roots form one more tree above.  A
row is checked against the root with its proof, the digests of its siblings on
the way up.

Proofs are made for many leaves at once (an octopus multiproof).  A batch of
neighbouring leaves works out which nodes it lacks, each coordinate once,
fetches them with one join, derives the interior nodes that its leaves share,
and only then expands the proof of each leaf.  So the stored tree is read once
a batch and not once a leaf and level.

Leaves are numbered by a range-partitioned sort and handled in batches of
``BATCH`` neighbours, so a group with most of the rows is split over many tasks.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import checkpoint_dir

FAN_OUT = 16
# Levels that one task builds above a batch of neighbouring nodes.
BATCH_LEVELS = 3
BATCH = FAN_OUT**BATCH_LEVELS
# Number of the tree over the groups' roots; the groups' own trees count from 0.
TOP = -1
HEX_DIGITS = 64

NODE = "tree long, level int, place long, width long, digest string"


class Manifest(NamedTuple):
    """The trees over a dataset.

    ``leaves``: the input rows with ``tree, place, width`` (leaves in the tree);
    ``nodes``: ``tree, level, place, width, digest`` above the leaves, ``width``
    being the number of nodes of that level; ``trees``: their number without the
    top one; ``root``: NULL for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, each ``-`` if NULL, else its UTF-8 length, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def _above(width: int) -> int:
    """Number of nodes one level above ``width`` nodes."""
    return -(-width // FAN_OUT)


def _numbered(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``tree`` (the group's place), ``place`` in it and the tree's ``width``."""
    spark = leaves.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # NULL first, then by UTF-8 bytes
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # written once, so that sampling the range bounds doesn't compute the digests again
    keyed = leaves.withColumn("_group", key).checkpoint()
    rows = (
        keyed.repartitionByRange(parts, "_group", *order)
        .sortWithinPartitions("_group", *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # one row for each group and task
    runs = rows.groupBy("_part", "_group").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    so_far = lambda column, window: F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    runs = runs.withColumn("_before", so_far("_n", Window.partitionBy("_group").orderBy("_part")))
    groups = runs.groupBy("_group").agg(F.min("_part").alias("_start"), F.sum("_n").alias("width"))
    # groups lie in order over the tasks: count those that start in earlier tasks (at most one row a task)
    starts = groups.groupBy("_start").agg(F.count(F.lit(1)).alias("_groups"))
    starts = starts.select("_start", so_far("_groups", Window.orderBy("_start")).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy("_start").orderBy("_group")) - 1
    trees = groups.join(starts, "_start").select("_group", "width", (F.col("_earlier") + within).alias("tree"))
    place = F.col("_row") - F.col("_first") + F.col("_before")
    placed = rows.join(runs.join(trees, "_group"), ["_part", "_group"]).withColumn("place", place)
    return placed.drop("_part", "_row", "_group", "_first", "_n", "_before")


def _build_batch(nodes: pd.DataFrame) -> pd.DataFrame:
    """The nodes of the next levels above neighbouring nodes of one level."""
    nodes = nodes.sort_values("place")
    digests, place = list(nodes["digest"]), int(nodes["place"].iloc[0])
    tree, level, width = (int(nodes[c].iloc[0]) for c in ("tree", "level", "width"))
    made = []
    for _ in range(BATCH_LEVELS):
        if width == 1:
            break
        digests = [_digest("".join(digests[i : i + FAN_OUT])) for i in range(0, len(digests), FAN_OUT)]
        level, place, width = level + 1, place // FAN_OUT, _above(width)
        made += [(tree, level, place + i, width, digest) for i, digest in enumerate(digests)]
    return pd.DataFrame(made, columns=["tree", "level", "place", "width", "digest"])


def _build(nodes: DataFrame, width: int) -> list[DataFrame]:
    """All levels above ``nodes`` (level 0 of trees of at most ``width`` leaves)."""
    made, level = [], 0
    while width > 1:
        batches = nodes.where("width > 1").groupBy("tree", F.floor(F.col("place") / BATCH))
        made.append(batches.applyInPandas(_build_batch, NODE).checkpoint())
        for _ in range(BATCH_LEVELS):
            width, level = _above(width), level + 1
        nodes = made[-1].where(F.col("level") == level)
    return made


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> Manifest:
    """The trees over ``rows``: one for each value of ``group``, its leaves ascending by ``order``.

    ``digest`` names the column with each row's leaf digest.  NULL is a group of
    its own, before all others; rows with equal or NULL ``order`` follow their
    digests.  The columns ``tree``, ``place`` and ``width`` are replaced.
    """
    checkpoint_dir(rows.sparkSession)
    leaves = _numbered(rows.drop("tree", "place", "width"), group, [order, digest])
    level_0 = leaves.select("tree", F.lit(0).alias("level"), "place", "width", F.col(digest).alias("digest"))
    widest, last_tree = leaves.agg(F.max("width"), F.max("tree")).first()
    trees = 0 if last_tree is None else last_tree + 1
    made = [level_0, *_build(level_0, widest or 0)]
    roots = _union(made).where("width = 1")
    top_0 = roots.select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
        F.lit(trees).cast("long").alias("width"), "digest",
    ).checkpoint()
    top = _union([top_0, *_build(top_0, trees)])
    root = top.where("width = 1").select("digest").first()
    return Manifest(leaves, _union(made).unionByName(top), trees, root and root.digest)


def _missing(places: list[int], width: int) -> list[tuple[int, int]]:
    """The nodes that ``places`` lack to reach the root of a tree: ``(level, place)``, each once."""
    lacking, level, known = [], 0, sorted(set(places))
    while width > 1:
        runs, have = sorted({p // FAN_OUT for p in known}), set(known)
        for run in runs:
            lacking += [(level, p) for p in range(run * FAN_OUT, min(width, (run + 1) * FAN_OUT)) if p not in have]
        known, width, level = runs, _above(width), level + 1
    return lacking


def _expand(leaves: dict[str, list], fetched: dict[str, list], trees: int) -> tuple[list, dict, str]:
    """What a batch of leaves of one tree shares on its way to the root.

    Returns the levels to climb as ``(tree, level)``, the siblings' digests left
    and right of every node by ``(tree, level, place)``, and the tree's own root.
    """
    tree, width = leaves["tree"][0], leaves["width"][0]
    known = dict(zip(zip(fetched["node_tree"], fetched["level"], fetched["node"]), fetched["digest"]))
    known |= {(tree, 0, place): digest for place, digest in zip(leaves["place"], leaves["leaf"])}
    around, steps = {}, []
    for t, width, places in ((tree, width, set(leaves["place"])), (TOP, trees, {tree})):
        level = 0
        while width > 1:
            steps.append((t, level))
            runs = {p // FAN_OUT for p in places}
            for run in runs:
                first, end = run * FAN_OUT, min(width, (run + 1) * FAN_OUT)
                text = "".join([known[t, level, p] for p in range(first, end)])
                known[t, level + 1, run] = _digest(text)
                for p in range(first, end):
                    at = (p - first) * HEX_DIGITS
                    around[t, level, p] = text[:at], text[at + HEX_DIGITS :]
            places, width, level = runs, _above(width), level + 1
        if t != TOP:
            known[TOP, 0, tree] = known[tree, level, 0]
    return steps, around, known[TOP, 0, tree]


def check_leaves(manifest: Manifest, asked: DataFrame, claimed: str, digest: str = "leaf", proofs: bool = False) -> DataFrame:
    """Check claimed leaf digests against the manifest's root.

    ``asked`` holds any of ``manifest.leaves``, with a column ``claimed`` that is
    folded with the leaf's stored siblings up to the root (NULL never fits).  Adds ``subroot, root,
    proof_sha256`` (digest of the siblings, level by level, left to right),
    ``folded_root`` and ``verified``; with ``proofs`` also ``proof``, the
    siblings themselves.  Columns of these names are replaced.
    """
    trees, root = manifest.trees, manifest.root
    batch = F.floor(F.col("place") / BATCH).alias("_batch")
    added = ["subroot", "root", "proof_sha256", "folded_root", "verified", "proof", "_batch"]
    columns = {"tree": "tree", "place": "place", "width": "width", "leaf": digest, "claimed": claimed}
    asked = asked.select(*[c for c in asked.columns if c not in added], batch)

    def lacking(leaves: pd.DataFrame) -> pd.DataFrame:
        tree, width, at = int(leaves["tree"].iloc[0]), int(leaves["width"].iloc[0]), int(leaves["_batch"].iloc[0])
        nodes = [(tree, at, tree, *n) for n in _missing(list(leaves["place"]), width)]
        nodes += [(tree, at, TOP, *n) for n in _missing([tree], trees)]
        return pd.DataFrame(nodes, columns=["tree", "_batch", "node_tree", "level", "node"])

    def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = {name: rows.column(c).to_pylist() for name, c in columns.items()}
        steps, around, subroot = _expand(leaves, fetched.to_pydict(), trees)
        tree, made = leaves["tree"][0], []
        for place, folded in zip(leaves["place"], leaves["claimed"]):
            siblings, folded = [], folded or ""
            for t, level in steps:
                place = tree if t == TOP and level == 0 else place
                left, right = around[t, level, place]
                siblings += (left, right)
                folded, place = _digest(left + folded + right), place // FAN_OUT
            text = "".join(siblings)
            proof = [text[i : i + HEX_DIGITS] for i in range(0, len(text), HEX_DIGITS)] if proofs else None
            made.append((subroot, root, _digest(text), folded, folded == root, proof))
        types = [*[pa.string()] * 4, pa.bool_(), pa.list_(pa.string())]
        rows = rows.drop_columns("_batch")
        for name, values, kind in zip(added, zip(*made), types):
            rows = rows.append_column(name, pa.array(values, kind))
        return rows

    wanted = asked.select("tree", "_batch", "place", "width").groupBy("tree", "_batch").applyInPandas(
        lacking, "tree long, _batch long, node_tree long, level int, node long"
    )
    nodes = manifest.nodes.select(F.col("tree").alias("node_tree"), "level", F.col("place").alias("node"), "digest")
    fetched = wanted.join(nodes, ["node_tree", "level", "node"])
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema if f.name != "_batch")
    schema = f"{kept}, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, proof array<string>"
    checked = asked.groupBy("tree", "_batch").cogroup(fetched.groupBy("tree", "_batch")).applyInArrow(expand, schema)
    return checked if proofs else checked.drop("proof")
