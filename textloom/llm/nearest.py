"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is rotated at random into a larger space and only the signs of its
coordinates are kept, packed into bits, with two scalars: its length, and how
well the signs match the rotated vector.  Turned back, the signs give the vector's
direction plus a known amount of error across it.  So the inner product with any
query is estimated without bias and within bounds, and only vectors whose upper
bound reaches the k-th best lower bound are multiplied exactly.

Queries and vectors meet in blocks of bounded size, spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import checkpoint_dir

# Many bits for each dimension keep the error small; they cost nothing per query.
LEAST_BITS = 1024
# The bound holds with this many standard deviations of the estimate's error.
DEVIATIONS = 2.5
VECTOR_BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 8_000, 4_000, 256


def rotation(bits: int, dims: int, seed: int = 7) -> np.ndarray:
    """``dims`` orthonormal rows of length ``bits``, a random rotation of zero-padded vectors."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dims)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, with each one's largest component and its length in units of that.

    Dividing by the largest component first keeps vectors of any size from
    overflowing or vanishing.
    """
    largest = np.abs(vectors).max(axis=1)
    scaled = vectors / largest[:, None]
    lengths = np.linalg.norm(scaled, axis=1)
    return scaled / lengths[:, None], largest, lengths


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs and match (0 to 1) of unit vectors."""
    turned = units.astype(np.float32) @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


def decode(codes: np.ndarray, match: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coded directions, and the standard deviation of their product with a unit query."""
    dims, bits = turn.shape
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    found = (signs @ turn.T) / (match * np.sqrt(bits))[:, None]
    across = np.sqrt(np.maximum((found**2).sum(axis=1) - 1, 0))
    return found, across / np.sqrt(max(1, dims - 1))


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact products in double precision; those beyond its range are infinite with the right sign."""
    # row-wise sums: equal vectors get equal products wherever they stand
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (vectors * query).sum(axis=1)
        if len(beyond := np.flatnonzero(~np.isfinite(scores))):
            units, largest, lengths = directions(vectors[beyond])
            size = np.abs(query).max()
            scores[beyond] = (units * (query / size)).sum(axis=1) * lengths * largest * size
    return scores


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, turn: np.ndarray
) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` to each query, its own id left out."""
    units, largest, lengths = directions(vectors)
    coded, deviation = decode(*encode(units, turn), turn)
    # Only the order counts here, so lengths are taken relative to the largest vector.
    lengths = (lengths * (largest / largest.max())).astype(np.float32)
    coded, spread = coded * lengths[:, None], DEVIATIONS * deviation * lengths
    asked, sizes, _ = directions(queries)
    out = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        estimates = asked[part].astype(np.float32) @ coded.T
        for query_id, query, size, estimate in zip(query_ids[part], queries[part], sizes[part], estimates):
            lower = estimate - spread
            lower[ids == query_id] = -np.inf
            bound = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            # Where doubles overflow or vanish, products tie that the estimates tell apart.
            if not -290 < np.log10(size) + np.log10(largest.max()) < 290:
                bound = -np.inf
            near = np.flatnonzero((estimate + spread >= bound) & (ids != query_id))
            scores = inner_products(vectors[near], query)
            best = np.lexsort((ids[near], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product to every query row.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); queries are
    the rows where ``is_query`` holds, candidates all rows but the query's own.
    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller
    ``vec_id``; all candidates if there are fewer than ``k``.  Rows without an id
    and vectors that are NULL, zero or hold a NULL or non-finite component take
    no part; shorter vectors count as filled up with zeros; of rows with equal
    ids the first vector in order counts.
    """
    checkpoint_dir(vectors.sparkSession)
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    valid = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("embedding")
    )
    valid = valid.withColumn("is_query", is_query).checkpoint()
    n, dims, n_queries = valid.agg(F.count(F.lit(1)), F.max(F.size("embedding")), F.count_if("is_query")).first()
    vector_blocks, query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    dims = dims or 1
    turn = rotation(max(LEAST_BITS, -(-dims // 8) * 8), dims)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks))
    query_block = F.pmod(F.xxhash64(F.lit("query"), "vec_id"), F.lit(query_blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    candidates = valid.select("vec_id", "embedding", block.alias("block"), every(query_blocks).alias("query_block"))
    queries = valid.where("is_query").select(
        "vec_id", "embedding", every(vector_blocks).alias("block"), query_block.alias("query_block")
    )

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), dims))
        for row, vector in zip(out, column):
            row[: len(vector)] = vector
        return out

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(
            own["vec_id"].to_numpy(), matrix(own["embedding"]), asked["vec_id"].to_numpy(), matrix(asked["embedding"]), k, turn
        )

    key = ["block", "query_block"]
    found = candidates.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
