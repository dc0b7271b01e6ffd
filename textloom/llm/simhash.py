"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A text's fingerprint has one bit per bit position of its shingles' hashes,
set where more than half of the hashes have it set.  Near-duplicates have
fingerprints that differ in few bits.

To find all of those, every bit position gets a random label of r+1 bits, and
each of the 2^(r+1)-1 non-zero labels v makes one table, whose mask holds the
positions with an odd overlap between their label and v.  Any r differing
positions leave at least one v with an even overlap to all of their labels,
so two fingerprints within radius r agree on some whole mask: no pair is
missed, and a chance match needs about half of all bits to agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import LOWER, UPPER, with_text_results
from textloom.operators.components import connected_components
from textloom.session import checkpoint_dir

SEED = 42
TO_LOWER = str.maketrans(UPPER, LOWER)
ASCII_SPACES = str.maketrans({c: " " for c in "\t\n\x0b\x0c\r"})
# Fingerprints compared with each other in one task; larger buckets are split into blocks.
BLOCK = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's shingles of ``shingle`` words; 0 without words."""
    words = [w for w in text.translate(ASCII_SPACES).split(" ") if w]
    if not words:
        return 0
    data = " ".join(words).encode("utf-8")
    if data.isascii():
        data = data.lower()
    else:
        data = " ".join(words).translate(TO_LOWER).encode("utf-8")
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(data)]
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(starts[:n], ends[min(shingle, len(words)) - 1 :])), np.uint64, n
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > n, bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int, seed: int = SEED) -> np.ndarray:
    """The 2^(radius+1)-1 masks of 64 bits that cover every ``radius`` bits."""
    labels = np.random.default_rng(seed).integers(0, 2 ** (radius + 1), 64)
    masks = []
    for v in range(1, 2 ** (radius + 1)):
        masks.append(sum(1 << i for i, label in enumerate(labels) if bin(int(label) & v).count("1") % 2))
    return np.array(masks, np.uint64)


def spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``radius`` bits, one per member at most.

    A search from each unvisited member takes in all unvisited ones within the
    radius, so a dense group costs about one pass over it, and a group of n
    gives n-1 links instead of n^2.
    """
    links, rest = [], members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            found = rest[near]
            if len(found):
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
                rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has one distinct ``fingerprint`` (long) per row.  Not every
    close pair becomes a link, but each is joined by a path of links.
    """
    spark = fingerprints.sparkSession
    masks = F.array(*[F.lit(int(m)) for m in covering_masks(radius).astype(np.int64)])
    rows = fingerprints.select("fingerprint", F.posexplode(masks).alias("mask_no", "mask")).select(
        "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked"), "fingerprint"
    )
    key = ["mask_no", "masked"]
    # Buckets above BLOCK members are cut into blocks, and every two blocks meet in one task.
    large = rows.groupBy(*key).count().where(F.col("count") > BLOCK)
    large = large.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).checkpoint()
    if large.isEmpty():
        rows = rows.withColumn("pair", F.lit(0).cast("long"))
    else:
        block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        others = F.sequence(F.lit(0), F.col("blocks") - 1)
        meets = F.transform(others, lambda o: F.least(o, block) * F.lit(1 << 31).cast("long") + F.greatest(o, block))
        rows = rows.join(large.drop("count"), key, "left").withColumn(
            "pair", F.explode(F.coalesce(meets, F.array(F.lit(0).cast("long"))))
        ).drop("blocks")
    key = [*key, "pair"]

    def within_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple | None = None
        members: list[np.ndarray] = []

        def links_of(parts: list[np.ndarray]) -> list[tuple[int, int]]:
            bucket = np.concatenate(parts)
            return spanning_links(bucket, radius) if len(bucket) > 1 else []

        for batch in batches:
            if batch.empty:
                continue
            keys, prints = batch[key].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(keys)]
            links: list[tuple[int, int]] = []
            if held is not None and held != tuple(keys[0]):
                links += links_of(members)
                members = []
            # most buckets have one member; only the others, and the ends of the batch, need a look
            for i in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(keys))):
                members.append(prints[starts[i] : ends[i]])
                if ends[i] < len(keys):
                    links += links_of(members)
                    members = []
            held = tuple(keys[-1])
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])
        if members:
            yield pd.DataFrame(np.array(links_of(members), np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, *key).sortWithinPartitions(*key).mapInPandas(within_buckets, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text
    with fewer words than ``shingle`` is one shingle; one without words (NULL or
    empty, too) has the fingerprint 0 and is linked like any other.  Documents
    whose fingerprints differ in at most ``radius`` bits are linked.  Returns
    ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` linked to the row directly or through others (NULL if none of
    them has an id); one row per input row.
    """
    checkpoint_dir(docs.sparkSession)

    signed = lambda value: (int(np.array(fingerprint(value, shingle), np.uint64).view(np.int64)),)
    marked = with_text_results(docs.select("doc_id", text), text, "fingerprint long", lambda: signed)
    marked = marked.select("doc_id", "fingerprint").checkpoint()
    # Copies share a fingerprint: one row stands for them while links are sought.
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(fingerprint_links(firsts.select("fingerprint"), radius)).checkpoint()
    group = F.coalesce("component", "fingerprint")
    members = firsts.join(parts.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
    members = members.select("fingerprint", "first_id", group.alias("component"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
