"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at one byte,
the two are linked, and the tokens between two such places form a group.  How
often a pair of ids is linked in the whole corpus scores every link.

The scores come from an inverted index.  For each pair and block of documents it
holds bitmaps of the block's documents: plane ``j`` has those in which bit ``j``
of the pair's number of links is set.  The planes merged by OR are the pair's
documents; their popcounts, weighted by ``2^j``, its links.  Summed over the
blocks, that gives the pair's score, which travels back along the postings to
the documents.

Texts are encoded once, by stretches from one white-space run to the next:
neither tokenizer has a token that reaches over such a border, so equal
stretches are encoded and aligned only once a task.  The index is written to
the shared folder.  Blocks have a bounded number of links, so a pair found
everywhere has one short row for each block, not one long one.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.bpe import byte_characters
from textloom.llm.common import text_or_empty
from textloom.session import work_path

# The characters with Unicode's White_Space property; a carriage return ends no stretch.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BORDER = SPACES.replace("\t-\r", "\t-\x0c")
STRETCH = re.compile(f"[{SPACES}]*[^{SPACES}]+(?:\r(?:[{SPACES}]*[^{SPACES}]+|[{SPACES}]*\\Z))*|[{SPACES}]+\\Z")
MARK = "\u2581"  # stands for a space in the pieces of the second tokenizer
# A pair of ids (a, b) is the number a * B_IDS + b.
B_IDS = 1 << 20

# Links and documents of one block, and aligned stretches kept by a task.
BLOCK_LINKS, BLOCK_DOCUMENTS, KEPT_STRETCHES = 2_000_000, 1 << 16, 400_000
LONG_TEXT = 1 << 20

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
INDEX = (
    "block long, place int, id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pair long, pair_docs long, pair_links long, planes array<binary>"
)


class Alignment(NamedTuple):
    """``documents``: counts and scores of each text; ``pairs``: ``a_id, b_id, n_docs, n_links`` of the corpus."""

    documents: DataFrame
    pairs: DataFrame


class Stretches(dict):
    """Numbers for stretches of text, with their tokens aligned.

    A new stretch gets the next number at once; :meth:`align` then encodes all
    new ones together.
    """

    def __init__(self, config: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(config)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of.get(c, 0) for c in t) for t in tokens]
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode("utf-8")
            for i, p in enumerate(pieces)
        ]
        reaching = re.compile(f"[^{SPACES}{MARK}][{BORDER}{MARK}]|{MARK}[{BORDER}]")
        self.whole = any(map(reaching.search, pieces))
        self.lone_mark = self.b.piece_to_id(MARK)
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = {end: np.array([f"{i}{end}" for i in ids], object) for end in ",|;"}
        self.forget()

    def forget(self) -> None:
        """Start again without stretches."""
        self.clear()
        self.new: list[str] = []
        self.groups: list[str] = []
        self.counts = [array("q"), array("q"), array("q"), array("q")]
        self.starts, self.pairs, self.odd = array("q"), array("q"), array("b")

    def __missing__(self, stretch: str) -> int:
        self[stretch] = number = len(self)
        self.new.append(stretch)
        return number

    def split(self, text: str) -> np.ndarray:
        """The numbers of the stretches of ``text``, a space put before it."""
        text = " " + text
        if self.whole:
            return np.array([self[text]])
        if len(text) > LONG_TEXT:  # without a list of all its words
            return np.fromiter((self[m.group()] for m in STRETCH.finditer(text)), np.int64)
        found = STRETCH.findall(text)
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))

    def _b_ids(self, stretches: list[str]) -> list[list[int]]:
        """Ids of the second tokenizer, which puts a space before whatever it gets."""
        own = [s[0] == " " for s in stretches]
        encoded = self.b.encode([s[1:] if o else s for s, o in zip(stretches, own)], num_threads=1)
        # " " alone is an empty text then, for which it gives nothing
        return [ids[1:] if not o else ids or [self.lone_mark] for ids, o in zip(encoded, own)]

    def align(self) -> None:
        """Encode and align the new stretches."""
        for start in range(0, len(self.new), 20_000):
            some = self.new[start : start + 20_000]
            a = [e.ids for e in self.a.encode_batch(some, add_special_tokens=False)]
            self._add([s.encode("utf-8") for s in some], a, self._b_ids(some))
        self.new = []

    def _add(self, data: list[bytes], a: list[list[int]], b: list[list[int]]) -> None:
        """Align stretches as one long run of bytes; each of them ends where both have a token's end."""
        n, odd = len(data), np.zeros(len(data), np.int8)
        of_a, of_b = ((lambda ids, t=table: b"".join([t[i] for i in ids])) for table in (self.a_bytes, self.b_bytes))
        if not of_a(chain.from_iterable(a)) == b"".join(data) == of_b(chain.from_iterable(b)):
            for i, stretch in enumerate(data):
                if not of_a(a[i]) == stretch == of_b(b[i]):
                    odd[i], a[i], b[i] = 1, [], []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, n) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        _, last_a, last_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        n_groups = np.bincount(np.repeat(np.arange(n), n_a)[last_a], minlength=n)
        self.pairs.frombytes((a[last_a] * B_IDS + b[last_b]).tobytes())
        starts = len(self.pairs) - len(last_a) + np.cumsum(n_groups) - n_groups
        for column, values in zip((*self.counts, self.starts, self.odd), (n_a, n_b, n_groups, n_groups, starts, odd)):
            column.frombytes(values.tobytes())
        # the ids as text, group by group, first those of one tokenizer and then those of the other
        written, places = [], []
        for side, (ids, last, end) in enumerate(((a, last_a, "|"), (b, last_b, ";"))):
            ends = np.zeros(len(ids), np.int64)
            ends[last] = 1
            written.append(np.where(ends, self.written[end][ids], self.written[","][ids]))
            places.append(2 * (np.cumsum(ends) - ends) + side)
        words = np.concatenate(written)[np.argsort(np.concatenate(places), kind="stable")].tolist()
        stops = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(words[i:j])[:-1] for i, j in zip([0, *stops], stops)]


# ---------------------------------------------------------------- bitmaps


def _bitmap(places: np.ndarray, size: int) -> bytes:
    """A compressed bitmap of ``size`` bits: two bytes for each place, or all bits if that is shorter."""
    if 2 * len(places) < -(-size // 8):
        return places.astype("<u2").tobytes()
    bits = np.zeros(size, np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes()


def _places(bitmap: bytes, size: int) -> np.ndarray:
    """The places set in a compressed bitmap."""
    if len(bitmap) < -(-size // 8):
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size))


def _posting_planes(keys: np.ndarray, links: np.ndarray, size: int) -> tuple[list[int], list[list[bytes]]]:
    """Each pair's bitmaps over a block; ``keys`` are sorted ``pair * BLOCK_DOCUMENTS + place``."""
    pairs, places = keys // BLOCK_DOCUMENTS, keys % BLOCK_DOCUMENTS
    planes: dict[int, list[bytes]] = {p: [] for p in pairs[np.flatnonzero(np.diff(pairs, prepend=-1))].tolist()}
    few = -(-size // 8)
    for j in range(int(links.max(initial=0)).bit_length()):
        here = (links >> j & 1).astype(bool)
        own, at = pairs[here], places[here]
        data, starts = at.astype("<u2").tobytes(), np.flatnonzero(np.diff(own, prepend=-1))
        for pair, start, end in zip(own[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(own)]):
            below = planes[pair]
            below += [b""] * (j - len(below))
            below.append(data[2 * start : 2 * end] if 2 * (end - start) < few else _bitmap(at[start:end], size))
    return list(planes), list(planes.values())


def popcounts(planes: list[bytes], size: int) -> tuple[int, int]:
    """Documents and links of a pair in a block of ``size`` documents."""
    few = -(-size // 8)
    if len(planes) == 1 and len(planes[0]) < few:
        return len(planes[0]) // 2, len(planes[0]) // 2
    merged, links = np.zeros(size, bool), 0
    for j, plane in enumerate(planes):
        places = _places(plane, size)
        merged[places] = True
        links += len(places) << j
    return int(merged.sum()), links


# ------------------------------------------------------------------- jobs


def _index_block(known: Stretches, ids: list, texts: list[np.ndarray], block: int) -> pa.Table:
    """The index rows of one block: its documents, then its postings."""
    known.align()
    size, lengths = len(ids), [len(t) for t in texts]
    stretches = np.concatenate(texts)
    places = np.repeat(np.arange(size), lengths)
    odd = np.bincount(places, np.frombuffer(known.odd, np.int8)[stretches], size) > 0
    counts = []
    for column in known.counts:
        n = np.bincount(places, np.frombuffer(column, np.int64)[stretches], size).astype(np.int64)
        counts.append(np.where(odd, 0, n))
    digests = [
        hashlib.sha256(";".join([known.groups[s] for s in t.tolist()]).encode()).hexdigest() if len(t) and not o else ""
        for t, o in zip(texts, odd)
    ]
    of_stretch = np.frombuffer(known.counts[3], np.int64)[stretches]
    first = np.frombuffer(known.starts, np.int64)[stretches]
    at = np.arange(of_stretch.sum()) + np.repeat(first - np.cumsum(of_stretch) + of_stretch, of_stretch)
    places = np.repeat(places, of_stretch)
    keys = np.frombuffer(known.pairs, np.int64)[at] * BLOCK_DOCUMENTS + places
    keys, links = np.unique(keys[~odd[places]], return_counts=True)
    pairs, planes = _posting_planes(keys, links, size)
    counted = [popcounts(p, size) for p in planes]
    n, m = size, len(pairs)
    whole = lambda values, kind: pa.array([*values, *[None] * m], kind)
    posting = lambda values, kind: pa.array([*[None] * n, *values], kind)
    columns = [pa.array([block] * (n + m), pa.int64()), whole(range(n), pa.int32()), whole(ids, pa.string())]
    columns += [whole(c.tolist(), pa.int64()) for c in counts] + [whole(digests, pa.string())]
    columns += [posting(pairs, pa.int64()), posting([c[0] for c in counted], pa.int64())]
    columns += [posting([c[1] for c in counted], pa.int64()), posting(planes, pa.list_(pa.binary()))]
    return pa.table(columns, [field.split()[0] for field in INDEX.split(", ")])


def write_index(docs: DataFrame, config: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with both tokenizers and store documents and postings, in the columns of :data:`INDEX`."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((config, model))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Stretches(*sent.value)
        ids, texts, n, block = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                text = text.as_py()
                texts.append(known.split(text) if text else np.empty(0, np.int64))
                n += len(texts[-1])
                if n >= BLOCK_LINKS or len(ids) == BLOCK_DOCUMENTS:
                    yield from _index_block(known, ids, texts, block).to_batches()
                    ids, texts, n, block = [], [], 0, block + 1
                    if len(known) > KEPT_STRETCHES:
                        known.forget()
        if ids:
            yield from _index_block(known, ids, texts, block).to_batches()

    path = work_path(spark, "token-alignment")
    texts = docs.select(F.col(key).cast("string").alias("id"), text_or_empty(text).alias("text"))
    texts.mapInArrow(index, INDEX).write.parquet(path)
    return spark.read.parquet(path)


def _return_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of a block with the scores of their links, read off the block's postings."""
    size = documents.num_rows
    scores, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    few = -(-size // 8)
    short: dict[int, tuple[list, list, list]] = {}
    for planes, score, highest in zip(*(postings.column(c).to_pylist() for c in ("planes", "score", "highest"))):
        for j, plane in enumerate(planes):
            if len(plane) < few:
                data, of, top = short.setdefault(j, ([], [], []))
                data.append(plane)
                of.append(score)
                top.append(highest)
            else:
                places = _places(plane, size)
                scores[places] += score << j
                best[places] += highest << j
    for j, (data, of, top) in short.items():
        places, lengths = np.frombuffer(b"".join(data), "<u2"), [len(d) // 2 for d in data]
        np.add.at(scores, places, np.repeat(np.array(of, np.int64) << j, lengths))
        np.add.at(best, places, np.repeat(np.array(top, np.int64) << j, lengths))
    places = documents.column("place").to_numpy()
    kept = documents.select(["id", *COUNTS, "groups_sha256"])
    return kept.append_column("n_best", pa.array(best[places])).append_column("count_sum", pa.array(scores[places]))


def align_tokenizers(docs: DataFrame, config: str, model: bytes, key: str = "doc_id", text: str = "text") -> Alignment:
    """Align a byte-level tokenizer (``config``, JSON) with a piece tokenizer (``model``) over every text.

    ``documents`` has one row for each row of ``docs``: ``key``, the numbers of
    tokens, groups and links, ``n_best`` (links whose pair is linked most often
    among all pairs with its second id), ``count_sum`` (their pairs' corpus-wide
    links, summed) and the digest of the groups.  A NULL or empty text has no
    tokens; neither has one that a tokenizer doesn't give back byte for byte.
    """
    index = write_index(docs, config, model, key, text)
    postings = index.where("pair IS NOT NULL")
    ids = [F.floor(F.col("pair") / B_IDS).alias("a_id"), (F.col("pair") % B_IDS).alias("b_id")]
    pairs = postings.groupBy("pair").agg(F.sum("pair_docs").alias("n_docs"), F.sum("pair_links").alias("n_links"))
    pairs = pairs.select("pair", *ids, "n_docs", "n_links")
    # one row for each id of the second tokenizer
    most = F.broadcast(pairs.groupBy("b_id").agg(F.max("n_links").alias("most")))
    highest = (F.col("n_links") == F.col("most")).cast("long").alias("highest")
    scores = pairs.join(most, "b_id").select("pair", F.col("n_links").alias("score"), highest)
    scored = postings.select(F.col("block").alias("home"), "pair", "planes").join(scores, "pair").drop("pair")
    texts = index.where("pair IS NULL").select("block", "place", "id", *COUNTS, "groups_sha256")
    schema = f"id string, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, n_best long, count_sum long"
    documents = texts.groupBy("block").cogroup(scored.groupBy("home")).applyInArrow(_return_scores, schema)
    key_type = docs.schema[key].dataType
    documents = documents.select(F.col("id").cast(key_type).alias(key), *COUNTS, "n_best", "count_sum", "groups_sha256")
    return Alignment(documents, pairs.drop("pair"))
