"""Byte-pair encoding and decoding of whole texts.

A word's symbols form a doubly linked list.  All adjacent pairs that have a
merge rank wait in a priority queue; the lowest rank (leftmost on ties) is
merged next and the two new neighbour pairs are queued.  Entries whose
symbols have changed meanwhile are stale and skipped, so a word of n symbols
costs O(n log n) however the merges fall.  Decoding looks ids up in the
vocabulary and concatenates their strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from itertools import chain, islice

import regex
from pyspark.sql import DataFrame

from textloom.llm.common import with_text_results

# The characters with Unicode's White_Space property.
UNICODE_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Encoded chunks and words kept per task; a full table loses its older half.
CACHED_CHUNKS = 300_000


def remember(table: dict, key: str, value: tuple) -> None:
    """Add an entry to a table of bounded size."""
    if len(table) >= CACHED_CHUNKS:
        for old in list(islice(table, CACHED_CHUNKS // 2)):
            del table[old]
    table[key] = value


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A lower-casing tokenizer whose words end in a suffix mark.

    ``config`` is the JSON text of the tokenizer file: its vocabulary, merges,
    split pattern, word-end suffix and special tokens are used.
    """

    def __init__(self, config: str):
        spec = json.loads(config)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {
            (self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(merges)
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pieces = regex.compile(splits[0], regex.V0)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.byte_characters = byte_characters()
        self.cache: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, without a cache."""
        symbols = [self.byte_characters[b] for b in word.encode("utf-8")]
        symbols[-1] += self.suffix
        ids: list[int | None] = [self.vocab[s] for s in symbols]
        after = list(range(1, len(ids))) + [-1]
        before = list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (merge := self.merges.get((ids[left], ids[right]))):
                heapq.heappush(queue, (merge[0], left, ids[left], ids[right], merge[1]))

        for left in range(len(ids) - 1):
            offer(left, left + 1)
        while queue:
            _, left, a, b, merged = heapq.heappop(queue)
            right = after[left]
            if ids[left] != a or right < 0 or ids[right] != b:
                continue
            ids[left], ids[right] = merged, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [i for i in ids if i is not None]

    def _word(self, word: str) -> tuple[int, ...]:
        if (ids := self.words.get(word)) is None:
            remember(self.words, word, ids := tuple(self.encode_word(word)))
        return ids

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        if (ids := self.cache.get(chunk)) is None:
            ids = tuple(chain.from_iterable(map(self._word, self.pieces.findall(chunk))))
            remember(self.cache, chunk, ids)
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; no word reaches across white space."""
        ids: list[int] = []
        for part in self.special_pattern.split(text) if self.special and "<" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # one character at a time: capital sigma has no special form at a word's end
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for chunk in UNICODE_SPACES.split(lowered):
                if chunk:
                    ids += self._chunk(chunk)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, parted by a space each.

        The file names no decoder, so word-end marks and byte characters stay
        visible, as the tokenizer itself shows them.
        """
        return " ".join([self.tokens[i] for i in ids])


def encode_texts(docs: DataFrame, config: str, text: str = "text") -> DataFrame:
    """Encode and decode every text of ``docs``; a row-wise job without a shuffle.

    Adds ``ids`` and ``decoded``.  NULL and empty texts give no ids and an empty
    string; every row and every other column stays.
    """
    sent = docs.sparkSession.sparkContext.broadcast(config)

    def prepare():
        bpe = WordBpe(sent.value)

        def encode(value: str) -> tuple:
            ids = bpe.encode(value)
            return ids, bpe.decode(ids)

        return encode

    return with_text_results(docs, text, "ids array<int>, decoded string", prepare)


def token_digests(docs: DataFrame, config: str, text: str = "text") -> DataFrame:
    """Digests of each text's token ids and of its decoded text.

    Adds ``n_tokens, ids_sha256, decoded_sha256`` with the rules of
    :func:`encode_texts`; only the digests leave the Python workers.
    """
    sent = docs.sparkSession.sparkContext.broadcast(config)

    def prepare():
        bpe = WordBpe(sent.value)

        def digest(value: str) -> tuple:
            ids = bpe.encode(value)
            written = " ".join(map(str, ids)).encode()
            return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()

        return digest

    return with_text_results(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", prepare)
