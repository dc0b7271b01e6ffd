"""Exact token counts at every prefix of a text.

For byte-pair encoding, the encoding of a word's prefix is the encoding of a
shorter prefix plus one last token.  That token is the only one that ends the
prefix and stays apart from the token before it, so a table over the prefixes
of a word gives all their counts in one pass:

    count[i] = count[i - len(token)] + 1

Two tokens stay apart if no merge across their border would come first.
Questions such as "how many tokens has this text", "is it over the limit" and
"how much of it fits into the budget" are then answered without encoding
again.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import regex
from pyspark.sql import DataFrame

from textloom.llm.bpe import byte_characters
from textloom.llm.common import with_text_results

# How a byte-level vocabulary cuts text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACE_RUN = regex.compile(r"\p{White_Space}+")
SPACE_BEFORE_SPACE = regex.compile(r" (?:\p{White_Space}|$)")
CACHED_CHUNKS = 300_000
# Words share the table entries of equal beginnings up to this length.
SHARED_BYTES = 24


class PrefixCounter:
    """Counts tokens of a byte-level tokenizer given as its file's JSON text."""

    def __init__(self, config: str):
        spec = json.loads(config)
        model = spec["model"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.vocab = {raw(t): i for t, i in model["vocab"].items() if all(c in byte_of for c in t)}
        self.longest = max(map(len, self.vocab))
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (self.vocab[raw(t)] for t in (merge if isinstance(merge, list) else merge.split(" ")))
            token = self.vocab[raw("".join(merge) if isinstance(merge, list) else merge.replace(" ", ""))]
            self.rank[left, right] = rank
            self.made_of.setdefault(token, (rank, left, right))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.apart: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self.prefixes: dict[bytes, tuple[int, int]] = {}
        self.cache: dict[str, int] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one side of a token while it is merged together.

        Each comes with the rank of the merge that absorbs it.
        """
        if (edge := self.edges[side].get(token)) is None:
            edge, until, symbol = [], math.inf, token
            while True:
                edge.append((symbol, until))
                if symbol not in self.made_of:
                    break
                until, symbol = self.made_of[symbol][0], self.made_of[symbol][1 + side]
            self.edges[side][token] = edge
        return edge

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens, written together, are encoded as these two again."""
        if (apart := self.apart.get((left, right))) is None:
            apart = not any(
                (rank := self.rank.get((a, b), math.inf)) < a_until and rank <= b_until and rank < math.inf
                for a, a_until in self._edge(left, 1)
                for b, b_until in self._edge(right, 0)
            )
            if len(self.apart) >= 4 * CACHED_CHUNKS:
                self.apart.clear()
            self.apart[left, right] = apart
        return apart

    def _last_token(self, piece: bytes, end: int, last: list[int], count: list[int]) -> tuple[int, int]:
        """The token that ends ``piece[:end]``, and that prefix's count, from those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.vocab.get(piece[start:end])
            if token is not None and (start == 0 or self.stay_apart(last[start], token)):
                return token, count[start] + 1
        raise ValueError(f"the vocabulary lacks a byte of {piece!r}")

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token counts of all prefixes of one piece, by length in bytes."""
        last, count, known = [-1], [0], self.prefixes
        for end in range(1, len(piece) + 1):
            if end > SHARED_BYTES:
                token, n = self._last_token(piece, end, last, count)
            elif (found := known.get(prefix := piece[:end])) is not None:
                token, n = found
            else:
                token, n = known[prefix] = self._last_token(piece, end, last, count)
            last.append(token)
            count.append(n)
        if len(known) > 2 * CACHED_CHUNKS:
            known.clear()
        return count

    def _chunk(self, chunk: str) -> int:
        n = sum(self.piece_counts(p.encode("utf-8"))[-1] for p in PIECES.findall(chunk))
        if len(self.cache) >= CACHED_CHUNKS:
            self.cache.clear()
        self.cache[chunk] = n
        return n

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        total, known = 0, self.cache
        for part in self.special_pattern.split(text) if self.special and "<" in text else (text,):
            if part in self.special:
                total += 1
            elif SPACE_BEFORE_SPACE.search(part):
                for piece in PIECES.findall(part):
                    total += known[piece] if piece in known else self._chunk(piece)
            elif part:
                # a single space always starts a piece, so the stretches between spaces are independent
                first, *rest = part.split(" ")
                total += self._chunk(first) if first else 0
                for word in rest:
                    chunk = " " + word
                    total += known[chunk] if chunk in known else self._chunk(chunk)
        return total

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token counts of ``text[:i]`` for i = 0 .. len(text).

        A special token counts from its last character on; before that its
        beginning is ordinary text.
        """
        counts, total = [0], 0
        for part in self.special_pattern.split(text):
            start = len(counts) - 1
            for piece in PIECES.finditer(part):
                by_byte = self.piece_counts(piece.group().encode("utf-8"))
                at = 0
                for i, c in enumerate(piece.group(), 1):
                    at += len(c.encode("utf-8"))
                    if piece.group()[0] == "'" and i < len(piece.group()):  # cut short, it is no contraction
                        counts.append(total + self.count(piece.group()[:i]))
                    else:
                        counts.append(total + by_byte[at])
                total += by_byte[-1]
            for run in SPACE_RUN.finditer(part):  # a cut inside white space leaves one piece up to there
                by_byte = self.piece_counts(run.group().encode("utf-8"))
                at = 0
                for i, c in enumerate(run.group(), 1):
                    at += len(c.encode("utf-8"))
                    counts[start + run.start() + i] = counts[start + run.start()] + by_byte[at]
            if part in self.special:
                counts[-1] = total = counts[start] + 1
        return np.array(counts, np.int32)


def token_counts(docs: DataFrame, config: str, limit: int, text: str = "text") -> DataFrame:
    """Token count of every text and how it stands to a limit.

    Adds ``n_bytes, n_tokens, over_limit`` to every row, without a shuffle.
    NULL and empty texts have 0 bytes and 0 tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(config)

    def prepare():
        counter = PrefixCounter(sent.value)

        def count(value: str) -> tuple:
            n = counter.count(value)
            return len(value.encode("utf-8")), n, n > limit

        return count

    return with_text_results(docs, text, "n_bytes long, n_tokens long, over_limit boolean", prepare)


def truncate_to_budget(docs: DataFrame, config: str, budget: int, text: str = "text") -> DataFrame:
    """The longest prefix of every text that has at most ``budget`` tokens.

    Adds ``fitting_text`` and ``fitting_tokens``; a NULL text becomes empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(config)

    def prepare():
        counter = PrefixCounter(sent.value)

        def cut(value: str) -> tuple:
            counts = counter.prefix_counts(value)
            end = int(np.flatnonzero(counts <= budget)[-1])
            return value[:end], int(counts[end])

        return cut

    return with_text_results(docs, text, "fitting_text string, fitting_tokens long", prepare)
