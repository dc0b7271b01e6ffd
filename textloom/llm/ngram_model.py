"""Language-model scores by deleted interpolation.

The probability of a token after another mixes maximum-likelihood estimates:

    P(w)     = m    * c(w) / N       + (1 - m)    / (V + 1)
    P(w | u) = l(u) * c(u, w) / c(u) + (1 - l(u)) * P(w)

The weight l(u) depends on how often the context u was seen, in buckets of
powers of two.  The weights are learned by expectation-maximisation on
training documents that are deleted from the counts for that purpose.

Counts cover the whole corpus.  Documents are dealt to blocks; each block
sends every distinct n-gram once, as a sorted array of hashes cut into hash
ranges, and each range sends the corpus counts back in the same order.  So a
frequent word costs no more than a rare one, no task sees the vocabulary, and
what is moved grows in line with the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import LOWER, SPACES, UPPER, text_or_empty
from textloom.session import checkpoint_dir

BLOCK_CHARS, RANGE_CHARS, CHUNK_CHARS = 12_000_000, 10_000_000, 500_000
# One training document in TUNING_SHARE is deleted from the counts while the weights are learned.
TUNING_SHARE = 10
CONTEXT_BUCKETS = 40
# Ratios of two estimates are counted in steps of 2^(1/STEPS) during the learning.
STEPS = 16
# Counts of one block fit 32 bits, those of the corpus may not; signed, as they are subtracted.
TOTAL = "<i8"
END = b" \xff\n"  # 0xFF occurs in no UTF-8 text
U = np.uint64

_random = np.random.default_rng(11)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
IS_SPACE = np.isin(np.arange(256), [*SPACES.encode()])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(29))) * U(0x9E3779B97F4A7C15)
    return x ^ (x >> U(32))


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the number of tokens of each text.

    Tokens are the words, with A-Z in lower case, and one end per text.
    """
    data = END.join([t.encode("utf-8", "replace") for t in texts]) + END
    data = np.frombuffer(data.translate(TO_LOWER), np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    first = np.zeros(len(data), np.int64)
    first[starts] = starts
    in_word = np.arange(len(data)) - np.maximum.accumulate(first)
    powers = np.cumprod(np.full(int(in_word.max()) + 1, 0x100000001B3, np.uint64))
    values = np.where(space, U(0), BYTE_VALUES[data] * powers[in_word])
    hashes = _mix(np.add.reduceat(values, starts))
    ends = np.flatnonzero(data[starts] == 0xFF)
    return hashes, np.diff(np.r_[-1, ends])


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes (odd), pair hashes (even) and tokens per text.

    The first token of a text is paired with the end before it, so an end
    also serves as the context in which texts begin.
    """
    parts, size, words, lengths = [], 0, [], []
    for i, value in enumerate(texts):
        parts.append(value)
        size += len(value)
        if size >= CHUNK_CHARS or i == len(texts) - 1:
            hashes, counts = token_hashes(parts)
            words.append(hashes)
            lengths.append(counts)
            parts, size = [], 0
    words, lengths = np.concatenate(words), np.concatenate(lengths)
    before = np.r_[words[-1:], words[:-1]]  # the last token is an end, like every token before a first one
    return words | U(1), _mix(before * U(3) + words) & ~U(1), lengths


def _packed(values: np.ndarray, dtype: str = "<u4") -> bytes:
    """Compressed numbers, written byte place by byte place: the high places are mostly zero."""
    places = values.astype(dtype).view(np.uint8).reshape(len(values), -1).T
    return zlib.compress(np.ascontiguousarray(places).tobytes(), 1)


def _unpacked(data: bytes, dtype: str = "<u4") -> np.ndarray:
    places = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(places.T).view(dtype).ravel()


def _packed_sorted(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the steps from one to the next."""
    return _packed(np.diff(hashes, prepend=U(0)), "<u8")


def _unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "<u8"), dtype=np.uint64)


def _components(docs: DataFrame, learn: Column, text: str) -> DataFrame:
    """Per document: the corpus counts of all of its tokens, and of the pairs they end."""
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    blocks, ranges = 1 + chars // BLOCK_CHARS, 1 + chars // RANGE_CHARS
    bounds = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    tuning = F.pmod(F.xxhash64(F.lit("tuning"), "doc_id"), F.lit(TUNING_SHARE)) == 0
    dealt = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"),  # pandas would turn a column with a missing id into floats
        text_or_empty(text).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        (F.coalesce(learn, F.lit(False)) & tuning).alias("tuning"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"),
    )

    def send(block: pd.DataFrame) -> pd.DataFrame:
        words, pairs, lengths = ngrams(block["text"].tolist())
        grams, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        seen = {
            name: np.bincount(place[np.tile(np.repeat(block[name].to_numpy(), lengths), 2)], minlength=len(grams))
            for name in ("learn", "tuning")
        }
        cuts = np.r_[np.searchsorted(grams, bounds), len(grams)]
        return pd.DataFrame(
            [
                (r, block["block"].iloc[0], _packed_sorted(grams[a:b]), _packed(seen["learn"][a:b]), _packed(seen["tuning"][a:b]))
                for r, (a, b) in enumerate(zip(cuts, cuts[1:]))
            ],
            columns=["range", "block", "grams", "learned", "tuned"],
        )

    def count(sent: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpacked_sorted(g) for g in sent["grams"]]
        grams, place = np.unique(np.concatenate(parts), return_inverse=True)
        totals = {
            name: np.bincount(place, np.concatenate([_unpacked(x) for x in sent[name]]), len(grams)).astype(np.int64)
            for name in ("learned", "tuned")
        }
        is_word = (grams & U(1)).astype(bool)
        cuts = np.cumsum([0, *map(len, parts)])
        rows = []
        for block, a, b in zip(sent["block"], cuts, cuts[1:]):
            own = place[a:b]
            rows.append((block, sent["range"].iloc[0], _packed(totals["learned"][own], TOTAL), _packed(totals["tuned"][own], TOTAL)))
        back = pd.DataFrame(rows, columns=["block", "range", "learned", "tuned"])
        back["types"] = int(np.count_nonzero(totals["learned"][is_word]))
        back["tokens"] = int(totals["learned"][is_word].sum())
        back["tuning_tokens"] = int(totals["tuned"][is_word].sum())
        return back

    def join(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        words, pairs, lengths = ngrams(block["text"].tolist())
        _, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        counts = counts.sort_values("range")
        learned = np.concatenate([_unpacked(x, TOTAL) for x in counts["learned"]])
        tuned = np.concatenate([_unpacked(x, TOTAL) for x in counts["tuned"]])
        tokens, types, tuning_tokens = (int(counts[c].sum()) for c in ("tokens", "types", "tuning_tokens"))
        rest = learned - tuned
        cuts = np.cumsum([0, *lengths])
        rows = []
        for doc_id, learn, tunes, a, b in zip(block["doc_id"], block["learn"], block["tuning"], cuts, cuts[1:]):
            word, pair = learned[place[a:b]], learned[place[len(words) + a : len(words) + b]]
            base = float(np.log10((word + 1) / (tokens + types + 1)).sum())
            start = place[a - 1] if a else place[len(words) - 1]
            left = (b"", b"", 0)
            if tunes:  # what remains of the counts without the tuning documents
                left = (_packed(rest[place[a:b]], TOTAL), _packed(rest[place[len(words) + a : len(words) + b]], TOTAL), int(rest[start]))
            rows.append(
                (doc_id, learn, tunes, b - a, int((word > 0).sum()), tokens, types, tuning_tokens, base)
                + (_packed(word, TOTAL), _packed(pair, TOTAL), int(learned[start]), *left)
            )
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COMPONENTS.split(", ")])

    sent = dealt.groupBy("block").applyInPandas(send, "range int, block long, grams binary, learned binary, tuned binary")
    back = sent.groupBy("range").applyInPandas(
        count, "block long, range int, learned binary, tuned binary, types long, tokens long, tuning_tokens long"
    )
    return dealt.groupBy("block").cogroup(back.groupBy("block")).applyInPandas(join, COMPONENTS)


COMPONENTS = (
    "doc_id string, learn boolean, tuning boolean, n_tokens long, n_known long, tokens long, types long, "
    "tuning_tokens long, base_score double, word binary, pair binary, start long, "
    "word_left binary, pair_left binary, start_left long"
)


def estimates(word: np.ndarray, pair: np.ndarray, start: int, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates of each token alone and after its context, and the context's bucket."""
    context = np.r_[start, word[:-1]].astype(np.int64)
    bucket = np.minimum(np.frexp(context.astype(np.float64))[1], CONTEXT_BUCKETS - 1)
    return word / max(tokens, 1), pair / np.maximum(context, 1), bucket


def learn_weight(ratios: np.ndarray, counts: np.ndarray) -> float:
    """Weight of one estimate against another, by expectation-maximisation.

    ``ratios`` holds the first estimate divided by the second for kinds of
    held-out tokens, ``counts`` the number of tokens of each kind.
    """
    weight = 0.5
    for _ in range(100 if counts.sum() else 0):
        weight = float((counts * weight * ratios / (weight * ratios + 1 - weight)).sum() / counts.sum())
    return min(max(weight, 0.0), 0.999)


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """The log10 probability of every text under a model learned from the rows where ``learn`` holds.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score,
    score``, one row per input row.  ``base_score`` is that of single tokens
    with one added to each count.  NULL and empty texts are one end; repeated
    rows count as often as they stand; if nothing can be learned, every token
    has probability 1 / (V + 1) with V = 0.
    """
    checkpoint_dir(docs.sparkSession)
    parts = _components(docs, learn, text).checkpoint()

    def ratio_counts(single: float | None):
        """Count held-out tokens by context bucket and by the ratio of the two estimates to be mixed."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                kinds = []
                for row in batch.itertuples(index=False):
                    alone, after, bucket = estimates(
                        _unpacked(row.word_left, TOTAL),
                        _unpacked(row.pair_left, TOTAL),
                        row.start_left,
                        row.tokens - row.tuning_tokens,
                    )
                    flat = 1 / (row.types + 1)
                    ratio = alone / flat if single is None else after / (single * alone + (1 - single) * flat)
                    step = np.where(ratio > 0, np.rint(STEPS * np.log2(np.maximum(ratio, 2.0**-60))), -(2**20))
                    kinds.append((bucket * (single is not None)) * 2**22 + step.astype(np.int64) + 2**21)
                kind, n = np.unique(np.concatenate(kinds or [np.empty(0, np.int64)]), return_counts=True)
                yield pd.DataFrame({"bucket": kind >> 22, "step": (kind & (2**22 - 1)) - 2**21, "n": n})

        columns = ["word_left", "pair_left", "start_left", "tokens", "tuning_tokens", "types"]
        counted = parts.where("tuning").select(*columns).mapInPandas(count, "bucket long, step long, n long")
        found = counted.groupBy("bucket", "step").agg(F.sum("n").alias("n")).orderBy("bucket", "step").toPandas()
        found["ratio"] = np.where(found["step"] == -(2**20), 0, np.exp2(found["step"].clip(-1000) / STEPS))
        return found

    found = ratio_counts(None)
    single = learn_weight(found["ratio"].to_numpy(float), found["n"].to_numpy(float))
    weights = np.zeros(CONTEXT_BUCKETS)
    for bucket, kinds in ratio_counts(single).groupby("bucket"):
        if bucket > 0:
            weights[int(bucket)] = learn_weight(kinds["ratio"].to_numpy(float), kinds["n"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = []
            for row in batch.itertuples(index=False):
                alone, after, bucket = estimates(_unpacked(row.word, TOTAL), _unpacked(row.pair, TOTAL), row.start, row.tokens)
                mixed = single * alone + (1 - single) / (row.types + 1)
                scores.append(float(np.log10(weights[bucket] * after + (1 - weights[bucket]) * mixed).sum()))
            kept = batch[["doc_id", "learn", "n_tokens", "n_known", "tokens", "base_score"]]
            yield kept.rename(columns={"tokens": "train_tokens"}).assign(score=scores)

    columns = ["doc_id", "learn", "n_tokens", "n_known", "tokens", "base_score", "word", "pair", "start", "types"]
    return parts.select(*columns).mapInPandas(
        score, "doc_id string, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
