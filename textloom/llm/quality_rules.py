"""Readable quality rules, learned from labelled documents as a decision list.

A few statistics are counted in every text.  From a labelled sample, sequential
covering learns an ordered list of rules: each is a conjunction of thresholds
that is grown, condition by condition, to cover bad documents and no good ones,
then pruned on rows it has not seen, and kept only if it stays precise there.
The documents that it covers are set aside and the next rule is learned.

The list becomes one Spark expression, ``CASE WHEN .. THEN .. WHEN ..``, so a
corpus is filtered without a model, and everyone can read why a text goes.

One statistic is itself learned: ``marked_words`` counts the words that occur
in labelled bad documents and hardly ever in good ones.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import text_or_empty, with_text_results

SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
# Fewest words of a text, and the largest share in percent of words in repeated passages.
LEAST_WORDS, MOST_REPEATED = 50, 50

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_digits long, n_punctuation long, marked_words long"
)
# What rules may ask for: the name and how it follows from the counts.
STATISTICS = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "punctuation_per_word": "n_punctuation / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "marked_words": "marked_words",
}

# Most labelled documents that rules are learned from, and most marked words.
SAMPLE, MOST_MARKED = 20_000, 1_000
# A marked word occurs in this share of the bad documents at least, which make up this share of its documents.
MARKED_SUPPORT, MARKED_PRECISION = 0.01, 0.95
# Conditions of one rule, rules of a list, and the least share of bad documents among those that a rule drops.
MOST_CONDITIONS, MOST_RULES, LEAST_PRECISION = 4, 40, 0.95
# Bytes split into words at a time.
PIECE = 1 << 20

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


class Rule(NamedTuple):
    """Drop a document that meets every condition ``(statistic, above, threshold)``.

    A condition asks for more than the threshold if ``above``, else for at most that.
    """

    conditions: tuple[tuple[str, bool, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {at:g}" for name, above, at in self.conditions)


def plain_words(data: bytes) -> set[bytes]:
    """The distinct words of a UTF-8 text, A-Z in lower case and without ASCII punctuation."""
    return set(data.lower().translate(_TO_SPACES).split())


def _pieces(data: bytes):
    """``data`` in pieces that end between words."""
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield data[start:end]
        start = end


def _repeated_words(data: bytes) -> tuple[int, int]:
    """Number of words, and of those in three-word windows that occur twice or more."""
    parts = [np.fromiter(map(hash, words), np.int64, len(words)) for words in map(bytes.split, _pieces(data))]
    words = np.concatenate(parts).view(np.uint64) if parts else np.empty(0, np.uint64)
    if len(words) < 4:
        return len(words), 0
    windows = words[:-2] * np.uint64(0x9E3779B97F4A7C15) + words[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return len(words), int(covered.sum())


def count_text(text: str, marked: frozenset[bytes] = frozenset()) -> tuple[int, ...]:
    """The counts of :data:`COUNTS` for one text; words are runs without ASCII white space."""
    data = text.encode("utf-8")
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    many = lambda some: int(by_byte[list(some)].sum())
    n_words, n_repeated = _repeated_words(data)
    lines, n_lines = set(), 0
    for line in io.BytesIO(data):
        if not line.isspace():
            lines.add(line.removesuffix(b"\n"))
            n_lines += 1
    n_marked = len(marked & plain_words(data)) if marked else 0
    word_chars = len(text) - many(SPACES)
    capitals, digits = many(range(ord("A"), ord("Z") + 1)), many(range(ord("0"), ord("9") + 1))
    asked = n_words, word_chars, many(SYMBOLS), n_lines - len(lines), n_repeated
    return *asked, n_lines, capitals, digits, many(_PUNCTUATION), n_marked


def text_counts(docs: DataFrame, marked: list[str] = (), text: str = "text") -> DataFrame:
    """``docs`` with the counts of :data:`COUNTS` for each text; NULL counts as empty.

    ``marked`` are the words behind ``marked_words``.  Columns with the names
    of counts are replaced.
    """
    words = frozenset(w.encode("utf-8") for w in marked)
    return with_text_results(docs, text, COUNTS, lambda: lambda value: count_text(value, words))


def base_failed() -> Column:
    """Whether a counted text is too short or mostly repeats itself; no rule is asked then."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def rules_expression(rules: list[Rule]) -> Column:
    """The number of the first rule (from 1) that drops a counted text, NULL if it stays."""
    first = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        met = F.lit(True)
        for name, above, at in rules[number - 1].conditions:
            value = F.expr(STATISTICS[name])
            met = met & (value > at if above else value <= at)
        first = F.when(met, number).otherwise(first)
    return first


# --------------------------------------------------------------- learning


def _between(low: float, high: float) -> float:
    """The shortest decimal in the middle half between ``low`` and ``high``."""
    middle, reach = (low + high) / 2, (high - low) / 4
    for digits in range(17):
        if abs(round(middle, digits) - middle) <= reach:
            return float(round(middle, digits))
    return float(low)


def _covered(values: np.ndarray, names: list[str], conditions) -> np.ndarray:
    met = np.ones(len(values), bool)
    for name, above, at in conditions:
        column = values[:, names.index(name)]
        met &= column > at if above else column <= at
    return met


def _grow(values: np.ndarray, bad: np.ndarray, names: list[str]) -> list[tuple[str, bool, float]]:
    """Conditions that narrow the rows to bad ones, each with the largest information gain."""
    conditions = []
    while len(conditions) < MOST_CONDITIONS and not bad.all():
        prior, best = np.log2(bad.mean()), (0.0, None)
        for j, name in enumerate(names):
            order = np.argsort(values[:, j], kind="stable")
            column = values[order, j]
            ends = np.flatnonzero(column[:-1] < column[1:])
            below, n_below = np.cumsum(bad[order])[ends], ends + 1
            for above, hits, n in ((False, below, n_below), (True, bad.sum() - below, len(bad) - n_below)):
                gain = hits * (np.log2(np.maximum(hits, 1e-9) / n) - prior)
                if len(gain) and gain.max() > best[0]:
                    at = ends[gain.argmax()]
                    best = gain.max(), (name, above, _between(column[at], column[at + 1]))
        if best[1] is None:
            break
        conditions.append(best[1])
        met = _covered(values, names, conditions[-1:])
        values, bad = values[met], bad[met]
    return conditions


def learn_rules(values: pd.DataFrame, bad: np.ndarray, seed: int = 7) -> list[Rule]:
    """An ordered list of rules that cover bad rows, by sequential covering.

    ``values`` has a column for each of :data:`STATISTICS`.  Two thirds of the
    rows grow rules, the others prune and judge them.
    """
    names, table, bad = list(values.columns), values.to_numpy(float), np.asarray(bad, bool)
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < MOST_RULES and (bad & left & growing).any():
        conditions = _grow(table[left & growing], bad[left & growing], names)
        unseen = left & ~growing
        judged = []
        for n in range(1, len(conditions) + 1):
            hit = bad[unseen][_covered(table[unseen], names, conditions[:n])]
            judged.append((hit.mean() if len(hit) else 0.0, -n))
        precision, n = max(judged, default=(0.0, 0))
        if precision < LEAST_PRECISION:
            break
        # of two conditions that point the same way, the later one is the stricter
        strictest = {(name, above): at for name, above, at in conditions[:-n]}
        rules.append(Rule(tuple((*which, at) for which, at in strictest.items())))
        left &= ~_covered(table, names, rules[-1].conditions)
    return rules


def marked_words(labelled: DataFrame, text: str = "text") -> list[str]:
    """Words that tell bad documents, from rows of ``text`` and boolean ``bad``; equal texts count once."""

    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode("utf-8") for w in plain_words(t.encode("utf-8"))])

    texts = labelled.groupBy(text_or_empty(text).alias("text")).agg(F.max("bad").alias("bad"))
    words = texts.select("bad", F.explode(F.pandas_udf(split, "array<string>")("text")).alias("word"))
    needed = F.broadcast(texts.agg((F.count_if("bad") * MARKED_SUPPORT).alias("needed")))
    found = words.groupBy("word").agg(F.count_if("bad").alias("n_bad"), F.count(F.lit(1)).alias("n"))
    found = found.crossJoin(needed).where((F.col("n_bad") >= F.greatest("needed", F.lit(5))) & (F.col("n_bad") >= MARKED_PRECISION * F.col("n")))
    return [r.word for r in found.orderBy(F.desc("n_bad"), "word").limit(MOST_MARKED).collect()]


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> tuple[list[Rule], list[str]]:
    """The rules for ``docs`` and their marked words, learned from ``labels (key, bad)``.

    At most :data:`SAMPLE` labelled documents are used, chosen by the hash of
    their key.  A key with several labels is bad if one of them says so; without
    labels, or with labels of one kind only, there are no rules.
    """
    chosen = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("bad").alias("bad"))
    chosen = chosen.where("bad is not null").orderBy(F.xxhash64(key), key).limit(SAMPLE)
    labelled = docs.select(key, "text").join(F.broadcast(chosen), key)
    marked = marked_words(labelled)
    counted = text_counts(labelled, marked).where(~base_failed())
    rows = counted.select("bad", *[F.expr(how).cast("double").alias(name) for name, how in STATISTICS.items()]).toPandas()
    # Spark returns the rows in any order
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return learn_rules(rows[list(STATISTICS)], rows["bad"].to_numpy(bool)), marked


def judge_documents(docs: DataFrame, rules: list[Rule], marked: list[str]) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the rule that drops the text, NULL if none does or
    none was asked.  All rows stay; columns of these names are replaced.
    """
    counted = text_counts(docs, marked).withColumn("base_failed", base_failed())
    rule = F.when(~F.col("base_failed"), rules_expression(rules))
    return counted.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
