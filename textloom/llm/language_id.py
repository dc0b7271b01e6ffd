"""Language identification for texts that may mix languages.

A language is a distribution over hashed letter trigrams.  A document is
taken as a mixture of languages: expectation-maximisation estimates the share
of each one from the document's trigrams.  Sets of languages compete by
likelihood less a penalty per language, so a foreign quotation adds a second
language only where it explains the text better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import text_or_empty, with_text_results

BUCKETS = 1 << 16
UNDETERMINED = "und"
# Each letter lies in three trigrams, so their log-likelihoods count a third each.
EVIDENCE = 1 / 3
ROUNDS = 12
FIT_TASKS = 8


def letters_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Buckets of the letter trigrams of a text in lower case; empty if it has no letter.

    Whatever stands between two words counts as one gap.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(is_letter[points], points, 0).astype(np.uint64)
    points = np.r_[np.uint64(0), points, np.uint64(0)]
    points = points[(points != 0) | np.r_[True, points[:-1] != 0]]
    if len(points) < 3:
        return np.empty(0, np.int64)
    mixed = (points[:-2] << np.uint64(42)) ^ (points[1:-1] << np.uint64(21)) ^ points[2:]
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)


@dataclass
class LanguageProfiles:
    """Learned languages in code point order, and the trigram distribution of each."""

    languages: list[str]
    probabilities: np.ndarray


def fit_profiles(labelled: DataFrame, docs_per_language: int = 5000, text: str = "text") -> LanguageProfiles:
    """Learn a profile for every non-NULL ``lang`` of ``labelled``.

    A language with more rows than ``docs_per_language`` is learned from about
    that many of them, chosen by a hash of ``doc_id``; what reaches one process
    is a table of 2^16 counts per language and task.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return LanguageProfiles([], np.empty((0, BUCKETS), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, docs_per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit("profile"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(draw < shares[F.col("lang")]).select("lang", text_or_empty(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_letter, counts = letters_table(), {}
        for batch in batches:
            for lang, value in zip(batch["lang"], batch["text"]):
                found = np.bincount(trigrams(value, is_letter), minlength=BUCKETS)
                counts[lang] = counts.get(lang, 0) + found
        yield pd.DataFrame({"lang": [*counts], "counts": [c.astype(np.int64).tobytes() for c in counts.values()]})

    counts = {lang: np.zeros(BUCKETS) for lang in sorted(rows)}
    for row in chosen.repartition(FIT_TASKS).mapInPandas(count, "lang string, counts binary").collect():
        counts[row["lang"]] += np.frombuffer(row["counts"], np.int64)
    table = np.array([*counts.values()]) + 0.1
    return LanguageProfiles([*counts], (table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows) and the log-likelihood, by expectation-maximisation."""
    shares, total = np.full(len(likelihoods), 1 / len(likelihoods)), counts.sum()
    for _ in range(ROUNDS if len(likelihoods) > 1 else 0):
        shares = shares * (likelihoods @ (counts / (shares @ likelihoods))) / total
    return shares, float(counts @ np.log(np.maximum(shares @ likelihoods, 1e-300)))


def language_shares(grams: np.ndarray, probabilities: np.ndarray) -> dict[int, float]:
    """The languages of a document by index, with their shares.

    All languages are mixed first; then the sets of the one, two, ... largest
    shares compete, and the first that gains nothing over its penalty ends it.
    """
    buckets, counts = np.unique(grams, return_counts=True)
    likelihoods = probabilities[:, buckets].astype(np.float64)
    order = np.argsort(-mixture(likelihoods, counts)[0], kind="stable")
    penalty = np.log(len(grams) + 1)
    best, best_value = {}, -np.inf
    for size in range(1, len(order) + 1):
        chosen = order[:size]
        shares, fit = mixture(likelihoods[chosen], counts)
        if (value := EVIDENCE * fit - penalty * size) <= best_value:
            break
        best, best_value = dict(zip(chosen.tolist(), shares.tolist())), value
    return best


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """The main language of every text, its share, and all languages found.

    Adds ``lang_pred, score, languages`` to every row, judged by the whole text
    alone.  A text that is NULL, empty or without a letter gives ``und`` with
    score 0 and no languages, and so does every text if no language was
    learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast((profiles.languages, profiles.probabilities))

    def prepare():
        is_letter, (languages, table) = letters_table(), sent.value

        def identify(value: str) -> tuple:
            grams = trigrams(value, is_letter)
            shares = language_shares(grams, table) if len(grams) and languages else {}
            named = {languages[i]: share for i, share in shares.items()}
            main = max(named, key=named.get, default=UNDETERMINED)
            return main, min(1.0, named.get(main, 0.0)), named

        return identify

    return with_text_results(docs, text, "lang_pred string, score double, languages map<string,double>", prepare)
