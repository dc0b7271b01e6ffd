"""Quality grades by ordinal cumulative-link regression.

Graded ratings 0 .. K are ordered, but their distances are unknown.  One
weight per hashed feature gives a document a position f on a line, and K
ordered thresholds cut that line into grades:

    P(grade > k) = sigmoid(f - threshold[k])

All grades share the weights.  The expected grade ranks documents, and the
probability of reaching the top grade selects them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.common import text_or_empty, with_text_results

FEATURES = 1 << 18
WORDS = re.compile(r"\w+|[^\w\s]+")
STEPS = 150


def features(text: str) -> np.ndarray:
    """Hashed features of a text, each at most once.

    The words in lower case and runs of other signs, and ten steps each for
    how much of the text is upper case, signs, or words said before.
    """
    words = WORDS.findall(text)
    if not words:
        return np.array([crc32(b"no words") % FEATURES], np.int32)
    lowered = {*map(str.lower, words)}
    letters = max(1, sum(map(len, words)))
    upper = sum(map(len, filter(str.isupper, words))) / letters
    signs = sum(1 for w in words if not (w[0].isalnum() or w[0] == "_")) / len(words)
    again = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    shape = [f"upper {int(10 * upper)}", f"signs {int(10 * signs)}", f"again {int(10 * again)}"]
    return np.unique([crc32(w.encode("utf-8", "replace")) % FEATURES for w in (*lowered, *shape)]).astype(np.int32)


@dataclass
class GradeModel:
    """Feature weights and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """P(grade > k) for every threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(), -50, 50)))


def evidence(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """How far each feature alone shifts the odds of a grade border, as a logarithm."""
    strongest = np.zeros(FEATURES)
    for k in range(int(grades.max())):
        above = grades > k
        high = (np.bincount(columns, above[rows], FEATURES) + 1) / (above.sum() + 2)
        low = (np.bincount(columns, ~above[rows], FEATURES) + 1) / ((~above).sum() + 2)
        strongest = np.maximum(strongest, np.abs(np.log(high / low)))
    return strongest


def fit_grades(found: list[np.ndarray], grades: np.ndarray, l2: float = 1e-3, least_rows: int = 5) -> GradeModel:
    """Fit by full-batch gradient ascent with momentum.

    A feature's value is its :func:`evidence`, so that a rare word that marks a
    grade weighs more than many words that happen to go with one.  Features of
    fewer than ``least_rows`` rows keep the weight 0.
    """
    top = int(grades.max(initial=1)) or 1
    if not len(found):
        return GradeModel(np.zeros(FEATURES), np.zeros(top))
    rows = np.repeat(np.arange(len(found)), [*map(len, found)])
    columns = np.concatenate(found)
    common = np.bincount(columns, minlength=FEATURES)[columns] >= least_rows
    rows, columns = rows[common], columns[common]
    value = evidence(rows, columns, grades)
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    thresholds, weights, momentum = np.log((1 - above) / above), np.zeros(FEATURES), np.zeros(FEATURES)
    steepest, steepest_t = 1e-8, np.full(top, 1e-8)
    for _ in range(STEPS):
        f = np.bincount(rows, (value * weights)[columns], len(found))
        # P(grade >= k) for k = 0 .. top+1; a row's grade has the probability low - high
        tail = 1 / (1 + np.exp(np.clip(thresholds - f[:, None], -50, 50)))
        tail = np.c_[np.ones(len(f)), tail, np.zeros(len(f))]
        low, high = tail[np.arange(len(f)), grades], tail[np.arange(len(f)), grades + 1]
        share = np.maximum(low - high, 1e-12)
        by_row = 1 - low - high
        gradient = value * np.bincount(columns, by_row[rows], FEATURES) / len(f) - l2 * weights
        upper = [np.where(grades == k, high * (1 - high) / share, 0).mean() for k in range(top)]
        lower = [np.where(grades == k + 1, low * (1 - low) / share, 0).mean() for k in range(top)]
        gradient_t = np.array(upper) - np.array(lower)
        steepest += (gradient**2).max()
        steepest_t += gradient_t**2
        momentum = 0.9 * momentum + gradient
        weights += 0.1 * momentum / np.sqrt(steepest)
        thresholds = np.sort(thresholds + 0.1 * gradient_t / np.sqrt(steepest_t))
    return GradeModel(value * weights, thresholds)


def learn_grades(rated: DataFrame, docs: DataFrame, training_rows: int = 20_000, text: str = "text") -> GradeModel:
    """Learn from about ``training_rows`` of the ratings ``doc_id, grade`` and the texts of ``docs``.

    The sample is drawn by a hash of ``doc_id`` before the texts are joined,
    and only the hashed features of its rows reach the fitting process.
    Ratings without a grade or without a document are left out.
    """
    rated = rated.where(F.col("grade").isNotNull())
    share = min(1.0, training_rows / max(1, rated.count()))
    drawn = F.pmod(F.xxhash64(F.lit("grades"), "doc_id"), F.lit(1_000_000)) / 1_000_000 < share

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "found": [features(t).tobytes() for t in batch["text"]]})

    chosen = rated.where(drawn).join(docs.where(drawn).select("doc_id", text_or_empty(text).alias("text")), "doc_id")
    chosen = chosen.select(F.col("grade").cast("int"), "text")
    rows = chosen.mapInPandas(extract, "grade int, found binary").collect()
    rows.sort()
    return fit_grades([np.frombuffer(r["found"], np.int32) for r in rows], np.array([r["grade"] for r in rows], int))


def grade_documents(docs: DataFrame, model: GradeModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Expected grade and probability of the top grade for every text.

    Adds ``expected_grade, top_probability, selected`` to every row;
    ``selected`` is set from a top probability of ``least`` on.  NULL and empty
    texts are graded by their having no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def prepare():
        model = GradeModel(*sent.value)

        def grade(value: str) -> tuple:
            tails = model.tails(features(value))
            return float(tails.sum()), float(tails[-1]), bool(tails[-1] >= least)

        return grade

    return with_text_results(docs, text, "expected_grade double, top_probability double, selected boolean", prepare)
