"""Word co-occurrence: golden case, long lines and laws."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from textloom.operators.sketches import pair_total

EXPECTED = [
    ("a", "c", 0.5),
    ("a", "a", 0.25),
    ("a", "b", 0.25),
    ("b", "c", 2 / 3),
    ("b", "a", 1 / 3),
]


def _brute(lines):
    pairs = Counter()
    for ws in lines:
        for i in range(len(ws)):
            for j in range(i + 1, len(ws)):
                pairs[(ws[i], ws[j])] += 1
    return pairs


def test_pair_total_of_a_very_long_line(spark):
    words = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(70_000)), lambda i: F.lit("w")).alias("words"))
    assert pair_total(words).first().t == 70_000 * 69_999 // 2
