"""Small document tables, all invented for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, keep string"
SYLLABLES = {"en": ["the", "ing", "wh", "er", "on"], "de": ["sch", "ung", "ei", "ü", "ich"]}


def prose(lang: str, words: int, seed: int) -> str:
    """Invented words of one language in lines of eight."""
    r = random.Random(f"{lang}{seed}")
    made = ["".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 8]) for i in range(0, words, 8))


def texts() -> list[tuple[int | None, str | None]]:
    rows: list[tuple[int | None, str | None]] = [(10 * i, prose("en" if i % 2 else "de", 40 + i, i)) for i in range(30)]
    rows += [(301, rows[3][1]), (302, rows[3][1]), (303, rows[4][1] + "\nA Shared closing line.")]
    rows += [(304, " a shared CLOSING line.\t\nshort\nshort"), (305, None), (306, ""), (307, "   \n\t"), (308, "12 !! 34")]
    rows += [(309, prose("en", 6000, 99)), (302, rows[3][1]), (None, "no id at all in this row"), (2**60 + 1, "x <|endoftext|> y  ÉΣ\n")]
    return rows


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """``rows`` of ``(doc_id, text)`` with the other columns of documents and two with clashing names."""
    rows = texts() if rows is None else rows
    full = [
        (i, t, None if i is None else ("en" if i // 10 % 2 else "de"), None if n % 7 == 0 else f"s{n % 3}", 0, "x", "y")
        for n, (i, t) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)
