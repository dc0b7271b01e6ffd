"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: the only characters that separate words here.
SPACES = "\t\n\x0b\x0c\r "
WORD = "[^\\x20\\x09-\\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text, with NULL read as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def with_text_results(
    docs: DataFrame, text: str, schema: str, prepare: Callable[[], Callable[[str], tuple]]
) -> DataFrame:
    """``docs`` with the columns of ``schema`` computed from each text.

    ``prepare`` runs once per task and returns the function of one text (never
    NULL).  Texts go to Python in Arrow batches; no other column does.  New
    columns replace old ones of the same name.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text = prepare()
        for batch in batches:
            yield pd.DataFrame([of_text(t) for t in batch], columns=names)

    # Declared nondeterministic so that a later filter doesn't make Spark compute it twice.
    results = F.pandas_udf(compute, schema).asNondeterministic()(text_or_empty(text))
    others = [F.col(c) for c in docs.columns if c not in names]
    return docs.select(*others, results.alias("_results")).select(*others, "_results.*")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def id_share(id_column: Column, parts: int) -> Column:
    """Part 0 .. parts-1 of a row, from the CRC-32 of its id in decimal.

    A row without an id is in part 0.
    """
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % parts, F.lit(0))


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a binary tokenizer file, with the rules of :func:`tokenizer_file`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, read once by the calling process.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.  The
    files are a few megabytes, so their content travels with the job and
    executors need no copy of the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
