"""One common form for all spellings of a tag.

Spellings that differ in case or in how accents are encoded mean the same tag.
The common form is the spelling that most records use.  Only distinct spellings
are folded, which needs Unicode tables that Spark has no expression for.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_spelling(spelling: str) -> str:
    """The same string for all spellings of a tag: decomposed, case-folded, decomposed again."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", spelling).casefold())


@F.pandas_udf(StringType())
def folded(spellings: pd.Series) -> pd.Series:
    return spellings.map(fold_spelling)


def spellings(items: Column) -> Column:
    """The distinct non-empty items without leading and trailing spaces, in order."""
    trimmed = F.transform(items, lambda item: F.trim(item))
    return F.array_distinct(F.filter(trimmed, lambda item: item != ""))


def common_forms(sets: DataFrame) -> DataFrame:
    """``(spelling, form, n_sets)`` for every spelling in the arrays ``items`` of ``sets``.

    ``form`` is the tag's spelling found in the most rows, the first in code point
    order among equals; ``n_sets`` counts the rows that hold ``spelling``.
    """
    counts = sets.select(F.explode(spellings(F.col("items"))).alias("spelling")).groupBy("spelling")
    counts = counts.agg(F.count(F.lit(1)).alias("n_sets")).withColumn("tag", folded("spelling"))
    best = counts.groupBy("tag").agg(F.min(F.struct(-F.col("n_sets"), "spelling"))["spelling"].alias("form"))
    return counts.join(best, "tag").select("spelling", "form", "n_sets")


def clean_sets(sets: DataFrame, forms: DataFrame) -> DataFrame:
    """``(set_id, items)``: every row of ``sets`` with its tags in their common form, each once.

    Tags keep the order in which they first appear.  A NULL array and one without
    any tag become empty arrays.  Equal rows are cleaned together and returned as
    often as they came.
    """
    rows = sets.groupBy("set_id", spellings(F.col("items")).alias("raw")).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    found = rows.select("set_id", "raw", "copies", F.posexplode_outer("raw").alias("pos", "spelling"))
    named = found.join(forms.select("spelling", "form"), "spelling", "left")
    placed = F.array_sort(F.collect_list(F.when(F.col("form").isNotNull(), F.struct("pos", "form"))))
    cleaned = named.groupBy("set_id", "raw", "copies").agg(F.array_distinct(placed["form"]).alias("items"))
    return cleaned.select("set_id", "items", F.explode(F.sequence(F.lit(1), "copies"))).select("set_id", "items")
