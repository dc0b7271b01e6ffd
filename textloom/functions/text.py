"""Column expressions for splitting text into lines, index terms and words.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never calls back into Python.

Two tokenizers exist on purpose, with different delimiter sets:

* *terms* feed the inverted index.  Every run of non-delimiter characters is
  a term, lower-cased afterwards.
* *words* feed word co-occurrence.  Tokens must start with an ASCII letter,
  backslash is not a delimiter but vertical tab is.

Lower-casing applies the JVM's full Unicode case mapping one token at a time,
so a Greek capital sigma at the end of a token becomes the final form and
``İ`` becomes ``i`` followed by a combining dot above.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate index terms: space, tab, line feed, form feed,
# carriage return and * $ & # / " ' \ , . : ; ? ! [ ] ( ) { } < > ~ _ -
TERM_DELIMITER_CLASS = r"""[ \t\n\f\r*$&#/"'\\,.:;?!\[\](){}<>~_-]"""

# Characters that separate co-occurrence words: space, tab, line feed,
# vertical tab, form feed, carriage return and
# * $ & # / " ' , . : ; ? ! [ ] ( ) { } < > ~ _ -   (backslash is not one)
WORD_DELIMITER_CLASS = r"""[ \t\n\x0B\f\r*$&#/"',.:;?!\[\](){}<>~_-]"""

# A run of non-delimiters is one token.
TERM_PATTERN = "[^" + TERM_DELIMITER_CLASS[1:-1] + "]+"
WORD_PATTERN = "[^" + WORD_DELIMITER_CLASS[1:-1] + "]+"

# A line that consists of term delimiters only (or nothing).
ONLY_TERM_DELIMITERS = "^" + TERM_DELIMITER_CLASS + r"*\z"

# Line breaks inside a cell: CR LF, CR or LF.
LINE_BREAK = "\r\n|\r|\n"

# A word must start with an ASCII letter.
WORD_START = "^[a-zA-Z]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_terms(text: Column | str) -> Column:
    """Array of lower-cased index terms of ``text``, in order of appearance.

    A NULL text gives an empty array.
    """
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def split_words(text: Column | str) -> Column:
    """Array of lower-cased co-occurrence words of one line, in order.

    Tokens that do not start with an ASCII letter are dropped before the
    positions are assigned.
    """
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_PATTERN), 0)
    kept = F.filter(runs, lambda t: t.rlike(WORD_START))
    return F.transform(kept, lambda t: F.lower(t))


def split_lines(text: Column | str) -> Column:
    """Array of the lines of a cell, split at CR LF, CR or LF.

    A NULL cell gives an empty array.
    """
    return F.when(_col(text).isNull(), F.array().cast("array<string>")).otherwise(
        F.split(_col(text), LINE_BREAK)
    )


def only_term_delimiters(text: Column | str) -> Column:
    """True when every character of ``text`` is a term delimiter."""
    return _col(text).rlike(ONLY_TERM_DELIMITERS)
