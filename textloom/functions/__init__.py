"""Column-level building blocks shared by the operators."""

from textloom.functions.numbers import (
    as_fraction,
    ceil_times,
    parse_long,
    reaches,
)
from textloom.functions.text import (
    LINE_BREAK,
    TERM_PATTERN,
    WORD_PATTERN,
    only_term_delimiters,
    split_lines,
    split_terms,
    split_words,
)

__all__ = [
    "LINE_BREAK",
    "TERM_PATTERN",
    "WORD_PATTERN",
    "as_fraction",
    "ceil_times",
    "only_term_delimiters",
    "parse_long",
    "reaches",
    "split_lines",
    "split_terms",
    "split_words",
]
