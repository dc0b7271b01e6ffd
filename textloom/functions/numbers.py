"""Strict number parsing and exact threshold arithmetic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else (no spaces).
# \z is the very end; $ would also match before a final line terminator.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def parse_long(text: Column) -> Column:
    """The value of ``text`` as a signed 64-bit integer, or NULL.

    Only an optional sign followed by decimal digits is accepted; leading
    zeros are ignored and values outside the 64-bit range give NULL.
    """
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def as_fraction(threshold: float | str | Fraction) -> Fraction:
    """Exact fraction for a similarity threshold given as a decimal.

    ``0.8`` becomes 4/5 rather than the binary double nearest to it, so that
    ``|A n B| >= t |A u B|`` can be decided in integer arithmetic.
    """
    if isinstance(threshold, Fraction):
        t = threshold
    else:
        t = Fraction(str(threshold))
    if not (0 < t <= 1):
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    return t


def reaches(intersection: Column, union: Column, t: Fraction) -> Column:
    """``intersection >= t * union`` decided exactly for t = p/q."""
    return intersection * F.lit(t.denominator) >= union * F.lit(t.numerator)


def ceil_times(n: Column, t: Fraction) -> Column:
    """``ceil(t * n)`` for a non-negative integer column, exactly."""
    p, q = t.numerator, t.denominator
    if q == 1:
        return n * F.lit(p)
    x = n * F.lit(p) + F.lit(q - 1)
    # x - (x mod q) is a multiple of q, so the division is exact
    return ((x - F.pmod(x, F.lit(q))) / F.lit(q)).cast("long")
