"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "doc_lines", "text_lines", "edge_lines", "links", "tag_sets", "lookups", "documents", "lineitem",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in r)

    return sorted(rows, key=key)


def same_value(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, columns: list[str]) -> str | None:
    """None when both frames hold the same rows; else a short description."""
    a, b = rows_of(spark_pdf, columns), rows_of(sql_pdf, columns)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(same_value(p, q) for p, q in zip(x, y)):
            return f"row {i}: {x!r} != {y!r}"
    return None
