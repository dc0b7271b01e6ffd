"""Incremental updates and streaming jobs equal a full recomputation."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from textloom.operators import index as ix
from textloom.plans.incremental import IndexStore
from textloom.sources import documents_from_lines

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)

# Made-up document lines, with a repeated row, a bad id and a blank line.
DOC_ROWS = [
    ("a.txt", 1, "1 alpha beta", 0),
    ("a.txt", 2, "2 beta gamma", 0),
    ("a.txt", 2, "2 beta gamma", 0),
    ("a.txt", 3, "x1 junk", 0),
    ("b.txt", 1, "1 gamma delta", 1),
    ("b.txt", 2, "", 1),
    ("c.txt", 1, "3 alpha alpha", 2),
    ("c.txt", 2, "2 delta", 2),
]


def _doc_lines(spark, rows=DOC_ROWS):
    return spark.createDataFrame(
        [(f, n, v, T0 + dt.timedelta(days=d)) for f, n, v, d in rows],
        "file_name string, line_no bigint, value string, ingested_at timestamp",
    )


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _approx_rows(df, cols):
    return [tuple(round(x, 12) if isinstance(x, float) else x for x in r) for r in _rows(df, cols)]


def test_index_update_equals_rebuild_and_replays(spark, tmp_path):
    lines = _doc_lines(spark)
    store = IndexStore(spark, str(tmp_path / "idx"))
    store.update(documents_from_lines(lines.filter("ingested_at < '2026-09-02'")), 0)
    rest = documents_from_lines(lines.filter("ingested_at >= '2026-09-02'"))
    store.update(rest, 1)
    store.update(rest, 1)  # a replayed batch replaces, never adds
    cols = ["term", "doc_id", "tf", "df", "weight"]
    assert _approx_rows(store.index(), cols) == _approx_rows(ix.tfidf(documents_from_lines(lines)), cols)


def _feed(spark, tmp_path, rows, time_col, start, chunks):
    """Append ``rows`` in ``chunks`` time slices, restarting the job after each."""
    root = tmp_path / f"s-{uuid.uuid4().hex[:8]}"
    incoming, state, ckpt = str(root / "in"), str(root / "state"), str(root / "ckpt")
    for lo, hi in chunks:
        part = rows.filter((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        start(stream, state, ckpt).awaitTermination()
    return state


DAYS = [(T0, T0 + dt.timedelta(days=1)), (T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=3))]


def _links(spark):
    # Made-up link log: a triangle closed late, a duplicate delivery, a null target.
    def h(x):
        return T0 + dt.timedelta(hours=x)

    rows = [
        (1, 10, 11, h(0), h(0)),
        (2, 11, 12, h(1), h(1)),
        (3, 12, 10, h(2), h(5)),
        (3, 12, 10, h(2), h(5)),
        (4, 12, 11, h(1), h(6)),
        (5, 11, 10, h(9), h(9)),
        (6, 10, None, h(9), h(9)),
        (7, 13, 14, h(3), h(10)),
    ]
    return spark.createDataFrame(rows, "link_id bigint, src bigint, dst bigint, created_at timestamp, ingested_at timestamp")


HOURS = [(T0, T0 + dt.timedelta(hours=5)), (T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=9)),
         (T0 + dt.timedelta(hours=9), T0 + dt.timedelta(hours=11))]
