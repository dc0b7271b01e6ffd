"""Suggested links, clean tags, corpus summaries and link sessions against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import edge_table, line_table
from textloom.operators import suggestions, tags
from textloom.plans.summaries import CorpusSummaryStore
from textloom.streaming import sessions

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
LINK_SCHEMA = "link_id bigint, src bigint, dst bigint, created_at timestamp, ingested_at timestamp"


def test_suggested_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "OUT_LINKS_PER_BLOCK", 7)
    r = random.Random(5)
    edges = [(r.randrange(60), r.randrange(60)) for _ in range(300)] + [(0, i) for i in range(50)] + [(i, 0) for i in range(9, 60)]
    edges += [(1, 1), (2, None), edges[0]]
    after = defaultdict(set)
    for a, b in edges:
        if b is not None and a != b:
            after[a].add(b)
    want = []
    for u in list(after):
        via = Counter(w for v in after[u] for w in after.get(v, ()) if w != u and w not in after[u])
        best = sorted(via.items(), key=lambda x: (-x[1], x[0]))[:10]
        want += [(u, n, w, c) for n, (w, c) in enumerate(best, 1)]
    assert sorted(map(tuple, suggestions.suggested_links(edge_table(spark, edges)).collect())) == sorted(want)
    assert suggestions.suggested_links(edge_table(spark, [])).count() == 0


def test_tags_take_their_most_common_spelling(spark):
    rows = [
        (1, ["Jazz ", "jazz", None, "  ", "Pop"]), (2, ["jazz", "POP"]), (3, ["café", "JAZZ", "cafe"]),
        (4, ["CAFÉ", "straße"]), (5, ["STRASSE", "a b", "A-B"]), (6, None), (7, []), (7, []), (2, ["jazz", "POP"]),
    ]
    sets = spark.createDataFrame(rows, "set_id bigint, items array<string>")
    got = tags.clean_sets(sets, tags.common_forms(sets))
    # equal counts go by code point: "POP" leads 2 to 1, "CAFÉ" comes before "café"
    want = [
        (1, ["jazz", "POP"]), (2, ["jazz", "POP"]), (2, ["jazz", "POP"]), (3, ["CAFÉ", "jazz", "cafe"]),
        (4, ["CAFÉ", "STRASSE"]), (5, ["STRASSE", "a b", "A-B"]), (6, []), (7, []), (7, []),
    ]
    assert sorted(map(tuple, got.collect())) == want
    assert sorted(map(tuple, tags.clean_sets(got, tags.common_forms(got)).collect())) == want


def test_summaries_grow_by_file_and_add_up(spark, tmp_path):
    r = random.Random(2)
    files = {f"f{n}": [f"{r.randrange(400)} " + " ".join(f"w{r.randrange(3000)}" for _ in range(9)) for _ in range(300)] for n in range(3)}
    files["blank"], files["f0"][:3] = ["", "--"], ["x bad id", "7", ""]
    tables = [
        line_table(spark, lines, name).withColumn("ingested_at", F.timestamp_seconds(F.lit(T0.timestamp()) + F.col("line_no") % 2 * 86400))
        for name, lines in files.items()
    ]
    store = CorpusSummaryStore(spark, str(tmp_path / "summaries"))
    assert store.report().count() == 0
    store.add(tables[0])
    for table in tables[1:]:
        tables[0] = tables[0].union(table).union(table)
    store.add(tables[0])
    want = defaultdict(lambda: [0, [], set()])
    for name, lines in files.items():
        for n, line in enumerate(lines, 1):
            if line.startswith("x"):
                continue
            doc, *terms = line.split() if line.strip("-") else [None]
            for key in (("file", name), ("day", f"2026-09-0{1 + n % 2}"), ("all", "all")):
                want[key][0] += 1
                want[key][1] += terms
                want[key][2] |= {doc} - {None}
    got = {(r.level, r.name): r for r in store.report().collect()}
    assert got.keys() == want.keys()
    for key, (lines, terms, docs) in want.items():
        row = got[key]
        assert (row.n_lines, row.n_terms) == (lines, len(terms))
        assert abs(row.terms_est - len(set(terms))) <= 0.05 * len(set(terms))
        assert abs(row.docs_est - len(docs)) <= 0.05 * len(docs)


def made_up_links():
    """Invented links, some at the very edge of the gap and of lateness."""
    r = random.Random(8)
    rows, at, minute = [], T0, dt.timedelta(minutes=1)
    for i in range(200):
        at += r.choice([minute, 29 * minute, 30 * minute, 30 * minute - dt.timedelta(microseconds=1), 400 * minute])
        delay = r.choice([0 * minute, minute, 50 * 60 * minute, 72 * 60 * minute, 72 * 60 * minute + dt.timedelta(microseconds=1)])
        rows.append((i, i % 3 % 2, None if i % 9 == 0 else 5, at, at + delay))
    return rows + rows[::7]


def test_sessions_of_a_restarted_stream_equal_brute_force(spark, tmp_path):
    rows = sorted(made_up_links(), key=lambda x: x[4])
    late = {x for x in rows if x[4] - x[3] > dt.timedelta(hours=72)}
    times = defaultdict(list)
    for _, src, _, at, _ in sorted(set(rows) - late, key=lambda x: x[3]):
        runs = times[src]
        if runs and at - runs[-1][-1] < dt.timedelta(minutes=30):
            runs[-1].append(at)
        else:
            runs.append([at])
    plain = lambda at: at.replace(tzinfo=None)
    want = sorted((src, plain(run[0]), plain(run[-1]), len(run)) for src, runs in times.items() for run in runs)
    links = spark.createDataFrame(rows, LINK_SCHEMA)
    assert sorted(map(tuple, sessions.link_sessions(links).collect())) == want

    incoming, root, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    end = rows[-1][4] + dt.timedelta(days=30)
    for part in (rows[:60], rows[60:61], rows[61:150], rows[150:], [(None, None, None, end, end)]):
        spark.createDataFrame(part, LINK_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(LINK_SCHEMA).parquet(incoming)
        for start in (sessions.start_link_session_stream, sessions.start_late_link_stream):
            start(stream, root, checkpoint).awaitTermination()
    assert sorted(map(tuple, sessions.link_session_result(spark, root).collect())) == want
    assert sessions.late_links(spark, root).count() == len(late) > 0
