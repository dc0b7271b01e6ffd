from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import xxhash

from tests.llm.rows import documents, prose, texts
from textloom.llm import line_dedup, paragraph_sketch, simhash
from textloom.llm.common import SPACES, UPPER, LOWER
from textloom.operators.components import connected_components

FOLD = str.maketrans(UPPER, LOWER)


def test_line_dedup_equals_brute_force(spark):
    place = lambda i: 2**63 - 1 if i is None else i
    key = lambda line: line.strip(SPACES).translate(FOLD)
    holders: dict[str, set] = {}
    for i, t in texts():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(place(i))
    want = []
    for i, t in texts():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == place(i)]
        want.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_dedup.drop_repeated_lines(documents(spark)).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in got) == sorted(want)
    assert sum(r.n_dropped for r in got) > 5 and set(got[0].asDict()) >= {"source", "lang"}
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_one_line_in_every_document(spark):
    rows = [(i, f"the same line everywhere\nline number {i} alone") for i in range(500)]
    got = line_dedup.drop_repeated_lines(documents(spark, rows)).where("n_dropped = 0").collect()
    assert [r.doc_id for r in got] == [0]


def simple_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(FOLD))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rows = texts() + [(400 + i, f"{texts()[7][1]} tail{i}") for i in range(40)]
    prints = [(i, simple_fingerprint(t or "")) for i, t in rows]
    group = {n: n for n in range(len(rows))}
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
        if all(group[group[n]] == group[n] for n in group):
            break
    least = {g: min(rows[n][0] for n in group if group[n] == g and rows[n][0] is not None) for g in {*group.values()} if any(
        rows[n][0] is not None for n in group if group[n] == g)}
    want = sorted((str(rows[n][0]), f"{prints[n][1]:016x}", str(least.get(group[n]))) for n in group)
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_masks_cover_every_radius():
    masks = simhash.covering_masks(4)
    r = np.random.default_rng(1)
    for _ in range(2000):
        flips = sum(1 << int(b) for b in r.choice(64, 4, replace=False))
        assert (masks & np.uint64(flips) == 0).any()


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 5)
    chain = [0]
    for i in range(30):
        chain.append(chain[-1] ^ (0b111 << (2 * i)))
    df = spark.createDataFrame([(x,) for x in chain], "fingerprint long")
    parts = connected_components(simhash.fingerprint_links(df, 4)).collect()
    assert {p.vertex for p in parts} == {*chain[1:]} and {p.component for p in parts} == {0}


def test_fingerprints_of_versions(spark):
    rows = sorted(((i, t or "") for i, t in dict(texts()).items()), key=lambda r: -(2**63) if r[0] is None else r[0])
    paragraphs = lambda t: {p for p in t.split("\n") if p}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    got = {r.doc_id: r for r in paragraph_sketch.fingerprint_versions(documents(spark, rows)).collect()}
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = t[: len(t) - len(t) // 4] + after[: len(t) // 4]
        assert got[i].n_chars == len(t) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(got[i].near_edited - alike(paragraphs(t), paragraphs(edited))) < 1e-12
        assert abs(got[i].near_next - alike(paragraphs(t), paragraphs(after))) < 1e-12
    assert got[30].fingerprint == got[301].fingerprint != got[40].fingerprint
    assert paragraph_sketch.fingerprint_versions(documents(spark)).count() == len(texts())
    assert paragraph_sketch.fingerprint_versions(documents(spark, [])).count() == 0


def test_an_edit_leaves_the_rest_of_a_long_line(spark):
    line = prose("en", 3000, 7).replace("\n", " ")
    without_spaces = "".join(prose("de", 3000, 8).split())
    few_words = "one two three " * 800
    rows = [(1, line), (2, prose("en", 3000, 9).replace("\n", " ")), (3, without_spaces), (4, few_words), (5, line[:9000] + "!" + line[9000:])]
    got = {r.doc_id: r for r in paragraph_sketch.fingerprint_versions(documents(spark, rows)).collect()}
    # three quarters are shared, and each version has a quarter of its own
    assert abs(got[1].near_edited - 0.6) < 0.05 and got[1].near_next < 0.05
    assert got[3].near_edited > 0.5 and got[4].near_edited > 0
    assert 0.97 < got[5].near_next < 1  # the first document follows the last
