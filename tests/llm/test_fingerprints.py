"""Likeness columns follow from the returned fingerprints alone."""

from __future__ import annotations

import struct

import xxhash

from tests.llm.rows import documents, prose
from textloom.llm import paragraph_sketch as ps


def _cells(fingerprint):
    numbers = lambda cell: [int(x) for x in cell.split(":")] if ":" in cell else [0, 0, 0]
    return [[numbers(cell) for cell in section.split(" ")] for section in fingerprint.split(";")]


def _check(digest):
    return struct.unpack("<q", xxhash.xxh64(struct.pack("<q", digest), seed=42).digest()[::-1])[0]


def _likeness(left, right):
    """Shared paragraphs of two fingerprints as a part of all; None where their tables cannot be compared."""
    left, right = _cells(left), _cells(right)
    if len(left) != len(right):
        return None
    size = lambda sections: sum(cell[0] for cells in sections for cell in cells) // 3
    only = {1: 0, -1: 0}
    for a, b in zip(left, right):
        cells = [[x[0] - y[0], x[1] ^ y[1], x[2] ^ y[2]] for x, y in zip(a, b)]
        while single := next((c for c in cells if abs(c[0]) == 1 and _check(c[1]) == c[2]), None):
            n, digest, check = single
            only[n] += 1
            for third, start in enumerate(ps.CELL_FIELDS):
                cell = cells[third * ps.WIDTH + (digest >> start) % ps.WIDTH]
                cell[:] = [cell[0] - n, cell[1] ^ digest, cell[2] ^ check]
        if any(any(c) for c in cells):
            return None
    union = size(left) + only[-1]
    return (size(left) - only[1]) / union if union else 1.0


def test_likeness_follows_from_the_fingerprints(spark):
    lines = [f"{i}: {prose('en', 12, i)}".replace("\n", " ") for i in range(400)]
    rows = [(i, "\n".join(lines[i * 5 : i * 5 + 2 + i * 3])) for i in range(40)] + [(40, None), (41, ""), (42, "a\na\n\na")]
    got = sorted(ps.fingerprint_versions(documents(spark, rows)).collect(), key=lambda r: r.doc_id)
    compared = 0
    for row, after in zip(got, got[1:] + got[:1]):
        for near, other in ((row.near_edited, row.edited_fingerprint), (row.near_next, after.fingerprint)):
            found = _likeness(row.fingerprint, other)
            if found is not None:
                assert abs(found - near) < 1e-12
                compared += 1
    assert compared > len(got)
