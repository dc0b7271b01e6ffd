"""Tokenizers, strict parsing and the line readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import line_table
from textloom.functions import parse_long, split_lines, split_terms, split_words
from textloom.sources import (
    document_quarantine,
    documents_from_lines,
    edge_quarantine,
    edges_from_lines,
    read_documents,
    read_edges,
    read_index,
    read_lines,
    read_numbered_lines,
    write_index,
)

MIXED = "Don't a\\b 3rd x2 élan café a@b C++ foo_bar"


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr.alias("r")).first().r


def test_terms_and_words_differ(spark):
    assert _one(spark, split_terms("v"), MIXED) == [
        "don", "t", "a", "b", "3rd", "x2", "élan", "café", "a@b", "c++", "foo", "bar",
    ]
    assert _one(spark, split_words("v"), MIXED) == [
        "don", "t", "a\\b", "x2", "café", "a@b", "c++", "foo", "bar",
    ]


def test_vertical_tab_splits_words_not_terms(spark):
    assert _one(spark, split_terms("v"), "a\x0bb") == ["a\x0bb"]
    assert _one(spark, split_words("v"), "a\x0bb") == ["a", "b"]


def test_full_unicode_lower_case(spark):
    # dotted capital I becomes i + combining dot; a final capital sigma its final form
    assert _one(spark, split_terms("v"), "İZMIR ΟΔΟΣ ΧΗΣΩ") == ["i̇zmir", "οδος", "χησω"]
    # astral-plane capitals lower-case too
    assert _one(spark, split_terms("v"), "\U00010400X") == ["\U00010428x"]


def test_split_lines(spark):
    assert _one(spark, split_lines("v"), "a\r\nb\rc\nd") == ["a", "b", "c", "d"]
    assert _one(spark, split_lines("v"), None) == []


@pytest.mark.parametrize(
    "text,value",
    [("7", 7), ("0007", 7), ("+5", 5), ("-12", -12), ("9223372036854775807", 9223372036854775807),
     ("9223372036854775808", None), (" 5", None), ("5 ", None), ("1,2", None), ("abc", None), ("", None)],
)
def test_parse_long(spark, text, value):
    assert _one(spark, parse_long(F.col("v")), text) == value


def test_document_lines(spark):
    lines = line_table(
        spark,
        ["5", "abc hello", "1,2 hello", "1\ta b", "", "   ", "0007 Hello  world", "doc12 x", " 3 lead", "-- !!"],
    )
    docs = {r.line_no: (r.doc_id, r.text) for r in documents_from_lines(lines).collect()}
    assert docs == {
        1: (5, ""),
        5: (None, ""),
        6: (None, "  "),
        7: (7, "Hello  world"),
        10: (None, "!!"),
    }
    bad = sorted(r.line_no for r in document_quarantine(lines).collect())
    assert bad == [2, 3, 4, 8, 9]


def test_repeated_line_rows_count_once(spark):
    lines = line_table(spark, ["1 a", "2 b"]).unionByName(line_table(spark, ["1 a"]))
    assert documents_from_lines(lines).count() == 2


def test_edge_lines(spark):
    lines = line_table(
        spark, ["x 1 2 extra", "1 2", "0 a 2", "", "0  1 2", "e\t3\t4\r", "h src dst", "9 -1 +2"]
    )
    edges = {r.line_no: (r.src, r.dst) for r in edges_from_lines(lines).collect()}
    assert edges == {1: (1, 2), 6: (3, 4), 8: (-1, 2)}
    reasons = {r.line_no: r.reason for r in edge_quarantine(lines).collect()}
    assert reasons == {2: "too_few_fields", 3: "bad_endpoint", 4: "blank", 5: "bad_endpoint", 7: "bad_endpoint"}


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_bytes(text.encode("utf-8"))
    return str(p)


def test_read_lines_keeps_blank_lines(spark, tmp_path):
    path = _write(tmp_path, "a.txt", "one\n\n  \nx\ry\r\nlast\r\n")
    assert [r.text for r in read_lines(spark, path).collect()] == ["one", "", "  ", "x", "y", "last"]


def test_numbered_lines_across_blocks(spark, tmp_path):
    # a file split into many small blocks still numbers its lines 1..n
    text = "".join(f"line {i}\n" for i in range(1, 2001))
    path = _write(tmp_path, "big.txt", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_numbered_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.text) for r in rows) == [(i, f"line {i}") for i in range(1, 2001)]


def test_read_documents_strict(spark, tmp_path):
    good = _write(tmp_path, "good.txt", "1 a b\n5\n\n")
    assert read_documents(spark, good).count() == 3
    bad = _write(tmp_path, "bad.txt", "1 a\nabc hello\n")
    with pytest.raises(ValueError):
        read_documents(spark, bad)
    assert read_documents(spark, bad, strict=False).count() == 1


def test_read_edges_strict(spark, tmp_path):
    path = _write(tmp_path, "e.txt", "x 1 2 extra\n1 2\n")
    with pytest.raises(ValueError):
        read_edges(spark, path)
    assert [tuple(r) for r in read_edges(spark, path, strict=False).collect()] == [(1, 2)]


def test_read_index_drops_bad_lines(spark, tmp_path):
    path = _write(tmp_path, "part-0", "a\t1,0.5\na\t1\na\t1,\na\t1,2,0.5\nb\t7,1.0E-4\n")
    rows = sorted(tuple(r) for r in read_index(spark, path).collect())
    assert rows == [("a", 1, 0.5), ("b", 7, 0.0001)]


def test_parsers_look_at_the_very_end_of_a_line(spark):
    bad = ["12\r", "\x85", "\u2028"]
    lines = line_table(spark, [*bad, "12 ok"])
    assert [r.value for r in document_quarantine(lines).orderBy("line_no").collect()] == bad
    edges = line_table(spark, ["0 1 2\r\r", "0 1\r 2", "0 1 2\r"])
    assert [(r.src, r.dst) for r in edges_from_lines(edges).collect()] == [(1, 2)]


def test_index_round_trip_with_unicode_line_separators(spark, tmp_path):
    postings = [("a\x85b", 1, 0.5), ("a\u2028", 2, 1.0), ("\u2029b", 3, 2.0), ("plain", 4, 0.0)]
    df = spark.createDataFrame(postings, "term string, doc_id long, weight double")
    write_index(df, f"{tmp_path}/index", 2)
    assert sorted(map(tuple, read_index(spark, f"{tmp_path}/index").collect())) == sorted(postings)
