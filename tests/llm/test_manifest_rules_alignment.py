"""The Merkle manifest, quality rules and token alignment against plain versions of themselves."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tests.llm.rows import documents, prose, texts
from tokenizers import Tokenizer

from textloom.llm import alignment, merkle, quality_rules
from textloom.llm.bpe import byte_characters
from textloom.llm.common import tokenizer_bytes, tokenizer_file


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- manifest


def levels(leaves: list[str]) -> list[list[str]]:
    made = [leaves]
    while len(made[-1]) > 1:
        made.append([digest(*made[-1][i : i + 16]) for i in range(0, len(made[-1]), 16)])
    return made


def siblings(tree: list[list[str]], place: int) -> list[str]:
    found = []
    for level in tree[:-1]:
        run = place // 16 * 16
        found += level[run:place] + level[place + 1 : run + 16]
        place //= 16
    return found


def leaf_rows(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, place string, verified string")
    return df.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("source")))


def test_proofs_equal_a_plain_tree(spark):
    # one source with two levels of batches, a lone leaf, a NULL source, NULL and repeated ids
    rows = [(i, "hot", "x", "y") for i in range(5000)] + [(7, "one", "x", "y"), (2**60 + 1, None, "x", "y")]
    rows += [(None, "odd", "x", "y"), (3, "odd", "x", "y"), (3, "odd", "x", "y")]
    manifest = merkle.build_manifest(leaf_rows(spark, rows), "source", "doc_id")
    claimed = F.when(F.col("doc_id") == 4321, F.lit("f" * 64)).when(F.col("doc_id") != 17, F.col("leaf"))
    asked = manifest.leaves.withColumn("claimed", F.coalesce(claimed, F.when(F.col("doc_id").isNull(), F.col("leaf"))))
    got = merkle.check_leaves(manifest, asked, "claimed", proofs=True).collect()

    text = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    groups: dict = {}
    for i, source, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(source, []).append((i, digest(text(i), text(source))))
    trees = {source: levels([leaf for _, leaf in rows]) for source, rows in groups.items()}
    top = levels([tree[-1][0] for tree in trees.values()])
    want = Counter()
    for n, (source, tree) in enumerate(trees.items()):
        for place, (i, leaf) in enumerate(groups[source]):
            proof = siblings(tree, place) + siblings(top, n)
            want[i, source, leaf, tree[-1][0], top[-1][0], digest(*proof), tuple(proof), i not in (17, 4321)] += 1
    assert Counter((r.doc_id, r.source, r.leaf, r.subroot, r.root, r.proof_sha256, tuple(r.proof), r.verified) for r in got) == want


def test_few_leaves_are_proven_without_the_others(spark):
    manifest = merkle.build_manifest(leaf_rows(spark, [(i, f"s{i % 2}", "", "") for i in range(900)]), "source", "doc_id")
    some = manifest.leaves.where("doc_id IN (0, 5, 899)")
    checked = merkle.check_leaves(manifest, some, "leaf").collect()
    assert sorted(r.doc_id for r in checked) == [0, 5, 899] and all(r.verified for r in checked)
    assert len(merkle._missing([0, 1, 17], 4096)) == 14 + 15 + 14 + 15


def test_manifest_of_nothing(spark):
    manifest = merkle.build_manifest(leaf_rows(spark, []), "source", "doc_id")
    assert manifest.root is None and merkle.check_leaves(manifest, manifest.leaves, "leaf").count() == 0


# ------------------------------------------------------------------- rules


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_counts(spark):
    odd = ["a a a a", "a b c a b c", "x\ny\nx\nx ", "\x1cä#ö\x1c |", "\n" * 9, "w " * 600_000, "b c d\nb c d\n\nb c d"]
    rows = texts() + [(1000 + i, t) for i, t in enumerate(odd)]
    got = quality_rules.text_counts(documents(spark, rows)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter((i, *plain_counts(t)) for i, t in rows)
    assert {"size", "keep", "lang"} <= set(got[0].asDict())


def test_rules_hold_on_documents_never_seen(spark):
    # made up for the test: junk carries symbols, rude texts one of two words, clean texts neither
    def text(i: int) -> str:
        words = prose("en", 80 + i % 40, i).split()
        if i % 4 == 0:
            words = [w + "%%" if j % 3 == 0 else w for j, w in enumerate(words)]
        if i % 4 == 1:
            words[i % 70] = ("Blockhead!", "nitwit")[i % 8 == 1]
        return " ".join(words)

    docs = documents(spark, [(i, text(i)) for i in range(1200)] + [(5000, None), (None, text(3))])
    labels = spark.range(800).select(F.col("id").alias("doc_id"), (F.col("id") % 4 < 2).alias("bad"))
    rules, marked = quality_rules.fit_rules(docs, labels)
    assert {"blockhead", "nitwit"} <= set(marked) and rules
    judged = quality_rules.judge_documents(docs, rules, marked)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    unseen = range(800, 1200)
    assert len(kept) == 1202 and not kept[5000]
    assert sum(kept[i] for i in unseen if i % 4 >= 2) >= 0.98 * 200
    assert sum(kept[i] for i in unseen if i % 4 < 2) <= 0.02 * 200


def test_no_labels_no_rules(spark):
    none = spark.createDataFrame([], "doc_id long, bad boolean")
    assert quality_rules.fit_rules(documents(spark), none) == ([], [])
    assert quality_rules.judge_documents(documents(spark).limit(0), [], []).count() == 0


# --------------------------------------------------------------- alignment


@pytest.fixture(scope="module")
def plain_alignment():
    """Aligns one whole text with the tokenizers' own libraries."""
    first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    byte_of = {c: b for b, c in enumerate(byte_characters())}

    def ends(tokens: list[bytes]) -> dict[int, int]:
        return {sum(map(len, tokens[: i + 1])): i + 1 for i in range(len(tokens))} if len(tokens) < 300 else _ends(tokens)

    def _ends(tokens):
        at, found = 0, {}
        for i, token in enumerate(tokens, 1):
            at += len(token)
            found[at] = i
        return found

    def align(text: str | None):
        if not text:
            return None
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not b"".join(a_bytes) == (" " + text).encode() == b"".join(b_bytes):
            return None
        a_ends, b_ends, groups, links, i, j = ends(a_bytes), ends(b_bytes), [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append(",".join(map(str, a[i : a_ends[end]])) + "|" + ",".join(map(str, b[j : b_ends[end]])))
            i, j = a_ends[end], b_ends[end]
            links.append((a[i - 1], b[j - 1]))
        return len(a), len(b), groups, links

    return align


def test_alignment_equals_whole_text_encoding(spark, plain_alignment, monkeypatch):
    odd = ["a  b", " x ", "\r\ny\r", ");\r\nx", "▁", "<s> </s><|endoftext|>", "\x00\x1c　 z", "it's 3.14!\t\t\n  ok", "é " * 3000]
    rows = texts() + [(2000 + i, t) for i, t in enumerate(odd)]
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 500)  # several blocks a task
    docs = documents(spark, rows).repartition(3)
    found = alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model"))

    plain = [(i, plain_alignment(t)) for i, t in rows]
    scores = Counter(pair for _, x in plain if x for pair in x[3])
    in_docs = Counter(pair for _, x in plain if x for pair in set(x[3]))
    highest: dict = {}
    for (_, b), n in scores.items():
        highest[b] = max(n, highest.get(b, 0))
    want = Counter()
    for i, x in plain:
        if x is None:
            want[i, 0, 0, 0, 0, 0, 0, ""] += 1
        else:
            best = sum(scores[p] == highest[p[1]] for p in x[3])
            want[i, x[0], x[1], len(x[2]), len(x[3]), best, sum(scores[p] for p in x[3]), digest(";".join(x[2]))] += 1
    assert Counter(map(tuple, found.documents.collect())) == want
    assert {(r.a_id, r.b_id): (r.n_docs, r.n_links) for r in found.pairs.collect()} == {p: (in_docs[p], n) for p, n in scores.items()}


def test_bitmaps_keep_their_places():
    for size, places in ((100, [3]), (100, list(range(0, 100, 2))), (65536, [0, 65535]), (9, list(range(9)))):
        import numpy as np

        packed = alignment._bitmap(np.array(places), size)
        assert alignment._places(packed, size).tolist() == places and len(packed) <= -(-size // 8)
        assert alignment.popcounts([packed, packed], size) == (len(places), 3 * len(places))


def test_alignment_of_nothing(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model")
    assert alignment.align_tokenizers(documents(spark).limit(0), *files).documents.count() == 0
