from __future__ import annotations

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, texts
from textloom.llm import bpe, prefix_counts
from textloom.llm.common import tokenizer_file

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
ODD = ["", "a  b   c\n\n d\n\n\ne  ", "don't 'round I'd've", "a" * 300, "\x1c\x85　é ΑΣ 中文🙂", "x<|endoftext|>y<|startoftext|>"]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_the_library(spark):
    t = library(WORDS)
    want = sorted(
        (str(i), len(e.ids), hashlib.sha256(" ".join(map(str, e.ids)).encode()).hexdigest(),
         hashlib.sha256(t.decode(e.ids, skip_special_tokens=False).encode()).hexdigest())
        for i, e in ((i, t.encode(x or "", add_special_tokens=False)) for i, x in texts())
    )
    got = bpe.token_digests(documents(spark), tokenizer_file(WORDS))
    rows = got.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted((str(r[0]), *r[1:]) for r in rows) == want
    assert bpe.encode_texts(documents(spark, []), tokenizer_file(WORDS)).count() == 0


@pytest.mark.parametrize("text", ODD)
def test_counts_at_every_prefix_equal_the_library(text):
    counter, t = prefix_counts.PrefixCounter(tokenizer_file(BYTES)), library(BYTES)
    want = [len(t.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
    assert counter.prefix_counts(text).tolist() == want
    assert counter.count(text) == want[-1]


def test_token_counts_and_truncation(spark):
    t = library(BYTES)
    want = {str(i): len(t.encode(x or "", add_special_tokens=False).ids) for i, x in texts()}
    got = prefix_counts.token_counts(documents(spark), tokenizer_file(BYTES), 100).collect()
    assert len(got) == len(texts()) and all(r.n_tokens == want[str(r.doc_id)] for r in got)
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)
    cut = prefix_counts.truncate_to_budget(documents(spark), tokenizer_file(BYTES), 20).collect()
    assert all((r.text or "").startswith(r.fitting_text) and r.fitting_tokens <= 20 for r in cut)
    assert all(r.fitting_tokens >= min(18, want[str(r.doc_id)]) for r in cut)
