"""Counts word by word equal the tokenizer's own for whole texts."""

import os

import pytest
from telemetra.llm import token_counts
from tokenizers import Tokenizer

# Made up for this test: odd white space, characters whose case or composition changes, and special tokens' strings.
ODD = [
    None, "", " \n\t", "Plain words, plain WORDS.", "a\x1cb\x1f c\x85d e f", "ΣΑΣ ΣΣ. İstanbul ǅ", "é ́x café",
    "it's we'LL 's 12345 x1y2", "<|startoftext|>a <|endoftext|>b<|endoftext|>", "<|end of|> <|endoftext", "日本語 テスト \U0001f600\U0001f600", "nul\x00 byte\x7f",
    "x" * 5000 + " " + "9" * 300, "word " * 20_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(tokenizer, texts):
    library = Tokenizer.from_file(tokenizer)
    return [len(library.encode(t or "", add_special_tokens=False)) for t in texts]


def test_counts_equal_the_library(spark, documents, tokenizer, monkeypatch):
    texts = [*ODD, *ODD[3:6]]
    docs = documents([*enumerate(texts), (3, ODD[3]), (None, "no id")])
    got = token_counts.count_tokens(docs, tokenizer, limit=4).collect()
    want = {i: n for i, n in enumerate(expected(tokenizer, texts))} | {None: 2}
    assert len(got) == len(texts) + 2
    for r in got:
        assert r.n_tokens == want[r.doc_id] and r.over_limit == (want[r.doc_id] > 4)
        assert r.n_bytes == len((("no id" if r.doc_id is None else texts[r.doc_id]) or "").encode())


def test_words_no_table_knows_count_alike(spark, documents, tokenizer):
    count = token_counts.counter(documents([(1, "other words only")]), tokenizer)
    got = documents(enumerate(ODD)).select("doc_id", count("text").alias("n")).collect()
    assert [r.n for r in sorted(got)] == expected(tokenizer, ODD)


def test_no_documents_and_unfit_tokenizer(spark, documents, tokenizer):
    assert token_counts.count_tokens(documents([]), tokenizer).count() == 0
    with pytest.raises(ValueError, match="white space"):
        token_counts.counter(documents([]), tokenizer.replace("word_bpe_49k", "byte_bpe_50k"))
