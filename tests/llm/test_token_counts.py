import random

import pytest
from tokenizers import Tokenizer

from clinicflow.llm import token_counts as tc

# texts made up for the test: odd spacing, scripts, repeats and the vocabulary's own special string
PIECES = ["a", "aaaaaaa", "be", " ", "  ", "   \n", "\t", "'s", " 'll", "12", ".,;", "é", "ñandú", "漢字", "🙂",
          "\x1c", "\x85", "<|endoftext|>", "<|endof", "word ", "The ", "international"]


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


def test_counts_equal_the_library_on_random_texts(byte_bpe, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(3000)] + ["", "x" * 30000]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert tc.TokenCounter(byte_bpe).count(texts) == want


def test_forgetting_words_changes_no_count(byte_bpe, library, monkeypatch):
    monkeypatch.setattr(tc, "REMEMBERED", 3)
    counter = tc.TokenCounter(byte_bpe)
    texts = ["one two three four five", "two three six", "one two six"]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count([t])[0] for t in texts] == want


def test_document_token_counts(corpus, spark, library):
    rows = [(1, "Hola, mundo", "es", "a", 11), (2, None, None, None, None), (3, "", "en", "a", 0),
            (4, "palabra " * 600, "es", "b", 4800), (5, "Hola, mundo", "es", "a", 11)]
    got = {r.doc_id: r for r in tc.document_token_counts(spark, corpus(rows=rows)).collect()}
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc_id].n_tokens, got[doc_id].over_limit) == (n, n > 512)
        assert got[doc_id].n_bytes == len((text or "").encode())


def test_empty_table_and_clashing_column(spark, byte_bpe):
    empty = spark.createDataFrame([], "text string, n_tokens string")
    counted = tc.token_counts(empty, "text", byte_bpe)
    assert counted.dtypes == [("text", "string"), ("n_tokens", "bigint")] and counted.count() == 0
