import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinicflow.llm import wavelet as wv


@pytest.mark.parametrize("top", [1, 2, 300, 70_000])
def test_file_answers_like_the_plain_list(top):
    rng = np.random.default_rng(top)
    docs = [rng.integers(0, top, n) for n in (0, 3, 1500, 1, 700)]
    file = wv.WaveletMatrix(wv.pack([5, 6, 7, 7, 9], docs))
    plain = np.concatenate(docs)
    assert file.ids().tolist() == plain.tolist()
    assert (file.doc_ids.tolist(), file.lengths.tolist()) == ([5, 6, 7, 7, 9], [0, 3, 1500, 1, 700])
    for i in (0, 1, 511, 512, 513, 2203):
        assert file.access(i) == plain[i]
    for token in {int(plain[0]), int(plain[900]), top - 1, top + 5, 1 << 20}:
        at = np.flatnonzero(plain == token)
        assert file.count(token) == len(at) and file.count(token, 600) == (at < 600).sum()
        assert [file.find(token, n) for n in range(min(3, len(at)))] == at[:3].tolist()
        with pytest.raises(IndexError):
            file.find(token, len(at))


def test_document_id_files_equal_the_library(spark, corpus, byte_bpe, monkeypatch):
    monkeypatch.setattr(wv, "FILE_IDS", 500)
    rng = random.Random(6)
    pieces = ["casa", " ", "  ", "\n", "ñ", "'s", " the", "<|endoftext|>", "x9", "."]  # made up for the test
    texts = {i * 3: "".join(rng.choices(pieces, k=rng.randint(0, 90))) for i in range(150)}
    texts |= {1000: None, 1001: "", 1002: "largo " * 3000}
    rows = [(i, t, None, None, None) for i, t in texts.items()]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in wv.document_id_files(spark, corpus(rows=rows)).collect()}
    library, start = Tokenizer.from_file(byte_bpe), 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    assert len(got) == len(texts)


def test_pieces_are_encoded_as_in_the_whole_text(byte_bpe, monkeypatch):
    monkeypatch.setattr(wv, "REMEMBERED", 300)
    rng = random.Random(8)
    pieces = [*" \n\t'.,!-_a9\x1c\x7f", "  ", "ab", "42", "é", "ñu", "語", "\u3000", "\u00a0", "\u2003", "\u0301", "’", "😀",
              "'s", "'ll", "<|endoftext|>"]  # made up for the test
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(4000)]
    encoder, library = wv.Encoder(byte_bpe), Tokenizer.from_file(byte_bpe)
    found = [ids.tolist() for i in range(0, len(texts), 500) for ids in encoder.encode(texts[i:i + 500])]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_a_word_is_remembered_once_whatever_sign_follows(byte_bpe):
    words, signs = ["casa", "the", "perro", "42"], ".,;:!?)"
    encoder = wv.Encoder(byte_bpe)
    encoder.encode(["".join(f" {word}{sign}" for word in words for sign in signs)])
    assert len(encoder._known) == len(words) + len(signs)


def test_empty_table(spark, corpus):
    assert wv.document_id_files(spark, corpus()).count() == 0
