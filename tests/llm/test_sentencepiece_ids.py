import random

import pytest

from clinicflow.llm import sentencepiece_ids as sp
from clinicflow.llm.tables import tokenizer_file

# fragments made up for the test: words, runs of spaces, scripts without spaces, bytes
PIECES = ["a", "the", "ing", " ", "  ", "x1", "ñ", "漢", "🙂", "\n", "Internation", "al", ".", "zzzz", "er", "    "]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(sp.MODEL)


@pytest.fixture(scope="module")
def lattice(path):
    return sp.Lattice(path)


def in_parts(lattice, text, size):
    marked = "▁" + text.replace(" ", "▁")
    parts = list(sp.windows(marked, size, lattice.longest))
    edges = sp.combine([sp.transfer(lattice, *p) for p in parts])
    return [i for p, a, b in zip(parts, edges, edges[1:]) for i in sp.trace(lattice, *p, a, b)]


def test_parts_of_any_size_give_the_library_ids(lattice):
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 60)))
        assert in_parts(lattice, text, rng.choice([2, 5, 17, 40])) == lattice.library.encode(text)


def test_documents_equal_the_library_and_decode_back(spark, path, lattice):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=n)) for n in (1, 5, 30, 300, 900, 2000)]
    texts += [texts[-1], "x" * 700, None, "", " "]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = sp.decode(sp.encode(docs, path, part=64, decoded=True), path, "again")
    rows = sorted(encoded.collect(), key=lambda r: (r.doc_id, r.part))
    assert encoded.columns == ["doc_id", "part", "ids", "decoded", "again"] and len(rows) > len(texts)
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert [r.part for r in own] == list(range(len(own)))
        assert [t for r in own for t in r.ids] == lattice.library.encode(text or "")
        assert "".join(r.decoded for r in own) == "".join(r.again for r in own) == (text or "")


def test_empty_table(spark, corpus):
    assert sp.document_ids(spark, corpus()).count() == 0
