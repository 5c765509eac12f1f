"""Repeated lines against a plain loop over documents."""

import hashlib
import random
import string
from collections import defaultdict

import pytest

from clinicflow.llm import lines as ln

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows):
    """{(doc_id, text): (n_lines, n_dropped, text that stays)}"""
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    def place(doc):
        return 1 << 63 if doc is None else doc

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(place(doc))
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or place(doc) == min(holders[key(x)])]
        out[doc, text] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def check(spark, base, rows):
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in ln.document_lines(spark, base).collect()]
    want = plain(rows)
    assert sorted(got, key=repr) == sorted(((d, *want[d, t]) for d, t in rows), key=repr)


def test_equals_a_plain_loop(spark, corpus):
    rnd = random.Random(5)
    common = [f"Passage {i} that several documents hold" for i in range(30)] + ["short", "", "   ", "ÄÖÜ ÄÖÜ ÄÖÜ Ä"]
    odd = [None, "", "\n", "\n\n", "No breaks at all in here", "  A LINE with spaces \t\r\na line WITH spaces",
           "a line with spaces", "äöü äöü äöü ä", "a line with spaces "]
    rows = [(i * 3, t) for i, t in enumerate(odd)]
    for i in range(100, 400):
        lines = [rnd.choice(common) if rnd.random() < 0.5 else f"line {rnd.random()}" for _ in range(rnd.randint(1, 12))]
        rows.append((rnd.randrange(10**12), "\n".join(x.upper() if rnd.random() < 0.1 else x for x in lines)))
    rnd.shuffle(rows)
    check(spark, corpus(rows=[(d, t, None, None, None) for d, t in rows]), rows)


def test_one_line_in_most_documents_spans_slices(spark, corpus):
    rows = [(i, f"the line that everybody has\nown line number {i}" * (i % 3 + 1)) for i in range(2000, 0, -1)]
    check(spark, corpus(rows=[(d, t, None, None, None) for d, t in rows]), rows)


def test_repeated_rows_and_missing_ids(spark, corpus):
    rows = [(1, "a shared line\nanother one here"), (1, "a shared line\nanother one here"), (1, "a shared line"),
            (2, "A shared line "), (None, "a shared line\nwithout an id"), (None, "without an id")]
    check(spark, corpus(rows=[(d, t, None, None, None) for d, t in rows]), rows)


def test_very_long_text(spark, corpus):
    rows = [(1, "\n".join(f"line number {i % 40000}" for i in range(80000))),
            (2, "\n".join(f"line number {i}" for i in range(20000, 60000)))]
    check(spark, corpus(rows=[(d, t, None, None, None) for d, t in rows]), rows)


def test_empty_table(spark, corpus):
    assert ln.document_lines(spark, corpus()).collect() == []


@pytest.mark.parametrize("extra", ["kept", "gone", "version", "doc", "line", "n_lines"])
def test_extra_columns_with_clashing_names(spark, extra):
    docs = spark.createDataFrame([(1, "one line that repeats", "x"), (2, "one line that repeats", "y")],
                                 f"doc_id long, text string, {extra} string")
    got = {r.doc_id: [tuple(k) for k in r.kept] for r in ln.with_line_maps(docs).collect()}
    assert got == {1: [(0, 1)], 2: []}
