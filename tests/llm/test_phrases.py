"""Phrases against a plain count of all runs of words."""

import random
import re
import string
from collections import Counter

from clinicflow.llm import phrases as ph

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, least=30, top=2000, inside=80):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = {}
    for p, a in candidates.items():
        lang, *w = p
        within = any(len(q) > len(p) and q[0] == lang and 100 * b >= inside * a
                     and any(list(q[i:i + len(w)]) == w for i in range(1, len(q) - len(w) + 1))
                     for q, b in candidates.items())
        if not within:
            score, _, left, right = min((2000000 * a // (f[p[:k + 1]] + f[(lang, *p[k + 1:])]), k, f[p[:k + 1]],
                                         f[(lang, *p[k + 1:])]) for k in range(1, len(w)))
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for lang, found in out.items()
            for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])}


def frame(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_equals_a_plain_count(spark):
    rnd = random.Random(2)
    words = ["the", "The", "of", "red", "Ünder", "ünder", "cat", "x-1", "…"]
    fixed = ["new york city hall", "over and over", "over and over and over", "a\tb  c"]
    rows = []
    for _ in range(400):
        text = "".join(rnd.choice([rnd.choice(words), rnd.choice(fixed), str(rnd.random())[2:6]])
                       + rnd.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n"]) for _ in range(rnd.randint(0, 30)))
        rows.append((rnd.choice(["en", "en", "de", None, "und"]), text))
    rows += [("en", None), (None, None), ("fr", "!!! ,"), ("xx", " \t ")]
    got = {tuple(r) for r in ph.collocations(frame(spark, rows)).collect()}
    want = plain(rows)
    assert got == want and len(want) > 15
    few = {tuple(r) for r in ph.collocations(frame(spark, rows), least=5, top=7).collect()}
    assert few == plain(rows, least=5, top=7) and len(few) > 15


def test_one_very_long_text(spark):
    rows = [("en", "again and again " * 30000), ("en", "again. and")]
    assert {tuple(r) for r in ph.collocations(frame(spark, rows)).collect()} == plain(rows)


def test_products_beyond_64_bits(spark):
    big = 10**15
    counts = spark.createDataFrame([("en", "a", 3 * big), ("en", "b", 2 * big)], "lang string, phrase string, f long")
    pair = spark.createDataFrame([("en", "a b", ["a", "b"], big)], "lang string, phrase string, words array<string>, a long")
    assert ph.with_weakest_cut(pair, counts).first().score == 2000000 * big // (5 * big)


def test_full_table_of_bits_changes_nothing(spark, monkeypatch):
    rows = [("en", f"one two three {i % 7} four {i}") for i in range(300)]
    monkeypatch.setattr(ph, "_BITS", 64)
    assert {tuple(r) for r in ph.collocations(frame(spark, rows)).collect()} == plain(rows)


def test_empty_table(spark, corpus):
    assert ph.document_phrases(spark, corpus()).collect() == []
