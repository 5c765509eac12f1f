import random
import re

import pytest
from pyspark.sql import functions as F

from clinicflow.llm import near_duplicates as nd
from clinicflow.llm.shingles import shingle_sets


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = {i: plain_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(rng, n, words=60, edits=3):
    """Made-up documents: one text and copies of it with a few words changed."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


def test_sets_equal_plain_ones_in_size_and_overlap():
    texts = ["A b c D e", "a B C d E f", "a b c d e", "Ñ x y", "ñ x y", "one", "ONE", "one one", "", None, " \t\n"]
    sets, plain = shingle_sets(texts), [plain_set(t) for t in texts]
    assert [len(s) for s in sets] == [len(p) for p in plain]
    for a, p in zip(sets, plain):
        for b, q in zip(sets, plain):
            assert len(set(a.tolist()) & set(b.tolist())) == len(p & q)


def test_groups_equal_brute_force(spark, corpus):
    rng = random.Random(10)
    texts = [t for n in (120, 12, 3, 2, 1, 1) for t in near_copies(rng, n)]
    texts += [texts[0]] * 60 + ["too short", "Too  short", "one", "", None, " ", "the same " * 4000, "the same " * 3000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    base = corpus(rows=[(i, t, None, None, None) for i, t in rows])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.document_groups(spark, base).collect()}
    assert got == plain_components(rows)


@pytest.mark.parametrize("block", [1000, 20])
def test_all_similar_documents_of_a_bucket_are_joined(spark, monkeypatch, block):
    """Pairs and small groups find each other although larger groups share their only bucket."""
    monkeypatch.setattr(nd, "_buckets", lambda heads: heads.select(
        "doc_id", F.lit(1).cast("long").alias("l"), F.lit(1).cast("long").alias("r")))
    monkeypatch.setattr(nd, "BLOCK", block)
    rng = random.Random(12)
    texts = [t for n in (130, 110, 12, *[2] * 25) for t in near_copies(rng, n)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == plain_components(rows)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g", 1), (1, "a b c d e f g", 2), (7, None, 3), (8, None, 4), (9, "other words here", 5),
            (None, "a b c d e f g", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = nd.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4, 5, 6]


def test_empty_table(spark, corpus):
    assert nd.document_groups(spark, corpus()).count() == 0
