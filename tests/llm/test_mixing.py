import re
from collections import defaultdict

import pytest

from clinicflow.llm import mixing as mx


def plain_targets(sizes):
    """Shares by weight; what is above twice a source's size goes to the others, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s: 2.0 * sizes[s] for s in open_ if each[s] > 2 * sizes[s]}
        if not above:
            return full | each
        full |= above
        left -= sum(above.values())


@pytest.fixture()
def base(corpus):
    rows = [(i, "palabra " * (i * 37 % 50), "es", s, 0)
            for i, s in enumerate(["big"] * 300 + ["a", "b"] * 40 + ["ñ"] * 30 + [None] * 25 + ["zero"])]
    rows += [(900, None, None, "a", None), (901, " \t\v x ", "es", "b", 0)]
    corpus("doc_id long, quality int, toxic int", "labels", [(i, i % 2, 0) for i in range(0, 400, 3)])
    return corpus(rows=rows), rows


def test_mix_meets_plain_targets(spark, base):
    folder, rows = base
    size = {i: len(re.findall(mx.WORD, t or "")) for i, t, *_ in rows}
    source, total = {r[0]: r[3] for r in rows}, defaultdict(int)
    for i, s in source.items():
        total[s] += size[i]
    want, taken = plain_targets(total), defaultdict(int)
    got = mx.document_mix(spark, folder).collect()
    assert {r.doc_id: r.size for r in got} == size
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == total[s] and r.target == pytest.approx(want[s])
        assert r.taken <= 2 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 25 for s in total)  # half of the longest document
    assert sorted(got) == sorted(mx.document_mix(spark, folder).collect())


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'s' as source", "1L as size",
                                        "if(id % 2 = 0, 4.0D, 1.0D) as weight")
    mix = mx.mixed(docs, total=0.4).where("copies > 0").groupBy((mx.F.col("doc_id") % 2).alias("odd")).count()
    n = {r["odd"]: r["count"] for r in mix.collect()}
    assert n[0] + n[1] == 1600 and n[0] > 2 * n[1]


def test_mixed_documents_repeat_whole_rows(spark, base):
    folder, _ = base
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = mx.mixed_documents(spark, docs, folder)
    times = {r.doc_id: r["count"] for r in rows.groupBy("doc_id").count().collect()}
    taken = {r.doc_id: r.taken // r.size for r in mx.document_mix(spark, folder).collect() if r.size}
    assert rows.columns == docs.columns and all(times.get(i, 0) == n for i, n in taken.items())


def test_empty_table(spark, corpus):
    corpus("doc_id long, quality int, toxic int", "labels")
    assert mx.document_mix(spark, corpus()).count() == 0
