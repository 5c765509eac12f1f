import os
import zlib
from collections import defaultdict

from clinicflow.llm import sharding as sh


def shards(spark, base):
    return sh.document_shards(spark, base).collect()


def check(rows, got, slack):
    text = dict(rows)
    assert sorted(r.doc_id for r in got) == sorted(text)
    total, slots = defaultdict(int), defaultdict(list)
    for r in got:
        raw = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    share = sum(total.values()) / 8
    assert set(total) == set(range(8)) and all(abs(n - share) <= slack for n in total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sizes_are_nearly_equal(spark, corpus):
    rows = [(i, "ñ" * (i * 31 % 97)) for i in range(3000)] + [(5000, None), (5001, "")]
    got = shards(spark, corpus(rows=[(i, t, None, None, None) for i, t in rows]))
    check(rows, got, slack=0.2 * sum(len((t or "").encode()) + 1 for _, t in rows) / 8)


def test_a_hot_text_is_cut(spark, corpus):
    rows = [(i, "the same text" if i % 2 else f"text {i}") for i in range(4000)]
    check(rows, shards(spark, corpus(rows=[(i, t, None, None, None) for i, t in rows])), slack=150)


def test_small_groups_of_copies_stay_together(spark, corpus):
    rows = [(i, f"text {i // 4} " * 20) for i in range(4000)]
    got = shards(spark, corpus(rows=[(i, t, None, None, None) for i, t in rows]))
    check(rows, got, slack=4000)
    assert len({(r.text_crc32, r.shard) for r in got}) == 1000


def test_large_groups_stay_whole_while_a_shard_has_room(spark, corpus):
    # three groups of 0.8, 0.6 and 0.5 shards, and one of two shards, which can't stay whole
    texts = ["a" * 99] * 800 + ["b" * 99] * 600 + ["c" * 99] * 500 + ["d" * 99] * 2000
    texts += [f"{i:099d}" for i in range(8000 - len(texts))]
    rows = list(enumerate(texts))
    got = shards(spark, corpus(rows=[(i, t, None, None, None) for i, t in rows]))
    check(rows, got, slack=2100)
    found = defaultdict(set)
    for r in got:
        found[texts[r.doc_id][0]].add(r.shard)
    assert [len(found[t]) for t in "abc"] == [1, 1, 1] and len(found["d"]) > 1


def test_repeated_rows_and_null_ids(spark, corpus):
    rows = [(i // 2 or None, f"text {i // 2}", None, None, None) for i in range(200)]
    got = shards(spark, corpus(rows=rows))
    assert sorted(r.doc_id or 0 for r in got) == sorted(r[0] or 0 for r in rows)
    assert len({(r.shard, r.slot) for r in got}) == 200


def test_fewer_documents_than_shards_and_empty_table(spark, corpus):
    base = corpus(rows=[(1, "a" * 900, None, None, None), (2, "b", None, None, None)])
    assert {(r.doc_id, r.slot) for r in shards(spark, base)} == {(1, 0), (2, 0)} or \
        {(r.doc_id, r.slot) for r in shards(spark, base)} == {(1, 0), (2, 1)}


def test_empty_table(spark, corpus):
    assert shards(spark, corpus()) == []


def test_written_shards_hold_every_row(spark, scratch):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('x', cast(id as int)) as text", "'k' as size")
    sh.write_shards(docs, os.path.join(scratch, "out"), shards=4)
    back = spark.read.parquet(os.path.join(scratch, "out"))
    sizes = [r["b"] for r in back.groupBy("shard").agg(sh.F.sum(sh.F.octet_length("text") + 1).alias("b")).collect()]
    assert back.count() == 500 and len(sizes) == 4 and max(sizes) - min(sizes) < 1100
