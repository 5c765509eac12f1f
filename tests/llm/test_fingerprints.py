import hashlib
import random
import re

from clinicflow.llm import fingerprints as fp


def made_up(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def anchors(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.a for r in fp.with_anchors(rows, "text", "a").orderBy("doc_id").collect()]


def test_a_passage_keeps_its_anchors_anywhere(spark):
    rng = random.Random(7)
    passage, before, after = made_up(rng, 80), made_up(rng, 33), made_up(rng, 51)
    alone, inside = anchors(spark, [passage, f"{before} {passage} {after}"])
    at = inside.index(alone[0])
    assert len(alone) > 10 and inside[at:at + len(alone)] == alone


def test_anchors_lie_at_most_three_runs_apart(spark):
    rng = random.Random(8)
    texts = [made_up(rng, n) for n in (14, 100, 1000)]
    for text, found in zip(texts, anchors(spark, texts)):
        runs = len(text.split()) - fp.RUN + 1
        assert runs // 3 <= len(found) <= runs


def test_anchors_equal_a_plain_search(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (3, 4, 5, 9, 40, 300)]
    texts += ["漢字" * 9, "ab 漢 字cd " * 3 + "x", None, "word " * 30000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    hashed = {r.w: r.h for r in spark.createDataFrame(
        [(w,) for w in [*"abcdefgh", "漢", "字", "ab", "cd", "x", "word", ""]], "w string").selectExpr("w", "xxhash64(w) h").collect()}
    for r in fp.with_anchors(rows, "text", "a").collect():
        spaced = re.sub("([漢字])", r" \1 ", r.text or "")
        words = [hashed[w] for w in re.split(r"[ \t-\r]+", spaced)]
        runs = [words[i:i + 4] for i in range(len(words) - 3)]
        assert len(r.a) == max(1, sum(min(run) in (run[0], run[-1]) for run in runs))


def test_short_and_odd_texts_have_one_anchor(spark):
    found = anchors(spark, [None, "", "one", "one two", "one", "\t \n"])
    assert [len(a) for a in found] == [1] * 6
    assert found[0] == found[1] != found[2] == found[4] != found[3]


def test_document_fingerprints(spark, corpus):
    rng = random.Random(9)
    texts = {1: made_up(rng, 200), 4: "ñandú 🙂 " * 30, 5: None, 9: "x", 12: made_up(rng, 60), 20: made_up(rng, 200)}
    texts[21] = texts[20]
    base = corpus(rows=[(i, t, None, None, None) for i, t in texts.items()])
    got = {r.doc_id: r for r in fp.document_fingerprints(spark, base).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert got[i].n_chars == len(own)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    assert got[20].fingerprint == got[21].fingerprint and got[20].near_next == 1
    assert got[1].near_edited > 0.2 > got[1].near_next


def test_repeated_and_null_ids_keep_one_row_each(spark, corpus):
    rows = [(None, "first of all"), (3, "a b c"), (3, "a b c"), (3, "another text"), (7, None), (7, None), (9, "end")]
    got = fp.document_fingerprints(spark, corpus(rows=[(i, t, None, None, None) for i, t in rows])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((i or 0, len(t or "")) for i, t in rows)
    last = next(r for r in got if r.doc_id == 9)
    assert last.edited_sha256 == hashlib.sha256(b"enf").hexdigest()


def test_half_of_a_short_text_still_holds_anchors(spark, corpus):
    rng = random.Random(13)
    texts = [made_up(rng, 12) for _ in range(40)] + ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(30))]
    got = fp.document_fingerprints(spark, corpus(rows=[(i, t, None, None, None) for i, t in enumerate(texts)])).collect()
    assert sum(r.near_edited > 0 for r in got) >= 0.8 * len(got)
    assert next(r for r in got if r.doc_id == 40).near_edited > 0.2


def test_shared_anchors_point_at_the_passage(spark):
    rng = random.Random(11)
    passage = made_up(rng, 60)
    rows = [(1, passage), (2, f"{made_up(rng, 40)} {passage}"), (3, made_up(rng, 90)), (4, None)]
    shared = fp.shared_anchors(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    steps = {tuple(sorted((r.doc_id, r.place) for r in shared if r.anchor == a)) for a in {r.anchor for r in shared}}
    assert {tuple(d for d, _ in s) for s in steps} == {(1, 2)} and len({s[1][1] - s[0][1] for s in steps}) == 1


def test_empty_table(spark, corpus):
    assert fp.document_fingerprints(spark, corpus()).count() == 0
