import zlib

import numpy as np

from clinicflow.llm import language as lg

# two invented languages with their own syllables, made up for the test
SYLLABLES = {"aa": ["ka", "lo", "mi", "tun", "re"], "bb": ["schu", "erg", "pfi", "oz", "ung"]}


def sentence(lang, rng, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words)).capitalize() + "."


def plain_ngrams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    out = []
    for w in words:
        padded = f" {w} "
        out += list(w) + [padded[i:i + 2] for i in range(len(padded) - 1)] + [padded[i:i + 3] for i in range(len(w))]
    return sorted(out)


def test_ngrams_equal_a_plain_count():
    texts = ["Añb c", "", "123", "über-x!", "a", "İs", "漢字 ok"]
    grams, owner = lg._ngrams(texts)
    for i, text in enumerate(texts):
        got = []
        for g in grams[owner == i].tolist():
            codes = []
            while g:
                codes.append(g & 0x1FFFFF)
                g >>= 21
            got.append(codes[::-1])
        want = [[0 if c == " " else ord(c) for c in w] for w in plain_ngrams(text)]
        # a packed n-gram drops the edge mark in front
        assert sorted(got) == sorted(w[1:] if w[0] == 0 else w for w in want)


def test_held_out_documents_get_their_language(spark, corpus):
    rng = np.random.default_rng(3)
    rows = [(i, sentence(lang, rng, 40), lang, "s", 0) for i in range(120) for lang in [["aa", "bb"][i % 2]]]
    rows += [(900, None, "aa", "s", 0), (901, "", "bb", None, 0), (902, "12 -- 34", "aa", "s", 0),
             (903, sentence("bb", rng, 30), None, "s", 0), (904, sentence("aa", rng, 9000), "aa", "s", 0)]
    got = {r.doc_id: r for r in lg.document_languages(spark, corpus(rows=rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in rows[:120])
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())


def test_labels_of_held_out_documents_teach_nothing(spark, corpus):
    rng = np.random.default_rng(4)
    held = [i for i in range(60) if zlib.crc32(str(i).encode()) % 3 == 1]
    rows = [(i, sentence("aa", rng, 20), "only_held" if i in held else "aa", "s", 0) for i in range(60)]
    assert {r.lang_pred for r in lg.document_languages(spark, corpus(rows=rows)).collect()} == {"aa"}


def test_nothing_to_learn_from_and_empty_table(spark, corpus):
    unlabelled = lg.document_languages(spark, corpus(rows=[(1, "algo de texto", None, "s", 0)])).collect()
    assert [(r.lang_pred, r.score) for r in unlabelled] == [("und", 0.0)]


def test_empty_table(spark, corpus):
    assert lg.document_languages(spark, corpus()).count() == 0


def test_filter_keeps_known_languages_only(spark):
    rng = np.random.default_rng(5)
    rows = [(i, sentence("aa", rng, 40), "aa" if i else None) for i in range(30)]
    rows += [(50, "漢字" * 40, None), (51, "...", "aa"), (52, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in lg.in_known_language(spark, docs, "").collect()}
    assert kept == {i: "aa" for i in range(30)}
