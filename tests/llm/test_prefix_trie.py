"""The tree of shared beginnings against a plain dictionary of prefixes."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from clinicflow.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string"


def rebuilt(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    turns = {c: [t[1:] for t in sorted(own)] for c, own in turns.items()}
    start = {c: zlib.crc32(str(c).encode()) % 4 for c in turns}
    return {c: turns.get(c - c % 20, [])[:start[c]] + own[start[c]:] for c, own in turns.items()}


def plain(rows):
    convs = rebuilt(rows)
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for p, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(own) - 1) * words
    return sorted((min(own), len(p), min(members[p[:-1]]) if p else -1, len(own), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, own in members.items())


def check(spark, corpus, rows):
    base = corpus(SCHEMA, "conversations", rows)
    got = [tuple(-1 if v is None else v for v in r) for r in pt.conversation_tree(spark, base).collect()]
    want = plain(rows)
    assert sorted(got) == want
    return want


def test_equals_a_plain_dictionary(spark, corpus):
    rnd = random.Random(4)  # made-up turns
    rows = [(c, t, rnd.choice(["user", "assistant"]), rnd.choice(["Yes.", "No, thanks", "yes.", "", "a\tb  c\n"]))
            for c in rnd.sample(range(700), 250) for t in range(rnd.randint(1, 6))]
    rows += [(703, None, None, None), (703, 0, "user", "x"), (703, 0, "user", "x"), (703, 0, "user", "w"),
             (None, 0, "user", "nobody's turn"), (704, 5, None, "late"), (705, 1, "", "late")]
    rnd.shuffle(rows)
    assert len(check(spark, corpus, rows)) > 300


def test_one_very_long_conversation_and_many_copies(spark, corpus):
    rows = [(40, t, "user", f"turn {t % 50}") for t in range(900)]
    rows += [(c, t, "user", f"turn {t}") for c in range(1000, 1400) for t in range(3)]
    check(spark, corpus, rows)


def test_empty_table(spark, corpus):
    assert pt.conversation_tree(spark, corpus(SCHEMA, "conversations")).collect() == []
