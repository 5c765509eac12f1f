import numpy as np

from clinicflow.llm import neighbours as nb

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(vectors, queries, k):
    out = {}
    for q in queries:
        scored = sorted((-float(np.dot(vectors[q].astype(float), v.astype(float))), i)
                        for i, v in vectors.items() if i != q)
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def test_recall_and_scores_against_brute_force(spark, corpus):
    rng = np.random.default_rng(3)
    middle = rng.standard_normal((8, 48))
    vectors = {i: (middle[i % 8] + rng.standard_normal(48)).astype(np.float32) for i in range(3000)}
    base = corpus(SCHEMA, "embeddings", [(i, v.tolist(), 0) for i, v in vectors.items()])
    got = {}
    for r in nb.similar_vectors(spark, base).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    want = brute_force(vectors, range(0, 3000, 20), 20)
    assert set(got) == set(want) and all(sorted(g) == list(range(1, 21)) for g in got.values())
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q].values()}) for q in want)
    assert hits >= 0.98 * 20 * len(want)
    for q, found in got.items():
        for i, score in found.values():
            assert abs(score - float(np.dot(vectors[q].astype(float), vectors[i].astype(float)))) < 1e-9


def test_odd_vectors_ties_and_few_candidates(spark, corpus):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.0, 0.0], 0), (4, None, 0),
            (5, [nan, 1.0], 0), (6, [inf, 1.0], 0), (7, [1.0, None], 0), (8, [-1.0, 2.0], None), (20, [0.0, 0.0], 0),
            (40, None, 0), (9, [1.0, 2.0, 3.0], 0), (None, [1.0, 1.0], 0)]
    got = nb.similar_vectors(spark, corpus(SCHEMA, "embeddings", rows)).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, -1.0)]


def test_repeated_rows_and_other_lengths(spark, corpus):
    rng = np.random.default_rng(5)
    long = {i: rng.standard_normal(16).astype(np.float32) for i in range(200)}
    short = {i: rng.standard_normal(7).astype(np.float32) for i in range(500, 560)}
    rows = [(i, v.tolist(), 0) for i, v in [*long.items(), *short.items(), *long.items()]]
    rows += [(20, [9.0] * 16, 0)]  # a second vector under one id: the lower one counts
    long[20] = min(long[20], np.full(16, 9.0, np.float32), key=tuple)
    got = {}
    for r in nb.similar_vectors(spark, corpus(SCHEMA, "embeddings", rows)).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    want = brute_force(long, range(0, 200, 20), 20) | brute_force(short, range(500, 560, 20), 20)
    assert {q: [i for _, i in sorted(found)] for q, found in got.items()} == {q: [i for i, _ in w] for q, w in want.items()}


def test_empty_table(spark, corpus):
    assert nb.similar_vectors(spark, corpus(SCHEMA, "embeddings")).count() == 0
