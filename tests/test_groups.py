"""Connected groups (households, duplicate persons) against a union-find model."""

import duckdb
import pytest

from clinicflow.operators import graph
from clinicflow.operators.graph import connected_groups
from clinicflow.plans import analytics as a


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for m, k in pairs:
        find(m)
        if k in by_key:
            ra, rb = find(m), find(by_key[k])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_key[k] = m
    members = {}
    for m in parent:
        members.setdefault(find(m), []).append(m)
    out = {}
    for ms in members.values():
        for m in ms:
            out[m] = (min(ms), len(ms))
    return out


def test_connected_groups_small(spark):
    # a chain through keys, a star on one hot key, a loner, repeated edges
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"),
             (10, "h"), (11, "h"), (12, "h"), (13, "h"), (20, "z"), (1, "a")]
    df = spark.createDataFrame(edges, "m long, k string")
    got = {r.m: (r.group, r.size) for r in connected_groups(df, "m", "k").collect()}
    assert got == union_find_groups(edges)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    state = graph._state
    monkeypatch.setattr(graph, "_contract", lambda batches: batches)  # the steps alone must converge
    monkeypatch.setattr(graph, "_state", lambda links: rounds.append(1) or state(links))
    monkeypatch.setattr(graph, "PER_TASK", 100)
    order = [(i * 61) % 300 for i in range(300)]  # neighbours in the chain have far-apart ids
    edges = [(m, k) for i, m in enumerate(order) for k in (i, i + 1)]
    got = connected_groups(spark.createDataFrame(edges, "m long, k long"), "m", "k")
    assert {(r.group, r.size) for r in got.collect()} == {(0, 300)}
    assert len(rounds) <= 20


def test_links_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "PER_TASK", 50)
    edges = [(m, k) for m in range(400) for k in (m * 7 % 150, 1000 + m * 11 % 170)] + [(m, -1) for m in range(500, 700)]
    got = {r.m: (r.group, r.size) for r in
           connected_groups(spark.createDataFrame(edges, "m long, k long"), "m", "k").collect()}
    assert got == union_find_groups(edges)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_households_match_union_find(spark, root, folder):
    path = f"{root}/{folder}/personacontacto.parquet"
    pairs = duckdb.sql(f"SELECT id_persona, id_contacto FROM '{path}' "
                       "WHERE id_persona IS NOT NULL AND id_contacto IS NOT NULL").fetchall()
    want = union_find_groups(pairs)
    got = {r.id_persona: (r.hogar, r.miembros)
           for r in a.shared_contact_households(spark, f"{root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_duplicate_clusters_match_union_find(spark, root, folder):
    import re
    path = f"{root}/{folder}/persona.parquet"
    rows = duckdb.sql(f"SELECT id_persona, ci, nombre, apellidopaterno, apellidomaterno FROM '{path}'").fetchall()

    def norm(s):
        return None if s is None else re.sub(r"\s+", " ", s).strip().lower()

    pairs = []
    for pid, ci, n, ap, am in rows:
        if ci is not None:
            digits = re.sub(r"[^0-9]", "", ci).lstrip("0")
            if digits:
                pairs.append((pid, "ci:" + digits))
        names = [norm(n), norm(ap), norm(am)]
        if all(x is not None for x in names):
            pairs.append((pid, "nm:" + "|".join(names)))
        pairs.append((pid, f"self:{pid}"))
    want = {m: g for m, g in union_find_groups(pairs).items() if g[1] > 1}
    got = {r.id_persona: (r.grupo, r.tamano)
           for r in a.person_duplicate_clusters(spark, f"{root}/{folder}").collect()}
    assert got == want
