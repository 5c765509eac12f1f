"""Near-duplicate documents: MinHash with tensored banding, then exact checks.

Banding needs many table keys, each made of several minhashes.  Here two small
collections of short keys are computed for each document, and every pair of one
key from each collection is a table key: ``SIDE`` squared tables from
``2 * SIDE * WIDTH`` minhashes.  Two documents that share 75% of their shingles
meet in some table with a chance of 99.9%, and closer ones more surely.

Documents in one table bucket are not paired with each other.  Each links to
one of its bucket (:func:`clinicflow.operators.graph.star_pairs`), and links
are confirmed on full shingle sets in three passes:

1. each document against the partner it meets in most tables;
2. where a bucket still joins different groups, all members of each group against
   all members of the largest one there and of every large one, in blocks;
3. where a bucket still joins different groups besides those, all their documents
   in it against each other, in blocks.

So a group of very many near copies costs about one comparison for each copy,
not one for each pair, and yet any two similar documents of a bucket end in one
group, whatever else is in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.shingles import mix, shingle_sets
from clinicflow.llm.tables import read
from clinicflow.operators.graph import connected_roots, star_links, star_pairs
from clinicflow.session import reliable_checkpoints

SIDE = 10
WIDTH = 2
PERCENT = 75
BLOCK = 1000
LARGE = 100  # documents of a group that every other group in its buckets is compared with, whole
_SALTS = np.random.default_rng(75).integers(1, 1 << 63, 2 * SIDE * WIDTH, dtype=np.uint64)
_SETS = "doc_id long, shingles binary"


def _minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minhashes for each non-empty set."""
    together = np.concatenate(sets)
    start = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(mix(together ^ salt), start) for salt in _SALTS], axis=1)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.iloc[at:at + 500]
            sets = shingle_sets(rows["text"].tolist())
            full = [s for s in sets if len(s)]
            parts = iter(())
            if full:
                hashes = _minhashes(full).reshape(len(full), 2 * SIDE, WIDTH)
                parts = iter(mix(hashes[:, :, 0] * np.uint64(3) + hashes[:, :, 1]).view(np.int64))
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].astype("Int64"),
                "n_shingles": [len(s) for s in sets],
                # two sums over the set name it
                "set_a": pd.array([int(s.sum().view(np.int64)) if len(s) else None for s in sets], dtype="Int64"),
                "set_b": pd.array([int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets],
                                  dtype="Int64"),
                "parts": [next(parts) if len(s) else None for s in sets]})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.iloc[at:at + 500]
            yield pd.DataFrame({"doc_id": rows["doc_id"],
                                "shingles": [s.tobytes() for s in shingle_sets(rows["text"].tolist())]})


def _buckets(heads: DataFrame) -> DataFrame:
    """(doc_id, l, r): the table keys of each document whose two halves other documents have too."""
    parts = heads.select("doc_id", F.posexplode("parts").alias("i", "part"))
    shared = parts.groupBy("i", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    kept = parts.join(shared, ["i", "part"]).groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("i") < SIDE, F.xxhash64("i", "part"))).alias("left"),
        F.collect_list(F.when(F.col("i") >= SIDE, F.xxhash64("i", "part"))).alias("right"))
    return (kept.select("doc_id", F.explode("left").alias("l"), "right")
            .select("doc_id", "l", F.explode("right").alias("r")))


class _Index:
    """Shingle sets, to be compared with one more set at a time."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.sizes = np.array([len(s) for s in sets])
        self.values, self.owner = values[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def near(self, shingles: np.ndarray) -> np.ndarray:
        """Places of the sets that are similar to ``shingles``."""
        low, high = np.searchsorted(self.values, shingles), np.searchsorted(self.values, shingles, "right")
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(self.owner[at], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= PERCENT * (self.sizes + len(shingles) - common))


def _matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the sets of each cell: its base rows come first, then every other row meets them all."""
    cell, base, index = None, [], None
    for batch in batches:
        found = []
        for doc, key, is_base, raw in zip(batch["doc_id"].tolist(), zip(batch["cell"], batch["i"], batch["j"]),
                                          batch["base"], batch["shingles"]):
            if key != cell:
                cell, base, index = key, [], None
            shingles = np.frombuffer(raw, dtype=np.uint64)
            if is_base:
                base.append((doc, shingles))
                continue
            if not base:
                continue
            index = index or _Index([s for _, s in base])
            found += [(doc, base[k][0]) for k in index.near(shingles)[:1]]
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _joined(docs: list[int], groups: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the groups of all similar documents."""
    found, group, index = [], np.array(groups), _Index(sets)
    for k, shingles in enumerate(sets):
        if (group == group[0]).all():
            break
        near = index.near(shingles)
        while len(near := near[group[near] != group[k]]):
            found.append((docs[k], docs[near[0]]))
            group[group == group[near[0]]] = group[k]
    return found


def _all_matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare all sets of each cell with each other."""
    cell, rows = None, []
    for batch in batches:
        found = []
        for key, doc, group, raw in zip(zip(batch["cell"], batch["i"], batch["j"]), batch["doc_id"].tolist(),
                                        batch["group"].tolist(), batch["shingles"]):
            if key != cell:
                found += _joined(*zip(*rows)) if rows else []
                cell, rows = key, []
            rows.append((doc, group, np.frombuffer(raw, dtype=np.uint64)))
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    if rows:
        yield pd.DataFrame(_joined(*zip(*rows)), columns=["a", "b"], dtype="int64")


def _confirmed(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) found in ``cells``: rows (doc_id, cell, i, j) with base, or with group to compare all."""
    based = "base" in cells.columns
    return (cells.join(sets, "doc_id").repartition("cell", "i", "j")
            .sortWithinPartitions("cell", "i", "j", *([F.desc("base")] if based else []))
            .mapInPandas(_matches if based else _all_matches, "a long, b long").checkpoint())


def _groups_met(buckets: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents of each group (doc_id, root, size), and the groups of each bucket that joins several.

    ``leads`` has the largest group of the bucket and all large ones.
    """
    group = connected_roots(links).withColumnsRenamed({"a": "doc_id", "b": "root"})
    size = group.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("size"))
    members = (group.join(size, "root").select("doc_id", "root", "size")
               .union(size.select(F.col("root").alias("doc_id"), "root", "size")).checkpoint())
    bucket, this = Window.partitionBy("l", "r"), F.struct("others", "root")
    met = (buckets.join(members, "doc_id", "left")
           .select("l", "r", F.coalesce("size", F.lit(1)).alias("others"), F.coalesce("root", "doc_id").alias("root"))
           .distinct()
           .withColumn("largest", F.max(this).over(bucket))
           .withColumn("leads", F.array_union(F.array("largest"),
                                              F.collect_list(F.when(F.col("others") >= LARGE, this)).over(bucket)))
           .withColumn("n", F.count(F.lit(1)).over(bucket)).where("n > 1").drop("largest", "n"))
    return members, met.checkpoint()


def _between_groups(members: DataFrame, met: DataFrame, tested: DataFrame) -> DataFrame:
    """Cells that compare, whole, each group with the leading ones that it meets in a bucket."""
    met = (met.withColumn("big", F.explode("leads")).where(F.struct("others", "root") < F.col("big"))
           .select(F.col("big.root").alias("cell"), F.col("big.others").alias("size"), "root", "others").distinct())
    a, b = F.greatest("cell", "root"), F.least("cell", "root")
    met = (met.withColumns({"a": a, "b": b}).join(tested, ["a", "b"], "left")
           .where("size > 1 or tested is null").drop("a", "b", "tested").checkpoint())
    grid = (met.groupBy("cell").agg(F.ceil(F.first("size") / BLOCK).cast("int").alias("ni"),
                                    F.ceil(F.sum("others") / (20 * BLOCK)).cast("int").alias("nj")).checkpoint())

    def with_members(df: DataFrame, root: str) -> DataFrame:
        """Each group's documents; one that was never linked is its own group."""
        named = members.select("doc_id", F.col("root").alias(root))
        return df.join(named, root, "left").withColumn("doc_id", F.coalesce("doc_id", root))

    def dealt(n: str) -> F.Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")

    base = (with_members(grid, "cell").withColumn("i", dealt("ni"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("nj") - 1))))
    others = (with_members(met.select("cell", "root").join(grid, "cell"), "root").withColumn("j", dealt("nj"))
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("ni") - 1))))
    columns = ["doc_id", "cell", "i", "j"]
    return (base.select(*columns, F.lit(True).alias("base"))
            .union(others.select(*columns, F.lit(False).alias("base"))))


def _within_buckets(buckets: DataFrame, members: DataFrame, met: DataFrame, links: DataFrame) -> DataFrame:
    """Cells that compare the documents of each bucket that still joins groups besides its leading ones."""
    now = connected_roots(links).withColumnsRenamed({"a": "root", "b": "group"})
    rest = (met.where(~F.array_contains("leads", F.struct("others", "root"))).select("l", "r", "root")
            .join(now, "root", "left").withColumn("group", F.coalesce("group", "root")).checkpoint())
    still = rest.groupBy("l", "r").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y")
    rest = rest.join(still.select("l", "r"), ["l", "r"]).checkpoint()
    docs = (buckets.join(rest.select("l", "r").distinct(), ["l", "r"], "left_semi")
            .join(members.select("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
            .join(rest, ["l", "r", "root"]).select("l", "r", "doc_id", "group").checkpoint())
    # of buckets with the same documents one is enough
    alike = docs.groupBy("l", "r").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                                       F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
    one = (alike.groupBy("n", "x", "y").agg(F.min(F.struct("l", "r")).alias("key"))
           .select("key.*", F.ceil(2 * F.col("n") / BLOCK).cast("int").alias("parts")).checkpoint())
    # each two parts of a bucket meet in a cell
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return (docs.join(one, ["l", "r"]).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where("part != other or parts = 1")
            .select("doc_id", F.xxhash64("l", "r").alias("cell"), F.least("part", "other").alias("i"),
                    F.greatest("part", "other").alias("j"), "group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document in ``docs`` (doc_id, text).

    Documents whose shingle sets have a Jaccard similarity of 0.75 or more are
    linked, and ``component_id`` is the smallest doc_id that links lead to.  A
    text that is null or has no word is linked with nothing; neither is a row
    without doc_id.  Rows that repeat a doc_id count as one document.
    """
    reliable_checkpoints(docs)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = docs.mapInPandas(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, parts array<long>").checkpoint()
    copies = star_links(sketch, "doc_id", ["set_a", "set_b"]).checkpoint()
    heads = (sketch.where("parts is not null and doc_id is not null").select("doc_id", "parts")
             .join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"))
    buckets = _buckets(heads.checkpoint()).checkpoint()
    pairs = star_pairs(buckets, "doc_id", ["l", "r"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    met = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(met, "doc_id", "left_semi").mapInPandas(_sets, _SETS).checkpoint()
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    cells = (best.select(F.explode(F.array(F.struct(F.col("a").alias("doc_id"), F.col("b").alias("cell"),
                                                    F.lit(False).alias("base")),
                                           F.struct(F.col("b").alias("doc_id"), F.col("b").alias("cell"),
                                                    F.lit(True).alias("base")))).alias("x"))
             .select("x.doc_id", "x.cell", F.lit(0).alias("i"), F.lit(0).alias("j"), "x.base").distinct())
    links = _confirmed(cells, sets)
    members, groups = _groups_met(buckets, links)
    links = links.union(_confirmed(_between_groups(members, groups, best.withColumn("tested", F.lit(True))), sets))
    links = links.union(_confirmed(_within_buckets(buckets, members, groups, links), sets))

    roots = connected_roots(links.union(copies)).withColumnsRenamed({"a": "doc_id", "b": "component_id"})
    return (sketch.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return (near_duplicate_groups(read(spark, base, "documents"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicate_groups(docs)
    gone = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
