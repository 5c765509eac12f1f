"""Nearest neighbours by largest inner product, from one-bit codes.

Vectors are centred and turned by one random rotation; only the signs are kept,
packed eight to a byte.  With two correction scalars for each vector (its
distance from the centre, and how well its signs fit it) the code gives an
unbiased estimate of any inner product and a bound on the error.  For each
query the exact inner products of the k best estimates come first; then only
vectors whose upper bound reaches the k-th of these are computed exactly.

Queries and vectors meet in blocks of bounded size; each block returns its k
best for each query, and the best of these are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import read
from clinicflow.session import reliable_checkpoints

K = 20
EVERY = 20
BOUND = 3.0  # standard errors that an error bound spans
ROWS, QUERIES = 20_000, 1_000  # of a block
_SEED = 1


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))[0]


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _centre(size: int, centre: np.ndarray) -> np.ndarray:
    """The common centre for vectors of its length, zero for all others: it makes codes sharper, not results."""
    return centre if size == len(centre) else np.zeros(size)


def build_index(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """(vec_id, embedding, size, code, apart, fit) of vectors, whatever their length ``size``."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                turned = (np.stack(rows["embedding"]).astype(np.float64) - _centre(size, centre)) @ rotation(size)
                apart = np.linalg.norm(turned, axis=1)
                fit = np.abs(turned).sum(axis=1) / np.sqrt(size) / np.where(apart > 0, apart, 1)
                yield rows.assign(size=size, code=[c.tobytes() for c in np.packbits(turned > 0, axis=1)], apart=apart,
                                  fit=np.where(apart > 0, fit, 1))

    return vectors.mapInPandas(encode, "vec_id long, embedding array<double>, size int, code binary, apart double, fit double")


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each vec_id; if its vectors differ, the first in order."""
    if rows["vec_id"].is_unique:
        return rows
    return rows.assign(order=[tuple(e) for e in rows["embedding"]]).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")


def _search(k: int, common: np.ndarray):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows, queries = _once(rows), _once(queries)
        if len(rows) and len(queries):
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"])
            size = vectors.shape[1]
            centre = _centre(size, common)
            asked = np.stack(queries["embedding"])
            bits = np.unpackbits(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1), axis=1)
            signs = bits[:, :size].astype(np.float32) * 2 - 1
            turned = (asked - centre) @ rotation(size)
            apart, fit = rows["apart"].to_numpy(), rows["fit"].to_numpy()
            scale = apart / fit / np.sqrt(size)
            spread = BOUND * apart * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(size - 1, 1))
            rest = vectors @ centre - centre @ centre  # what centring took from the product, but for the query's part
            guesses = (turned.astype(np.float32) @ signs.T) * scale + rest + (asked @ centre)[:, None]
            for query, vector, guess, length in zip(queries["vec_id"].tolist(), asked, guesses,
                                                    np.linalg.norm(turned, axis=1)):
                guess[ids == query] = -np.inf
                first = np.argpartition(-guess, k)[:k] if len(guess) > k else np.arange(len(guess))
                least = np.einsum("ij,j->i", vectors[first], vector)[guess[first] > -np.inf]
                enough = guess + spread * length >= (least.min() if len(least) >= k else -np.inf)
                enough[first] = True
                near = np.flatnonzero(enough & (ids != query))
                score = np.einsum("ij,j->i", vectors[near], vector)
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found in ``vectors`` for each query.

    Both have vec_id and embedding.  A vector is no neighbour of itself; equal
    scores go by vec_id.  Vectors of any length are searched, each among those
    of its own length.  Vectors that are null or zero or have a null or
    non-finite component take no part, nor do rows without vec_id.  Rows that
    repeat a vec_id count once for each length, with the lowest of their vectors.
    """
    reliable_checkpoints(vectors)

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                .where(F.col("vec_id").isNotNull() & usable("embedding")))

    rows, asked = clean(vectors), clean(queries).withColumn("size", F.size("embedding")).checkpoint()
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = lengths or (1, 0)
    means = rows.where(F.size("embedding") == size).agg(*[F.avg(F.get("embedding", F.lit(i))) for i in range(size)]).first()
    centre = np.array([m or 0.0 for m in means])
    index = build_index(rows, centre).checkpoint()
    slices, blocks = -(-n // ROWS) or 1, -(-asked.count() // QUERIES) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    cells = index.withColumn("i", dealt(slices)).withColumn("j", each(blocks)).groupBy("size", "i", "j")
    found = cells.cogroup(asked.withColumn("j", dealt(blocks)).withColumn("i", each(slices)).groupBy("size", "i", "j")) \
        .applyInPandas(lambda a, b: _search(k, centre)(a, b), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The nearest vectors of every twentieth vector."""
    vectors = read(spark, base, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
