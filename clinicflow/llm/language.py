"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
letters, word edges included), counted over every labelled text.  A document
gets the same kind of list from its whole text.  The out-of-place distance adds
up, over the document's n-grams, how far each one's rank is from its rank in
the profile; an n-gram that the profile lacks counts as the profile's length.
The language with the smallest distance wins.

N-grams are counted with numpy inside Arrow batches and summed with Spark, so
only the finished profiles (``PROFILE`` rows for each language) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import read

PROFILE = 400
UNKNOWN = "und"
LEAST = 0.2
_GROUP_CHARS = 2_000_000
_BITS = 21  # of a code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of lower-cased texts as packed code points, and the text each belongs to.

    Everything between two words is one edge mark (0).  N-grams never reach
    over a word edge to the next word.
    """
    lower = [t.lower() for t in texts]
    code = np.frombuffer(("\n" + "\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(lower)), [len(t) + 1 for t in lower])
    owner = np.concatenate([owner[:1], owner])  # the mark in front belongs to the first text
    letter = _letters()[code]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of a run of marks only the first stays
    keep[0] = True
    code, owner = np.where(letter, code, 0)[keep].astype(np.int64), owner[keep]
    a, b, c = code[:-2], code[1:-1], code[2:]
    pairs = (code[:-1] << _BITS) | code[1:]
    # a pair or triple belongs to the text of a letter in it
    pair_owner = np.where(code[:-1] > 0, owner[:-1], owner[1:])
    grams = [code[code > 0], pairs[pairs > 0], ((a << 2 * _BITS) | (b << _BITS) | c)[b > 0]]
    owners = [owner[code > 0], pair_owner[pairs > 0], owner[1:-1][b > 0]]
    return np.concatenate(grams), np.concatenate(owners)


def _groups(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows with about ``_GROUP_CHARS`` characters of text together."""
    sizes = batch["text"].str.len().to_numpy(dtype=np.int64)
    for _, group in batch.groupby((np.cumsum(sizes) - sizes) // _GROUP_CHARS, sort=False):
        yield group


def language_profiles(labelled: DataFrame, size: int = PROFILE) -> DataFrame:
    """(lang, gram, rank from 0): the ``size`` most frequent n-grams of every language.

    ``labelled`` has ``text`` and ``lang``; rows without either teach nothing.
    Equal counts rank by n-gram.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for group in _groups(rows):
                    gram, n = np.unique(_ngrams(group["text"].tolist())[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.withColumn("rank", place - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


class ProfileMatcher:
    """Finds the nearest of some language profiles for whole texts."""

    def __init__(self, profiles: pd.DataFrame, size: int = PROFILE):
        self.size = size
        self.langs = sorted(profiles["lang"].unique())
        self._gram = np.unique(profiles["gram"].to_numpy(dtype=np.int64))
        self._rank = np.full((len(self._gram) + 1, len(self.langs)), -1)  # the last row: in no profile
        self._rank[np.searchsorted(self._gram, profiles["gram"]),
                   np.searchsorted(self.langs, profiles["lang"])] = profiles["rank"]

    def _nearest(self, grams: np.ndarray) -> tuple[str, float]:
        gram, n = np.unique(grams, return_counts=True)
        top = gram[np.lexsort((gram, -n))[:self.size]]
        at = np.minimum(np.searchsorted(self._gram, top), len(self._gram) - 1)
        rank = self._rank[np.where(self._gram[at] == top, at, len(self._gram))]
        apart = np.where(rank < 0, self.size, np.abs(rank - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.langs[best], 1 - float(apart[best]) / (self.size * len(top))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """(language, closeness from 0 to 1) of each text; ``und`` and 0 where no letter is."""
        grams, owner = _ngrams(texts)
        order = np.argsort(owner, kind="stable")
        grams = grams[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        return [self._nearest(grams[a:b]) if b > a and self.langs else (UNKNOWN, 0.0)
                for a, b in zip([0, *ends[:-1]], ends)]


def identify_language(docs: DataFrame, labelled: DataFrame, size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learned from ``labelled``'s text and lang alone.

    The score is 1 minus the distance over the largest possible one.  A text
    that is null or has no letter gets ``und`` with score 0, and so does every
    text if nothing was labelled.  Columns of the same names are replaced.
    """
    learned = language_profiles(labelled, size).toPandas()
    profiles = docs.sparkSession.sparkContext.broadcast(ProfileMatcher(learned, size))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [x for group in _groups(texts.to_frame("text"))
                     for x in profiles.value.predict(group["text"].tolist())]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # so declared, a filter on the result doesn't predict a second time
    once = predict.asNondeterministic()
    return (docs.withColumn("_language", once(F.coalesce("text", F.lit(""))))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))


def held_out() -> F.Column:
    """Whether a document is kept from learning: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    found = identify_language(docs.drop("lang"), docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def in_known_language(spark: SparkSession, docs: DataFrame, base: str, least: float = LEAST) -> DataFrame:
    """Documents written in a language that the labelled documents teach.

    Goes: a text without letters, and one whose closeness to every profile is
    below ``least`` (a script or a jumble of letters that no profile knows).
    A missing ``lang`` is filled with the predicted one.
    """
    found = identify_language(docs, docs)
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))
