"""Token counts by merging whole batches of words in step.

A byte-level BPE vocabulary encodes each pre-token on its own: it joins the
adjacent pair of lowest rank until no pair has a rank.  Here all new pre-tokens
of a batch lie end to end in one numpy array.  Each round finds the lowest-rank
pair of every pre-token and joins it in all of them at once; what is left of a
pre-token when none of its pairs has a rank are its tokens.  Only their number
is kept.

Counts are remembered per worker for parts of text seen before, up to
``REMEMBERED`` of them, which bounds memory and never changes a count.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.pretokens import parts, pretokens
from clinicflow.llm.tables import read, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
CONTEXT = 512
REMEMBERED = 800_000
_BATCH = 1 << 15
_GROUP_CHARS = 4_000_000
_NONE = np.iinfo(np.int64).max


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable Latin-1, else 256 and up."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairMerger:
    """The merges of one vocabulary file, applied to many byte strings in step."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.specials = [t["content"] for t in spec.get("added_tokens", [])]
        self._size = max(vocab.values()) + 1
        self._symbol = np.array([vocab[c] for c in _byte_symbols()], dtype=np.int64)
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in pairs], dtype=np.int64)
        self._rank = np.argsort(keys, kind="stable")
        self._key = keys[self._rank]
        self._joined = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._size + right
        at = np.minimum(np.searchsorted(self._key, key), len(self._key) - 1)
        return np.where(self._key[at] == key, self._rank[at], _NONE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each (non-empty) byte string."""
        out = np.zeros(len(words), dtype=np.int64)
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word = np.arange(len(words))
        symbol = self._symbol[np.frombuffer(b"".join(words), dtype=np.uint8)]
        start = np.cumsum(length) - length
        rank = np.full(len(symbol), _NONE)  # of the pair that begins at each place
        rank[:-1] = self._ranks(symbol[:-1], symbol[1:])
        rank[start + length - 1] = _NONE
        while len(word):
            lowest = np.minimum.reduceat(rank, start)
            open_ = lowest != _NONE
            if not open_.all():  # these words are done
                out[word[~open_]] = length[~open_]
                keep = np.repeat(open_, length)
                symbol, rank = symbol[keep], rank[keep]
                word, length, lowest = word[open_], length[open_], lowest[open_]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, length))
            # in a run of equal symbols the pairs overlap: take every other one from the left
            step = np.arange(len(at))
            first = np.concatenate([[True], np.diff(at) != 1])
            at = at[(step - np.maximum.accumulate(np.where(first, step, 0))) % 2 == 0]
            owner = np.repeat(np.arange(len(word)), length)[at]
            symbol[at] = self._joined[rank[at]]
            ends = np.zeros(len(symbol), dtype=bool)
            ends[np.cumsum(length) - 1] = True
            last = ends[at + 1]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            symbol, rank = symbol[keep], rank[keep]
            length = length - np.bincount(owner, minlength=len(word))
            start = np.cumsum(length) - length
            at = at - np.arange(len(at))
            inner = at[~last]
            rank[at[last]] = _NONE
            rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])
            begins = np.zeros(len(symbol), dtype=bool)
            begins[start] = True
            before = at[~begins[at]] - 1
            rank[before] = self._ranks(symbol[before], symbol[before + 1])
        return out


class TokenCounter:
    """Counts the tokens of whole texts, remembering parts already counted."""

    def __init__(self, path: str):
        self._merger = PairMerger(path)
        self._special = re.compile("|".join(map(re.escape, self._merger.specials))) if self._merger.specials else None
        self._seen: dict[str, int] = {}

    def _learn(self, new: list[str]) -> dict[str, int]:
        learned: dict[str, int] = {}
        for i in range(0, len(new), _BATCH):
            some = new[i:i + _BATCH]
            found = [pretokens(p) for p in some]
            words = list({w for ws in found for w in ws})
            tokens = dict(zip(words, self._merger.count([w.encode() for w in words]).tolist()))
            learned.update((p, sum(tokens[w] for w in ws)) for p, ws in zip(some, found))
        if len(self._seen) + len(learned) > REMEMBERED:
            self._seen.clear()
        self._seen.update(learned)
        return learned

    def _plain(self, texts: list[str]) -> list[int]:
        """Tokens of texts that hold no special string."""
        keys = []
        for text in texts:
            head, *rest = parts(text)
            keys.append([head, *[" " + p for p in rest]] if text else [])
        found = [list(map(self._seen.get, ks)) for ks in keys]
        new = {k for ks, ns in zip(keys, found) if None in ns for k, n in zip(ks, ns) if n is None}
        if not new:
            return list(map(sum, found))
        known = {k: n for ks, ns in zip(keys, found) if None in ns for k, n in zip(ks, ns) if n is not None}
        known.update(self._learn(list(new)))
        return [sum(known[k] for k in ks) if None in ns else sum(ns) for ks, ns in zip(keys, found)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string in it is one token, as the library has it."""
        pieces, of, specials = [], [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            own = self._special.split(text) if self._special else [text]
            specials[i] = len(own) - 1
            pieces += own
            of += [i] * len(own)
        counts = np.bincount(of, weights=self._plain(pieces), minlength=len(texts)).astype(np.int64)
        return (counts + specials).tolist()


def _groups(texts: pd.Series) -> Iterator[list[str]]:
    """Consecutive texts of about ``_GROUP_CHARS`` characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(texts: DataFrame, column: str, path: str, out: str = "n_tokens") -> DataFrame:
    """Add ``out``: the number of tokens of ``column`` under the vocabulary file at ``path``.

    A null or empty text has 0 tokens.  No begin, end or other token is added.
    A column already named ``out`` is replaced.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(path)
        for texts in batches:
            yield pd.Series([n for group in _groups(texts) for n in counter.count(group)], dtype="int64")

    return texts.withColumn(out, count(F.coalesce(F.col(column), F.lit(""))))


def document_token_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it is longer than one context window."""
    docs = read(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_counts(docs, "text", tokenizer_file(VOCABULARY, folder))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT).alias("over_limit"))
