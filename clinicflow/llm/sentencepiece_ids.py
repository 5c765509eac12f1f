"""SentencePiece encoding and decoding, with very long documents encoded in parallel parts.

A BPE encoding is the one path through the lattice of pieces on which every two
neighbours are stable: encoding the two together gives the same two again.  With
weight 0 for stable neighbours and minus infinity for others it is a max-plus
shortest-path problem, so a long text can be cut anywhere:

1. each part gives a transfer matrix: from the piece that reaches over its left
   edge to those that can reach over its right edge;
2. a text's matrices are combined from both ends, which leaves one piece for
   every edge;
3. each part is traced back alone between its two pieces.

No piece of the vocabulary reaches from one word into the next, so inside a part
only the words at its edges need the lattice; the library encodes all between.
Only those words cost anything in steps 1 and 2, which run where the text lies;
the parts are then dealt to all tasks for step 3.  Shorter documents are one part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import read, tokenizer_file

MODEL = "piece_bpe_32k.model"
PART = 20_000
_ROWS = 500
_MARK = "▁"  # stands for a space in pieces
_WORD = re.compile(f"(?<=[^{_MARK}]){_MARK}")
State = tuple[int, str]  # characters of a piece beyond an edge, and the piece


class Lattice:
    """The pieces of one BPE model."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        sp = self.library
        usual = [i for i in range(sp.get_piece_size())
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in usual}
        self.longest = max(map(len, self.score))
        self.stable = lru_cache(maxsize=200_000)(self._stable)

    def _stable(self, a: str, b: str) -> bool:
        parts = list(a + b)
        while True:
            joins = [(-self.score[x + y], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.score]
            if not joins:
                return parts == [a, b]
            i = min(joins)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def ids(self, pieces: list[str]) -> list[int]:
        out = []
        for p in pieces:  # a character that is no piece becomes its bytes
            out += ([self.library.piece_to_id(p)] if p in self.score
                    else [self.library.piece_to_id(f"<0x{b:02X}>") for b in p.encode()])
        return out

    def plain(self, text: str) -> list[int]:
        """Ids of whole words: ``text`` starts with the mark of a space."""
        return self.library.encode(text[1:].replace(_MARK, " ")) if text else []

    def edge_states(self, text: str, edge: int) -> list[State]:
        """All pieces that hold the character before ``edge``."""
        return [(e - edge, text[s:e]) for s in range(max(0, edge - self.longest), edge)
                for e in range(edge, min(len(text), s + self.longest) + 1) if e == s + 1 or text[s:e] in self.score]

    def follow(self, text: str, begin: int, first: str | None, end: int) -> dict[int, str]:
        """The last piece of the only stable path from ``first`` to each place up to ``end``."""
        last: dict[int, str | None] = {begin: first}
        for to in range(begin + 1, end + 1):
            for s in range(max(begin, to - self.longest), to):
                piece = text[s:to]
                if s in last and (len(piece) == 1 or piece in self.score) and (
                        last[s] is None or self.stable(last[s], piece)):
                    last[to] = piece
                    break
        return last


@lru_cache(maxsize=1)
def _lattice(path: str) -> Lattice:
    return Lattice(path)


def windows(text: str, size: int, longest: int) -> Iterator[tuple[str, int, int]]:
    """Each part with a piece's length of context on both sides, and where its edges are in there."""
    for begin in range(0, len(text), size):
        left, end = max(0, begin - longest), min(len(text), begin + size)
        yield text[left:end + longest], begin - left, end - left


def _words(text: str, begin: int, end: int) -> list[int]:
    """Where words begin in this part."""
    return [m.start() for m in _WORD.finditer(text, begin, end)]


def transfer(lat: Lattice, text: str, begin: int, end: int) -> list[tuple[State, State]]:
    """Pairs of edge states that a stable path through this part connects."""
    entries = lat.edge_states(text, begin) if begin else [(0, "")]
    exits = lat.edge_states(text, end)
    words = _words(text, begin, end)
    found = []
    after = lat.follow(text, words[-1], None, end + lat.longest if end + lat.longest < len(text) else len(text)) \
        if words else {}
    for over, piece in entries:
        at = begin + over
        if words and at <= words[0]:  # all paths to the first new word go on alike
            path = lat.follow(text, at, piece or None, words[0])
            ends = after if words[0] in path else {}
        elif words and at > words[0]:
            continue
        else:
            ends = lat.follow(text, at, piece or None, min(len(text), end + lat.longest))
            if at >= end and (at - end, piece) in exits:  # the piece reaches over the whole part
                found.append(((over, piece), (at - end, piece)))
        found += [((over, piece), (o, p)) for o, p in exits if ends.get(end + o) == p and end + o - len(p) >= begin]
    return found


def combine(matrices: list[list[tuple[State, State]]]) -> list[State]:
    """The piece over each edge of a text, from its parts' matrices."""
    ahead = [{(0, "")}]
    for m in matrices:
        ahead.append({b for a, b in m if a in ahead[-1]})
    back = [{s for s in ahead[-1] if s[0] == 0}]
    for m in reversed(matrices):
        back.append({a for a, b in m if b in back[-1]})
    return [min(a & b) for a, b in zip(ahead, reversed(back))]  # one piece each


def trace(lat: Lattice, text: str, begin: int, end: int, entry: State, leave: State) -> list[int]:
    """Ids of the pieces that begin in this part, given the pieces over its edges."""
    at, stop = begin + entry[0], end + leave[0]
    if at >= end:
        return []

    def pieces(a: int, first: str | None, b: int) -> list[str]:
        last, out = lat.follow(text, a, first, b), []
        while b > a:
            out.append(last[b])
            b -= len(last[b])
        return out[::-1]

    words = [w for w in _words(text, begin, end) if w >= at]
    if not words:
        return lat.ids(pieces(at, entry[1] or None, stop))
    return (lat.ids(pieces(at, entry[1] or None, words[0])) + lat.plain(text[words[0]:words[-1]])
            + lat.ids(pieces(words[-1], None, stop)))


def _restore(library: sentencepiece.SentencePieceProcessor, part: int, ids: np.ndarray) -> str:
    """The text of one part; an id in front keeps a later part's first space."""
    return library.decode([library.piece_to_id("a"), *ids.tolist()])[1:] if part else library.decode(ids.tolist())


def encode(docs: DataFrame, path: str, part: int = PART, decoded: bool = False) -> DataFrame:
    """The ids of ``text`` as rows (all other columns, part, ids), one for each part of a text.

    ``path`` is a BPE model with the identity normaliser.  A text shorter than
    ``part`` characters is one row, part 0; a null text has no ids.  A text's
    ids are those of its parts in order; no begin or end token is added.  With
    ``decoded``, the same pass also turns the ids back into text, in a column of
    that name.  Columns named ``part``, ``ids`` or ``decoded`` are replaced.
    """
    docs = docs.drop("part", "ids", "decoded")
    found = "ids array<int>, decoded string"
    longest = _lattice(path).longest

    def result(parts: Iterable[int], ids: list[np.ndarray]) -> pd.DataFrame:
        library = _lattice(path).library
        return pd.DataFrame({"ids": ids, "decoded": [_restore(library, p, i) if decoded else None
                                                     for p, i in zip(parts, ids)]})

    @F.pandas_udf(found)
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        library = _lattice(path).library
        for texts in batches:
            for at in range(0, len(texts), _ROWS):  # ids of few texts at a time are in memory
                ids = [np.array(library.encode(t), dtype=np.int32) for t in texts[at:at + _ROWS]]
                yield result([0] * len(ids), ids)

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lat = _lattice(path)
        for batch in batches:
            for key, text in zip(batch["key"], batch["marked"]):
                found = combine([transfer(lat, *w) for w in windows(text, part, lat.longest)])
                yield pd.DataFrame({"key": key, "part": range(len(found) - 1), "entry": [o for o, _ in found[:-1]],
                                    "piece": [p for _, p in found[:-1]], "leave": [o for o, _ in found[1:]]})

    @F.pandas_udf(found)
    def traced(part: pd.Series, text: pd.Series, begin: pd.Series, end: pd.Series, entry: pd.Series,
               piece: pd.Series, leave: pd.Series) -> pd.DataFrame:
        lat = _lattice(path)
        return result(part, [np.array(trace(lat, t, b, e, (o, p), (to, "")), dtype=np.int32)
                             for t, b, e, o, p, to in zip(text, begin, end, entry, piece, leave)])

    is_long = F.coalesce(F.length("text") >= part, F.lit(False))
    others = [c for c in docs.columns if c != "text"]
    short = docs.where(~is_long).select(*others, F.lit(0).alias("part"), whole(F.coalesce("text", F.lit(""))).alias("_found"))

    long = docs.where(is_long).withColumns({
        "_key": F.sha2("text", 256), "_marked": F.concat(F.lit(_MARK), F.replace("text", F.lit(" "), F.lit(_MARK)))})
    over = (long.select(F.col("_key").alias("key"), F.col("_marked").alias("marked"))
            .mapInPandas(edges, "key string, part int, entry int, piece string, leave int")
            .dropDuplicates(["key", "part"]))
    n, begin = F.length("_marked"), F.col("_part") * part
    left, end = F.greatest(begin - longest, F.lit(0)), F.least(begin + part, n)
    parts = (long.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / part).cast("int"))))
             .select(*others, "_key", "_part", F.substring("_marked", left + 1, end + longest - left).alias("_text"),
                     (begin - left).alias("_begin"), (end - left).alias("_end")))
    joined = parts.join(over, (F.col("_key") == F.col("key")) & (F.col("_part") == F.col("part")))
    long = joined.select(*others, "part", traced("part", "_text", "_begin", "_end", "entry", "piece", "leave"))
    return short.union(long).select(*others, "part", "_found.ids", *["_found.decoded"] * decoded)


def decode(encoded: DataFrame, path: str, out: str = "decoded") -> DataFrame:
    """Add ``out``: the text that the ``ids`` of each part stand for."""
    @F.pandas_udf("string")
    def text(part: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([_restore(_lattice(path).library, p, i) for p, i in zip(part, ids)])

    return encoded.withColumn(out, text("part", "ids"))


def encoded_documents(spark: SparkSession, docs: DataFrame, base: str, folder: str | None = None) -> DataFrame:
    """Each document as token ids, with their number; a very long one in several rows."""
    ids = encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(MODEL, folder))
    return ids.withColumn("n_tokens", F.size("ids"))


def document_ids(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    path = tokenizer_file(MODEL, folder)
    ids = encode(read(spark, base, "documents").select("doc_id", "text"), path, decoded=True)
    return ids.withColumn("n_tokens", F.size("ids"))
