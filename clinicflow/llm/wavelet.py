"""Token ids in wavelet-matrix files: compact, and searchable without unpacking.

A file holds the ids of consecutive documents as one bit-plane for each bit of
the largest id, most significant first.  After each plane the ids are sorted
by that bit, order kept, before the next is written.  With the number of ones
before each block, any id can be read, counted or found again from the planes
alone (:class:`WaveletMatrix`).

Layout, all numbers little-endian: ``WVLT``, then 32-bit counts of documents,
ids and planes; per document its id (64 bits) and its number of ids (32 bits);
per plane the 32-bit number of zeros, the 32-bit ones before every block of 512
bits, and the packed bits.  The whole is compressed with zstd.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicflow.llm.pretokens import sure_starts
from clinicflow.llm.tables import read, tokenizer_file
from clinicflow.operators.ids import global_running_sum
from clinicflow.session import new_work_dir, reliable_checkpoints

VOCABULARY = "byte_bpe_50k.json"
END = 2
FILE_IDS = 1 << 20
REMEMBERED = 800_000
GROUP_CHARS = 4_000_000
_BLOCK = 512
_MAGIC = b"WVLT"


class WaveletMatrix:
    """Read access to the ids of one file."""

    def __init__(self, raw: bytes):
        data = memoryview(zstandard.decompress(raw))
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet file")
        docs, self.size, planes = (int(x) for x in np.frombuffer(data, "<u4", 3, 4))
        self.doc_ids = np.frombuffer(data, "<i8", docs, 16)
        self.lengths = np.frombuffer(data, "<u4", docs, 16 + 8 * docs)
        at, self.planes = 16 + 12 * docs, []
        blocks, width = -(-self.size // _BLOCK), -(-self.size // 8)
        for _ in range(planes):
            head = np.frombuffer(data, "<u4", 1 + blocks, at)
            bits = np.frombuffer(data, np.uint8, width, at + 4 * (1 + blocks))
            self.planes.append((int(head[0]), head[1:], bits))
            at += 4 * (1 + blocks) + width

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        _, before, bits = self.planes[plane]
        if i == 0:
            return 0
        block = (i - 1) // _BLOCK
        part = np.unpackbits(bits[block * _BLOCK // 8:-(-i // 8)])[:i - block * _BLOCK]
        return int(before[block]) + int(part.sum())

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for p, (zeros, _, bits) in enumerate(self.planes):
            bit = bits[i // 8] >> (7 - i % 8) & 1
            ones = self._ones(p, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | int(bit)
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` stands before place ``end``."""
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def _range(self, token: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, end
        for p, (zeros, _, _) in enumerate(self.planes):
            a, b = self._ones(p, low), self._ones(p, high)
            low, high = (zeros + a, zeros + b) if token >> (len(self.planes) - 1 - p) & 1 else (low - a, high - b)
        return low, high

    def find(self, token: int, n: int) -> int:
        """The place of the ``n``-th ``token``, counted from 0."""
        if n >= self.count(token):
            raise IndexError(f"id {token} occurs less than {n + 1} times")
        low, high = 0, self.size - 1  # the smallest place that has n + 1 of them up to it
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > n else (middle + 1, high)
        return low

    def ids(self) -> np.ndarray:
        """All ids: the sorting undone plane by plane, from the last."""
        values = np.zeros(self.size, dtype=np.uint32)
        for p in range(len(self.planes) - 1, -1, -1):
            zeros, _, bits = self.planes[p]
            ones = np.unpackbits(bits, count=self.size).view(bool)
            upper = np.empty_like(values)
            upper[np.flatnonzero(ones)] = values[zeros:] | np.uint32(1 << (len(self.planes) - 1 - p))
            upper[np.flatnonzero(~ones)] = values[:zeros]
            values = upper
        return values


def pack(doc_ids: list[int], ids: list[np.ndarray]) -> bytes:
    """The file for some documents' ids."""
    values = np.concatenate(ids).astype(np.uint32) if ids else np.zeros(0, np.uint32)
    planes = max(1, int(values.max(initial=0)).bit_length())
    out = [_MAGIC, np.array([len(doc_ids), len(values), planes], "<u4").tobytes(),
           np.array(doc_ids, "<i8").tobytes(), np.array(list(map(len, ids)), "<u4").tobytes()]
    small = values.astype(np.uint16) if planes <= 16 else values
    for p in range(planes - 1, -1, -1):
        ones = (small >> p & 1).astype(bool)
        bits, lower, upper = np.packbits(ones), np.flatnonzero(~ones), np.flatnonzero(ones)
        sums = np.bitwise_count(bits)
        if len(sums):
            sums = np.add.reduceat(sums, np.arange(0, len(sums), _BLOCK // 8), dtype=np.int64)
        out += [np.array([len(lower)], "<u4").tobytes(), (np.cumsum(sums) - sums).astype("<u4").tobytes(), bits.tobytes()]
        small = np.concatenate([small.take(lower), small.take(upper)])
    return zstandard.compress(b"".join(out), 1)


class Encoder:
    """The library's encoding of whole texts, remembered for pieces of text seen before.

    Texts are cut where a pre-token surely begins (:func:`sure_starts`).  Only
    new pieces go to the library, many at a time.  When the memory is full it
    is emptied; that never changes an id.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._specials = [t.content for t in self._library.get_added_tokens_decoder().values()]
        vocabulary = self._library.get_vocab()
        self._with_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._with_space[[i for piece, i in vocabulary.items() if piece[0] == "\u0120"]] = True  # a space in byte-level BPE
        self._known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode pieces that begin with their only space, in long runs: ids with a space begin the next one."""
        runs = [words[i:i + 500] for i in range(0, len(words), 500)]
        out = []
        for run, found in zip(runs, self._library.encode_batch_fast(["".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(found.ids, dtype=np.uint32)
            begins = 4 * np.flatnonzero(self._with_space[ids])
            if len(begins) != len(run):
                raise ValueError("the vocabulary splits text in another way than this encoder")
            data = ids.tobytes()
            out += [data[i:j] for i, j in zip(begins.tolist(), [*begins[1:].tolist(), len(data)])]
        return out

    def _learn(self, new: list[bytes]) -> None:
        """Remember the ids of new pieces."""
        words, rest = [], []
        for piece in new:
            text = piece.decode()
            spaced = text[0] == " " and len(text) > 1 and not text[1].isspace() and " " not in text[1:]
            (words if spaced else rest).append(text)
        for texts, ids in ((words, self._encode_words(words)), (rest, self._encode(rest))):
            self._known.update(zip(map(str.encode, texts), ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # the library finds special strings in whole texts only
        whole = {i: text for i, text in enumerate(texts) if any(s in text for s in self._specials)}
        raw = [b"" if i in whole else text.encode() for i, text in enumerate(texts)]
        ends = np.cumsum([0, *map(len, raw)])
        data = b"".join(raw)
        starts = sure_starts(data)
        starts[ends[:-1][np.diff(ends) > 0]] = True
        cuts = np.append(np.flatnonzero(starts), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [piece for piece in different if piece not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, different
        self._learn(new)
        found = [self._known[piece] for piece in different]
        # each piece's ids, copied to where the piece stands
        codes = coded.indices.to_numpy()
        lengths = np.array(list(map(len, found)), dtype=np.int64) // 4
        begins = np.cumsum(lengths) - lengths
        sizes = lengths[codes]
        upto = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(found), dtype=np.uint32)[
            np.repeat(begins[codes] - upto + sizes, sizes) + np.arange(sizes.sum())]
        bounds = np.concatenate([[0], upto])[np.searchsorted(cuts, ends)]
        out = [ids[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
        for i, encoded in zip(whole, self._encode(list(whole.values()))):
            out[i] = np.frombuffer(encoded, dtype=np.uint32)
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _store(folder: str, name: str, data: bytes) -> None:
    """Write a file under its final name only when it is complete; a repeated task writes the same again."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as f:
        f.write(data)
    store.move(draft, f"{path}/{name}")


def open_file(folder: str, name: str) -> WaveletMatrix:
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/{name}") as f:
        return WaveletMatrix(f.read())


def write_ids(docs: DataFrame, path: str, folder: str, end: int = END) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in ``folder``, in ascending doc_id order.

    ``folder`` is a URI on storage that all executors share.  Each document's
    ids are followed by ``end``; a null text has only that; a row without doc_id
    is left out.  Returns one row for each file: (first, part, name, n_ids),
    ordered by first and part.
    """
    reliable_checkpoints(docs)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, first, part = _encoder(path), None, 0
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        size = 0

        def flush() -> pd.DataFrame:
            nonlocal part, size
            name = f"{first}-{part}.wvlt"
            _store(folder, name, pack(doc_ids, ids))
            row = pd.DataFrame({"first": [first], "part": [part], "name": [name], "n_ids": [size]})
            part, size = part + 1, 0
            doc_ids.clear()
            ids.clear()
            return row

        for batch in batches:
            for _, rows in batch.groupby(batch["text"].str.len().cumsum() // GROUP_CHARS):
                for doc, found in zip(rows["doc_id"].tolist(), encoder.encode(rows["text"].tolist())):
                    first = doc if first is None else first
                    doc_ids.append(doc)
                    ids.append(np.append(found, np.uint32(end)))
                    size += len(ids[-1])
                    if size >= FILE_IDS:
                        yield flush()
        if ids:
            yield flush()

    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange(slices, "doc_id").sortWithinPartitions("doc_id", "text")
            .mapInPandas(write, "first long, part int, name string, n_ids long").checkpoint())


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``files``, from the files.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian 32-bit numbers.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, before in zip(batch["name"], batch["before"]):
                file = open_file(folder, name)
                ends, data = np.cumsum(file.lengths, dtype=np.int64), file.ids().astype("<u4")
                starts = ends - file.lengths
                yield pd.DataFrame({"doc_id": file.doc_ids, "start": starts + before,
                                    "n_tokens": file.lengths.astype(np.int64),
                                    "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]})

    placed = global_running_sum(files, ["first", "part"], F.col("n_ids"), "upto")
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.select("name", (F.col("upto") - F.col("n_ids")).alias("before")).repartition(tasks, "name")
            .mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_id_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every document's token ids to files, and say from the files where and what they are."""
    out = new_work_dir(spark, "token_ids")
    out = out if ":" in out else f"file://{out}"
    return read_ids(write_ids(read(spark, base, "documents"), tokenizer_file(VOCABULARY, folder), out), out)
