"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
_GROUP_BYTES = 4_000_000
_RNG = np.random.default_rng(20_240_601)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP)
    steps[0] = 1
    return np.cumprod(steps)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = np.frombuffer(b"".join(t + b" " for t in texts).translate(_LOWER), dtype=np.uint8)
    seen = ~_SPACE[data]
    first = seen.copy()
    first[1:] &= ~seen[:-1]
    begin = np.flatnonzero(first)
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(begin, ends), prepend=0)
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), counts
    word = np.cumsum(first)[seen] - 1
    place = np.flatnonzero(seen) - begin[word]
    terms = _BYTE[data[seen]] * _powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(terms, np.flatnonzero(place == 0))), counts


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is ``words`` consecutive words, A-Z in lower case; a text with
    fewer words has one, all of it; a null text or one without words has none.
    """
    found: list[np.ndarray] = []
    for group in _groups([(t or "").encode("utf-8", "surrogatepass") for t in texts]):
        hashes, counts = _word_hashes(group)
        # zeros behind each text stand for the words a short one lacks
        at = np.arange(len(hashes)) + np.repeat(np.arange(len(group)) * (words - 1), counts)
        padded = np.zeros(len(hashes) + len(group) * (words - 1), dtype=np.uint64)
        padded[at] = hashes
        begin = np.cumsum(counts + words - 1) - (counts + words - 1)
        rolled = np.zeros(max(0, len(padded) - words + 1), dtype=np.uint64)
        for j, factor in enumerate(_powers(words + 1)[1:]):
            rolled += padded[j:j + len(rolled)] * factor
        rolled = mix(rolled)
        found += [np.unique(rolled[b:b + max(1, c - words + 1)]) if c else rolled[:0]
                  for b, c in zip(begin.tolist(), counts.tolist())]
    return found


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group
