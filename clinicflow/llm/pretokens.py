"""Cutting text into the pieces that a byte-level BPE vocabulary encodes one by one."""

from __future__ import annotations

import re

import numpy as np
import regex

# Byte-level BPE's split: contractions, then words, numbers and other signs with
# at most one leading space, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# A space before a visible character always begins a pre-token, whatever stands
# around it, so text can be cut there and each part handled (and remembered) alone.
_CUT = re.compile(r" (?=\S)")

# For UTF-8 bytes: the kind of each ASCII character, and the kinds that begin a
# new pre-token right after it.  An apostrophe may belong to the letters or signs around it.
_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _WHITE, _VISIBLE = 1, 2, 4, 8, 16, 32
_NEXT = {_LETTER: _DIGIT | _SIGN | _APOSTROPHE | _WHITE, _DIGIT: _LETTER | _SIGN | _APOSTROPHE | _WHITE,
         _SIGN: _LETTER | _DIGIT | _WHITE}


def _kind(byte: int) -> int:
    sign = chr(byte)
    if byte >= 0x80:  # characters that begin with one of these four bytes can be white space
        return _VISIBLE if byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3) else 0
    if sign in " \t\n\r\v\f":
        return _WHITE
    if not 0x20 < byte < 0x7F:
        return 0
    return _VISIBLE | (_LETTER if sign.isalpha() else _DIGIT if sign.isdigit() else _APOSTROPHE if sign == "'" else _SIGN)


_KINDS = bytes(map(_kind, range(256)))
_AFTER = bytes(_NEXT.get(kind & ~_VISIBLE, 0) for kind in _KINDS)


def parts(text: str) -> list[str]:
    """``text`` cut before each such space; every part but the first lost that space."""
    return _CUT.split(text)


def sure_starts(text: bytes) -> np.ndarray:
    """For each byte of a UTF-8 text, whether a pre-token begins there whatever stands around.

    Cut there, every piece has the same pre-tokens as in the text.  Pre-tokens
    next to characters outside ASCII can stay together in one piece.
    """
    found = np.zeros(len(text), dtype=bool)
    kinds, after = (np.frombuffer(text.translate(t), dtype=np.uint8) for t in (_KINDS, _AFTER))
    found[1:] = after[:-1] & kinds[1:]
    found[:-1] |= (np.frombuffer(text, dtype=np.uint8)[:-1] == 0x20) & (kinds[1:] & _VISIBLE > 0)
    return found


def pretokens(part: str) -> list[str]:
    return SPLIT.findall(part)
