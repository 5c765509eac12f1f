"""Licence detection by sentence rules.

Texts are cut into sentences, normalised (lower case, letters and digits only,
single spaces), and sentences that licences are made of get an identifier.  A
licence rule is an ordered list of identifiers: where a document's recognised
sentences hold them in that order, without another licence sentence between
them, the licence is reported.  At each place the longest rule wins; sentences that
belong to no rule come back as a licence of unknown name.  An SPDX line gives
the expression that it names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.tables import read

_UNDER = r"(this (work|file|text|software|project|code|program) is )?(released|licensed|distributed) under( the terms of)? (the |a )?"


def _gnu(kind: str, short: str, version: str = "") -> str:
    """A notice that names a GNU licence, in full or in short."""
    return (_UNDER + rf"(gnu )?({kind}general public licen[sc]e|{short}){version}( licen[sc]e)?"
            r"( only| or (at your option )?(any )?later( version)?)?")


def _creative_commons(short: str, words: str, version: str) -> str:
    """A notice that names a Creative Commons licence, in full or in short."""
    return (_UNDER + rf"(cc {short}|creative commons attribution{words}){version}( international| unported)?"
            rf"( public)?( licen[sc]e)?( cc {short}{version})?")


# GNU licence: how its notices call it.
_GNU = {"GPL": "", "LGPL": "(lesser |library )", "AGPL": "affero "}
_GNU_VERSIONS = {"GPL": ["2.0", "3.0"], "LGPL": ["2.0", "2.1", "3.0"], "AGPL": ["3.0"]}


def _version(number: str) -> str:
    """The words that give a GNU notice's version: "version 3 of the License, or any later version"."""
    words = number.removesuffix(".0").replace(".", " ")
    return rf"(either )?version {words}( of the licen[sc]e)?( only)?( or at your option any later version)?"


def _gnu_notice(kind: str, version: str = "") -> str:
    """A notice that a program may be passed on under a GNU licence, with the version inside or behind."""
    terms = (r"(th(is|e) .{1,60} is free software )?you can redistribute it and or modify it under the terms of "
             rf"the gnu {_GNU[kind]}general public licen[sc]e")
    published = " as published by the free software foundation"
    if not version:
        return f"{terms}({published})?"
    return f"{terms}(({published})? {_version(version)}| {_version(version)}{published})"


# Creative Commons licence: how its short and its full name go on.
_CC = {
    "CC-BY": ("by", ""),
    "CC-BY-SA": ("by sa", " share ?alike"),
    "CC-BY-ND": ("by nd", " no ?deriv(ative)?s"),
    "CC-BY-NC": ("by nc", " non ?commercial"),
    "CC-BY-NC-SA": ("by nc sa", " non ?commercial share ?alike"),
    "CC-BY-NC-ND": ("by nc nd", " non ?commercial no ?deriv(ative)?s"),
}

# Identifier: pattern of the whole normalised sentence.
SENTENCES = {
    "mit-name": _UNDER + r"(mit|expat) licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r"(the|this) software is provided (by .* )?as is .*",
    "liability": r"in no event shall .* be liable for any .*",
    "apache-name": r"(" + _UNDER + r"|the asf licenses this file to you under the )"
                   r"apache licen[sc]e,? ?(v|version )?2( 0)?( the license)?",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at( .*)?",
    "apache-warranty": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis( .*)?",
    "gpl3-name": _gnu("", "gpl", r" ?(v|version )?3( 0)?"),
    "gpl2-name": _gnu("", "gpl", r" ?(v|version )?2( 0)?"),
    "gpl-name": _gnu("", "gpl"),
    "lgpl3-name": _gnu("lesser ", "lgpl", r" ?(v|version )?3( 0)?"),
    "lgpl21-name": _gnu("lesser ", "lgpl", r" ?(v|version )?2 1"),
    "lgpl-name": _gnu("(lesser|library) ", "lgpl", r"( ?(v|version )?2( 0)?)?"),
    "agpl3-name": _gnu("affero ", "agpl", r" ?(v|version )?3( 0)?"),
    "agpl-name": _gnu("affero ", "agpl"),
    "mpl2-name": _UNDER + r"(mozilla public licen[sc]e|mpl) ?(v|version )?2( 0)?( licen[sc]e)?",
    "mpl-name": _UNDER + r"(mozilla public licen[sc]e|mpl)( ?(v|version )?1( [01])?)?( licen[sc]e)?",
    "mpl2-notice": r"this source code form is subject to the terms of the mozilla public license v 2 0",
    "gnu-free": r"th(is|e) .{1,60} is free software",
    **{f"{kind.lower()}-notice": _gnu_notice(kind) for kind in _GNU},
    **{f"{kind.lower()}-notice-{v}": _gnu_notice(kind, v)
       for kind, versions in _GNU_VERSIONS.items() for v in versions},
    **{f"gnu-version-{v}": _version(v) for v in ("2.0", "2.1", "3.0")},
    "gnu-warranty": r"th(is|e) .{1,60} is distributed in the hope that it will be useful but without any warranty( .*)?",
    "gnu-received": r"you should have received a copy of the gnu (lesser |library |affero )?general public licen[sc]e( along with .*)?",
    "isc-name": _UNDER + r"isc licen[sc]e",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "unlicense-name": _UNDER + r"unlicen[sc]e",
    "unlicense-domain": r"this is free and unencumbered software released into the public domain",
    "unlicense-grant": r"anyone is free to copy modify publish use compile sell or distribute this software .*",
    "cc0-name": r"(" + _UNDER + r")?(cc0|creative commons (cc0|zero))( licen[sc]e)?( ?(v|version )?1 0)?( universal)?( licen[sc]e| public domain dedication)?( cc0 1 0)?",
    "cc0-dedicated": r"to the extent possible under law .* (dedicated|waived) all copyright and related (and|or) neighboring rights to .*",
    "cc0-warranty": r"this .{1,60} is distributed without any warranty",
    "cc0-received": r"you should have received a copy of the cc0 public domain dedication along with .*",
    "bsd3-name": _UNDER + r"(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( new or revised)?( licen[sc]e)?",
    "bsd2-name": _UNDER + r"(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( simplified)?( licen[sc]e)?",
    "bsd-name": _UNDER + r"bsd( licen[sc]e)?",
    "bsd-style": r"use of this source code is governed by a bsd style license that can be found in the license file",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"(\d |[abc] )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(\d |[abc] )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-endorse": r"(\d |[abc] )?neither the name of .* may be used to endorse or promote products .*",
    **{f"{name.lower()}-name": _creative_commons(*parts, "( 4 0)?") for name, parts in _CC.items()},
    **{f"{name.lower()}-older": _creative_commons(*parts, r" [123] \d") for name, parts in _CC.items()},
    "rights-reserved": r"((copyright|c|\d{4}) .*)?all rights (are )?reserved( by .*)?",
}



def _with_parts(licence: str, *parts: list[str | None]) -> list[tuple[str, list[str]]]:
    """A rule for each way to take one identifier of every part, or none where None is offered."""
    return [(licence, [name for name in names if name]) for names in product(*parts)]


# Licence: sentence identifiers in order.  Of rules that fit at a place the longest counts.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is", "liability"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-name", "apache-comply", "apache-copy", "apache-warranty"]),
    ("GPL-3.0", ["gpl3-name"]),
    ("GPL-2.0", ["gpl2-name"]),
    ("GPL", ["gpl-name"]),
    ("LGPL-3.0", ["lgpl3-name"]),
    ("LGPL-2.1", ["lgpl21-name"]),
    ("LGPL", ["lgpl-name"]),
    ("AGPL-3.0", ["agpl3-name"]),
    ("AGPL", ["agpl-name"]),
    ("MPL-2.0", ["mpl2-name"]),
    ("MPL", ["mpl-name"]),
    ("MPL-2.0", ["mpl2-notice"]),
    *(rule for kind in _GNU for rule in _with_parts(
        kind, ["gnu-free", None], [f"{kind.lower()}-notice"], ["gnu-warranty", None], ["gnu-received", None])),
    *(rule for kind, versions in _GNU_VERSIONS.items() for v in versions for rule in _with_parts(
        f"{kind}-{v}", ["gnu-free", None], [f"{kind.lower()}-notice-{v}"], ["gnu-warranty", None], ["gnu-received", None])),
    *(rule for kind, versions in _GNU_VERSIONS.items() for v in versions for rule in _with_parts(
        f"{kind}-{v}", ["gnu-free", None], [f"{kind.lower()}-notice"], [f"gnu-version-{v}"],
        ["gnu-warranty", None], ["gnu-received", None])),
    ("ISC", ["isc-name"]),
    *_with_parts("ISC", ["isc-grant"], ["as-is", None], ["liability", None]),
    *_with_parts("0BSD", ["0bsd-grant"], ["as-is", None], ["liability", None]),
    ("Unlicense", ["unlicense-name"]),
    *_with_parts("Unlicense", ["unlicense-domain"], ["unlicense-grant", None], ["as-is", None], ["liability", None]),
    ("CC0-1.0", ["cc0-name"]),
    *_with_parts("CC0-1.0", ["cc0-dedicated"], ["cc0-warranty", None], ["cc0-received", None]),
    ("BSD-3-Clause", ["bsd3-name"]),
    ("BSD-2-Clause", ["bsd2-name"]),
    ("BSD", ["bsd-name"]),
    ("BSD", ["bsd-style"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is", "liability"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is", "liability"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    *((f"{name}-4.0", [f"{name.lower()}-name"]) for name in _CC),
    *((name, [f"{name.lower()}-older"]) for name in _CC),
    ("All rights reserved", ["rights-reserved"]),
]
# BSD texts mostly begin with such a notice, which is part of them.
RULES += [(licence, ["rights-reserved", *rule]) for licence, rule in RULES
          if rule[0] in ("bsd-grant", "bsd-style")]
UNKNOWN = "unknown"
# Sentences that other texts hold too; they are licence text only inside a rule.
_ONLY_INSIDE = {"gnu-free", *(name for name in SENTENCES if name.startswith("gnu-version"))}
_LICENCE_OF = {tuple(rule): licence for licence, rule in RULES}
_LONGEST = max(map(len, _LICENCE_OF))

# Every sentence above holds one of these; a text without any needs no closer look.
_HINT = re.compile(r"licen[sc]e|permission|copyright|redistribut|as is|liable|warranty|endorse|creative\s+commons"
                   r"|rights\s+(?:are\s+)?reserved|gpl|\bmpl|\bcc\W+by\b|\bcc0|\bbsd\b"
                   r"|free\W+software|public\W+domain|free\W+to\W+copy|version\W+[23]", re.I)
# A sentence ends at a mark before a space, or at a line without letters ("v. 2.0" goes on).
_SENTENCE = re.compile(r"(?:[^.!?:;\n]|[.;](?=\S)|(?<=\b[vV])\.|:(?!\s*\n)|\n(?![^\w\n]*\n))+")
_ID = r"\(*[\w.+:-]*[\w+]\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?: (?:AND|OR|WITH) {_ID})*)")
# Lines that stand in front of a notice without being part of its first sentence.
_HEAD = re.compile(r"(?:[^\w\n]*(?:(?:copyright|\(c\)|©|SPDX-)[^\n]*)?\n)*", re.I)
_OTHER = re.compile(r"[^\w]+|_")
_KNOWN = re.compile("|".join(f"(?P<s{i}>{p})" for i, p in enumerate(SENTENCES.values())))
_NAMES = list(SENTENCES)


def _identify(sentence: str) -> str | None:
    named = _SPDX.search(sentence)
    if named and "\n" not in sentence.strip():
        return "spdx:" + named[1]
    known = _KNOWN.fullmatch(_OTHER.sub(" ", sentence).strip().lower())
    return _NAMES[int(known.lastgroup[1:])] if known else None


def licence_sentences(text: str) -> list[tuple[str, int, int]]:
    """(identifier, begin, end) of the licence sentences in a text, in order.

    The identifier of an SPDX line is ``spdx:`` and the expression that it names.
    """
    found = []
    for m in _SENTENCE.finditer(text):
        if _HINT.search(m[0]):
            name, begin = _identify(m[0]), m.start()
            if not name:
                # a line of its own is a sentence too, as in file headers
                head = _HEAD.match(m[0]).end()
                name, begin = _identify(m[0][head:]) if head else None, m.start() + head
                lines = re.finditer(r"[^\n]+", m[0][:head] if name else m[0])
                found += [(known, m.start() + line.start(), m.start() + line.end())
                          for line in lines if (known := _identify(line[0]))]
            if name:
                found.append((name, begin, m.end()))
    return found


def match_rules(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[str]]]:
    """(licence, begin, end, identifiers): the longest rule at each place, from the left."""
    names, out, i = [s for s, _, _ in sentences], [], 0
    while i < len(names):
        n, licence = next(((n, _LICENCE_OF[rule]) for n in range(_LONGEST, 0, -1)
                           if (rule := tuple(names[i:i + n])) in _LICENCE_OF), (1, UNKNOWN))
        n = min(n, len(names) - i)
        if names[i].startswith("spdx:"):
            licence = names[i].removeprefix("spdx:")
        if licence != UNKNOWN or names[i] not in _ONLY_INSIDE:
            out.append((licence, sentences[i][1], sentences[i + n - 1][2], names[i:i + n]))
        i += n
    return out


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, begin, end, sentences): each licence in the whole text of each document.

    ``begin`` and ``end`` are places in the text, in characters.  A document
    without licence text, or with a null one, has no row; a repeated document
    has its rows again.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *found) for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                    if _HINT.search(text) for found in match_rules(licence_sentences(text))]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "begin", "end", "sentences"]).astype(
                {"doc_id": "Int64"})

    return docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, licence string, begin int, end int, sentences array<string>")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    return find_licences(read(spark, base, "documents"))
