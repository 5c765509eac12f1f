import pytest

from clinicflow.llm import licenses as lc

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM."""


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

GNU_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {name} for more details.

You should have received a copy of the GNU {name}
along with this program.  If not, see <https://www.gnu.org/licenses/>."""

GNU_2 = """This {work} is free software; you can redistribute it and/or
modify it under the terms of the GNU {name} as published by the Free Software
Foundation; either version {version} of the License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
{name} for more details.

You should have received a copy of the GNU {name} along with this {work}; if not, write to the Free Software
Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA  02110-1301  USA"""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

BSD_2 = """Copyright (c) 2020, Some Company
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)."""

BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors
of this software dedicate any and all copyright interest in the
software to the public domain.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY.

For more information, please refer to <https://unlicense.org>"""

CC0 = """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide.
This software is distributed without any warranty.

You should have received a copy of the CC0 Public Domain Dedication along with this software.
If not, see <https://creativecommons.org/publicdomain/zero/1.0/>."""


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("text, licence", [
    (MIT, "MIT"),
    (APACHE, "Apache-2.0"),
    (GNU_3.format(name="General Public License"), "GPL-3.0"),
    (GNU_3.format(name="Lesser General Public License"), "LGPL-3.0"),
    (GNU_3.format(name="Affero General Public License"), "AGPL-3.0"),
    (GNU_2.format(name="General Public License", work="program", version="2"), "GPL-2.0"),
    (GNU_2.format(name="Lesser General Public License", work="library", version="2.1"), "LGPL-2.1"),
    (MPL, "MPL-2.0"),
    (BSD_2.format(third=""), "BSD-2-Clause"),
    (BSD_2.format(third=BSD_THIRD), "BSD-3-Clause"),
    (ISC, "ISC"),
    (UNLICENSE, "Unlicense"),
    (CC0, "CC0-1.0"),
])
def test_standard_headers_give_one_licence(text, licence, mark):
    """In plain text and as comments, also right below a copyright line."""
    for head in ("", "Copyright 2020 Some Company\n\n", "Copyright 2020 Some Company\n"):
        header = "".join(f"{mark}{line}\n" for line in (head + text).split("\n"))
        assert [f[0] for f in lc.match_rules(lc.licence_sentences(header))] == [licence], head


@pytest.mark.parametrize("text, licences", [
    ("Uno dos.\nReleased under the MIT License.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("x y.\nThis work is licensed under the GNU General Public License, version 3.\nMore text.", ["GPL-3.0"]),
    ("Licensed under CC BY-NC 4.0. Released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
    ("intro\n\n" + MIT, ["MIT"]),
    ("The licence to drive was released under pressure.", []),
    ("In no event shall we be liable for any loss.", ["unknown"]),
    ("uno dos.\nAll rights reserved.", ["All rights reserved"]),
    ("Copyright (c) 2020 Some Company, all rights reserved.", ["All rights reserved"]),
    ("All rights were reserved for the king.", []),
    ("Copyright (c) 2020, Some Company\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with "
     "or without modification, are permitted provided that the following conditions are met:\n\nRedistributions of "
     "source code must retain the above copyright notice and this list.\n\nRedistributions in binary form must "
     "reproduce the above copyright notice and this list.", ["BSD-2-Clause"]),
    ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("Released under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("Licensed under CC BY-NC 3.0.", ["CC-BY-NC"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
     ["CC-BY-NC-SA-4.0"]),
    ("Licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
    ("Released under the LGPL.", ["LGPL"]),
    ("Licensed under the GNU Affero General Public License v3.0 or later.", ["AGPL-3.0"]),
    ("Licensed under the Mozilla Public License, version 2.0.", ["MPL-2.0"]),
    ("Distributed under the MPL 2.0.", ["MPL-2.0"]),
    ("Released under the GPLv2.", ["GPL-2.0"]),
    ("This program is distributed under the terms of the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("# SPDX-License-Identifier: MIT\ncode", ["MIT"]),
    ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */", ["(MIT OR Apache-2.0)"]),
    ("// Copyright 2020 Some Company\n// SPDX-License-Identifier: GPL-2.0-or-later\n", ["GPL-2.0-or-later"]),
    ("Licensed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
    ("Released under the ISC license.", ["ISC"]),
    ("This work is released under CC0 1.0.", ["CC0-1.0"]),
    ("This program is free software. We sell version 2. See the public domain.", []),
    ("", []),
])
def test_licences_of_a_text(text, licences):
    found = lc.match_rules(lc.licence_sentences(text))
    assert [f[0] for f in found] == licences
    assert not found or lc._HINT.search(text)
    assert all(0 <= begin < end <= len(text) for _, begin, end, _ in found)


def test_longest_rule_wins():
    names, _, _, sentences = zip(*lc.match_rules(lc.licence_sentences(MIT)))
    assert names == ("MIT",) and sentences == (["mit-grant", "mit-notice", "as-is", "liability"],)


def test_every_rule_uses_known_sentences():
    assert {s for _, rule in lc.RULES for s in rule} <= set(lc.SENTENCES)
    assert len(lc._LICENCE_OF) == len(lc.RULES)


def test_find_licences_in_documents(spark, corpus):
    line = "Released under the MIT License."
    rows = [(1, "a b. " + line, "en", "s", 0), (2, None, None, None, None), (3, "", "en", "s", 0),
            (4, "word " * 30000 + "\n" + line, "en", "s", 0), (5, "a b. " + line, "en", "s", 0), (6, "plain", "en", "s", 0)]
    got = sorted(tuple(r) for r in lc.document_licences(spark, corpus(rows=rows)).collect())
    assert [(g[0], g[1], g[4]) for g in got] == [(i, "MIT", ["mit-name"]) for i in (1, 4, 5)]
    assert all(rows[g[0] - 1][1][g[2]:g[3]].strip() == line[:-1] for g in got)


def test_empty_table(spark, corpus):
    assert lc.document_licences(spark, corpus()).count() == 0
