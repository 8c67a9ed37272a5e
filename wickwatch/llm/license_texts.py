"""Built-in licence texts and notices used for licence detection."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Ordered from least to most restrictive.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED)

ALL_RIGHTS_RESERVED = "All rights reserved."

# Licence families: SPDX identifier without version, category, versions, and the aliases used in notices.
_LICENSE_FAMILIES = (
    ("MIT", PERMISSIVE, (), ("MIT",)),
    ("ISC", PERMISSIVE, (), ("ISC",)),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        (),
        ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    ),
    ("BSD-3-Clause", PERMISSIVE, (), ("BSD 3-Clause", "3-Clause BSD", "New BSD")),
    ("Apache", PERMISSIVE, ("2.0",), ("Apache",)),
    ("CC0", PERMISSIVE, ("1.0",), ("CC0", "Creative Commons Zero")),
    ("CC-BY", PERMISSIVE, ("3.0", "4.0"), ("CC BY", "Creative Commons Attribution")),
    ("MPL", COPYLEFT, ("2.0",), ("MPL", "Mozilla Public")),
    ("GPL", COPYLEFT, ("2.0", "3.0"), ("GPL", "GNU GPL", "GNU General Public")),
    ("LGPL", COPYLEFT, ("2.1", "3.0"), ("LGPL", "GNU Lesser General Public")),
    ("AGPL", COPYLEFT, ("3.0",), ("AGPL", "GNU Affero General Public")),
    (
        "CC-BY-SA",
        COPYLEFT,
        ("3.0", "4.0"),
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    ),
    (
        "CC-BY-NC",
        RESTRICTED,
        ("3.0", "4.0"),
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    ),
    (
        "CC-BY-ND",
        RESTRICTED,
        ("3.0", "4.0"),
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    ),
    ("CC-BY-NC-SA", RESTRICTED, ("3.0", "4.0"), ("CC BY-NC-SA",)),
    ("CC-BY-NC-ND", RESTRICTED, ("3.0", "4.0"), ("CC BY-NC-ND",)),
)

# Prefixes that precede the licence name in a one-line notice.
NOTICE_OPENINGS = (
    "SPDX-License-Identifier:",
    "License:",
    *(
        f"{subject} {verb} under {article}"
        for subject, verb, article in product(
            ("", "This work is", "This project is", "This software is"),
            ("licensed", "released", "distributed"),
            ("", "the", "a"),
        )
    ),
)

# Full texts of the short licences, and standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
}


def iter_full_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (license, category, text) for standalone licence texts, with and without their usual headings."""
    for name, text in FULL_TEXTS.items():
        for title, rights_notice in product(
            ("", f"{name} License", f"The {name} License ({name})"),
            ("", ALL_RIGHTS_RESERVED),
        ):
            yield name, PERMISSIVE, f"{title}\n{rights_notice}\n{text}"
    for name in ("MIT", "ISC"):
        yield name, PERMISSIVE, FULL_TEXTS[name].partition("\n\n")[0]
    yield "Apache-2.0", PERMISSIVE, _APACHE_HEADER
    yield "MPL-2.0", COPYLEFT, _MPL_HEADER
    for name, kind, version in (
        ("GPL", "", 2),
        ("GPL", "", 3),
        ("LGPL", "Lesser", 3),
        ("AGPL", "Affero", 3),
    ):
        yield f"{name}-{version}.0", COPYLEFT, _GNU_HEADER.format(
            kind=kind, version=version
        )
    yield "LicenseRef-All-Rights-Reserved", RESTRICTED, ALL_RIGHTS_RESERVED


def iter_license_names() -> Iterator[tuple[str, str, str]]:
    """Yield (license, category, name) for each licence name variant that can follow one of `NOTICE_OPENINGS`."""
    for family, category, versions, aliases in _LICENSE_FAMILIES:
        for alias in () if versions else aliases:
            yield from (
                (family, category, text) for text in (alias, f"{alias} License")
            )
        suffixes = (
            ("International", "International License")
            if family.startswith("CC")
            else ("only", "or later")
        )
        for alias, version in product(aliases, versions):
            for prefix, number in product(
                ("", "v", "version "),
                dict.fromkeys((version, version.removesuffix(".0"))),
            ):
                yield f"{family}-{version}", category, f"{alias} License, {prefix}{number}"
                for suffix in ("", "License", *suffixes):
                    yield f"{family}-{version}", category, f"{alias} {prefix}{number} {suffix}"
