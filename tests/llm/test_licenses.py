import textwrap

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    read_parquet_rows,
    table,
    uses_python_udf,
)
from wickwatch.llm import jobs
from wickwatch.llm.license_texts import FULL_TEXTS
from wickwatch.llm.licenses import known_licenses, scan_licenses

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

# The copyright holders and wording changes are fictional.
CASES = {
    "title and copyright": (
        f"MIT License\n\nCopyright (c) 2031 Nobody Ltd\n\n{MIT}",
        ["MIT"],
        "permissive",
        True,
    ),
    "case and wrapping": (
        textwrap.fill(MIT.upper(), 31).replace("\n", "\r\n"),
        ["MIT"],
        "permissive",
        True,
    ),
    "comment marks": (
        textwrap.indent(f"© 2031 Nobody\n{MIT}", " * "),
        ["MIT"],
        "permissive",
        True,
    ),
    "spellings": (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "”"),
        ["MIT"],
        "permissive",
        True,
    ),
    "bullets and reservation": (
        "Copyright 2031 Nobody. All rights reserved.\n"
        + BSD.replace("1.", "*").replace("2.", "b)"),
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    "changed wording": (MIT.replace("free of charge", "for a fee"), [], None, False),
    "paragraph in a text": (
        f"Some code.\n\n{MIT}\n\nMore code.",
        ["MIT"],
        "permissive",
        False,
    ),
    "two notices": (
        "a\nreleased under the mit licence\nb\n# SPDX-License-Identifier: GPL-3.0-or-later",
        ["GPL-3.0", "MIT"],
        "copyleft",
        False,
    ),
    "denial": ("This is not released under the MIT License.", [], None, False),
    "end of a long text": (
        "word\n" * 200_000 + "All rights reserved.",
        [ALL_RIGHTS_RESERVED],
        "restricted",
        False,
    ),
    "copyright alone": ("Copyright 2031 Nobody", [], None, False),
    "empty": ("", [], None, False),
    "null": (None, [], None, False),
}


@pytest.fixture(scope="module")
def scanned(spark):
    documents = table(
        spark,
        "doc_id string, text string",
        [(name, case[0]) for name, case in CASES.items()],
        True,
    )
    return {
        row.doc_id: row[1:]
        for row in scan_licenses(documents, known_licenses(spark)).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_license_text_normalization(scanned, name):
    assert scanned[name] == CASES[name][1:]


def test_detects_license_notices_in_sample_documents(spark, sample_dir):
    result = jobs.license_scan(spark, sample_dir)
    expected = {
        doc_id: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.licenses for row in result.collect()} == expected
    assert any(expected.values()) and not uses_python_udf(result)


def test_custom_catalog_above_broadcast_limit_with_duplicate_and_null_ids(spark):
    entries = [
        ("Own", None, "Use it well."),
        ("Own", None, "USE IT WELL"),
        ("Blank", "permissive", "..."),
        (None,) * 3,
    ]
    catalog = table(spark, "license string, category string, text string", entries)
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "use it, well"), (1, "use it, well"), (None, "x\nUse it well!"), (2, "")],
    )
    actual = {
        row.doc_id: row[1:]
        for row in scan_licenses(documents, catalog, broadcast_limit=0).collect()
    }
    assert actual == {
        1: (["Own"], "restricted", True),
        None: (["Own"], "restricted", False),
        2: ([], None, False),
    }
    assert scan_licenses(documents.limit(0), catalog.limit(0)).count() == 0
