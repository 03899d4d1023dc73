"""Test license detection. All copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from marketbars.llm import queries
from marketbars.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    LONG_TEXT_DIGESTS,
    LICENSE_TEXTS,
    known_licenses,
)
from marketbars.llm.licenses import find_licenses, compute_license_digests
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, text_frame, with_conflicting_columns
from tests.made_up import frame

MIT = dict(LICENSE_TEXTS)["MIT"]
BSD = dict(LICENSE_TEXTS)["BSD-3-Clause"]
KNOWN_LICENSES_SCHEMA = "license STRING, text STRING"

# License text directory on Debian-based systems, and the file names that differ from SPDX IDs.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FILE_NAMES = {
    "Artistic-1.0-Perl": "Artistic",
    "GPL-1.0": "GPL-1",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.0": "LGPL-2",
    "LGPL-3.0": "LGPL-3",
}


def test_only_substantive_changes_prevent_license_match(spark):
    header = textwrap.indent(dict(LICENSE_TEXTS)["GPL-3.0-or-later"].strip(), "# ")
    british_spelling = (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & ").upper()
    )
    wrapped = textwrap.fill(MIT, 60).replace(" copyright", "\ncopyright")
    cases = {
        f"MIT License\r\n\r\nCopyright (c) 2021-2024 Kim Example\r\n{MIT}": (
            "MIT",
            "text",
        ),
        f"© Example Ltd\n{british_spelling}": ("MIT", "text"),
        wrapped: ("MIT", "text"),
        BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"): (
            "BSD-3-Clause",
            "text",
        ),
        f"# Copyright 2020 Kim\n#\n{header}\n\nimport os": (
            "GPL-3.0-or-later",
            "paragraph",
        ),
        "Intro.\n// SPDX-License-Identifier: MPL-2.0\nint x;": ("MPL-2.0", "line"),
        "Intro.\nThis project is licenced under the GNU LGPL v2.1!": (
            "LGPL-2.1",
            "line",
        ),
        "Released under a GPL v3 license": ("GPL-3.0", "text"),
        "Released under an AGPL v3 license": ("AGPL-3.0", "text"),
        "Intro.\n(C) 2020 Example. All Rights Reserved.": (ALL_RIGHTS_RESERVED, "line"),
        MIT.replace("free of charge", "for a fee"): None,
        f"{MIT}Not for commercial use.": None,
        "This is not released under the MIT License.": None,
        "Licensed under the Apache License, Version 3.0.": None,
        "Copyright 2020 Kim Example": None,
    }
    expected = [
        (doc_id, *match) for doc_id, match in enumerate(cases.values()) if match
    ]
    assert_same_rows(find_licenses(text_frame(spark, cases)).drop("digest"), expected)


def test_matches_licenses_with_custom_holder_or_bullets(spark):
    bsd_with_holder = BSD.replace(
        "the copyright holder nor", "Example\nWidgets, Inc. nor"
    )
    bsd_with_holder = bsd_with_holder.replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE WIDGETS"
    )
    cases = {
        re.sub(r"(?m)^\d\.", " *", BSD): "BSD-3-Clause",
        re.sub(r"(?m)^\d\.", "-", dict(LICENSE_TEXTS)["BSD-2-Clause"]): "BSD-2-Clause",
        textwrap.indent(textwrap.fill(bsd_with_holder, 30), " * "): "BSD-3-Clause",
        MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "KIM EXAMPLE"): "MIT",
        f"Copyright Kim Example and other contributors\n{MIT}": "MIT",
        f"{MIT}Copyright holders may withdraw this permission.": None,
        bsd_with_holder.replace("are permitted", "are not permitted"): None,
        MIT.replace("BE LIABLE", "GO UNPAID"): None,
    }
    expected = [
        (doc_id, name, "text") for doc_id, name in enumerate(cases.values()) if name
    ]
    assert_same_rows(find_licenses(text_frame(spark, cases)).drop("digest"), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no published licence texts",
)
def test_matches_long_licenses_with_or_without_appendix(spark):
    texts, expected = [], []
    for name in dict(LONG_TEXT_DIGESTS):
        text = (SYSTEM_LICENSES_DIR / FILE_NAMES.get(name, name)).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        expected += [(len(texts), name), (len(texts) + 1, name)]
        texts += [text, terms.upper().replace("\n", "\r\n"), text.replace(" not ", " ")]
    actual = find_licenses(text_frame(spark, texts)).filter("scope = 'text'").collect()
    assert sorted((row.doc_id, row.license) for row in actual) == expected
    assert {(row.license, row.digest) for row in actual} == set(LONG_TEXT_DIGESTS)


def test_known_license_digests_are_unique(spark):
    assert (
        compute_license_digests(known_licenses(spark))
        .filter("size(licenses) > 1")
        .collect()
        == []
    )


def test_detects_sample_notices_without_python_udfs(spark, sample_dir, capsys):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = []
    for doc in queries.read_corpus_table(spark, sample_dir, "documents").collect():
        declared_licenses = {
            notices[line] for line in doc.text.split("\n") if line in notices
        }
        expected.append((doc.doc_id, ",".join(sorted(declared_licenses))))
    actual = queries.document_licenses(spark, sample_dir)
    actual.explain()
    assert "Python" not in capsys.readouterr().out and any(
        names for _, names in expected
    )
    assert_same_rows(actual.select("doc_id", "licenses"), expected)


def test_handles_edge_case_rows_with_custom_catalog(spark):
    catalog = frame(
        spark,
        [("A", "Do as you like"), ("B", "do as you like!"), ("C", "?")],
        KNOWN_LICENSES_SCHEMA,
    )
    rows = [(1, None), (2, ""), *[(None, "DO AS YOU LIKE")] * 2]
    rows.append((3, "x\n" * 300_000 + "Do as you like"))
    docs = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    expected = [
        (None, "A", "text"),
        (None, "B", "text"),
        (3, "A", "line"),
        (3, "B", "line"),
    ]
    assert_same_rows(find_licenses(docs, catalog).drop("digest"), expected)
    assert find_licenses(docs, frame(spark, [], KNOWN_LICENSES_SCHEMA)).collect() == []
    assert find_licenses(text_frame(spark, []), catalog).collect() == []
