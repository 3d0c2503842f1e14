import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from exospark.llm import queries
from exospark.llm.licence_texts import FULL_TEXTS
from exospark.llm.licences import (
    EQUIVALENT_SPELLINGS,
    VARIABLE_PARTS,
    build_default_catalogue,
    compute_licence_digests,
    read_catalogue,
    scan_licences,
)
from exospark.runtime import create_local_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_corpus,
    random_text,
)

SYSTEM_LICENCES = Path("/usr/share/common-licenses")

# The copyright holders below are fictitious.
MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def test_matching_ignores_formatting_but_not_wording(spark):
    bulleted = (
        BSD.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "- ")
        .replace("HOLDER OR", "OWNER OR")
    )
    uppercased = MIT.upper().replace('"', "“").replace("SUBLICENSE", "SUB-LICENCE")
    expected = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Ada Example\r\n© Bo Example\r\n\r\n{MIT}": "MIT",
        textwrap.indent(textwrap.fill(uppercased), " * "): "MIT",
        f"# Copyright 1999-2004, Example & Co.\n# All rights reserved.\n{bulleted}": "BSD-3-Clause",
        FULL_TEXTS["Apache-2.0"]
        .replace("http:", "https:")
        .replace(" and ", " & "): "Apache-2.0",
        MIT.replace("without restriction", "for good, not evil"): None,
        MIT + "\nYou must also send a postcard.": None,
        MIT[:-40]: None,
    }
    actual = collect_by_id(
        scan_licences(make_documents(spark, list(expected))),
        "is_licence_text",
        "licences",
    )
    assert actual == {
        doc_id: (licence is not None, licence)
        for doc_id, licence in enumerate(expected.values())
    }


def test_preserves_terms_on_same_line_as_copyright_statement(spark):
    def collapse_whitespace(text: str) -> str:
        return " ".join(text.split())

    expected = {
        collapse_whitespace(f"MIT License Copyright (c) 2031 Ada Example {MIT}"): (
            True,
            "MIT",
        ),
        collapse_whitespace(
            f"Copyright 1999 Example & Co. All rights reserved. {BSD}"
        ): (True, "BSD-3-Clause"),
        f"{random_text(3, 30)}\n// © 2030 Bo Example. All rights reserved. Licensed under the MIT License.": (
            False,
            "MIT",
        ),
        collapse_whitespace(f"Copyright (c) 2031 Ada Example {MIT} Not for sale."): (
            False,
            None,
        ),
        "Copyright 2031 Ada Example. This was never released under the MIT License.": (
            False,
            None,
        ),
        "see copyright 2031 " * 20_000: (False, None),
    }
    actual = collect_by_id(
        scan_licences(make_documents(spark, list(expected))),
        "is_licence_text",
        "licences",
    )
    assert actual == dict(enumerate(expected.values()))


def test_notices_require_full_line_and_edge_cases_do_not_match(spark):
    docs, texts_by_id = make_edge_case_corpus(
        spark,
        [
            f"// SPDX-License-Identifier: MPL-2.0\n{random_text(1, 50)}\nreleased under the MIT licence!",
            f"{random_text(2, 50)}\nCopyright © 2030 Cy Example. All rights reserved.",
            "This was never released under the MIT License.",
        ],
    )
    expected = dict.fromkeys(texts_by_id, (0, None, False)) | {
        0: (2, "MIT,MPL-2.0", False),
        1: (0, None, True),
    }
    assert (
        collect_by_id(scan_licences(docs), "n_notices", "licences", "rights_reserved")
        == expected
    )


def test_matches_custom_copyright_holders_and_source_file_headers(spark):
    custom_bsd = BSD.replace("the copyright holder nor", "Example, Inc. nor").replace(
        "THE COPYRIGHT HOLDER OR", "ADA OR"
    )
    apache = FULL_TEXTS["Apache-2.0"]
    gpl = FULL_TEXTS["GPL-3.0-or-later"]
    expected = {
        f"Copyright (c) 2031 Example, Inc.\nAll rights reserved.\n\n{custom_bsd}": (
            True,
            "BSD-3-Clause",
        ),
        f"/*\n * Copyright 2031 Ada Example\n{textwrap.indent(apache, ' * ')}\n */\nint x;": (
            False,
            "Apache-2.0",
        ),
        f"#!/bin/sh\n# -*- coding: utf-8 -*-\n\n{textwrap.indent(gpl, '# ')}\n\n# Go\nls": (
            False,
            "GPL-3.0-or-later",
        ),
        f"/* {apache} Not for sale. */\nint x;": (False, None),
        "/* never closed " * 50_000: (False, None),
        "// a long comment\n" * 50_000: (False, None),
    }
    actual = collect_by_id(
        scan_licences(make_documents(spark, list(expected))),
        "is_licence_text",
        "licences",
    )
    assert actual == dict(enumerate(expected.values()))


def reference_digest(text: str) -> str:
    """Normalise a conventionally formatted licence file line by line and return its SHA-256 digest."""
    chars = []
    for line in text.lower().replace("&", "and").splitlines():
        line = re.sub(r"^[^\w(©]*", "", line)
        if not re.match(r"copyright *(\(c\)|©|[\d<\[])", line):
            chars += filter(
                str.isalnum, re.sub(r"^\(?(\d\d?|[a-z])[.)](?= +\D| *$)", "", line)
            )
    canonical = "".join(chars).replace("allrightsreserved", "")
    for pattern, replacement in (EQUIVALENT_SPELLINGS | VARIABLE_PARTS).items():
        canonical = re.sub(pattern, replacement, canonical)
    return hashlib.sha256(canonical.encode()).hexdigest()


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="This system keeps no folder of licence files."
)
def test_identifies_system_licence_files(spark):
    licences_by_filename = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    expected = {
        (SYSTEM_LICENCES / name).read_text(): licence
        for name, licence in licences_by_filename.items()
    }
    apache = next(iter(expected))
    expected[apache.replace("[yyyy] [name of copyright owner]", "2031 Ada Example")] = (
        "Apache-2.0"
    )
    expected[apache.partition("APPENDIX")[0]] = "Apache-2.0"
    actual = collect_by_id(
        scan_licences(make_documents(spark, list(expected))),
        "is_licence_text",
        "licences",
        "digest",
    )
    assert actual == {
        doc_id: (True, licence, reference_digest(text))
        for doc_id, (text, licence) in enumerate(expected.items())
    }


def test_custom_catalogue_with_duplicate_empty_and_null_entries(spark):
    entries = [
        ("B", "Use it freely."),
        ("A", "USE IT, freely"),
        ("A", "use it freely"),
        ("C", "..."),
        ("D", None),
    ]
    catalogue = create_local_table(
        spark, [*entries, (None, "unnamed")], "licence string, text string"
    )
    scanned_df = scan_licences(
        make_documents(spark, ["Use\nit freely", "", "unnamed"]), catalogue
    )
    assert collect_by_id(scanned_df, "licences", "digest") == {
        doc_id: (licences, hashlib.sha256(canonical).hexdigest())
        for doc_id, (licences, canonical) in enumerate(
            [("A,B", b"useitfreely"), (None, b""), (None, b"unnamed")]
        )
    }
    assert scan_licences(make_documents(spark, []), catalogue.limit(0)).collect() == []


def test_known_licences_match_at_any_line_width(spark):
    cases = [
        (licence, width)
        for licence in FULL_TEXTS
        for width in (*range(20, 130), 10_000)
    ]
    texts = [
        textwrap.fill(FULL_TEXTS[licence], width, break_long_words=False)
        for licence, width in cases
    ]
    actual = collect_by_id(
        scan_licences(make_documents(spark, texts)), "is_licence_text", "licences"
    )
    assert actual == {
        doc_id: (True, licence) for doc_id, (licence, _) in enumerate(cases)
    }


def test_reads_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "Postcard-1.0+.txt").write_text(
        "Copyright <year> <owner>\n\n1. Use it.\n2. Send a postcard.\n"
    )
    (tmp_path / "House rules").write_text("Ask first.")
    docs = make_documents(
        spark,
        ["© 2031 Ada Example\n* Use it,\n* send a postcard!", "ASK FIRST", "Use it."],
    )
    actual = collect_by_id(
        scan_licences(docs, read_catalogue(spark, tmp_path)), "licences"
    )
    assert actual == {0: "Postcard-1.0+", 1: "House rules", 2: None}


def test_default_catalogue_digests_are_unique(spark):
    assert (
        compute_licence_digests(build_default_catalogue(spark))
        .groupBy("digest")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_query_finds_licence_notices_in_corpus(spark, folder, corpus_texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: ",".join(
            licence for notice, licence in notices.items() if notice in text.split("\n")
        )
        or None
        for doc_id, text in corpus_texts.items()
    }
    assert set(notices.values()) < set(expected.values())
    actual = collect_by_id(
        queries.licence_matches(spark, folder), "licences", "rights_reserved"
    )
    rights_reserved = {
        doc_id: "All rights reserved." in text.split("\n")
        for doc_id, text in corpus_texts.items()
    }
    assert actual == {
        doc_id: (expected[doc_id], rights_reserved[doc_id]) for doc_id in expected
    } and any(rights_reserved.values())
