"""Tests for license scanning, using a synthetic file tree."""

import re
from collections import Counter
from math import log, sqrt
from textwrap import indent

import pytest

from hourbook.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, LICENSE_TEXTS
from hourbook.llm.licenses import scan_licenses
from tests.llm.corpora import create_dataframe, generate_text, with_conflicting_columns

FILES_SCHEMA = "doc_id long, path string, text string"
BSD_HEADER = (
    "// Copyright Someone.\n// All rights reserved.\n//" + LICENSE_TEXTS["BSD-3-Clause"]
)

# (path, text, expected license, expected origin, expected source path)
FILE_TREE = [
    (
        "app/LICENSE",
        "Copyright Someone\n" + LICENSE_TEXTS["MIT"],
        "MIT",
        "declared",
        None,
    ),
    ("app/main.py", generate_text(1, 50), "MIT", "inherited", "app/LICENSE"),
    ("app/main.py", generate_text(1, 50), "MIT", "inherited", "app/LICENSE"),
    ("/app//a/./b/c/deep.py", None, "MIT", "inherited", "app/LICENSE"),
    ("app/license.py", "License", "MIT", "inherited", "app/LICENSE"),
    (
        "app/own.c",
        BSD_HEADER + "\n" + generate_text(2, 300),
        "BSD-3-Clause",
        "declared",
        None,
    ),
    (
        "app/long",
        generate_text(3, 30_000) + "\nAll rights reserved.",
        RIGHTS_RESERVED,
        "declared",
        None,
    ),
    (
        "app/gnu/COPYING.txt",
        indent(LICENSE_TEXTS["GPL-2.0"], "#"),
        "GPL-2.0",
        "declared",
        None,
    ),
    ("app/gnu/x/tool.c", "", "GPL-2.0", "inherited", "app/gnu/COPYING.txt"),
    ("app/vendor/LICENCE.md", generate_text(4, 80), "NOASSERTION", "declared", None),
    (
        "app/vendor/lib.c",
        generate_text(5, 80),
        "NOASSERTION",
        "inherited",
        "app/vendor/LICENCE.md",
    ),
    ("app/dual/LICENSE-ISC", "ISC License", "ISC", "declared", None),
    ("app/dual/LICENSE-MIT", "MIT License", "MIT", "declared", None),
    (
        "app/dual/both.c",
        generate_text(6, 9),
        "ISC",
        "inherited",
        "app/dual/LICENSE-ISC",
    ),
    ("application/other.py", generate_text(7, 50), None, None, None),
    ("", generate_text(8, 5), None, None, None),
    (None, generate_text(9, 5), None, None, None),
    (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "declared", None),
]


def test_resolves_declared_and_inherited_licenses(spark):
    files = create_dataframe(
        spark, [(n or None, *row[:2]) for n, row in enumerate(FILE_TREE)], FILES_SCHEMA
    )
    result = sorted(
        scan_licenses(with_conflicting_columns(files)).collect(),
        key=lambda row: row.doc_id or 0,
    )
    assert [(row.path, row.license, row.origin, row.source_path) for row in result] == [
        (path, license_id, origin, path if origin == "declared" else source_path)
        for path, _, license_id, origin, source_path in FILE_TREE
    ]
    assert [result[n].line for n in (0, 5, 6)] == [
        3,
        4,
        FILE_TREE[6][1].count("\n") + 1,
    ]


def test_detects_notice_adjacent_to_other_text(spark):
    # The notices and copyright holders are fictional.
    copyright_line = "Copyright (c) 2019 Jane Doe."
    notices = [
        (f"{copyright_line} Licensed under the MIT License.", "MIT", 1),
        ("Copyright (c) 2020 Acme Corp. All rights reserved.", RIGHTS_RESERVED, 1),
        (
            f"{copyright_line} All rights reserved. Released under the ISC License.",
            "ISC",
            1,
        ),
        (
            f"# {copyright_line} All rights\n# reserved. Ask before making copies.",
            RIGHTS_RESERVED,
            1,
        ),
        (
            f"{generate_text(1, 9)}\nMIT License; see the enclosed papers for details",
            "MIT",
            2,
        ),
        (
            f"{copyright_line} Licensed under the GNU General Public License, v. 3.",
            "GPL-3.0",
            1,
        ),
    ]
    rows = [(n, f"app/{n}.py", text) for n, (text, _, _) in enumerate(notices)]
    rows += [(len(rows), "app/LICENSE", LICENSE_TEXTS["Apache-2.0"])]
    result = sorted(
        scan_licenses(create_dataframe(spark, rows, FILES_SCHEMA)).collect()
    )[:-1]
    assert [(row.license, row.origin, row.line) for row in result] == [
        (license_id, "declared", line) for _, license_id, line in notices
    ]


def test_each_template_matches_its_own_license(spark):
    files = create_dataframe(
        spark,
        [(n, f"{n}.txt", text) for n, (_, text) in enumerate(TEMPLATES)],
        FILES_SCHEMA,
    )
    result = sorted(scan_licenses(files).collect())
    assert [row.license for row in result] == [
        license_id for license_id, _ in TEMPLATES
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    template = "use it as you like but do not sell it"
    texts = [
        "use it as you like it",
        "do not sell",
        "as you like",
        "you know",
        "you see",
    ]
    doc_freq = Counter(word for text in texts for word in set(text.split()))

    def compute_tf_idf(text):
        weights = {
            word: (1 + log(count)) * (1 + log((1 + len(texts)) / (1 + doc_freq[word])))
            for word, count in Counter(re.findall(r"\w+", text)).items()
        }
        norm = sqrt(sum(weight**2 for weight in weights.values()))
        return Counter({word: weight / norm for word, weight in weights.items()})

    template_vector = compute_tf_idf(template)
    cosines = [
        sum(w * template_vector[word] for word, w in compute_tf_idf(text).items())
        for text in texts[:3]
    ]
    files = create_dataframe(
        spark, [(n, "f", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    result = scan_licenses(
        files, templates=[("Own", template)], least_similarity=0.01
    ).collect()
    similarities = [row.similarity for row in sorted(result)]
    assert similarities[:3] == pytest.approx(cosines, 1e-5) and similarities[3:] == [
        None,
        None,
    ]


def test_root_license_applies_to_all_non_null_paths(spark):
    files = create_dataframe(
        spark,
        [(1, "LICENSE", "MIT License"), (2, "a/b", ""), (3, None, "")],
        FILES_SCHEMA,
    )
    assert [row.license for row in sorted(scan_licenses(files).collect())] == [
        "MIT",
        "MIT",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_dataframe(spark, [], FILES_SCHEMA)).collect() == []
