"""Test license matching and inheritance. All files except the system licenses are synthetic."""

import math
import random
import re
from collections import Counter
from pathlib import Path, PurePosixPath

import pytest

from factorloom.llm.license_templates import FULL_TEXTS, ALL_RIGHTS_RESERVED, TEMPLATES
from factorloom.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples

FILE_SCHEMA = "doc_id bigint, path string, text string"
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    "Artistic": None,
    "BSD": "BSD-3-Clause",
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    **{
        n: n
        for n in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
}
WRAPPED_HEADER = """/*
 * Copyright 2020 Example Works. All rights reserved.
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main(void) { return 0; }
"""


def test_file_uses_own_license_or_inherits_from_nearest_directory(spark):
    cases = [
        ("LICENSE", "Released under the MIT License.", "MIT", "own"),
        ("top.txt", None, "MIT", "inherited"),
        ("a/b/c/deep.txt", generate_text(1, 200), "MIT", "inherited"),
        (
            "lib/COPYING.md",
            "Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
            "own",
        ),
        (
            "lib/x/y.c",
            "It is under the table. Komm. Mit.\nBy nd.",
            "Apache-2.0",
            "inherited",
        ),
        ("lib/x/license.py", "", "Apache-2.0", "inherited"),
        ("lib/x/z.c", WRAPPED_HEADER, "LGPL-2.1", "own"),
        ("library/y.c", "", "MIT", "inherited"),
        ("vendor/LICENSE", "Ask our lawyers.", None, "inherited"),
        ("vendor/y.c", "", None, "inherited"),
        (
            "long",
            f"{generate_text(2, 40_000)}. Licensed under CC BY-NC 4.0. More",
            "CC-BY-NC-4.0",
            "own",
        ),
        (
            "mine.txt",
            "© 2020 Example Works. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "own",
        ),
        (
            "tag.py",
            "# SPDX-License-Identifier: GPL-2.0-only\nimport os",
            "GPL-2.0",
            "own",
        ),
    ]
    rows = [(n, path, text) for n, (path, text, *_) in enumerate(cases)]
    files_df = documents(
        spark,
        [*rows, rows[0], *[(n, None, text) for n, text in EDGE_CASE_ROWS]],
        FILE_SCHEMA,
    )
    expected = [
        (path, *license_and_origin)
        for path, _, *license_and_origin in [*cases, cases[0]]
    ]
    expected += [(None, None, "none")] * len(EDGE_CASE_ROWS)
    assert_same_rows(
        collect_sorted_tuples(scan_licenses(files_df), "path", "license", "origin"),
        expected,
    )


def test_cosine_similarity_matches_brute_force_over_all_templates(spark):
    index = TemplateIndex(TEMPLATES)
    rng = random.Random(1)
    template_texts = [
        re.sub(r"[.\s]+", " ", rng.choice(TEMPLATES)[1]) for _ in range(200)
    ]
    rows = [
        (n, "f", apply_random_edits(f"{text} the", n, n % 4))
        for n, text in enumerate(template_texts)
    ]

    def compute_best_cosine(text):
        counts = Counter(re.findall("[0-9]+|[a-z]+", text.lower()))
        weights = {
            t: math.sqrt(n) * index.idf.get(t, index.unknown_idf)
            for t, n in counts.items()
        }
        candidates = [
            v for v in index.vectors if 2 * len(v.keys() & counts.keys()) >= len(v)
        ]
        max_dot = max(
            (sum(w * v.get(t, 0) for t, w in weights.items()) for v in candidates),
            default=0,
        )
        cosine = round(max_dot / math.hypot(*weights.values()), 6)
        return cosine if cosine >= 0.6 else None

    expected = [(n, compute_best_cosine(text)) for n, _, text in rows]
    assert 20 < sum(cosine is None for _, cosine in expected) < 180
    result_df = scan_licenses(documents(spark, rows, FILE_SCHEMA), min_cosine=0.6)
    assert_same_rows(collect_sorted_tuples(result_df, "doc_id", "cosine"), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.exists(), reason="needs the licence texts of a Debian system"
)
def test_real_license_files_are_identified_correctly_or_left_unknown(spark):
    texts = {name: (SYSTEM_LICENSE_DIR / name).read_text() for name in SYSTEM_LICENSES}
    texts |= {
        "mit": f"MIT License\n\nCopyright (c) 2020 Example Works\n\n{dict(FULL_TEXTS)['MIT']}",
        "mostly other terms": f"{generate_text(1, 300)}\n\nReleased under the MIT License.",
    }
    expected = SYSTEM_LICENSES | {"mit": "MIT", "mostly other terms": None}
    files_df = documents(
        spark,
        [(0, f"{name}/COPYING", text) for name, text in texts.items()],
        FILE_SCHEMA,
    )
    actual = collect_sorted_tuples(scan_licenses(files_df), "path", "license")
    assert {path.removesuffix("/COPYING"): name for path, name in actual} == expected


def test_inheritance_matches_ancestor_lookup_on_random_directory_tree(spark):
    rng = random.Random(3)
    spdx_tag = "(MIT OR Apache-2.0) AND GPL-2.0-or-later"
    notices = {
        "MIT": "Released under the MIT License.",
        "ISC": dict(FULL_TEXTS)["ISC"],
        None: "No",
    }
    directories = [
        PurePosixPath(*rng.choices(["a", "ab", "b"], k=n % 5 + 1)) for n in range(200)
    ]
    license_by_path = {
        directory / "LICENSE": rng.choice(list(notices))
        for directory in directories[1:40:3]
    }
    rows = [(-1, str(path), notices[name]) for path, name in license_by_path.items()]
    rows += [
        (n, str(directory / "code.c"), "") for n, directory in enumerate(directories)
    ]
    rows += [(-2, "tagged.c", f"/* SPDX-License-Identifier: {spdx_tag} */")]

    def find_nearest_license(directory):
        paths = (ancestor / "LICENSE" for ancestor in (directory, *directory.parents))
        return next(
            ((license_by_path[p], str(p)) for p in paths if p in license_by_path),
            (None, None),
        )

    actual = scan_licenses(documents(spark, rows, FILE_SCHEMA)).collect()
    inherited = [
        (row.doc_id, row.license, row.declared_in) for row in actual if row.doc_id >= 0
    ]
    assert_same_rows(
        inherited,
        [
            (n, *find_nearest_license(directory))
            for n, directory in enumerate(directories)
        ],
    )
    assert [row.spdx_tag for row in actual if row.spdx_tag] == [spdx_tag]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], FILE_SCHEMA)).collect() == []
