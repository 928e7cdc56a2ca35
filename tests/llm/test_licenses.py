import math
import re
from collections import Counter
from pathlib import Path
from textwrap import fill

import pytest

from leadmill.llm.license_texts import PROPRIETARY_LICENSE, STANDARD_TEXTS
from leadmill.llm.licenses import UNRECOGNISED_LICENSE, scan_licenses
from tests.llm.corpus import (
    TextGenerator,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)

FILE_SCHEMA = "doc_id bigint, path string, text string"
BODY = TextGenerator().text(60)


def make_file_with_header(text: str) -> str:
    # The copyright holder is fictitious.
    return (
        "/* Copyright 2024 Example Works\n * "
        + text.replace("\n", "\n * ")
        + "\n */\n"
        + BODY
    )


NOTICES = {
    **{
        make_file_with_header(text): spdx_id for spdx_id, text in STANDARD_TEXTS.items()
    },
    "// SPDX-License-Identifier: GPL-2.0-only\n" + BODY: "GPL-2.0",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    f"{BODY}. Released under the MIT License. {BODY}": "MIT",
    "This text is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    TextGenerator().text(50_000)
    + "\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
    "ALL RIGHTS RESERVED.": PROPRIETARY_LICENSE,
    "Copyright (c) 2024 Example Works. All rights reserved.\nLicensed under the MIT License.": "MIT",
    f"Released under the MIT License.\n{BODY[:200]}\nAll rights reserved.": "MIT",
    "The driving licence was renewed without permission of the court.": None,
}

REPO_FILES = [
    (0, "repo/LICENSE", STANDARD_TEXTS["MIT"]),
    (1, "repo/main.c", BODY),
    (2, "repo//deep/er/./file.c", None),
    (3, "repo/vendor/COPYING.txt", STANDARD_TEXTS["GPL-2.0"]),
    (4, "repo/vendor/lib/a.c", ""),
    (5, "repo/vendor/own.c", make_file_with_header(STANDARD_TEXTS["ISC"])),
    (6, "repo/vendored.c", BODY),
    (7, "repo/custom/LICENSE.md", "Ask us first."),
    (8, "repo/custom/b.c", BODY),
    (9, "repository/license.py", BODY),
    (10, None, BODY),
    (11, "dual/LICENSE-B", STANDARD_TEXTS["MIT"]),
    (12, "dual/LICENSE-A", STANDARD_TEXTS["ISC"]),
    (None, "dual/c.c", BODY),
    (None, "dual/c.c", BODY),
]


@pytest.fixture(scope="module")
def found(spark):
    standalone_files = [(100 + i, f"loose/{i}", text) for i, text in enumerate(NOTICES)]
    files_df = add_conflicting_columns(
        table(spark, REPO_FILES + standalone_files, FILE_SCHEMA),
        "license",
        "directory",
        "file",
    )
    return collect_sorted_tuples(
        scan_licenses(files_df), "doc_id", "license", "origin", "found_in"
    )


def test_detects_notices_anywhere_in_text(found):
    assert [row[1] for row in found if (row[0] or 0) >= 100] == list(NOTICES.values())


def test_files_inherit_from_nearest_license_file(found):
    assert [row for row in found if (row[0] or 0) < 100] == [
        (0, "MIT", "license_file", "repo/LICENSE"),
        (1, "MIT", "inherited", "repo/LICENSE"),
        (2, "MIT", "inherited", "repo/LICENSE"),
        (3, "GPL-2.0", "license_file", "repo/vendor/COPYING.txt"),
        (4, "GPL-2.0", "inherited", "repo/vendor/COPYING.txt"),
        (5, "ISC", "header", "repo/vendor/own.c"),
        (6, "MIT", "inherited", "repo/LICENSE"),
        (7, UNRECOGNISED_LICENSE, "license_file", "repo/custom/LICENSE.md"),
        (8, UNRECOGNISED_LICENSE, "inherited", "repo/custom/LICENSE.md"),
        (9, None, None, None),
        (10, None, None, None),
        (11, "MIT", "license_file", "dual/LICENSE-B"),
        (12, "ISC", "license_file", "dual/LICENSE-A"),
        *[(None, "ISC", "inherited", "dual/LICENSE-A")] * 2,
    ]


# License files installed by Debian and its derivatives, mapped to their expected identifiers.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")},
    **{name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "BSD": "BSD-3-Clause",
    **dict.fromkeys(("Artistic", "GFDL-1.3", "GPL-1", "MPL-1.1"), UNRECOGNISED_LICENSE),
}


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="needs the system's licence files"
)
def test_identifies_system_license_files_by_full_text(spark):
    def make_license_variants(text):
        without_appendix = re.split("APPENDIX|How to Apply These Terms", text)[0]
        return text, "Copyright 2024 Example Works\n\n" + fill(without_appendix, 60)

    originals = [
        (SYSTEM_LICENSE_DIR / name).read_text() for name in SYSTEM_LICENSE_FILES
    ]
    texts = [text for original in originals for text in make_license_variants(original)]
    files_df = table(
        spark,
        [(doc_id, f"{doc_id}/LICENSE", text) for doc_id, text in enumerate(texts)],
        FILE_SCHEMA,
    )
    license_ids = [
        license_id
        for _, license_id in collect_sorted_tuples(
            scan_licenses(files_df), "doc_id", "license"
        )
    ]
    assert license_ids[::2] == license_ids[1::2] == list(SYSTEM_LICENSE_FILES.values())


def test_declared_license_takes_precedence_over_inherited_license(spark):
    headers = {
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "// SPDX-License-Identifier: BUSL-1.1": UNRECOGNISED_LICENSE,
        "// SPDX-License-Identifier: SSPL-1.0": UNRECOGNISED_LICENSE,
        "// SPDX-License-Identifier: EPL-2.0": UNRECOGNISED_LICENSE,
        "All rights reserved.\nLicensed under the Example Works Evaluation Terms.": UNRECOGNISED_LICENSE,
        "The driving licence was renewed.": "MIT",
    }
    rows = [
        (doc_id, f"src/{doc_id}.c", f"{header}\n{BODY}")
        for doc_id, header in enumerate(headers)
    ]
    licenses_df = scan_licenses(
        table(spark, [*rows, (None, "LICENSE", STANDARD_TEXTS["MIT"])], FILE_SCHEMA)
    )
    assert [
        license_id
        for _, license_id in collect_sorted_tuples(licenses_df, "doc_id", "license")
    ] == [*headers.values(), "MIT"]


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = {
        "A": "use it as you like, as you like",
        "B": "use it at home only",
        "C": None,
    }
    text = "Use it as you really like."

    def count_terms(text):
        words = re.findall(r"\w+", (text or "").lower())
        return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])

    def compute_tfidf(text):
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(term_freq)) * (1 + math.log(2 / doc_freqs.get(term, 2)))
            for term, term_freq in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected_cosine = sum(
        weight * compute_tfidf(templates["A"]).get(term, 0)
        for term, weight in compute_tfidf(text).items()
    )
    files_df = table(spark, [(1, "LICENSE", text), (2, "a/b", "")], FILE_SCHEMA)
    licenses_df = scan_licenses(
        files_df, table(spark, templates.items(), "license string, text string")
    )
    assert (
        collect_sorted_tuples(licenses_df, "license", "cosine")
        == [("A", pytest.approx(expected_cosine))] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [], FILE_SCHEMA)).collect() == []
