"""Tests that license notices are detected anywhere in a file, and that other files inherit the nearest license file."""

import textwrap

from pyspark.sql.functions import concat_ws

from tests.llm.corpus import generate_text, read_sample_table, with_conflicting_columns
from tillworks.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from tillworks.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tillworks.operators.frames import literal_rows
from tillworks.sources.tables import read_table

SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def run_license_scan(spark, rows):
    return scan_licenses(
        with_conflicting_columns(
            literal_rows(spark, rows, "doc_id long, path string, text string")
        )
    )


def test_detects_sample_notices_without_false_positives(spark, sample_folder):
    files_df = read_table(spark, sample_folder, "documents").withColumn(
        "path", concat_ws("/", "source", "doc_id")
    )
    expected = {
        doc["doc_id"]: next(
            (name for notice, name in SAMPLE_NOTICES.items() if notice in doc["text"]),
            None,
        )
        for doc in read_sample_table(sample_folder, "documents")
    }
    assert (
        dict(scan_licenses(files_df).select("doc_id", "license").collect()) == expected
    )


def test_identifies_each_template_in_rewrapped_comment(spark):
    def format_header(notice):
        # The copyright holder is fictional.
        lines = [
            "Copyright (c) 2020 Example Works. All rights reserved.",
            "",
            *textwrap.wrap(notice, 90),
        ]
        return "\n".join([*(f" * {line}" for line in lines), generate_text(1)])

    cases = [
        (format_header(" ".join(text.split())), name)
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    cases += [
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        (
            f"{generate_text(2, 50_000)}. Distributed under the terms of the MIT licence. {generate_text(3)}",
            "MIT",
        ),
        (
            f"Licensed under the MIT License.\n{generate_text(4)}\nLicense: Apache 2.0",
            "Apache-2.0 AND MIT",
        ),
        ("She lost her driving license on the way to MIT. Apache 2.0.", None),
    ]
    licenses_df = run_license_scan(
        spark,
        [(doc_id, f"file{doc_id}.c", text) for doc_id, (text, _) in enumerate(cases)],
    )
    assert [row.license for row in sorted(licenses_df.collect())] == [
        name for _, name in cases
    ]


def test_files_inherit_from_nearest_folder_with_license_file(spark):
    cases = [
        ("LICENSE", TEMPLATES["MIT"][-1], "MIT", None),
        ("main.c", None, "MIT", ""),
        ("library/a.c", "", "MIT", ""),
        ("lib/COPYING.txt", TEMPLATES["GPL-3.0"][-1], "GPL-3.0", None),
        ("/lib//deep/er/b.c", generate_text(1), "GPL-3.0", "lib"),
        ("lib/license.py", generate_text(2), "GPL-3.0", "lib"),
        ("lib/own.c", "Licensed under the ISC license.", "ISC", None),
        ("lib/dual/LICENSE-MIT", "MIT License", "MIT", None),
        ("lib/dual/LICENSE-APACHE", "Apache License, Version 2.0", "Apache-2.0", None),
        ("lib/dual/c.rs", generate_text(3), "Apache-2.0 AND MIT", "lib/dual"),
        ("vendor/LICENSE.md", "Ask us first.", UNKNOWN_LICENSE, None),
        ("vendor/d.c", generate_text(4), UNKNOWN_LICENSE, "vendor"),
        ("vendor/d.c", generate_text(4), UNKNOWN_LICENSE, "vendor"),
        (None, generate_text(5), None, None),
    ]
    licenses_df = run_license_scan(
        spark, [(None, path, text) for path, text, *_ in cases]
    ).select("path", "license", "inherited_from")
    assert sorted(map(tuple, licenses_df.collect()), key=str) == sorted(
        ((path, *expected) for path, _, *expected in cases), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).collect() == []
