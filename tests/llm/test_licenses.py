"""Licence scans. The copyright holders and the altered wordings are made up for the tests."""

from __future__ import annotations

import textwrap
from hashlib import sha256
from random import Random

from starload.llm.license_texts import FULL_TEXTS, LICENSE_HEADERS
from starload.llm.licenses import read_licenses, scan_licenses
from tests.comparing import collect_sorted
from tests.llm.samples import (
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def collect_detected_licenses(
    spark, texts: list[str], known_licenses=None
) -> list[tuple]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), known_licenses)
    return [
        row[1:]
        for row in collect_sorted(scanned_df, "doc_id", "license_id", "license_ids")
    ]


def test_matching_ignores_formatting_differences(spark):
    variants = {
        "MIT License\n\nCopyright (c) 2031 Example Widgets\n" + MIT.upper(): "MIT",
        "© Jo Sample\r\n"
        + MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("\n", "\r\n"): "MIT",
        "Copyright Jo Sample\nAll rights reserved.\n"
        + BSD.replace("1.", "*").replace("2.", "(b)"): "BSD-3-Clause",
        BSD.replace("copyright holder", "copyright\nowner").replace(
            " and ", " & "
        ): "BSD-3-Clause",
    }
    for width in range(20, 100):
        comment = textwrap.fill(
            MIT, width, initial_indent=" * ", subsequent_indent=" * "
        )
        variants[f"/*\n * Copyright 2031 Jo Sample\n{comment}\n */"] = "MIT"
    variants |= {text: license_id for license_id, text in FULL_TEXTS.items()}
    assert collect_detected_licenses(spark, list(variants)) == [
        (license_id, [license_id]) for license_id in variants.values()
    ]


def test_modified_license_text_does_not_match(spark):
    modified_texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "Do good.",
        MIT[:400],
        "Not under the MIT License.",
    ]
    assert collect_detected_licenses(spark, modified_texts) == [(None, [])] * len(
        modified_texts
    )


def test_detects_notices_anywhere_in_long_text(spark):
    filler = "\n".join(random_text(Random(seed), 40) for seed in range(2000))
    texts = [
        f"// SPDX-License-Identifier: MPL-2.0\n{filler}\nLicenced under CC BY-NC 4.0.",
        f"{filler}\n\nThis work is licensed under the GNU General\nPublic License, version 3.\n\n{filler}",
        "Released under the MIT licence!\nreleased under the mit license\nAll rights reserved.",
    ]
    expected = [
        ["CC-BY-NC-4.0", "MPL-2.0"],
        ["GPL-3.0"],
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    ]
    assert collect_detected_licenses(spark, texts) == [
        (None, license_ids) for license_ids in expected
    ]


def test_detects_standard_headers_in_source_comments(spark):
    def build_source_file(header: str, prefix: str) -> str:
        comment = textwrap.fill(
            header.strip(),
            72,
            initial_indent=f"{prefix} ",
            subsequent_indent=f"{prefix} ",
        )
        return f"{prefix} Copyright 2031 Jo Sample\n{comment}\n{prefix}\n{prefix} No warranty.\n\nprint(1)\n"

    files = {
        build_source_file(header, prefix): license_id
        for license_id, header in LICENSE_HEADERS
        for prefix in ("#", " *", "//")
    }
    assert collect_detected_licenses(spark, list(files)) == [
        (None, [license_id]) for license_id in files.values()
    ]


def test_custom_license_directory_allows_duplicate_and_blank_texts(spark, tmp_path):
    for license_id, text in {
        "Own-2": "Do as you please.",
        "Own-1.0": "DO AS YOU PLEASE",
        "Blank": "--",
    }.items():
        (tmp_path / f"{license_id}.txt").write_text(text)
    actual = collect_detected_licenses(
        spark, ["do as\nyou please", ""], read_licenses(spark, str(tmp_path))
    )
    assert actual == [("Own-1.0", ["Own-1.0", "Own-2"]), (None, [])]


def test_handles_null_empty_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "A, b!"), (1, None), (2, ""), (3, "ab"), (3, "ab")])
    )
    scanned_df = scan_licenses(docs_df)
    empty_digest = sha256().hexdigest()
    ab_digest = sha256(b"ab").hexdigest()
    assert collect_sorted(scanned_df, "doc_id", "digest") == [
        (None, ab_digest),
        (1, empty_digest),
        (2, empty_digest),
        (3, ab_digest),
    ]
    assert (
        not uses_python_udf(scanned_df) and collect_detected_licenses(spark, []) == []
    )
