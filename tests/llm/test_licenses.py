"""Test licence detection. The copyright holders and the custom licence are fictional."""

import re
import textwrap
from importlib import resources
from pathlib import Path

import pytest

from crewmart.llm import licenses
from crewmart.llm.license_digests import LONG_LICENSE_DIGESTS
from crewmart.llm.licenses import (
    ALL_RIGHTS_RESERVED,
    known_licenses,
    read_catalogue,
    scan_licenses,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, generate_random_text, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows

# Debian's licence text directory, and the file names that differ from their licence IDs.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LICENSE_FILE_NAMES = {
    "Artistic-1.0-Perl": "Artistic",
    **{f"{name}.0": name for name in ["GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3"]},
}


def license_text(name: str) -> str:
    return (
        resources.files("crewmart.llm") / "license_texts" / f"{name}.txt"
    ).read_text("utf-8")


def run_license_scan(spark, texts, catalogue_df=None) -> list:
    result_df = scan_licenses(
        documents(spark, texts), catalogue_df or known_licenses(spark)
    )
    return result_df.orderBy("doc_id").collect()


def test_matching_ignores_formatting_and_spelling_but_not_wording(spark):
    mit, bsd, apache = map(license_text, ["MIT", "BSD-3-Clause", "Apache-2.0_header"])
    bsd_variant = re.sub(r"(?m)^\d\.", "(a)", bsd).replace(
        "COPYRIGHT HOLDER ", "COPYRIGHT\nOWNER "
    )
    apache_comment = textwrap.indent(
        f"Copyright 2031 Bo\n{apache.replace('http', 'https')}", " * "
    )
    cases = {
        f"MIT Licence\n\nCopyright (c) 2031 Ana Example\n\n{mit}": "MIT",
        mit.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & "): "MIT",
        textwrap.fill(mit, 10).replace('"', "”").replace("\n", "\r\n"): "MIT",
        f"© Example Works\nAll rights reserved.\n{bsd_variant}": "BSD-3-Clause",
        apache_comment: "Apache-2.0",
        license_text("BSD-2-Clause"): "BSD-2-Clause",
        mit.replace("without restriction", "with restriction"): None,
        f"{mit}\nThe Software shall not be sold.": None,
        mit[:-30]: None,
    }
    assert [row.license_id for row in run_license_scan(spark, list(cases))] == list(
        cases.values()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="the published licence texts are not installed",
)
def test_detects_long_licenses_with_or_without_appendix(spark):
    cases = {}
    for license_id, _ in LONG_LICENSE_DIGESTS:
        text = (
            SYSTEM_LICENSES_DIR / LICENSE_FILE_NAMES.get(license_id, license_id)
        ).read_text("utf-8")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = textwrap.indent(text.replace("icense", "icence").upper(), "// ")
        cases |= dict.fromkeys(
            [text, terms, f"Copyright 2031 Bo\n{reformatted}"], license_id
        )
        cases[text.replace(" not ", " ", 1)] = None
    rows = run_license_scan(spark, list(cases))
    assert [row.license_id for row in rows] == list(cases.values())
    assert {(row.license_id, row.digest) for row in rows} >= set(LONG_LICENSE_DIGESTS)


def test_notices_match_full_lines_anywhere_in_text(spark):
    cases = {
        f"{generate_random_text(1, 200_000)}\nreleased under the MIT licence": ["MIT"],
        "# SPDX-License-Identifier: MPL-2.0\nx\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "MPL-2.0",
        ],
        "Text.\nAll rights reserved.\nAll rights reserved.": [ALL_RIGHTS_RESERVED],
        "It is not released under the MIT License.": [],
    }
    assert [row.notices for row in run_license_scan(spark, list(cases))] == list(
        cases.values()
    )


def test_handles_edge_cases_with_custom_catalogue_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    for name, text in [
        ("Own-B", "Do as you like."),
        ("Own-A", "DO AS YOU LIKE"),
        ("Blank", "--"),
    ]:
        (tmp_path / f"{name}.txt").write_text(text)
    texts = ["Do as\nyou like!", "Do as\nyou like!", "Élan", None, "", "(c) 2031 Bo"]
    input_df = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 2, 3, 4])
    )
    result_df = scan_licenses(input_df, read_catalogue(spark, str(tmp_path)))
    assert collect_sorted_rows(result_df) == [
        (None, sha256("élan"), None, []),
        (1, sha256("doasyoulike"), "Own-A", []),
        *[(doc_id, None, None, []) for doc_id in (2, 3, 4)],
    ]
    assert not re.search("Broadcast|Python|Arrow", get_query_plan(result_df))


def test_handles_empty_input_and_empty_catalogue(spark):
    assert run_license_scan(spark, []) == []
    (row,) = run_license_scan(spark, ["MIT"], known_licenses(spark).limit(0))
    assert (row.license_id, row.notices) == (None, [])
