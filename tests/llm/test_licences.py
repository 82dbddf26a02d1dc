"""Licence lookup by canonical digest. The copyright holders are fictitious."""

import hashlib
import re
import textwrap
from importlib import resources
from pathlib import Path

import pytest

from leafline.llm import jobs
from leafline.llm.licence_catalogue import build_licence_catalogue
from leafline.llm.licences import licence_digests, scan_licences
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import collect_by_key, read_stored_rows

LICENCE_TERMS = {
    file.name.removesuffix(".txt"): [
        paragraph
        for paragraph in file.read_text().split("\n\n")[1:]
        if not paragraph.startswith("Copyright")
    ]
    for file in (resources.files("leafline.llm") / "licence_texts").iterdir()
}
# Debian's directory of long licence texts, and the SPDX identifier of each file.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
LONG_LICENCES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "Artistic": "Artistic-1.0-Perl",
}


def load_licence_texts() -> list[tuple[str, str]]:
    """Load each long licence with and without its appendix, both as published and unwrapped."""
    texts = []
    for name, licence in LONG_LICENCES.items():
        full_text = (SYSTEM_LICENCES_DIR / name).read_text("utf-8")
        for text in (
            full_text,
            "".join(full_text.partition("END OF TERMS AND CONDITIONS")[:2]),
        ):
            paragraphs = (" ".join(part.split()) for part in re.split(r"\n\s*\n", text))
            texts += [(licence, text), (licence, "\n".join(paragraphs))]
    return texts


def run_licence_scan(spark, texts, catalogue_df=None) -> list[dict]:
    result_df = scan_licences(
        documents(spark, enumerate(texts)),
        catalogue_df or build_licence_catalogue(spark),
    )
    return [row for _, row in sorted(collect_by_key(result_df, "doc_id").items())]


def test_matches_every_licence_across_formatting_and_spelling_variants(spark):
    texts, expected = [], []
    for licence, paragraphs in LICENCE_TERMS.items():
        for width in range(30, 90, 3):
            body = "\n\n".join(
                textwrap.fill(paragraph, width) for paragraph in paragraphs
            )
            spelling_variant = (
                body.replace("icense", "icence")
                .replace(" and ", " & ")
                .replace('"', "“")
            )
            texts += [
                f"Copyright (c) 1999-2024 Made Up Ltd.\nAll rights reserved.\n\n{body}",
                textwrap.indent(f"© Someone Else\n{spelling_variant}", " * ").replace(
                    "\n", "\r\n"
                ),
                body.upper()
                .replace("HTTPS", "HTTP")
                .replace("RIGHT HOLDER", "RIGHT OWNER"),
            ]
            expected += [licence] * 3
    assert [row["licence"] for row in run_licence_scan(spark, texts)] == expected


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="this system has no copy of the long licences",
)
def test_matches_long_licences_by_full_text_digest(spark):
    published = load_licence_texts()
    computed_df = licence_digests(
        create_local_table(spark, "licence string, text string", published)
    )
    catalogue_df = build_licence_catalogue(spark).select("licence", "digest").dropna()
    assert sorted(catalogue_df.collect()) == sorted(computed_df.collect())

    licences, texts = zip(*published)
    commented = [
        textwrap.indent(text.replace("icense", "icence"), "# ") for text in texts
    ]
    amended = [f"{text}\nNot for use on Sundays." for text in texts]
    actual = [row["licence"] for row in run_licence_scan(spark, commented + amended)]
    assert actual == [*licences, *[None] * len(amended)]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="this system has no copy of the long licences",
)
def test_matches_long_licences_at_any_line_width(spark):
    texts, expected = [], []
    for licence, text in load_licence_texts()[::2]:
        for width in (25, 40, 61, 72, 100):
            body = "\n\n".join(
                textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text)
            )
            with_copyright = f"Copyright 2024 Made Up Ltd.\n© Someone Else\n\n{body}"
            texts += [
                body,
                textwrap.indent(with_copyright, "// "),
                body.replace(" not ", " ", 1),
            ]
            expected += [licence, licence, None]
    assert [row["licence"] for row in run_licence_scan(spark, texts)] == expected


def test_ignores_any_number_of_leading_copyright_lines(spark):
    copyright_lines = "".join(
        f"Copyright 2024 Made Up No. {n}\n" for n in range(50_000)
    )
    rows = run_licence_scan(
        spark, [copyright_lines + "\n\n".join(LICENCE_TERMS["MIT"]), copyright_lines]
    )
    assert [row["licence"] for row in rows] == ["MIT", None]
    assert rows[1]["digest"] is None


def test_job_extends_catalogue_with_custom_licence_directory(spark, tmp_path):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "Made Up-1.0+.txt").write_text(
        "Use it as you like.\nBut water it.\n"
    )
    rows = [
        (0, "USE IT as you like, but water it!"),
        (1, "Released under the MIT License."),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.find_licences(spark, str(tmp_path), str(tmp_path / "texts"))
    assert dict(result_df.select("doc_id", "licence").collect()) == {
        0: "Made Up-1.0+",
        1: "MIT",
    }


def test_modified_licence_texts_are_unmatched_and_have_distinct_digests(spark):
    mit = "\n\n".join(LICENCE_TERMS["MIT"])
    texts = [
        mit.replace("without restriction", "with restriction"),
        f"{mit} No evil.",
        mit[:-40],
    ]
    rows = run_licence_scan(spark, texts)
    assert [row["licence"] for row in rows] == [None] * 3
    assert len({row["digest"] for row in rows}) == 3


def test_notices_match_only_full_lines_at_any_position(spark):
    long_text = make_prose(0, 60_000)
    texts = [
        f"{long_text}\n// RELEASED under the MIT licence\nLicensed under CC BY-NC 4.0.",
        "It was never released under the MIT License.",
        "SPDX-License-Identifier: Apache-2.0",
        "All rights reserved.",
    ]
    assert [
        (row["licence"], row["notices"]) for row in run_licence_scan(spark, texts)
    ] == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, []),
        ("Apache-2.0", ["Apache-2.0"]),
        (None, ["LicenseRef-All-Rights-Reserved"]),
    ]


def test_handles_edge_cases_in_documents_and_catalogue(spark):
    entries = [
        ("B", "two words"),
        ("A", "Two, words!"),
        ("C", None),
        ("D", "..."),
        (None, "one"),
    ]
    catalogue_df = create_local_table(spark, "licence string, text string", entries)
    rows = run_licence_scan(spark, EDGE_CASE_TEXTS, catalogue_df)
    assert [row["licence"] for row in rows] == [None] * 4 + ["A"] + [None] * 3
    assert [row["digest"] for row in rows[:4]] == [None] * 3 + [
        hashlib.sha256(b"one").hexdigest()
    ]
    assert (
        scan_licences(
            documents(spark, [(1, "a"), (1, "a"), (None, "b")]), catalogue_df
        ).count()
        == 1
    )
    assert run_licence_scan(spark, [], catalogue_df) == []
    assert run_licence_scan(spark, ["a"], catalogue_df.limit(0))[0]["notices"] == []


def test_job_finds_notices_in_sample_tables(spark, small_farm):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: [
            notices[line] for line in notices if line in row["text"].splitlines()
        ]
        for row in read_stored_rows(small_farm, "documents")
    }
    actual = dict(
        jobs.find_licences(spark, small_farm).select("doc_id", "notices").collect()
    )
    assert actual == expected and any(expected.values())
