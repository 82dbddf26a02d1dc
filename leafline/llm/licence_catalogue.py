"""The built-in licence catalogue, keyed by SPDX identifier.

``licence_texts`` contains the full text of short licences and the standard headers of long ones,
each after a title line. One-line notices combine every common prefix with every common name.

``licence_digests.txt`` contains full-text digests of the long licences, with and without their
appendix. It covers the canonical form (as published and with one paragraph per line) and the
running-text form, which is independent of line wrapping.
"""

from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from leafline.operators.small_tables import create_local_table

_SUBJECTS = ("", "This work is", "This project is", "This software is", "Content is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_COMMONS_LICENCES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_GNU_LICENCES = (
    ("GPL", "", 2),
    ("GPL", "", 3),
    ("LGPL", "Lesser", 3),
    ("AGPL", "Affero", 3),
)


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licences as (licence, text, digest).

    Each row has either a text or a digest. Append rows to recognise more licences.
    """
    lines = (
        (resources.files(__package__) / "licence_digests.txt")
        .read_text("utf-8")
        .splitlines()
    )
    rows = [
        (licence, text, None)
        for licence, text in (*_iter_licence_texts(), *_iter_licence_notices())
    ]
    rows += [(licence, None, digest) for digest, licence in map(str.split, lines)]
    return create_local_table(spark, "licence string, text string, digest string", rows)


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Read (licence, text) from a folder of ``<licence>.txt`` files, such as the SPDX list."""
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(path, wholetext=True).select(
        regexp_replace(name, r"\.txt$", "").alias("licence"), col("value").alias("text")
    )


def _iter_licence_texts() -> Iterator[tuple[str, str]]:
    for file in (resources.files(__package__) / "licence_texts").iterdir():
        title, body = file.read_text("utf-8").split("\n", 1)
        licence = file.name.removesuffix(".txt")
        for heading in ("", title, f"The {title}", f"The {title} ({licence})"):
            yield licence, f"{heading}\n{body}"


def _iter_licence_notices() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for licence, name in _iter_licence_names():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for subject, verb in product(_SUBJECTS, _VERBS):
            yield licence, f"{subject} {verb} {name}"


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    for licence in ("MIT", "ISC", "Zlib", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"):
        yield licence, f"the {licence} License"
    for licence, name in (("Apache-2.0", "Apache"), ("MPL-2.0", "Mozilla Public")):
        yield licence, f"the {name} License, Version 2.0"
        yield licence, f"the {name} License 2.0"
    for acronym, variant, version in _GNU_LICENCES:
        licence = f"{acronym}-{version}.0-only"
        yield licence, f"the GNU {variant} General Public License, version {version}"
        yield licence, f"the GNU {variant} General Public License v{version}.0"
        yield licence, f"the {acronym}v{version}"
    yield "CC0-1.0", "CC0 1.0"
    for terms in _COMMONS_LICENCES:
        full_name = "-".join(_COMMONS_TERMS[term] for term in terms.split("-"))
        yield f"CC-{terms}-3.0", f"CC {terms} 3.0"
        yield f"CC-{terms}-4.0", f"CC {terms} 4.0"
        yield f"CC-{terms}-4.0", f"a Creative Commons {full_name} 4.0 International License"
