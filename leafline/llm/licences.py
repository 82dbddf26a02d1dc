"""Licence detection by hashing a canonical form, based on the SPDX matching guidelines.

The canonical form is lowercased and stripped of copyright lines, list markers, punctuation and
whitespace, so hyphenation and comment markers are ignored. Spelling variants are normalised. Any
change of wording produces a different digest. All processing runs in the JVM.

Line wrapping can make a line start like a copyright line or a list item, so each text is also
looked up in a running-text form. That form drops only leading copyright lines and is independent
of line width.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from leafline.operators.repeats import deduplicate_by_key
from leafline.operators.small_tables import materialise_lookup

# Maps each spelling variant to its canonical spelling.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorise": "authorize",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
    "wilful": "willful",
}
# The lookahead excludes wrapped sentences that happen to start a line with "copyright".
_COPYRIGHT = (
    r"copyright\b(?!\W+(?:notice|holder|owner|law|interest|licen|statement|and\b))"
)
_DECORATION = r"[^\p{L}\p{N}\r\n©(]*+"
_LIST_MARKER = r"\(?\d\d?[.)]\h|\(?[a-z]\)\h"
_COPYRIGHT_LINE = rf"(?:{_COPYRIGHT}|©|\(c\)\h*\d{{4}}).*"
_LINE_STRIP_PATTERN = rf"(?m)^{_DECORATION}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
_RUNNING_TEXT_STRIP_PATTERN = (
    rf"\A(?:[^\p{{L}}\p{{N}}©(]*+{_COPYRIGHT_LINE})++|[^\p{{L}}\p{{N}}&]+"
)
_IGNORED_CHARS_PATTERN = r"[^\p{L}\p{N}&\r\n]+"
# The end of a copyright notice, which often appears on its own line.
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def scan_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Match ``documents`` (doc_id, text) to ``licences`` (licence, text) by joining on digest.

    A row of ``licences`` may provide a ``digest`` from ``licence_digests`` instead of a text.

    Returns (doc_id, digest, licence, notices). ``digest`` is the SHA-256 of the full canonical
    text, or null if the text is null or empty after normalisation. ``licence`` is the licence
    matching the full text in either form, if any. ``notices`` is a sorted array of the licences
    whose notice matches a whole line. If several licences match, the first by name is used.

    Rows are deduplicated by id, null ids are dropped, and other columns are ignored.
    """
    digests = _compute_digests(licences, "licence", None).filter("entire OR only_line")
    if "digest" in licences.columns:
        digests = digests.unionByName(
            licences.select("licence", "digest"), allowMissingColumns=True
        )
    catalogue = materialise_lookup(
        digests.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("licence").alias("licence"),
            F.max("line_length").alias("notice_length"),
        )
    )
    max_notice_bytes = catalogue.agg(F.max("notice_length")).first()[0] or 0
    deduped = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    return (
        _compute_digests(deduped, "doc_id", max_notice_bytes)
        .join(catalogue, "digest", "left")
        .filter("canonical OR licence IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("max(digest) FILTER (WHERE canonical) AS digest"),
            expr("min(licence) FILTER (WHERE entire) AS licence"),
            expr(
                "sort_array(collect_set(licence) FILTER (WHERE NOT entire)) AS notices"
            ),
        )
    )


def licence_digests(licences: DataFrame) -> DataFrame:
    """Return (licence, digest) for both forms of each licence text, skipping null or empty ones."""
    digests = _compute_digests(licences, "licence", 0).filter(
        "entire AND digest IS NOT NULL"
    )
    return digests.select("licence", "digest").distinct()


def _compute_digests(
    df: DataFrame, key: str, max_notice_bytes: int | None
) -> DataFrame:
    """Compute digests of each full text and its lines, skipping lines too long to be a notice."""
    lines = array_remove(
        split(regexp_replace("kept", _IGNORED_CHARS_PATTERN, ""), "[\r\n]"), ""
    )
    # If nothing was stripped, the running-text form equals the canonical form and can be skipped.
    running = when(
        expr("kept != text"), regexp_replace("text", _RUNNING_TEXT_STRIP_PATTERN, "")
    )
    forms = [
        replace(form, lit(_ALL_RIGHTS_RESERVED))
        for form in (array_join("lines", ""), running)
    ]
    candidates = col("lines")
    if max_notice_bytes is not None:
        # No spelling variant is more than twice as long as its canonical spelling.
        candidates = F.filter(
            candidates, lambda line: octet_length(line) <= 2 * max_notice_bytes
        )
    segments = posexplode(concat(array(*forms), candidates))
    return (
        df.select(key, lower(coalesce("text", lit(""))).alias("text"))
        .withColumn("kept", regexp_replace("text", _LINE_STRIP_PATTERN, ""))
        .withColumn("lines", lines)
        .select(key, (size("lines") == 1).alias("only_line"), segments)
        .withColumns(
            {"entire": col("pos") < len(forms), "unit": _normalise_spelling(col("col"))}
        )
        .selectExpr(
            key,
            "only_line",
            "entire",
            "pos = 0 AS canonical",
            "if(entire, NULL, octet_length(unit)) AS line_length",
            "if(unit = '', NULL, sha2(unit, 256)) AS digest",
        )
    )


def _normalise_spelling(text: Column) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), SPELLINGS.items(), text
    )
