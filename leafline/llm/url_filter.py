"""URL classification using host and path rules, falling back to a per-host path template tree.

The trees for all hosts are built together, one level at a time, from the distinct normalised paths
(shapes). Under each node, variable segments become a wildcard and branches with statistically
similar labels are merged, along with their subtrees. Spark first buckets each node's branches by
bad-label rate, which bounds the task size even for a node with millions of branches.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
    when,
)

from leafline.operators.repeats import deduplicate_by_key
from leafline.operators.skew import salted_join
from leafline.operators.small_tables import materialise_lookup
from leafline.sources.tables import write_table
from leafline.workspace import checkpoint, new_folder

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# A UUID or a hexadecimal hash.
_OPAQUE_ID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
# Template metacharacters, which are escaped when they appear in a path.
_TEMPLATE_METACHARS = r"[\\*({]"
_NODE_KEYS = ["host", "template"]


class TreeSettings(NamedTuple):
    """Settings for generalising paths into templates and classifying the templates.

    A segment is variable if it occurs in fewer than ``min_pages`` pages under its node. Everything
    after the first ``max_depth`` segments is treated as one final segment. Siblings with at least
    ``min_labelled`` labels each are merged if their bad-label rates truncate to the same
    percentage, then merged further while their chi-square statistic is below ``max_chi_square``.
    Purity is the bad-label rate after adding ``smoothing`` to both the good and bad counts. A
    template is blocked if its purity is at least ``min_purity``.
    """

    min_pages: int = 3
    max_depth: int = 8
    min_labelled: int = 5
    max_chi_square: float = 3.84
    smoothing: float = 2.0
    min_purity: float = 0.85


class Branch(NamedTuple):
    """A group of sibling segments and their label counts."""

    segments: tuple[str, ...]
    labelled: int
    bad: int


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, template, purity) for pages (page_id, url).

    ``rules`` has columns (host, path, verdict). A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the
    longer host, then in favour of ``block``. If no rule matches, the page's template determines the
    verdict. The tree is trained on ``labels`` (page_id, bad), falling back to rule verdicts for
    unlabelled pages.

    A URL that is null or has no ``://`` gets an empty host and path. Rows with a null id are
    dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    urls = split_urls(deduplicate_by_key(pages.select("page_id", "url"), "page_id"))
    with_rules = _with_rule(urls, rules).withColumn("bad", col("verdict") == "block")
    if labels is not None:
        page_labels = labels.groupBy("page_id").agg(F.max("bad").alias("given"))
        with_rules = with_rules.join(page_labels, "page_id", "left").withColumn(
            "bad", coalesce("given", "bad")
        )
    normalised = checkpoint(
        with_rules.withColumn(
            "shape", _normalise_path_segments(col("path"), settings.max_depth)
        )
    )
    scored = salted_join(
        normalised,
        build_path_templates(normalised, settings),
        ["host", "shape"],
        "page_id",
    )
    template_verdict = when(col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def split_urls(pages: DataFrame) -> DataFrame:
    """Return (page_id, host, path). Hosts are lower-cased (ASCII only) and keep their port."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.select("page_id", host.alias("host"), path.alias("path"))


def build_path_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return (host, shape, template, purity) from pages with host, shape and a nullable ``bad``."""

    def materialise(df: DataFrame) -> DataFrame:
        return write_table(df, new_folder(df.sparkSession, "templates"))

    counts = map(
        expr, ("count(*) AS pages", "count(bad) AS labelled", "count_if(bad) AS bad")
    )
    shapes = materialise(
        pages.groupBy("host", "shape").agg(*counts).withColumn("template", lit(""))
    )
    completed = []
    for depth in range(shapes.agg(F.max(F.size("shape"))).first()[0] or 0):
        completed.append(shapes.filter(F.size("shape") == depth))
        level = shapes.filter(F.size("shape") > depth).withColumn(
            "segment", get("shape", depth)
        )
        named = salted_join(
            level, _branch_names(level, settings), [*_NODE_KEYS, "segment"], "shape"
        )
        extended = named.withColumn(
            "template", expr("concat(template, '/', coalesce(name, '*'))")
        )
        shapes = materialise(extended.drop("segment", "name"))
    shapes = reduce(lambda acc, df: acc.unionByName(df), completed, shapes)
    purity = (F.sum("bad") + settings.smoothing) / (
        F.sum("labelled") + 2 * settings.smoothing
    )
    scored = salted_join(
        shapes,
        shapes.groupBy(*_NODE_KEYS).agg(purity.alias("purity")),
        _NODE_KEYS,
        "shape",
    )
    return scored.select("host", "shape", "template", "purity")


def merge_similar_branches(
    branches: Sequence[Branch], max_chi_square: float
) -> list[Branch]:
    """Sort branches by bad-label rate and merge adjacent pairs, lowest chi-square first."""
    merged = sorted(
        branches, key=lambda branch: (branch.bad / branch.labelled, branch.segments)
    )
    while len(merged) > 1:
        chi_square, index = min(
            (_chi_square(*merged[i : i + 2]), i) for i in range(len(merged) - 1)
        )
        if chi_square >= max_chi_square:
            break
        merged[index : index + 2] = [
            Branch(*(a + b for a, b in zip(*merged[index : index + 2], strict=True)))
        ]
    return merged


def _with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict`` by joining on host suffixes."""
    rules = materialise_lookup(
        rules.filter("verdict IN ('allow', 'block')").select(
            translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
                "domain"
            ),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
    )
    max_domain_parts = rules.agg(F.max(F.size(split("domain", "[.]")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_domain_parts + 1))
    )
    rule_sql = "concat(domain, prefix)"
    precedence = expr(
        f"struct(length({rule_sql}), length(domain), verdict, {rule_sql} AS rule)"
    )
    return (
        urls.withColumn("suffix", explode(array_distinct(suffixes)))
        .join(rules, expr("suffix = domain AND startswith(path, prefix)"), "left")
        .groupBy(*urls.columns)
        .agg(F.max(precedence).alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
    )


def _normalise_path_segments(path: Column, max_depth: int) -> Column:
    """Split a path into segments, replacing opaque ids with ``{id}`` and digit runs with ``{n}``."""
    escaped = regexp_replace(path, _TEMPLATE_METACHARS, r"\\$0")
    masked = regexp_replace(
        regexp_replace(escaped, _OPAQUE_ID, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(masked, "/"), "")
    return array_remove(split(array_join(segments, "/"), "/", max_depth + 1), "")


def _branch_names(level: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return (host, template, segment, name) for the non-variable segments."""

    @arrow_udf("array<string>")
    def get_bucket_names(nodes: pa.Array) -> pa.Array:
        names = [_pool_names(node.as_py(), settings.max_chi_square) for node in nodes]
        return pa.array(names, pa.list_(pa.string()))

    sums = [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]
    has_enough_labels = col("labelled") >= max(settings.min_labelled, 1)
    branches = (
        level.groupBy(*_NODE_KEYS, "segment")
        .agg(*sums)
        .filter(col("pages") >= settings.min_pages)
        .withColumn("percent", when(has_enough_labels, expr("100 * bad DIV labelled")))
    )
    segment_aggs = map(
        expr, ("min(segment) AS first", "max(segment) AS last", "count(*) AS size")
    )
    bucket_names = (
        branches.filter(has_enough_labels)
        .groupBy(*_NODE_KEYS, "percent")
        .agg(*sums, *segment_aggs)
        .groupBy(*_NODE_KEYS)
        .agg(
            expr(
                "collect_list(struct(percent, labelled, bad, first, last, size)) AS pools"
            )
        )
        .select(*_NODE_KEYS, "pools.percent", get_bucket_names("pools").alias("name"))
        .select(*_NODE_KEYS, inline(arrays_zip("percent", "name")))
    )
    named = salted_join(branches, bucket_names, [*_NODE_KEYS, "percent"], "segment")
    return named.select(
        *_NODE_KEYS, "segment", coalesce("name", "segment").alias("name")
    )


def _pool_names(buckets: list[dict], max_chi_square: float) -> list[str]:
    """Return the merged name of each bucket in a node: ``a``, ``(a|b)`` or ``(a|...|z)``."""
    buckets_by_key = {bucket["first"]: bucket for bucket in buckets}
    branches = [
        Branch((bucket["first"],), bucket["labelled"], bucket["bad"])
        for bucket in buckets
    ]
    names = {}
    for keys, _, _ in merge_similar_branches(branches, max_chi_square):
        size = sum(buckets_by_key[key]["size"] for key in keys)
        bounds = min(keys), max(buckets_by_key[key]["last"] for key in keys)
        name = (
            bounds[0]
            if size == 1
            else f"({('|' if size == 2 else '|...|').join(bounds)})"
        )
        names |= dict.fromkeys(keys, name)
    return [names[key] for key in buckets_by_key]


def _chi_square(left: Branch, right: Branch) -> float:
    labelled = left.labelled + right.labelled
    bad = left.bad + right.bad
    denominator = bad * (labelled - bad) * left.labelled * right.labelled
    difference = left.bad * right.labelled - right.bad * left.labelled
    return labelled * difference**2 / denominator if denominator else 0.0
