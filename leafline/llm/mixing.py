"""Weighted source mixing with an exact word budget per source.

Each document gets a pseudorandom hash key. Each source is range-sorted by that key and sampled in
order, for as many epochs as its budget requires. Distributed prefix sums locate the cutoff. Only
ids and word counts are sorted, and a large source can span multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from leafline.llm.prefix_sums import with_prefix_sum
from leafline.operators.repeats import deduplicate_by_key
from leafline.operators.skew import salted_join
from leafline.workspace import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# Null-safe join key: wrapping the source in a struct lets null sources match.
_SOURCE_KEY = "struct(source) AS source_key"


def count_words(documents: DataFrame) -> DataFrame:
    """Return checkpointed word counts as (doc_id, source, size). Null text has size 0.

    Rows are deduplicated by id, null ids are dropped, and other columns are ignored.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint")
    deduped = deduplicate_by_key(documents, "doc_id")
    return checkpoint(deduped.select("doc_id", "source", word_count.alias("size")))


def cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = checkpoint(
        sizes.selectExpr("source IS NULL AS unnamed", "source").distinct()
    )
    ranked = with_prefix_sum(sources, [], ["unnamed", "source"], "1", "place")
    weights = lit([float(weight) for weight in weight_cycle])
    weight_index = (col("place") % len(weight_cycle)).cast("int")
    return ranked.select("source", get(weights, weight_index).alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many words to sample from each document, given ``sizes`` from ``count_words``.

    The total budget, ``share`` of all words, is split by ``weights`` (source, weight). Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Sources without a positive weight get no budget. A null source is treated as a regular source.

    Returns (doc_id, size, source_size, target, taken, source). For each source, ``taken`` sums to
    the rounded target, including repeats. One document per source may be truncated to achieve this.
    """
    sources = _with_targets(sizes, weights, share, max_epochs)
    keyed = sizes.select(
        "doc_id", "source", "size", xxhash64(lit(seed), "doc_id").alias("key")
    )
    ordered = with_prefix_sum(keyed, ["source"], ["key", "doc_id"], "size", "before")
    budgeted = salted_join(
        ordered.selectExpr("*", _SOURCE_KEY), sources, ["source_key"], "doc_id", "inner"
    )
    epochs = "budget DIV greatest(source_size, 1)"
    remainder = "budget % greatest(source_size, 1)"
    taken_expr = (
        f"({epochs}) * size + greatest(0, least(size, {remainder} - before)) AS taken"
    )
    return budgeted.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus with the columns of ``documents`` and one row per sampled copy.

    If a budget ends partway through a document, that row's text is truncated after the last
    sampled word. Documents with no words contribute nothing and are dropped.
    """
    # Use a shuffle hash join to avoid sorting the document texts.
    sampled = (
        plan.filter("taken > 0").select("doc_id", "size", "taken").hint("shuffle_hash")
    )
    nested = deduplicate_by_key(documents, "doc_id").select(
        "doc_id", struct("*").alias("document")
    )
    repeated = nested.join(sampled, "doc_id").selectExpr(
        "document", "size", "explode(sequence(taken, 1L, -size)) AS remaining"
    )
    text = col("document.text")
    n_words = col("remaining").cast("int")
    truncated = array_join(
        F.slice(split(text, lit(_WORD_END), n_words + 1), 1, n_words), ""
    )
    output = when(col("remaining") < col("size"), truncated).otherwise(text)
    return repeated.select(
        col("document").withField("text", output).alias("row")
    ).select("row.*")


def _with_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return (source_key, source_size, target, budget) for each source.

    There may be many sources, so they are never collected to the driver.
    """
    totals = sizes.groupBy(expr(_SOURCE_KEY)).agg(F.sum("size").alias("source_size"))
    positive = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        expr(_SOURCE_KEY)
    )
    weighted = totals.join(
        positive.agg(F.max("weight").alias("weight")), "source_key", "left"
    )
    sources = checkpoint(
        weighted.selectExpr(
            "source_key",
            "source_size",
            "coalesce(double(weight), 0D) AS weight",
            f"double(source_size) * {max_epochs} AS ceiling",
        )
    )
    target = least("ceiling", col("weight") * _solve_words_per_weight(sources, share))
    budget = F.round(target).cast("bigint").alias("budget")
    return sources.select("source_key", "source_size", target.alias("target"), budget)


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Compute the words per unit of weight by water-filling.

    The rate increases until the uncapped sources absorb the excess from the capped ones.
    """
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        capped = col("ceiling") <= col("weight") * words_per_weight
        remaining_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size") * share
            - F.sum(when(capped, col("ceiling")).otherwise(0.0)),
            F.sum(when(~capped, col("weight"))),
            count_if(capped),
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped
