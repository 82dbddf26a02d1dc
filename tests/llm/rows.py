"""Small corpus tables for tests. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafline.operators.small_tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE Straße ΟΔΟΣ İ e\u0301 \u0301e",
    "no\u00a0break\u2003space\u0085next\x1cfile",
    "語 😀 it's  1,024\x00 <|endoftext|>x",
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [float("nan")] * 8,
    [float("-inf")] * 8,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score features trusted fingerprint component_id node size taken key place row row_id document "
    "length ids start offset shard host path rule bad count digest lines _salt _key _value"
).split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ta re mi so lun dar ve ko an il".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return " ".join(sentences)


def make_corrupted_prose(seed: int, n_words: int) -> str:
    """Generate prose corrupted in one of three ways, chosen by ``seed``."""
    words = make_prose(seed, n_words).split()
    return [
        " ~~ ".join(words),
        "?! ".join(words).upper(),
        " ".join(words[:1] * n_words),
    ][seed % 3]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        create_local_table(spark, "doc_id bigint, text string", rows)
    )


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (vec_id, embedding, label) DataFrame with extra conflicting columns."""
    schema = "vec_id bigint, embedding array<float>, label int"
    return with_conflicting_columns(create_local_table(spark, schema, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def cosine_matrix(vectors: Sequence[Sequence[float]]) -> np.ndarray:
    """Return pairwise cosine similarities, rounding inputs to float32 to match stored values."""
    matrix = np.array(vectors, np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    return matrix @ matrix.T / np.outer(norms, norms)


def brute_force_components(ids: Sequence[int], adjacency: np.ndarray) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using depth-first search."""
    roots: dict[int, int] = {}
    for start in np.argsort(ids):
        stack = [start]
        while stack:
            node = stack.pop()
            if ids[node] not in roots:
                roots[ids[node]] = ids[start]
                stack += np.flatnonzero(adjacency[node]).tolist()
    return roots
