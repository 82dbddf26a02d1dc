"""Random splits and batches with exact sizes, reproducible regardless of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leafline.domain import BATCH_SIZE, SEED
from leafline.functions.scalars import random_key

_BUCKET_BITS = 12


def with_random_rank(
    df: DataFrame, keys: Sequence[str], id_expr: str, seed: int = SEED
) -> DataFrame:
    """Rank rows randomly within each key, adding a zero-based ``place`` and ``group_size``.

    ``id_expr`` must be unique and the keys non-null. The leading bits of the id's hash spread
    each key over 4,096 buckets. Rows are ranked within their bucket and offset by the sizes of
    the preceding buckets, so the only window over a whole key processes one row per bucket.
    """
    bucket_key = [*keys, "_bucket"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucketed = df.selectExpr("*", f"{random_key(id_expr, seed)} AS _draw").selectExpr(
        "*", f"shiftright(_draw, {64 - _BUCKET_BITS}) AS _bucket"
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_key)
        .count()
        .selectExpr(
            *bucket_key,
            f"sum(count) OVER ({partition_clause} ORDER BY _bucket) - count AS _offset",
            f"sum(count) OVER ({partition_clause}) AS group_size",
        )
    )
    bucket_window = f"PARTITION BY {', '.join(bucket_key)} ORDER BY _draw, {id_expr}"
    return (
        bucketed.selectExpr("*", f"row_number() OVER ({bucket_window}) - 1 AS _rank")
        .join(bucket_offsets, bucket_key)
        .selectExpr(*df.columns, "_offset + _rank AS place", "group_size")
    )


def split_train_test(
    df: DataFrame,
    label_col: str,
    id_expr: str,
    test_percent: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split``: ``test_percent`` of each label is 'test', the rest 'train'.

    The test size is rounded to the nearest row.
    """
    n_test = f"(group_size * {test_percent} + 50) DIV 100"
    split_expr = f"if(place < {n_test}, 'test', 'train') AS split"
    return with_random_rank(df, [label_col], id_expr, seed).selectExpr(
        *df.columns, split_expr
    )


def split_train_val_test(
    df: DataFrame,
    label_col: str,
    id_expr: str,
    per_label: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split``: 80% 'train' and 10% 'val', rounded down, and the rest 'test'.

    With ``per_label``, at most that many rows of each label are split and the others are 'unused'.
    """
    size = "group_size" if per_label is None else f"least(group_size, {per_label})"
    split_expr = f"""
        CASE WHEN place < 8 * {size} DIV 10 THEN 'train'
             WHEN place < 8 * {size} DIV 10 + {size} DIV 10 THEN 'val'
             WHEN place < {size} THEN 'test'
             ELSE 'unused' END AS split"""
    return with_random_rank(df, [label_col], id_expr, seed).selectExpr(
        *df.columns, split_expr
    )


def assign_batches(
    df: DataFrame, id_expr: str, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Randomly assign each row a ``batch_no`` and ``slot``, null for the last partial batch."""
    in_full_batch = f"place < group_size - group_size % {batch_size}"
    return with_random_rank(df, [], id_expr, seed).selectExpr(
        *df.columns,
        f"if({in_full_batch}, place DIV {batch_size}, NULL) AS batch_no",
        f"if({in_full_batch}, int(place % {batch_size}), NULL) AS slot",
    )
