"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from leafline.workspace import checkpoint


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_expr`` within each group.

    Rows are range-partitioned by the group and order columns, so a large group spans many
    partitions. Each partition computes a local prefix sum and adds the group's total from earlier
    partitions. Only the first group in a partition can have such a carry, so the broadcast has at
    most one row per shuffle partition.

    Range partitioning reads ``df`` twice, so checkpoint it first if it is expensive to compute.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    # Checkpoint so that both uses below see the same sampled range boundaries.
    checkpointed_df = checkpoint(
        partitioned_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"bigint({value_expr}) AS _value"
        )
    )
    totals_df = checkpointed_df.groupBy("_slice", *group_cols).agg(
        F.sum("_value").alias("_value")
    )
    join_key = struct("_slice", *group_cols).alias("_where")
    carries_df = totals_df.select(
        join_key, _exclusive_prefix_sum(group_cols, ["_slice"]).alias("_carry")
    )
    return (
        checkpointed_df.select(
            "*",
            join_key,
            _exclusive_prefix_sum(["_slice", *group_cols], order_cols).alias("_within"),
        )
        .join(broadcast(carries_df.filter("_carry != 0")), "_where", "left")
        .select(*df.columns, expr("_within + coalesce(_carry, 0)").alias(output_col))
    )


def _exclusive_prefix_sum(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_value").over(window) - col("_value")
