"""Exact and approximate quantiles, and quantile-based normal score transforms."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from leafline.functions.normal import from_scores, to_scores
from leafline.functions.scalars import exprs, is_finite, unpivot_variables
from leafline.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    running_sum,
    group_aggregate,
)
from leafline.workspace import checkpoint

MAX_KNOTS = 1000
# The relative rank error of an approximate knot is at most 2 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000
_FAN_IN, _MAX_GROUPS = 64, 512

Knots = Mapping[str, np.ndarray]


def unpivot_finite_values(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of ``columns`` to rows of ``keys``, ``variable`` and ``value``."""
    unpivot_expr = unpivot_variables(columns, lambda name: f"double({name}) AS value")
    return rows.selectExpr(*keys, unpivot_expr).filter(is_finite("value"))


def exact_knots(
    rows: DataFrame, columns: Sequence[str], max_knots: int = MAX_KNOTS
) -> DataFrame:
    """Compute evenly spaced, linearly interpolated quantiles of each column's finite values.

    A column has as many knots as values, up to ``max_knots``.
    """
    steps = f"least(n_values, {max_knots}) - 1"
    return _compute_quantiles(
        unpivot_finite_values(rows, columns), ["variable"], steps
    ).selectExpr(
        "variable",
        "int(step) AS knot_no",
        "step / greatest(steps, 1) AS level",
        "quantile AS knot",
    )


def compute_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of the ``value`` column per key, along with ``n_values``."""
    medians = _compute_quantiles(df, keys, steps="2L").filter("step = 1")
    return medians.selectExpr(*keys, "n_values", "quantile AS median")


def _compute_quantiles(df: DataFrame, keys: Sequence[str], steps: str) -> DataFrame:
    """Compute each key's ``quantile`` at the levels ``step / steps``.

    Spark's exact percentile collects all of a key's values in one task. Instead, count each
    distinct value and find its rank range with a sliced running sum. Each value then emits the
    quantiles in the interval (previous value, current value].
    """
    counts = checkpoint(df.groupBy(*keys, "value").count())
    ranked = OrderedGroups(counts, keys, ["value"]).scan(
        counts,
        through=running_sum("count"),
        n_values=group_aggregate("sum", "count"),
        lower=previous_non_null("value"),
    )

    def floor_to_step(rank: str) -> str:
        return f"({rank}) * steps DIV greatest(n_values - 1, 1)"

    return (
        ranked.selectExpr("*", f"{steps} AS steps", "through - count - 1 AS lower_at")
        .selectExpr(
            "*",
            f"if(lower IS NULL, 0, {floor_to_step('lower_at')} + 1) AS first_step",
            f"if(through = n_values, steps, {floor_to_step('through - 1')}) AS last_step",
        )
        .filter("first_step <= last_step")
        .selectExpr("*", "explode(sequence(first_step, last_step)) AS step")
        .selectExpr(
            "*",
            "(step * (n_values - 1) - lower_at * steps) / greatest(steps, 1) AS beyond",
        )
        .selectExpr(
            *keys,
            "n_values",
            "steps",
            "step",
            "if(lower IS NULL OR beyond >= 1, value, lower + (value - lower) * beyond) AS quantile",
        )
    )


def approximate_knots(
    rows: DataFrame, columns: Sequence[str], max_knots: int = MAX_KNOTS
) -> DataFrame:
    """Approximate ``exact_knots`` in one pass with mergeable sketches. Both end knots are exact.

    Sketches are merged within groups of partitions. Each group emits evenly spaced quantiles,
    weighted by its row count, so no single task collects the sketches of all partitions.
    """
    midpoints = _build_levels_array(
        (np.arange(_SKETCH_ACCURACY) + 0.5) / _SKETCH_ACCURACY
    )
    partial_aggs = exprs(
        "count(*) AS n_values",
        "min(value) AS lowest",
        "max(value) AS highest",
        f"approx_percentile(value, {midpoints}, {_SKETCH_ACCURACY}) AS quantiles",
    )
    final_aggs = exprs(
        f"int(least(sum(n_values) DIV {_SKETCH_ACCURACY}, {max_knots})) - 1 AS steps",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        f"percentile(value, {_build_levels_array(np.linspace(0, 1, max_knots))}, n_values) AS estimates",
    )
    knot_expr = f"""
        CASE knot_no WHEN 0 THEN lowest WHEN steps THEN highest
        ELSE estimates[int(round(level * {max_knots - 1}))] END AS knot"""
    return (
        unpivot_finite_values(rows, columns)
        .groupBy(
            *exprs("variable", f"spark_partition_id() DIV {_FAN_IN} % {_MAX_GROUPS}")
        )
        .agg(*partial_aggs)
        .selectExpr("* EXCEPT (quantiles)", "explode(quantiles) AS value")
        .groupBy("variable")
        .agg(*final_aggs)
        .selectExpr("*", "explode(sequence(0, steps)) AS knot_no")
        .selectExpr("*", "knot_no / greatest(steps, 1) AS level")
        .selectExpr("variable", "knot_no", "level", knot_expr)
    )


def collect_knots(knots: DataFrame) -> dict[str, np.ndarray]:
    """Collect a knot table into one array per variable. The row count per variable is bounded."""
    by_variable: dict[str, list[float]] = {}
    for variable, _, knot in sorted(
        knots.select("variable", "knot_no", "knot").collect()
    ):
        by_variable.setdefault(variable, []).append(knot)
    return {variable: np.array(values) for variable, values in by_variable.items()}


def to_normal_scores(columns: Sequence[str], knots: Knots) -> Column:
    """Return a struct of per-column normal scores; null for non-finite values or missing knots."""
    return _apply_quantile_mapping(columns, knots, to_scores)


def from_normal_scores(columns: Sequence[str], knots: Knots) -> Column:
    """Invert ``to_normal_scores``, returning a struct of values on the original scale."""
    return _apply_quantile_mapping(columns, knots, from_scores)


def _build_levels_array(levels: np.ndarray) -> str:
    """Build a SQL array. One string literal plans much faster than thousands of numeric ones."""
    return f"CAST(split('{','.join(map(str, levels.tolist()))}', ',') AS array<double>)"


def _apply_quantile_mapping(
    columns: Sequence[str],
    knots: Knots,
    mapping_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Column:
    def convert_column(name: str, column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False, writable=True)
        valid_mask = np.isfinite(values) & (name in knots)
        if valid_mask.any():
            values[valid_mask] = mapping_fn(values[valid_mask], knots[name])
        return pa.array(values, mask=~valid_mask)

    def convert_batch(*arrays: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(map(convert_column, columns, arrays)), names=columns
        )

    schema = ", ".join(f"{name} double" for name in columns)
    return arrow_udf(convert_batch, f"struct<{schema}>")(*columns)
