"""Utilities for processing Arrow record batches in Spark tasks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafline.session import overridden, get_parallelism

T = TypeVar("T")

# Approximate maximum number of partial aggregates merged by a single process.
_FAN_IN = 64


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def ensure_parallelism(df: DataFrame, max_tasks: float = math.inf) -> DataFrame:
    """Repartition a DataFrame that has too few partitions for expensive per-row work."""
    n_tasks = min(get_parallelism(df.sparkSession), max_tasks)
    return df.repartition(n_tasks) if 2 * df.rdd.getNumPartitions() <= n_tasks else df


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to 4 MB for actions run within this context.

    Otherwise wide rows, such as images, produce 64 MB batches, and workers retain that memory.
    """
    return overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def slice_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``batch_size`` rows to bound task memory usage."""
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield batch.slice(start, batch_size)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size``; only the last may be smaller."""
    buffer = None
    for batch in batches:
        if buffer is not None:
            n_needed = batch_size - buffer.num_rows
            (buffer,) = (
                pa.Table.from_batches([buffer, batch[:n_needed]])
                .combine_chunks()
                .to_batches()
            )
            batch = batch[n_needed:]
            if buffer.num_rows < batch_size:
                continue
            yield buffer
        n_full_rows = batch.num_rows // batch_size * batch_size
        yield from slice_batches([batch[:n_full_rows]], batch_size)
        buffer = batch[n_full_rows:] if n_full_rows < batch.num_rows else None
    if buffer is not None:
        yield buffer


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def to_column(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Convert a vector to a numeric Arrow column, or a matrix to a list column."""
    if values.ndim == 1:
        return pa.array(values).cast(data_type)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    elements = pa.array(values.ravel()).cast(data_type.value_type)
    return pa.ListArray.from_arrays(offsets, elements, data_type)


def add(left: Any, right: Any) -> Any:
    """Add numbers or arrays; tuples are added by position and dictionaries by key."""
    if isinstance(left, tuple):
        return tuple(map(add, left, right))
    if isinstance(left, dict):
        return (
            left
            | right
            | {key: add(left[key], right[key]) for key in left if key in right}
        )
    return left + right


def tree_aggregate(
    df: DataFrame,
    n_partitions: int,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], Iterable[T]],
    merge: Callable[[T, T], T] = add,
    finalise: Callable[[T], Any] | None = None,
) -> Any:
    """Reduce a DataFrame to one aggregate of bounded size, or None if it is empty.

    ``aggregate_partition`` maps a partition's batches to partial aggregates made of tuples,
    dictionaries and arrays. These are merged within each task and then in a tree whose depth
    depends on ``n_partitions``, so the driver collects at most a few dozen. If ``finalise`` is
    given, one last task merges the rest and applies it, and only its result is collected.
    """

    def reduce_partitions(
        input_df: DataFrame, get_partials: Callable, postprocess: Callable | None = None
    ) -> DataFrame:
        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = iter(get_partials(batches))
            if (first := next(partials, None)) is not None:
                merged = reduce(merge, partials, first)
                yield pa.record_batch(
                    {
                        "summary": [
                            pickle.dumps(postprocess(merged) if postprocess else merged)
                        ]
                    }
                )

        return input_df.mapInArrow(reduce_batches, "summary binary")

    def deserialise_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[T]:
        return (
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )

    partials_df = reduce_partitions(df, aggregate_partition)
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partials_df = reduce_partitions(
            partials_df.repartition(n_partitions), deserialise_partials
        )
    if finalise:
        partials_df = reduce_partitions(
            partials_df.repartition(1), deserialise_partials, finalise
        )
    aggregates = [pickle.loads(row.summary) for row in partials_df.collect()]
    return reduce(merge, aggregates) if aggregates else None
