"""A DataFrame of vectors that tasks process as NumPy matrices."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from leafline.operators.batches import (
    add,
    arrow_schema,
    slice_batches,
    to_column,
    to_matrix,
    tree_aggregate,
)

T = TypeVar("T")
Transform = Callable[[np.ndarray], np.ndarray]

_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Points:
    """A DataFrame with a ``column`` of finite, equal-length arrays and a lazy ``transform``.

    Scaling and projection are applied inside each task, so the table keeps its compact stored
    floats and chained transforms need only one transfer to Python. Iterative operators read
    ``rows`` several times; give them a plain scan or a checkpoint.
    """

    rows: DataFrame
    column: str = "embedding"
    transform: Transform = np.asarray

    def mapped(self, transform_fn: Transform) -> "Points":
        """Return a copy that applies ``transform_fn`` after the current transform."""
        previous_fn = self.transform
        return replace(
            self, transform=lambda vectors: transform_fn(previous_fn(vectors))
        )

    def over(self, df: DataFrame) -> "Points":
        """Return a copy backed by ``df``, with the same vector column and transform."""
        return replace(self, rows=df)

    def aggregate(
        self,
        summarise: Callable[..., T],
        merge: Callable[[T, T], T] = add,
        extra_columns: Sequence[str] = (),
        finish: Callable[[T], Any] | None = None,
    ) -> Any:
        """Merge ``summarise(vectors, *extra_columns)`` across blocks in one pass; None if empty."""
        column, transform = self.column, self.transform

        def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[T]:
            for block in slice_batches(batches, _BLOCK_ROWS):
                extra_args = (block[name].to_numpy() for name in extra_columns)
                yield summarise(transform(to_matrix(block[column])), *extra_args)

        input_df = self.rows.select(column, *extra_columns)
        return tree_aggregate(
            input_df, self._n_partitions, summarise_batches, merge, finish
        )

    def with_columns(
        self,
        output_ddl: str,
        compute: Callable[..., Sequence[np.ndarray]],
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Add the ``output_ddl`` columns, one per array in ``compute(vectors, *extra_columns)``."""
        fields = list(arrow_schema(output_ddl))
        transform = self.transform

        def process_block(vectors: pa.Array, *extra_args: pa.Array) -> pa.Array:
            values = compute(
                transform(to_matrix(vectors)), *(arg.to_numpy() for arg in extra_args)
            )
            columns = [
                to_column(array, field.type) for array, field in zip(values, fields)
            ]
            return pa.StructArray.from_arrays(columns, fields=fields)

        def process_batch(*columns: pa.Array) -> pa.Array:
            offsets = range(0, len(columns[0]), _BLOCK_ROWS)
            blocks = (
                [column.slice(offset, _BLOCK_ROWS) for column in columns]
                for offset in offsets
            )
            return pa.concat_arrays([process_block(*block) for block in blocks])

        computed = arrow_udf(process_batch, f"struct<{output_ddl}>")(
            self.column, *extra_columns
        )
        return self.rows.withColumn("_added", computed).selectExpr(
            "* EXCEPT (_added)", "_added.*"
        )

    def transformed(self, output_column: str) -> DataFrame:
        """Add or replace ``output_column`` with the transformed vectors."""
        df = self.with_columns("_vector array<double>", lambda vectors: (vectors,))
        return df.drop(output_column).withColumnRenamed("_vector", output_column)

    @cached_property
    def _n_partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()
