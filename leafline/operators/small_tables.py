"""Helpers for small local tables and broadcast lookups."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from leafline.operators.batches import arrow_schema
from leafline.workspace import checkpoint

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 << 20


def create_local_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, that is readable without a Spark job."""
    output_schema = arrow_schema(schema)
    records = [dict(zip(output_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, output_schema))


def materialise_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise a lookup table for reuse in joins, and broadcast it if it is small enough.

    A larger table is checkpointed and shuffle-joined, leaving skew to adaptive query execution.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return checkpoint(df)
    return broadcast(df.sparkSession.createDataFrame(head))
