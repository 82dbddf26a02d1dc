"""Read and write directory trees as DataFrames of relative ``path`` and ``content``.

Spark's ``binaryFile`` source silently skips empty files and names that begin with an underscore
or a dot, such as a camera's ``_DSC0001.JPG``, and holds the full listing on the driver. This
module distributes both listing and reading across tasks, and returns a row for every file.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leafline.operators.batches import (
    arrow_schema,
    slice_batches,
    limit_arrow_batch_size,
)
from leafline.session import get_parallelism
from leafline.sources.folders import Folder
from leafline.workspace import checkpoint

# Parallelise listing over this many levels (split and class); deeper subtrees stay in one task.
_PARALLEL_LISTING_LEVELS = 2
_ENTRIES_PER_BATCH, _FILES_PER_BATCH = 10_000, 16
_ENTRY_SCHEMA = "path string, is_folder boolean"


def read_files(
    spark: SparkSession, root: str, path_filter: str = "true", recursive: bool = True
) -> DataFrame:
    """Read files under ``root``, opening only those matching the SQL predicate ``path_filter``."""
    folder = Folder.at(spark, root)
    schema = arrow_schema(_ENTRY_SCHEMA)
    if not folder.exists():
        raise FileNotFoundError(root)
    entries = spark.sql("SELECT '' AS path, true AS is_folder")
    for level in range(_PARALLEL_LISTING_LEVELS + 1 if recursive else 1):
        expand = partial(
            _expand_folders, folder, schema, level == _PARALLEL_LISTING_LEVELS
        )
        entries = entries.mapInArrow(expand, _ENTRY_SCHEMA).filter(
            f"is_folder OR ({path_filter})"
        )
        entries = entries.repartition(get_parallelism(spark), "path")
    return with_content(entries.filter("NOT is_folder").select("path"), root)


def with_content(df: DataFrame, root: str, path_column: str = "path") -> DataFrame:
    """Add a ``content`` column by reading the file at ``path_column``, relative to ``root``."""
    folder = Folder.at(df.sparkSession, root)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _FILES_PER_BATCH):
            contents = pa.array(
                map(folder.read, batch[path_column].to_pylist()), pa.binary()
            )
            yield batch.append_column("content", contents)

    return df.mapInArrow(
        read_contents, StructType(list(df.schema)).add("content", "binary")
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``root`` and return the other columns.

    Writes are idempotent: a retried task skips the files it has already written.
    """
    folder = Folder.at(files.sparkSession, root)
    folder.create()

    def write_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                folder.write(path.as_py(), content.as_py())
            yield batch.drop_columns(["content"])

    with limit_arrow_batch_size(files.sparkSession):
        return checkpoint(
            files.mapInArrow(write_contents, files.drop("content").schema)
        )


def _expand_folders(
    folder: Folder,
    schema: pa.Schema,
    recursive: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row with its entries, passing file rows through."""
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(schema)
        for name in batch["path"].filter(is_folder).to_pylist():
            for entries in batched(folder.entries(name, recursive), _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(zip(*entries)), schema)
