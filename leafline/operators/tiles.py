"""Pairwise comparisons within a group, using bounded matrix products instead of a self-join.

Each group is hashed into blocks, and each pair of blocks forms a tile processed by one task. Every
pair of rows is compared in exactly one tile, and no task has to load all of a large group.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leafline.operators.batches import arrow_schema


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    id_expr: str,
    n_blocks: str,
    compare: Callable[[pa.Table, pa.Table | None], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``compare``, which yields dictionaries of result columns, to every tile.

    ``n_blocks`` is a SQL expression that is constant within a group. ``compare`` receives the rows
    of two different blocks, or one block and None to compare that block with itself.
    """
    output_schema = arrow_schema(schema)

    def process_tile(tile: pa.Table) -> pa.Table:
        in_first_block = tile["_block"].to_numpy() == tile["_first"][0].as_py()
        if tile["_first"][0] == tile["_second"][0]:
            results = compare(tile, None)
        elif in_first_block.any() and not in_first_block.all():
            results = compare(
                tile.filter(in_first_block), tile.filter(np.logical_not(in_first_block))
            )
        else:
            results = ()
        return pa.concat_tables(
            [
                output_schema.empty_table(),
                *(pa.table(r, output_schema) for r in results),
            ]
        )

    return (
        df.selectExpr(
            "*",
            f"pmod(xxhash64({id_expr}), {n_blocks}) AS _block",
            f"explode(sequence(0L, {n_blocks} - 1)) AS _other",
        )
        .selectExpr(
            "*",
            "least(_block, _other) AS _first",
            "greatest(_block, _other) AS _second",
        )
        .groupBy(*keys, "_first", "_second")
        .applyInArrow(process_tile, schema)
    )
