"""Pack documents into training sequences using best-fit decreasing bin packing.

Spark counts the pieces of each length, ``best_fit`` turns those counts into a packing plan, and
each piece looks up its placement by its index among pieces of the same length. The result matches
a single best-fit pass over the whole corpus, regardless of partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct

from leafline.llm.best_fit import Placement, best_fit_decreasing
from leafline.llm.prefix_sums import with_prefix_sum
from leafline.llm.tokens import DocumentEncoder, ids_to_binary_column
from leafline.operators.batches import arrow_schema
from leafline.operators.small_tables import create_local_table
from leafline.sources.tables import build_columns_ddl
from leafline.workspace import checkpoint

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def encode_pieces(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize (doc_id, text) rows into (doc_id, piece, start, length, ids).

    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder.
    Null text is treated as empty and produces only the end token. Rows with a null or duplicate
    id are kept, since a data mix repeats documents intentionally. Other columns are ignored.
    """
    output_schema = arrow_schema(_PIECE_SCHEMA)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, bounds in encoder.encode(batches):
            n_pieces = (np.diff(bounds) + capacity - 1) // capacity
            doc_idx = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece_idx = (
                np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
            )
            piece_bounds = np.append(bounds[doc_idx] + piece_idx * capacity, bounds[-1])
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                piece_idx * capacity,
                np.diff(piece_bounds),
            ]
            yield pa.record_batch(
                [*columns, ids_to_binary_column(token_ids, piece_bounds)], output_schema
            )

    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_and_split, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of the same length are assigned in hash order, which spreads out adjacent documents and
    copies of a repeated document. Both columns are null for rows whose length is null or outside
    the range 1 to ``capacity``.
    """
    keyed_df = checkpoint(
        pieces.selectExpr(
            "monotonically_increasing_id() AS row_id",
            "xxhash64(doc_id, piece) AS draw",
            "length",
            "struct(*) AS row",
        )
    )
    valid_df = keyed_df.drop("row").filter(col("length").between(1, capacity))
    length_counts = dict(valid_df.groupBy("length").count().collect())
    placements = best_fit_decreasing(length_counts, capacity)
    plan_df = create_local_table(
        pieces.sparkSession, build_columns_ddl(Placement._fields, "bigint"), placements
    )
    numbered_df = with_prefix_sum(valid_df, ["draw", "length"], ["row_id"], "1", "copy")
    rehashed_df = numbered_df.selectExpr(
        "row_id", "length", "xxhash64(draw, copy) AS draw"
    )
    assignments_df = (
        with_prefix_sum(rehashed_df, ["length"], ["draw", "row_id"], "1", "number")
        .join(broadcast(plan_df), "length")
        .filter("number >= first_piece AND number < stop_piece")
        .selectExpr(
            "row_id",
            "first_bin + (number - first_piece) DIV per_bin AS sequence_id",
            "offset + (number - first_piece) % per_bin * length AS offset",
        )
    )
    row_struct = col("row").withField("sequence_id", col("sequence_id"))
    packed_df = keyed_df.join(assignments_df.hint("shuffle_hash"), "row_id", "left")
    return packed_df.select(
        row_struct.withField("offset", col("offset")).alias("row")
    ).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, doc_ids, offsets) training rows."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences_df = (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
