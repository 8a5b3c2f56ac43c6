"""Sequence packing: fit document pieces into as few training sequences as possible."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyward.llm.arrays import counts_to_bounds, to_struct_array
from tallyward.llm.patterns import plan_slots
from tallyward.operators.running import running_sum
from tallyward.session import checkpoint


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    A single packing plan is built for the corpus from the length histogram. Pieces get a global row number ordered by
    length, which spreads a frequent length across many tasks, and that number determines their slot. The plan is
    broadcast; it has at most about capacity ** 2 / 4 slots. Sequences are numbered from 0 and filled without gaps.

    Pieces of equal length are ordered by id. Duplicate rows are packed separately, and empty input produces empty
    output. Other columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    Raises ValueError if a length is outside 1 to ``capacity``.
    """
    sort_cols = ["length", "doc_id", "piece"]
    indexed_pieces = checkpoint(
        pieces.select(
            *sort_cols,
            struct("*").alias("row"),
            monotonically_increasing_id().alias("tie"),
        )
    )
    clipped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in indexed_pieces.groupBy(clipped_length).count().collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
        histogram[length] = count
    plan_bc = pieces.sparkSession.sparkContext.broadcast(plan_slots(histogram))

    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        slot_starts = (
            counts_to_bounds(plan_bc.value["times"] * plan_bc.value["repeats"]) + 1
        )
        slot_indices = (
            np.searchsorted(slot_starts, row_numbers.to_numpy(), side="right") - 1
        )
        slots = plan_bc.value[slot_indices]
        repeat_indices, piece_indices = np.divmod(
            row_numbers.to_numpy() - slot_starts[slot_indices], slots["times"]
        )
        return to_struct_array(
            sequence_id=slots["first_sequence"] + repeat_indices,
            offset=slots["offset"] + piece_indices * slots["length"],
        )

    numbered_pieces = running_sum(
        indexed_pieces.drop("row"), [], [*sort_cols, "tie"], number=lit(1)
    )
    assignments = numbered_pieces.select(
        "tie",
        arrow_udf(assign_slots, "sequence_id long, offset long")("number").alias(
            "place"
        ),
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("place.sequence_id"))
        .withField("offset", col("place.offset"))
    )
    return (
        indexed_pieces.join(assignments, "tie")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated binary ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
