"""Best-fit packing of token pieces into training sequences, planned from a length histogram.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Pieces of equal length are interchangeable, as are sequences with equal remaining capacity.
Best-fit decreasing can therefore run on counts, with time and space that depend only on the
sequence length. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tickledger.llm.frames import carried, restore_carried_columns, stored
from tickledger.operators.history import PartitionedHistory


class SlotRange(NamedTuple):
    """Slot assignments for `pieces` equal-length pieces, starting at `first_rank`.

    Consecutive sequences from `first_sequence` each hold `per_sequence` pieces, starting at
    `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    A bin group is a range of sequences with equal remaining capacity. The plan size is bounded
    because each length adds at most two groups, and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths.
    """
    bin_groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, piece_count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < piece_count:
            free_space, first_bin, available_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            # The best-fit sequence remains the best fit until it cannot hold another piece.
            per_bin = min(free_space // length, piece_count - rank)
            used_bins = min(available_bins, (piece_count - rank) // per_bin)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    used_bins * per_bin,
                    first_bin,
                    per_bin,
                    capacity - free_space,
                )
            )
            rank += used_bins * per_bin
            insort(bin_groups, (free_space - per_bin * length, first_bin, used_bins))
            if used_bins < available_bins:
                insort(
                    bin_groups,
                    (free_space, first_bin + used_bins, available_bins - used_bins),
                )
    return plan


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to rows with `doc_id`, `piece` and `length`.

    Every row gets a unique slot, including duplicates and rows with a null id. Pieces of equal
    length are assigned slots in order of id and piece. Other columns are preserved, except that
    output columns overwrite those with the same name. Raises ValueError if a length is null or
    not between 1 and `capacity`. Empty input returns no rows.
    """
    row_id = monotonically_increasing_id().alias("row_no")
    pieces = stored(pieces.select(carried(), "length", "doc_id", "piece", row_id))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    plan_rows = [
        slot_range._asdict() for slot_range in plan_best_fit(histogram, capacity)
    ]
    schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    plan_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, schema)
    )

    # Half of all pieces may be full length, so rank each length across partitions to avoid skew.
    order_cols = ["doc_id", "piece", "row_no"]
    by_length = PartitionedHistory.of(
        pieces.select("length", *order_cols), ["length"], order_cols
    )
    ranked_df = by_length.running_sum("reached", lit(1)).rows
    assignments_df = (
        ranked_df.join(broadcast(plan_df), "length")
        .withColumn("place", col("reached") - 1 - col("first_rank"))
        .where(col("place").between(0, col("pieces") - 1))
        .selectExpr(
            "row_no",
            "first_sequence + place div per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )
    output_cols = {name: col(name) for name in ("sequence_id", "offset")}
    return restore_carried_columns(pieces.join(assignments_df, "row_no"), output_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )
