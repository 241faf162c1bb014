"""Distributed aggregation of sparse counters that returns the global levels to each sender.

A sender emits one row per *slab* (a contiguous range of counters) that it updated, and one task
aggregates each slab. This is only efficient while each row holds many counters. With millions of
slabs, every counter would be shuffled as a separate row.

The merge is therefore a tree aggregation that limits each sender's fan-out to 2**FAN_BITS slabs.
If that makes a slab too wide for one task, a *relay* pre-aggregates it for up to 2**FAN_BITS
senders and forwards the partial sums in narrower slabs. Responses follow the reverse path. One
tier supports 2**38 counters, and two tiers support 2**52.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft, shiftright

from tickledger.llm.arrays import (
    lengths_to_offsets,
    pack_runs,
    packed_lengths,
    find_run_offsets,
    unpack_runs,
)

SLAB_BITS = 24
FAN_BITS = 14

_RELAYED_COUNT_BYTES = 3
_ANSWER_SCHEMA = "slab long, sender long, levels binary"


@dataclass(frozen=True)
class Tier:
    """One tier of the aggregation tree, with 2**`bits` counters per slab.

    The last tier uses `final_bits`. Counts and delta-encoded counter indices are stored as one
    column per byte, because the high bytes compress well. A sender's count saturates at the
    largest value that fits in `count_bytes`.
    """

    bits: int
    final_bits: int
    fan_bits: int
    count_bytes: int = 1

    @classmethod
    def first(cls, width: int) -> "Tier":
        """Create the first tier for an array of `width` counters."""
        return cls(max(width.bit_length() - FAN_BITS, SLAB_BITS), SLAB_BITS, FAN_BITS)

    @property
    def schema(self) -> str:
        """The DDL schema of the table returned by `rows`."""
        byte_fields = (
            f"{name} binary" for name in (*self._count_columns, *self._gap_columns)
        )
        return ", ".join(["slab long", "sender long", *byte_fields])

    def rows(self, sender: int, indices: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Encode a sender's counts as one row per slab. `indices` must be unique and ascending."""
        slab_offsets = find_run_offsets(indices >> self.bits)
        first_indices = indices[slab_offsets[:-1]]
        gaps = np.diff(indices, prepend=0)
        gaps[slab_offsets[:-1]] = first_indices % 2**self.bits
        columns = {
            "slab": first_indices >> self.bits,
            "sender": np.full(len(first_indices), sender),
        }
        capped_counts = np.minimum(counts, 256**self.count_bytes - 1)
        for names, values in (
            (self._count_columns, capped_counts),
            (self._gap_columns, gaps),
        ):
            value_bytes = values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
            for byte_idx, name in enumerate(names):
                columns[name] = pack_runs(value_bytes[:, byte_idx].copy(), slab_offsets)
        return pa.table(columns)

    def answers(self, rows: DataFrame) -> DataFrame:
        """Return each row's `slab` and `sender` with the global `levels` of its counters.

        A level is one byte: the base-2 logarithm of the counter's sum over all senders, rounded up.
        """
        if self.bits == self.final_bits:
            return rows.groupBy("slab").applyInArrow(
                lambda group: self._summed(group), _ANSWER_SCHEMA
            )
        bits = max(self.bits - self.fan_bits, self.final_bits)
        next_tier = replace(self, bits=bits, count_bytes=_RELAYED_COUNT_BYTES)

        def pre_aggregate(group):
            indices, inverse = np.unique(self._touched(group), return_inverse=True)
            counts = np.bincount(
                inverse, _combine_byte_columns(group, self._count_columns)
            )
            slab_start = np.int64(group["slab"][0].as_py() << self.bits)
            return next_tier.rows(
                group["relay"][0].as_py(), slab_start + indices, counts
            )

        def scatter_levels(group, responses):
            _, inverse = np.unique(self._touched(group), return_inverse=True)
            return _build_responses(group, unpack_levels(responses)[inverse])

        sender_group = shiftright(col("sender") % 2**32, self.fan_bits)
        relays = rows.withColumn("relay", shiftleft("slab", 32) + sender_group).groupBy(
            "relay"
        )
        merged = next_tier.answers(relays.applyInArrow(pre_aggregate, next_tier.schema))
        return relays.cogroup(merged.groupBy("sender")).applyInArrow(
            scatter_levels, _ANSWER_SCHEMA
        )

    @property
    def _count_columns(self) -> list[str]:
        return [f"count_{byte_idx}" for byte_idx in range(self.count_bytes)]

    @property
    def _gap_columns(self) -> list[str]:
        return [f"gap_{byte_idx}" for byte_idx in range(-(-self.bits // 8))]

    def _touched(self, rows: pa.Table) -> np.ndarray:
        """Decode the counter indices in rows from one slab, relative to the start of the slab."""
        gaps = _combine_byte_columns(rows, self._gap_columns)
        offsets = _row_offsets(rows)
        # Reset the running sum at each row, since delta encoding restarts for each sender.
        gaps[offsets[1:-1]] -= np.add.reduceat(gaps, offsets[:-1], dtype=gaps.dtype)[
            :-1
        ]
        return np.cumsum(gaps, out=gaps)

    def _summed(self, rows: pa.Table) -> pa.Table:
        indices = self._touched(rows)
        totals = np.zeros(indices.max() + 1, np.float32)
        np.add.at(
            totals,
            indices,
            _combine_byte_columns(rows, self._count_columns).astype(np.float32),
        )
        _, levels = np.frexp(totals[indices] - 1)
        return _build_responses(rows, levels.astype(np.uint8))


def unpack_levels(responses: pa.Table) -> np.ndarray:
    """Unpack one sender's responses into levels, ordered by counter index."""
    return unpack_runs(responses.sort_by("slab")["levels"], np.uint8)


def _row_offsets(rows: pa.Table) -> np.ndarray:
    return lengths_to_offsets(packed_lengths(rows["count_0"], np.uint8))


def _combine_byte_columns(rows: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Reassemble integers from per-byte columns given in little-endian order."""
    dtype = np.int32 if len(names) < 4 else np.int64
    return sum(
        unpack_runs(rows[name], np.uint8).astype(dtype) << 8 * byte_idx
        for byte_idx, name in enumerate(names)
    )


def _build_responses(rows: pa.Table, levels: np.ndarray) -> pa.Table:
    return rows.select(["slab", "sender"]).append_column(
        "levels", pack_runs(levels, _row_offsets(rows))
    )
