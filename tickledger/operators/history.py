"""Skew-resistant running aggregates, lag and lead over each key's ordered rows.

A window partitioned by account or ticker sends the whole key to one task. Here the rows are
range-partitioned on both the key and order columns, which splits a hot key into slices in
proportion to its size. Windows are evaluated within each slice. The state needed from other
slices is a small carry value, computed from per-slice summaries and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    reverse,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tickledger.operators.top_rows import descending, top_per_key
from tickledger.workspace import checkpoint

SLICE = "_slice"
_ROW_POSITION = "_place"
_SUMMARY = "_summary"
_CARRY = "_carry"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class PartitionedHistory:
    """Ordered rows, range-partitioned into slices of similar size.

    `slices` holds the checkpointed rows, one sorted partition per slice. Each window method
    derives a column from the checkpointed columns and returns a new instance with it in `rows`:

        PartitionedHistory.of(trades, ["account_id"], ["traded_at"]).running_sum("spent", amount).rows
    """

    slices: DataFrame
    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> PartitionedHistory:
        """Range-partition `df` into sorted slices, at most one per shuffle partition.

        Spark samples the range boundaries, so the slices are checkpointed to keep them stable.
        The input partition ID is the last range key, which lets even identical rows be split.
        """
        sliced_df = (
            df.withColumn(SLICE, spark_partition_id())
            .repartitionByRange(*keys, *order, SLICE)
            .sortWithinPartitions(*keys, *order)
            .withColumn(SLICE, spark_partition_id())
        )
        return cls._stored(sliced_df, keys, order)

    @classmethod
    def _stored(
        cls, sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> PartitionedHistory:
        slices = checkpoint(sliced_df)
        num_partitions = max(slices.rdd.getNumPartitions(), 1)
        # By default a window would hash-partition the slices and send several to the same task.
        return cls(slices, slices.repartitionById(num_partitions, SLICE), keys, order)

    def where(self, condition: Column) -> PartitionedHistory:
        """Filter and checkpoint the rows, so that later operations see only the matches."""
        return self._stored(self.rows.where(condition), self.keys, self.order)

    def running_sum(self, output_col: str, value: Column) -> PartitionedHistory:
        """Add the cumulative sum of a non-null `value`, including the current row."""
        return self._add(
            output_col,
            in_slice=F.sum(value).over(
                self._slice_rows.rowsBetween(_UNBOUNDED_PRECEDING, 0)
            ),
            summaries=self._summarize(self.slices, F.sum(value)),
            carry=F.sum(_SUMMARY).over(
                self._key_slices.rowsBetween(_UNBOUNDED_PRECEDING, -1)
            ),
            with_carry=col(output_col) + col(_CARRY),
        )

    def running_max(self, output_col: str, value: Column) -> PartitionedHistory:
        """Add the cumulative maximum of `value`, including the current row and ignoring nulls."""
        return self._add(
            output_col,
            in_slice=F.max(value).over(
                self._slice_rows.rowsBetween(_UNBOUNDED_PRECEDING, 0)
            ),
            summaries=self._summarize(self.slices, F.max(value)),
            carry=F.max(_SUMMARY).over(
                self._key_slices.rowsBetween(_UNBOUNDED_PRECEDING, -1)
            ),
            with_carry=greatest(output_col, _CARRY),
        )

    def previous(self, output_col: str, value: Column) -> PartitionedHistory:
        """Add the lag of a non-null `value`. The result is null for each key's first row."""
        return self._add(
            output_col,
            in_slice=lag(value).over(self._slice_rows),
            summaries=self._summarize(self.slices, max_by(value, struct(*self.order))),
            carry=lag(_SUMMARY).over(self._key_slices),
            with_carry=coalesce(output_col, _CARRY),
        )

    def following(self, output_col: str, value: Column) -> PartitionedHistory:
        """Add the lead of a non-null `value`. The result is null for each key's last row."""
        return self._add(
            output_col,
            in_slice=lead(value).over(self._slice_rows),
            summaries=self._summarize(self.slices, min_by(value, struct(*self.order))),
            carry=lead(_SUMMARY).over(self._key_slices),
            with_carry=coalesce(output_col, _CARRY),
        )

    def moving_sum(
        self, output_col: str, value: Column, window_size: int
    ) -> PartitionedHistory:
        """Add the rolling sum of a non-null integer `value` over up to `window_size` trailing rows."""
        lookback = window_size - 1
        tails_df = top_per_key(
            self.slices,
            [SLICE, *self.keys],
            descending(self.order),
            lookback,
            _ROW_POSITION,
        )
        newest_first = sort_array(
            collect_list(struct(_ROW_POSITION, value.alias("value")))
        )["value"]
        preceding_tails = collect_list(_SUMMARY).over(
            self._key_slices.rowsBetween(-lookback, -1)
        )
        numbered_df = self.rows.withColumn(
            _ROW_POSITION, row_number().over(self._slice_rows)
        )
        missing_count = window_size - col(_ROW_POSITION)
        full_sum = aggregate(
            F.slice(_CARRY, 1, missing_count), output_col, lambda acc, x: acc + x
        )
        result = replace(self, rows=numbered_df)._add(
            output_col,
            in_slice=F.sum(value).over(self._slice_rows.rowsBetween(-lookback, 0)),
            summaries=self._summarize(tails_df, newest_first),
            carry=F.slice(flatten(reverse(preceding_tails)), 1, lookback),
            with_carry=when(missing_count > 0, full_sum).otherwise(col(output_col)),
        )
        return replace(result, rows=result.rows.drop(_ROW_POSITION))

    @property
    def _slice_rows(self) -> WindowSpec:
        return Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)

    @property
    def _key_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _summarize(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.groupBy(SLICE, *self.keys).agg(agg_expr.alias(_SUMMARY))

    def _add(
        self,
        output_col: str,
        in_slice: Column,
        summaries: DataFrame,
        carry: Column,
        with_carry: Column,
    ) -> PartitionedHistory:
        """Add `in_slice` as `output_col`, replacing it with `with_carry` where a carry exists.

        `summaries` has one row per slice and key, and `carry` is a window expression over it.
        """
        df = self.rows.withColumn(output_col, in_slice)
        join_key = struct(SLICE, *self.keys)
        carry_df = summaries.select(
            join_key.alias("_owner"), carry.alias(_CARRY)
        ).dropna()
        # Safe to broadcast: only a key spanning a boundary has a carry, so at most one row per slice.
        joined_df = df.join(broadcast(carry_df), join_key == col("_owner"), "left")
        final_value = when(col(_CARRY).isNull(), col(output_col)).otherwise(with_carry)
        return replace(
            self,
            rows=joined_df.withColumn(output_col, final_value).drop("_owner", _CARRY),
        )
