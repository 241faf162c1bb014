"""Replay trades to compute holdings at weighted average cost.

The cost is rounded after every purchase, so the fold has no closed form and no window
function can express it. To avoid processing a whole key in one task, trades are sorted and split
into slices of bounded size. A holding's trades within a slice are collected into one array, a
*chunk*, and Spark's `aggregate` folds each chunk.

When a holding spans a slice boundary, each chunk must start from the previous chunk's end state.
The first and last chunks of each slice are initially replayed in parallel from an empty holding,
producing one summary row each. Start states are estimated from these summaries, and chunks whose
estimate changed are read and replayed again until every chunk starts exactly where its
predecessor ends. Each iteration resolves at least one more chunk, so the result is exact. Only a
holding that fills whole slices needs multiple iterations, and because the starting cost's weight
in the average decays, it converges in far fewer iterations than it has slices.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tickledger.functions.money import (
    PRICE,
    TICKS_PER_UNIT,
    UNROUNDED_AMOUNT,
    from_ticks,
    to_ticks,
)
from tickledger.operators import average_cost
from tickledger.operators.average_cost import (
    BUY,
    OPEN,
    SELL,
    SHARES_TYPE,
    after_step,
    after_steps,
)
from tickledger.operators.projection import with_parsed_columns
from tickledger.workspace import new_temp_path

HOLDING_KEY = ("account_id", "ticker")
TRADE_ORDER = ("traded_at", "trade_id")
# Maximum steps per slice, which limits each array to about 20 MB.
SLICE_STEPS = 2**18
# Steps per batch when computing the holding before each sale.
_RUN_STEPS = 256


class _Holding(NamedTuple):
    shares: int | None = None
    cost: int | None = None
    applied: int = 0


_NOTHING = _Holding()
_ENTERING_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "shares": pa.decimal128(33),
        "cost": pa.int64(),
        "applied": pa.int64(),
    }
)


def replay_holdings(trades: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Return the holdings after applying valid trades in order of time and trade ID.

    `opening` provides initial holdings as `shares_held`, `avg_buy_price` and `trades_applied`;
    an unknown cost stays unknown. The result has one row per account and ticker with a trade.
    `shares_held` is null if there were only sales, so no position was ever opened.
    `last_updated` and `last_trade_id` identify the last trade.
    """
    last_step = element_at("steps", -1)
    chunks_df = _resolve_chunk_starts(_build_replay_steps(trades, opening))
    last_chunks_df = chunks_df.where(~col("continues") & (last_step.kind != OPEN))
    holdings_df = with_parsed_columns(
        last_chunks_df, {"end": after_steps(col("start"), col("steps"))}
    )
    return holdings_df.select(
        *HOLDING_KEY,
        from_ticks(col("end.shares")).cast(UNROUNDED_AMOUNT).alias("shares_held"),
        from_ticks(col("end.cost")).cast(PRICE).alias("avg_buy_price"),
        last_step.traded_at.alias("last_updated"),
        col("end.applied").alias("trades_applied"),
        last_step.trade_id.alias("last_trade_id"),
    )


def replay_sales(trades: DataFrame) -> DataFrame:
    """Return each sale in the valid `trades` with the holding's `shares_before` and `cost_before`."""

    def explode_with_holdings(items, update_fn):
        """Explode `items` into rows of the item (`steps`) and the holding before it (`start`)."""
        starts = average_cost.accumulate_holdings(items, col("start"), update_fn)
        pairs = zip_with(
            items,
            starts,
            lambda item, start: struct(item.alias("steps"), start.alias("start")),
        )
        return inline(F.slice(pairs, 1, size(items)))

    batch_offsets = sequence(lit(1), size("steps"), lit(_RUN_STEPS))
    batches = transform(
        batch_offsets, lambda offset: F.slice("steps", offset, _RUN_STEPS)
    )
    batches_df = _resolve_chunk_starts(_build_replay_steps(trades, None)).select(
        *HOLDING_KEY, explode_with_holdings(batches, after_steps)
    )
    steps_df = batches_df.select(
        *HOLDING_KEY,
        explode_with_holdings(col("steps"), after_step).alias("step", "held"),
    )
    whole_shares = (col("held.shares") / TICKS_PER_UNIT).try_cast("bigint")
    return steps_df.where(col("step.kind") == SELL).select(
        *HOLDING_KEY,
        "step.traded_at",
        "step.trade_id",
        col("step.amount").cast("bigint").alias("quantity"),
        from_ticks(col("step.price")).cast(PRICE).alias("price"),
        when(isnull("held.shares"), 0).otherwise(whole_shares).alias("shares_before"),
        from_ticks(col("held.cost")).cast(PRICE).alias("cost_before"),
    )


def _build_replay_steps(trades: DataFrame, opening: DataFrame | None) -> DataFrame:
    """Convert trades to integer-valued steps. Opening holdings have no timestamp and sort first."""
    trade_steps_df = trades.select(
        *HOLDING_KEY,
        *TRADE_ORDER,
        when(col("trade_type") == "BUY", BUY).otherwise(SELL).alias("kind"),
        col("quantity").cast(SHARES_TYPE).alias("amount"),
        to_ticks(col("price")).alias("price"),
        lit(0).alias("applied"),
    )
    if opening is None:
        return trade_steps_df
    opening_steps_df = opening.select(
        *HOLDING_KEY,
        lit(OPEN).alias("kind"),
        (col("shares_held") * TICKS_PER_UNIT).cast(SHARES_TYPE).alias("amount"),
        to_ticks(col("avg_buy_price")).alias("price"),
        col("trades_applied").alias("applied"),
    )
    return trade_steps_df.unionByName(opening_steps_df, allowMissingColumns=True)


def _materialize_chunks(steps_df: DataFrame) -> DataFrame:
    """Write one row per chunk, with ordered IDs. Each slice's boundary chunks get an `edge` partition."""
    numbered_df = (
        steps_df.repartitionByRange(*HOLDING_KEY, *TRADE_ORDER)
        .sortWithinPartitions(*HOLDING_KEY, *TRADE_ORDER)
        .withColumn("no", monotonically_increasing_id())
        .withColumn("slice", col("no") - col("no") % SLICE_STEPS)
    )
    step = struct("no", *steps_df.drop(*HOLDING_KEY).columns)
    chunks_df = (
        numbered_df.repartition("slice")
        .groupBy("slice", *HOLDING_KEY)
        .agg(F.min("no").alias("chunk"), sort_array(collect_list(step)).alias("steps"))
    )
    is_boundary = col("chunk").isin(
        col("slice"), F.max("chunk").over(Window.partitionBy("slice"))
    )
    chunks_df = chunks_df.withColumn("edge", when(is_boundary, col("slice"))).drop(
        "slice"
    )
    spark = steps_df.sparkSession
    path = new_temp_path(spark, "chunks")
    chunks_df.write.parquet(path, partitionBy="edge")
    return spark.read.schema(chunks_df.schema).parquet(path)


def _resolve_chunk_starts(steps_df: DataFrame) -> DataFrame:
    """Return each chunk with its exact `start` and whether its holding `continues` in the next."""
    chunks_df = _materialize_chunks(steps_df)
    baselines = _collect_chunk_summaries(chunks_df.where(isnotnull("edge")), {})
    summaries = dict(baselines)
    while True:
        start_holdings, continuing_ids, unresolved_ids = _propagate_holdings(
            summaries, baselines
        )
        if not unresolved_ids:
            continues = col("chunk").isin(continuing_ids)
            return _with_start_holdings(chunks_df, start_holdings).withColumn(
                "continues", continues
            )
        partition_filter = col("edge").isin(
            [chunk_id - chunk_id % SLICE_STEPS for chunk_id in unresolved_ids]
        )
        summaries |= _collect_chunk_summaries(
            chunks_df.where(partition_filter & col("chunk").isin(unresolved_ids)),
            start_holdings,
        )


def _with_start_holdings(
    chunks_df: DataFrame, start_holdings: dict[int, _Holding]
) -> DataFrame:
    rows = [
        {"chunk": chunk_id, **holding._asdict()}
        for chunk_id, holding in start_holdings.items()
    ]
    starts_df = chunks_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _ENTERING_SCHEMA)
    )
    start = average_cost.holding_struct(
        col("shares"), col("cost"), coalesce("applied", lit(0))
    )
    # Safe to broadcast: only one holding can span each boundary, so at most one row per slice.
    joined_df = chunks_df.join(broadcast(starts_df), "chunk", "left")
    return joined_df.select(*chunks_df.columns, start.alias("start"))


@dataclass(frozen=True)
class _ChunkSummary:
    """The result of replaying a chunk from the holding `start`.

    `net_shares` is purchases minus sales, without clamping at zero. `cost_memory` is
    the weight, from 0 to 1, of the starting cost in the final cost.
    """

    key: tuple
    start: _Holding
    end: _Holding
    step_count: int
    net_shares: int
    cost_memory: float

    def estimate(self, start: _Holding, baseline_end: _Holding) -> _Holding:
        """Estimate the end holding for a new `start`: exact in shares and count, first-order in cost.

        `baseline_end` is the result of replaying this chunk from an empty holding.
        """
        # A holding that is fully sold mid-chunk ends with as many shares as one that started empty.
        shares = max(start.shares + self.net_shares, baseline_end.shares or 0)
        if start.cost is None or baseline_end == _NOTHING:
            # An unknown cost stays unknown, and a chunk without purchases leaves the cost unchanged.
            cost = start.cost
        elif self.start == _NOTHING:
            cost = self.end.cost
        else:
            cost = self.end.cost + round(
                self.cost_memory * (start.cost - self.start.cost)
            )
        return _Holding(shares, cost, start.applied + self.step_count)


def _collect_chunk_summaries(
    chunks_df: DataFrame, start_holdings: dict[int, _Holding]
) -> dict[int, _ChunkSummary]:
    """Replay the given chunks and collect one summary per chunk to the driver."""

    def add_net_shares(acc, step):
        return (
            acc + when(step.kind == SELL, -step.amount).otherwise(step.amount)
        ).cast(SHARES_TYPE)

    summaries_df = _with_start_holdings(chunks_df, start_holdings).select(
        "chunk",
        struct(*HOLDING_KEY).alias("key"),
        after_steps(col("start"), col("steps")).alias("end"),
        size("steps").alias("step_count"),
        aggregate("steps", lit(0).cast(SHARES_TYPE), add_net_shares).alias("net"),
    )
    return {
        chunk_id: _ChunkSummary(
            key=tuple(key),
            start=start_holdings.get(chunk_id, _NOTHING),
            end=_Holding(
                None if end.shares is None else int(end.shares), end.cost, end.applied
            ),
            step_count=step_count,
            net_shares=int(net_shares) * TICKS_PER_UNIT,
            cost_memory=end.memory,
        )
        for chunk_id, key, end, step_count, net_shares in summaries_df.collect()
    }


def _propagate_holdings(
    summaries: dict[int, _ChunkSummary], baselines: dict[int, _ChunkSummary]
) -> tuple[dict[int, _Holding], list[int], list[int]]:
    """Propagate each chunk's end holding to the next chunk with the same key.

    Return the start holdings by chunk ID, the IDs of chunks whose holding continues in the
    next chunk, and the IDs of chunks whose end holding was estimated.
    """
    start_holdings = {}
    continuing_ids = []
    unresolved_ids = []
    for chunk_id, next_id in pairwise(sorted(summaries)):
        summary = summaries[chunk_id]
        start = start_holdings.get(chunk_id, _NOTHING)
        if summary.key != summaries[next_id].key:
            continue
        continuing_ids.append(chunk_id)
        if start == summary.start:
            start_holdings[next_id] = summary.end
        else:
            start_holdings[next_id] = summary.estimate(start, baselines[chunk_id].end)
            unresolved_ids.append(chunk_id)
    return start_holdings, continuing_ids, unresolved_ids
