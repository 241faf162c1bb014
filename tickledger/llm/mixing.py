"""Mix sources according to target weights, with exact word counts.

Each source's budget consists of full epochs plus a remainder. To fill the remainder, documents are
range-sorted by a pseudorandom hash and selected until their prefix sum reaches it. A skewed source
that holds most of the corpus is spread over many partitions (see `PartitionedHistory`). The sort
produces one cutoff per source, which each row can be compared against independently, so the text
itself is never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tickledger.llm.frames import carried, restore_carried_columns, stored
from tickledger.llm.words import truncate_to_words
from tickledger.operators.history import PartitionedHistory


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources_df = documents.select(
        "source", isnull("source").alias("unnamed")
    ).distinct()
    ranked_df = (
        PartitionedHistory.of(sources_df, [], ["unnamed", "source"])
        .running_sum("rank", lit(1))
        .rows
    )
    weight = get(lit(list(cycle)), ((col("rank") - 1) % len(cycle)).cast("int"))
    return ranked_df.select("source", weight.alias("weight"))


def allocate_by_weight(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, the source's `target`, and each document's allocation (`taken`).

    Documents need a `doc_id`, a `source` and a `size` in any unit. The total budget, `share` times
    the total size, is split among the sources in `weights` by `weight`. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed by weight. Per source,
    `taken` (including repeated epochs) sums to the rounded target. The result is deterministic for
    the same rows and seed, regardless of partitioning.

    Null is treated as a regular source, and a source without a weight gets no allocation. A null
    or negative size counts as 0. Duplicate rows and rows with a null id are treated like any other.
    All input rows and columns are preserved, except that output columns overwrite those with the
    same name. A document larger than the budget is partially allocated. Empty input returns no
    rows.
    """
    size = greatest(col("size").cast("long"), lit(0))
    hashed_df = documents.select(
        carried(),
        struct("source").alias("origin"),
        size.alias("size"),
        xxhash64(lit(seed), "doc_id", size).alias("draw"),
    )
    draws_df = stored(
        hashed_df.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    )
    budgets_df = _compute_source_budgets(draws_df, weights, share, max_epochs)
    joined_df = hashed_df.join(
        stored(budgets_df.join(_find_cutoffs(draws_df, budgets_df), "origin", "left")),
        "origin",
    )

    is_at_cutoff = col("draw").eqNullSafe(col("cut_draw"))
    extra_size = when(col("draw") < col("cut_draw"), col("size")).otherwise(0)
    non_cutoff_df = joined_df.where(~is_at_cutoff).withColumn("extra", extra_size)
    allocations_df = non_cutoff_df.unionByName(
        _allocate_cutoff_remainder(joined_df.where(is_at_cutoff))
    )
    output_cols = {name: col(name) for name in ("source_size", "target")}
    return restore_carried_columns(
        allocations_df,
        {**output_cols, "taken": col("epochs") * col("size") + col("extra")},
    )


def expand_allocations(allocations_df: DataFrame) -> DataFrame:
    """Expand word-count allocations into one row per document and zero-based `epoch`.

    The document at each source's cutoff is truncated after its last allocated word. Rows with no
    allocation, such as those without words, are dropped.
    """
    exploded_df = allocations_df.where(col("taken") > 0).select(
        carried(),
        "size",
        "taken",
        explode(sequence(lit(0), expr("(taken - 1) div size"))).alias("epoch"),
    )
    text = col("carried.text")
    remaining = col("taken") - col("epoch") * col("size")
    truncated_text = when(
        remaining < col("size"), truncate_to_words(text, remaining)
    ).otherwise(text)
    return restore_carried_columns(
        exploded_df, {"text": truncated_text, "epoch": col("epoch")}
    )


def _allocate_cutoff_remainder(cutoff_rows_df: DataFrame) -> DataFrame:
    """Add `extra`, each row's share of the budget remaining at the cutoff hash.

    Only rows with the same id and size share a hash. There can be many of them, so their running
    sum is also partitioned.
    """
    tiebreakers = {
        "content": xxhash64(to_json("carried")),
        "copy": monotonically_increasing_id(),
    }
    tied_df = stored(cutoff_rows_df.withColumns(tiebreakers))
    cumulative_df = (
        PartitionedHistory.of(tied_df, ["origin"], list(tiebreakers))
        .running_sum("reached", col("size"))
        .rows
    )
    remaining = greatest(col("cut_size") - col("reached") + col("size"), lit(0))
    return cumulative_df.select(
        *cutoff_rows_df.columns, least(remaining, "size").alias("extra")
    )


def _compute_source_budgets(
    draws_df: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, split into full `epochs` and a `remainder`."""
    sizes_df = draws_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights_df = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources_df = stored(
        sizes_df.join(source_weights_df, "origin", "left").withColumn("weight", weight)
    )

    cap = col("source_size") * max_epochs
    target, prev_capped_count = lit(0.0), -1
    while True:
        exceeds_cap = target > cap
        capped_count, total_size, capped_size, uncapped_weight = sources_df.agg(
            count_if(exceeds_cap),
            F.sum("source_size"),
            F.sum(when(exceeds_cap, cap).otherwise(0)),
            F.sum(when(~exceeds_cap, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        target = (share * total_size - capped_size) * col("weight") / uncapped_weight
        prev_capped_count = capped_count

    targets_df = sources_df.select(
        "origin", "source_size", least(target, cap).alias("target")
    )
    budget = F.round("target").cast("long")
    divisor = greatest("source_size", lit(1))
    return targets_df.withColumns(
        {"epochs": call_function("div", budget, divisor), "remainder": budget % divisor}
    )


def _find_cutoffs(draws_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Find the hash at which each source's remainder is exhausted, and the size allocated to it."""
    cumulative_df = (
        PartitionedHistory.of(draws_df, ["origin"], ["draw"])
        .running_sum("reached", col("size"))
        .rows
    )
    cutoff_size = col("remainder") - col("reached") + col("size")
    cutoffs_df = cumulative_df.join(budgets_df, "origin").where(
        cutoff_size.between(1, col("size"))
    )
    return cutoffs_df.select(
        "origin", col("draw").alias("cut_draw"), cutoff_size.alias("cut_size")
    )
