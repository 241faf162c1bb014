"""Tiled verification of candidate links, without materialising the candidate pairs.

Identical items are first deduplicated into one *member* with a `copies` count. Each member is
assigned to a bounded-size *cell*, chosen so that similar members tend to be co-located. Candidate
search reports which other cells a member must be compared against. A pair of cells forms a *tile*,
a bounded unit of work, and each pair of members belongs to exactly one tile.

Each tile emits one row per linked member, with its link count and the minimum id reachable within
the tile. This is enough to compute exact link counts and connected components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tickledger.llm.frames import Materializer
from tickledger.operators.components import find_component_roots

# Takes a tile's members and its left and right row indices; returns a mask of the linked pairs.
Verifier = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def deduplicate_by_fingerprint(items: DataFrame) -> DataFrame:
    """Return one row per `fingerprint`, with a `member` id, the minimum `id` and a `copies` count.

    Member ids are non-deterministic until the result is materialised.
    """
    first_values = [
        first(name).alias(name) for name in items.drop("id", "fingerprint").columns
    ]
    members = items.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *first_values
    )
    return members.withColumn("member", monotonically_increasing_id())


def with_slices(
    members: DataFrame, key: str, load: Column, slice_load: int, store: Materializer
) -> DataFrame:
    """Salt each `key` into slices whose total `load` is at most roughly `slice_load`.

    Adds the `slices` count and each member's `slice`. The lookup table holds only skewed keys.
    """
    slice_counts = members.groupBy(key).agg(
        ceil(F.sum(load) / slice_load).alias("slices")
    )
    skewed_keys = store(slice_counts.where(col("slices") > 1))
    with_counts = members.join(skewed_keys, key, "left").fillna(1, ["slices"])
    return with_counts.withColumn("slice", pmod(xxhash64("id"), col("slices")))


def verify_in_tiles(
    candidates: DataFrame, members: DataFrame, verify: Verifier
) -> DataFrame:
    """Verify (`member`, `cell`, `other`) candidates; return `member`, `id`, `links` and `root`."""
    tile_members = (
        candidates.select("member", "cell", "other").distinct().join(members, "member")
    )
    tiled = tile_members.withColumns(
        {"low": least("cell", "other"), "high": greatest("cell", "other")}
    )
    return tiled.groupBy("low", "high").applyInArrow(
        lambda tile: _summary(tile, verify),
        "member long, id long, links long, root long",
    )


def with_components(
    items: DataFrame, members: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `component_id` and `n_links` to each item from the materialised summaries of all tiles.

    An item whose fingerprint matches no member has no links.
    """
    roots = find_component_roots(summaries.select("id", "root")).withColumnRenamed(
        "member", "id"
    )
    link_counts = summaries.groupBy("member").agg(F.sum("links").alias("links"))
    components = (
        members.join(link_counts, "member", "left")
        .join(roots, "id", "left")
        .select(
            "fingerprint",
            coalesce("root", "id").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    joined = items.join(components, "fingerprint", "left").fillna(0, ["n_links"])
    return joined.withColumn("component_id", coalesce("component_id", "id"))


def _summary(tile: pa.Table, verify: Verifier) -> pa.Table:
    tile = tile.sort_by("id")
    cell, other, copies, ids = (
        tile[name].to_numpy() for name in ("cell", "other", "copies", "id")
    )
    left = np.flatnonzero(cell <= other)
    right = np.flatnonzero(cell >= other)
    is_linked = verify(tile, left, right)
    rows, columns = np.nonzero(
        np.triu(is_linked, 1) if cell[0] == other[0] else is_linked
    )
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    summary = {
        "member": tile["member"].to_numpy(),
        "id": ids,
        "links": link_counts,
        "root": ids[_find_component_roots(src, dst, len(ids))],
    }
    return pa.table({name: values[link_counts > 0] for name, values in summary.items()})


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots
