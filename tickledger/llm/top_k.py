"""Exact top-k inner-product search over vectors bucketed by norm.

The method is from Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a
Matrix Product" (2015). Vectors are sorted by norm and partitioned into shards, and queries into
blocks. Every block first searches the highest-norm shard, which sets a score threshold per query.
It then searches only shards with a large enough norm for one of its queries, each in its own task.

A task scans its shard in small buckets, by descending norm. The threshold, divided by the query
norm and the bucket's maximum norm, is the minimum cosine similarity needed in that bucket. Above 1,
the bucket is skipped. If it is high, candidates are pruned on the query's largest coordinates;
otherwise they are pruned by norm alone. The remaining inner products are computed exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    nanvl,
    pmod,
    rint,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickledger.llm.arrays import to_matrix, positions_in_runs
from tickledger.llm.frames import is_finite_vector, scratch_tables, stored
from tickledger.operators.history import PartitionedHistory
from tickledger.operators.top_rows import first_per_key, top_per_key

_BUCKET_VECTORS = 512
_FOCUS_COORDINATES = 3
# Widens the floating-point bounds so that rounding never prunes a tie.
_TOLERANCE = 1e-6
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    shard_vectors: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an `embedding`, which is quantised as floor(scale * x). The
    score is the exact inner product of the quantised vectors, clamped to 64 bits. Ties go to the
    smaller id, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. For duplicate ids, the lexicographically smallest vector is used.
    Other columns are ignored. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")
    with scratch_tables(candidates.sparkSession) as store:
        vectors = store(
            _assign_shards(store(_quantise_vectors(candidates, scale)), shard_vectors)
        )
        queries = store(_quantise_vectors(queries, scale))
        all_vectors = vectors.select("vector").union(queries.select("vector"))
        dimensions = all_vectors.agg(F.max(size("vector"))).first()[0] or 1
        n_blocks = queries.count() // block_queries + 1
        queries = queries.withColumn("block", pmod(xxhash64("vec_id"), n_blocks))
        shards = vectors.groupBy("shard").agg(F.max("length").alias("longest"))
        tiles = shards.withColumn(
            "block", explode(expr(f"sequence(0L, {n_blocks - 1}L)"))
        )

        def search_tile(block, shard):
            with np.errstate(all="ignore"):
                return _search_shard(block, shard, k, dimensions)

        def search(query_df: DataFrame, tile_df: DataFrame) -> DataFrame:
            tile_df = store(tile_df.select("shard", "block"))
            left = query_df.join(tile_df, "block").groupBy("shard", "block")
            right = vectors.join(tile_df.toDF("shard", "asker"), "shard").groupBy(
                "shard", "asker"
            )
            return left.cogroup(right).applyInArrow(search_tile, _MATCHES_SCHEMA)

        unbounded_queries = queries.withColumn("to_beat", lit(_NO_SCORE))
        initial_matches = store(
            search(unbounded_queries, tiles.where(col("shard") == 0))
        )
        kth_score = when(count("*") == k, F.min("score")).alias("to_beat")
        thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
            kth_score
        )
        bounded_queries = store(
            queries.join(thresholds, "vec_id", "left").fillna(_NO_SCORE, ["to_beat"])
        )
        min_norm = nanvl(coalesce(try_divide("to_beat", "length"), lit(0.0)), lit(0.0))
        block_min_norms = bounded_queries.groupBy("block").agg(
            F.min(min_norm).alias("needed")
        )
        meets_min_norm = col("longest") * (1 + _TOLERANCE) >= col("needed")
        remaining_matches = search(
            bounded_queries,
            tiles.join(block_min_norms, "block").where(
                (col("shard") > 0) & meets_min_norm
            ),
        )

        order = [desc("score"), "vec_id"]
        top_matches = top_per_key(
            initial_matches.union(remaining_matches), ["query_id"], order, k, "rank"
        )
        return stored(top_matches.select("query_id", "rank", "vec_id", "score"))


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Quantise vectors to integers, stored as doubles to avoid overflow, and add their norms."""
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    floored = transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("double"))
    vectors = df.select(col("vec_id").cast("long"), floored.alias("vector"))
    valid_vectors = vectors.where(isnotnull("vec_id") & is_finite_vector(col("vector")))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    return first_per_key(valid_vectors, ["vec_id"], ["vector"]).withColumn(
        "length", norm
    )


def _assign_shards(vectors: DataFrame, shard_vectors: int) -> DataFrame:
    """Assign shards by norm rank, so they stay balanced even when all norms are equal."""
    sort_keys = vectors.select((-col("length")).alias("negated"), "vec_id")
    ranked = (
        PartitionedHistory.of(sort_keys, [], sort_keys.columns)
        .running_sum("rank", lit(1))
        .rows
    )
    shards = ranked.selectExpr("vec_id", f"(rank - 1) div {shard_vectors:d} AS shard")
    return vectors.join(shards, "vec_id")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top `k` matches in a shard, among those meeting its score threshold."""
    shard = shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
    queries = to_matrix(block["vector"], dimensions)
    query_ids = block["vec_id"].to_numpy()
    query_norms = block["length"].to_numpy()
    thresholds = block["to_beat"].to_numpy().copy()
    best = np.zeros((3, 0), np.int64)
    for start in range(0, len(shard), _BUCKET_VECTORS):
        bucket = shard.slice(start, _BUCKET_VECTORS)
        vectors = to_matrix(bucket["vector"], dimensions)
        ids = bucket["vec_id"].to_numpy()
        norms = bucket["length"].to_numpy()
        min_norms = np.where(
            thresholds > 0, thresholds / query_norms * (1 - _TOLERANCE), 0.0
        )
        for rows, columns in _prune_candidates(
            queries, query_norms, min_norms, vectors, norms
        ):
            score_bounds = np.outer(query_norms[rows], norms[columns])
            scores = _exact_products(queries[rows], vectors[columns], score_bounds)
            is_match = (scores >= thresholds[rows, None]) & (
                query_ids[rows, None] != ids[columns]
            )
            row, column = np.nonzero(is_match)
            best = np.hstack(
                [best, [rows[row], ids[columns[column]], scores[row, column]]]
            )
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        ranks = positions_in_runs(np.bincount(best[0]))
        thresholds[best[0, ranks == k - 1]] = best[2, ranks == k - 1]
        best = best[:, ranks < k]
    return pa.table(
        {"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]}
    )


def _prune_candidates(
    queries: np.ndarray,
    query_norms: np.ndarray,
    min_norms: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (query indices, vector indices) groups that remain after pruning a bucket.

    `min_norms` holds the norm a vector parallel to each query needs to reach its score threshold.
    """
    active_queries = np.flatnonzero(min_norms <= norms[0])
    min_cosines = min_norms[active_queries] / norms[0]
    directions = queries[active_queries] / query_norms[active_queries, None]
    # Coordinate pruning is effective once a query's cone lies on one side of its dominant axis.
    is_narrow_cone = (min_cosines > 0) & (
        min_cosines**2 + (directions**2).max(axis=1) > 1
    )

    wide_queries = active_queries[~is_narrow_cone]
    by_norm = (
        [(wide_queries, np.flatnonzero(norms >= min_norms[wide_queries].min()))]
        if len(wide_queries)
        else []
    )
    by_coordinates = [
        (
            active_queries[[i]],
            _within_cone(directions[i], min_cosines[i], vectors, norms),
        )
        for i in np.flatnonzero(is_narrow_cone)
    ]
    return by_norm + by_coordinates


def _within_cone(
    direction: np.ndarray, min_cosine: float, vectors: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return indices of vectors whose angle to each focus axis is close enough to the query's."""
    focus_axes = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
    angles = np.arccos(direction[focus_axes].clip(-1, 1))
    half_angle = np.arccos(min_cosine)
    low, high = np.cos(np.clip([angles + half_angle, angles - half_angle], 0, np.pi))
    coordinates = vectors[:, focus_axes] / norms[:, None]
    in_bounds = (coordinates >= low - _TOLERANCE) & (coordinates <= high + _TOLERANCE)
    return np.flatnonzero(in_bounds.all(axis=1))


def _exact_products(
    queries: np.ndarray, vectors: np.ndarray, score_bounds: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, in doubles if the norm product is small, else in integers."""
    scores = (queries @ vectors.T).astype(np.int64)
    for row, column in zip(*np.nonzero(~(score_bounds < _EXACT_DOUBLE_LIMIT))):
        product = sum(int(x) * int(y) for x, y in zip(queries[row], vectors[column]))
        scores[row, column] = max(-_MAX_SCORE, min(product, _MAX_SCORE))
    return scores
