"""Near-duplicate embedding detection using multi-index hashing and exact cosine verification.

The lookup follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Only compact codes (see `binary_codes`) are shuffled to the hash tables. Skewed buckets are split
into slices, and each pair of slices is compared in a separate task. Full vectors are fetched only
for codes that have a neighbour, and are compared in `tiles`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickledger.llm import tiles
from tickledger.llm.arrays import to_matrix, pack_runs, unpack_runs
from tickledger.llm.binary_codes import (
    BinaryIndex,
    fit_binary_index,
    scale_to_unit_range,
)
from tickledger.llm.frames import (
    Materializer,
    is_finite_vector,
    scratch_tables,
    stored,
    sample_training_rows,
)

SLICE_VECTORS = 1024


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_size: int = 8000,
    slice_vectors: int = SLICE_VECTORS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` and `kept`, which is true
    for the smallest id in each component.

    Two rows are linked if the index retrieves the pair and the cosine similarity of their
    `embedding` values is at least `threshold` in double precision. The index is fitted on at most
    `sample_size` vectors and targets `recall` for pairs exactly at the threshold, with higher
    recall for closer pairs. Identical vectors are always linked.

    Null vectors, zero vectors and vectors with a null or non-finite element are never linked. Rows
    with a null id are never linked either; they are kept and get a null component. Shorter vectors
    are zero-padded. Duplicate rows are linked like any other exact match. Other columns are
    ignored. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must be in (0, 1].")
    vector = col("embedding").cast("array<double>")
    is_valid = (
        isnotnull("vec_id")
        & is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    fingerprint = struct(*(xxhash64(lit(seed), vector) for seed in range(2)))
    items = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, fingerprint).alias("fingerprint"),
        "embedding",
    )
    with scratch_tables(embeddings.sparkSession) as store:
        members = store(
            tiles.deduplicate_by_fingerprint(items.dropna(subset="fingerprint"))
        )
        count, dimensions = members.agg(F.count("*"), F.max(size("embedding"))).first()
        if count:
            sample = sample_training_rows(
                members.select("embedding"), sample_size
            ).toArrow()
            sample_vectors = to_matrix(sample.sort_by("place")["embedding"], dimensions)
            index = fit_binary_index(sample_vectors, count, threshold, recall)
            matches = tiles.verify_in_tiles(
                _find_candidate_cells(members, index, slice_vectors, store),
                members.drop("fingerprint"),
                partial(
                    _verify_cosine_pairs, dimensions=dimensions, threshold=threshold
                ),
            )
            components = tiles.with_components(items, members, store(matches))
        else:
            components = items.selectExpr("id", "0L AS n_links", "id AS component_id")
        is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
        return stored(
            components.select(
                col("id").alias("vec_id"), "n_links", "component_id", is_kept
            )
        )


def _find_candidate_cells(
    members: DataFrame, index: BinaryIndex, slice_vectors: int, store: Materializer
) -> DataFrame:
    """Pair each member with the cells that contain its Hamming neighbours.

    Cells are the bucket slices of the first hash table.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_batch(batch, index) for batch in batches)

    schema = "member long, id long, code binary, buckets array<long>"
    codes = store(
        members.select("member", "id", "embedding").mapInArrow(encode, schema)
    )
    assign_slices = partial(
        tiles.with_slices, load=lit(1), slice_load=slice_vectors, store=store
    )
    sliced_codes = assign_slices(codes.withColumn("home", col("buckets")[0]), "home")
    cell = xxhash64("home", "slice").alias("cell")
    entries = sliced_codes.select(
        "member", "id", "code", cell, explode("buckets").alias("bucket")
    )
    replicated = assign_slices(entries, "bucket").withColumn(
        "faces", explode(sequence(lit(0), col("slices") - 1))
    )
    paired = replicated.withColumn("slices", sort_array(array("slice", "faces"))).drop(
        "id"
    )
    return paired.groupBy("bucket", "slices").applyInArrow(
        lambda rows: _find_hamming_neighbours(rows, index.radius),
        "member long, cell long, other long",
    )


def _encode_batch(batch: pa.RecordBatch, index: BinaryIndex) -> pa.RecordBatch:
    bits = index.bits(to_matrix(batch["embedding"], len(index.centre)))
    codes = index.compared(bits)
    offsets = np.arange(len(bits) + 1)
    return pa.record_batch(
        {
            "member": batch["member"],
            "id": batch["id"],
            "code": pack_runs(codes.ravel(), offsets * codes.shape[1]),
            "buckets": pa.ListArray.from_arrays(
                offsets * index.tables, index.buckets(bits).ravel()
            ),
        }
    )


def _find_hamming_neighbours(rows: pa.Table, radius: int) -> pa.Table:
    """Compare two bucket slices and pair each member with the cells of codes within `radius`."""
    member, cell, slice_id, other_slice_id = (
        rows[name].to_numpy() for name in ("member", "cell", "slice", "faces")
    )
    left = np.flatnonzero(slice_id <= other_slice_id)
    right = np.flatnonzero(slice_id >= other_slice_id)
    distances = np.zeros((len(left), len(right)), np.uint16)
    for word in unpack_runs(rows["code"], np.uint64).reshape(len(rows), -1).T:
        distances += np.bitwise_count(word[left, None] ^ word[right])
    left_idx, right_idx = np.nonzero((distances <= radius) & (left[:, None] != right))

    cells, cell_idx = np.unique(cell, return_inverse=True)
    has_neighbour = np.zeros((len(rows), len(cells)), bool)
    has_neighbour[left[left_idx], cell_idx[right[right_idx]]] = True
    has_neighbour[right[right_idx], cell_idx[left[left_idx]]] = True
    row_idx, other_idx = np.nonzero(has_neighbour)
    return pa.table(
        {"member": member[row_idx], "cell": cell[row_idx], "other": cells[other_idx]}
    )


def _verify_cosine_pairs(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    dimensions: int,
    threshold: float,
) -> np.ndarray:
    vectors = scale_to_unit_range(to_matrix(tile["embedding"], dimensions))
    norms = np.linalg.norm(vectors, axis=1)
    return (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
