"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

The method follows Rong et al., "Efficient and Scalable Processing of String Similarity Join"
(2013). Under any global ordering of shingles, two sets with similarity t must share one of the
first n - ceil(t * n) + 1 of their n shingles. This holds for all orderings simultaneously.

Candidates are generated in ascending frequency order, which keeps boilerplate out of prefixes.
They must also pass the size filter and the prefix filter of each additional ordering before their
full sets are compared. Frequencies come from a count-min sketch over all documents; estimation
errors affect only the ordering, never the result. Shingles known to occur once sort first in every
ordering and cannot match, so most documents have an empty prefix and are pruned early.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, isnotnull, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tickledger.llm import tiles
from tickledger.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    mix64,
)
from tickledger.llm.count_min import BLOCK_BYTES, DocumentBlock, Blocks
from tickledger.llm.frames import (
    Materializer,
    carried,
    restore_carried_columns,
    scratch_tables,
    stored,
)
from tickledger.llm.words import WordIndex, window_hashes
from tickledger.operators.top_rows import first_per_key

# Target number of sets per cell. A set's weight is 1, plus 1 per `_SET_SHINGLES` shingles.
CELL_SETS = 1024
_SET_SHINGLES = 512
_PRODUCT_COLUMNS = 2048

_SETS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_bytes: int = BLOCK_BYTES,
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Each text becomes a set of 64-bit hashes of its shingles of `shingle_words` words, with A-Z
    lower-cased; a shorter text is a single shingle. Two rows are linked if their exact Jaccard
    similarity is at least `threshold`. `component_id` is the smallest id in the component.

    Null texts and texts without words have an empty set and are never linked. Rows with a null id
    are never linked either, and get a null component. Duplicate rows are linked like any other
    exact match, and rows with the same id are one node in the graph. Other columns are ignored.
    Texts are never truncated. Empty input produces empty output.
    """
    least = Fraction(threshold).limit_denominator(10**6)
    if not (0 < least <= 1 and shingle_words >= 1 and orders >= 1):
        raise ValueError(
            "The threshold must be in (0, 1], with at least one word and one order."
        )
    blocks = Blocks.of(documents.select("doc_id", "text"), block_bytes)
    set_summaries = blocks.with_levels(
        lambda block: np.concatenate(_build_shingle_sets(block, shingle_words)),
        partial(_describe_sets, width=shingle_words, least=least),
        from_arrow_schema(_SETS_SCHEMA),
    )
    with scratch_tables(documents.sparkSession) as store:
        sets = store(set_summaries)
        members = store(
            tiles.deduplicate_by_fingerprint(sets.where(isnotnull("shared")))
        )
        matches = tiles.verify_in_tiles(
            _find_candidate_cells(members, cell_sets, store),
            members.select("member", "id", "copies", "size", "shared"),
            partial(_verify_jaccard_pairs, least=least, orders=orders),
        )
        components = tiles.with_components(sets, members, store(matches))
        renames = {"id": "doc_id", "size": "n_shingles"}
        return stored(
            components.select(*renames, "component_id", "n_links").withColumnsRenamed(
                renames
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the documents with the smallest id in each component; see `jaccard_components`.

    Rows with a null id or no words are kept. Rows with the same id and text are deduplicated.
    """
    components = jaccard_components(documents, **options)
    duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    rows = documents.select(carried(), "doc_id", xxhash64("text").alias("content"))
    retained = rows.join(duplicate_ids, "doc_id", "left_anti")
    return restore_carried_columns(
        first_per_key(retained, ["doc_id", "content"], ["content"]), {}
    )


def _build_shingle_sets(block: DocumentBlock, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordIndex([text.lower() for text in block.texts])
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, width)
    sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < width:
            sets.append(
                window_hashes(word_hashes[start : start + count], count, seed=count)
            )
        else:
            ordered = np.sort(shingles[start : start + count - width + 1])
            sets.append(ordered[is_run_start(ordered)])
    return sets


def _describe_sets(
    block: DocumentBlock, levels: Callable, width: int, least: Fraction
) -> pa.Table:
    """Compute each set's size and fingerprint.

    Sets that can reach the threshold also get a prefix, an anchor and their shared shingles in
    ascending frequency order.
    """
    sets = _build_shingle_sets(block, width)
    all_levels = np.split(
        levels(np.concatenate(sets)), lengths_to_offsets(list(map(len, sets)))[1:-1]
    )
    rows = []
    for doc_id, shingles, doc_levels in zip(
        block.rows["doc_id"].to_pylist(), sets, all_levels
    ):
        row = {"id": doc_id, "size": len(shingles)}
        rows.append(row)
        if doc_id is None:
            continue
        row["fingerprint"] = blake2b(shingles, digest_size=16).digest()
        shared_count = np.count_nonzero(doc_levels)
        min_overlap = ceil(least * len(shingles))
        if shared_count >= min_overlap > 0:
            shared = shingles[np.argsort(doc_levels, kind="stable")[-shared_count:]]
            row["prefix"] = shared[: shared_count - min_overlap + 1].view(np.int64)
            row["shared"] = shared.tobytes()
            row["anchor"] = _select_anchor_shingle(shingles, doc_levels)
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def _select_anchor_shingle(shingles: np.ndarray, levels: np.ndarray) -> int:
    """Return the smallest hash among a set's shared shingles of median frequency.

    These shingles represent the content common to a cluster of near-duplicates: per-document edits
    are rarer, and boilerplate is more frequent. A cluster of any size has only a few anchors.
    """
    shared_levels = np.sort(levels[levels > 0])
    return int(
        shingles[levels == shared_levels[len(shared_levels) // 2]].view(np.int64).min()
    )


def _find_candidate_cells(
    members: DataFrame, cell_sets: int, store: Materializer
) -> DataFrame:
    """Pair each member with the cells where another member shares one of its prefix shingles."""
    weight = 1 + floor(col("size") / _SET_SHINGLES)
    postings = tiles.with_slices(members, "anchor", weight, cell_sets, store).select(
        "member",
        xxhash64("anchor", "slice").alias("cell"),
        explode("prefix").alias("shingle"),
    )
    cell_counts = postings.groupBy("shingle", col("cell").alias("other")).count()
    candidates = postings.join(cell_counts, "shingle")
    return candidates.where((col("other") != col("cell")) | (col("count") > 1))


def _verify_jaccard_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, least: Fraction, orders: int
) -> np.ndarray:
    """Apply the size filter and each ordering's prefix filter, then verify the remaining pairs."""
    sizes = tile["size"].to_numpy()
    sets = [np.frombuffer(shared, np.uint64) for shared in tile["shared"].to_pylist()]
    min_overlap = -(-sizes * least.numerator // least.denominator)
    candidates = (sizes[left, None] >= min_overlap[right]) & (
        sizes[right] >= min_overlap[left, None]
    )

    def count_overlaps(get_shingles: Callable[[int], np.ndarray]) -> np.ndarray:
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        counts = np.zeros(candidates.shape, np.int64)
        if row_mask.any():
            sides = [
                [get_shingles(i) for i in side]
                for side in (left[row_mask], right[col_mask])
            ]
            counts[np.ix_(row_mask, col_mask)] = _intersection_sizes(*sides)
        return counts

    def get_prefix(set_idx: int, order: int) -> np.ndarray:
        ordered = np.sort(mix64(sets[set_idx], seed=order)) if order else sets[set_idx]
        return ordered[: len(ordered) - min_overlap[set_idx] + 1]

    for order in range(orders):
        candidates &= count_overlaps(partial(get_prefix, order=order)) > 0
    intersection = count_overlaps(sets.__getitem__)
    union = sizes[left, None] + sizes[right] - intersection
    return candidates & (intersection * least.denominator >= union * least.numerator)


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets.

    Multiplies binary incidence matrices restricted to the shingles present on both sides.
    """
    sets = [*left, *right]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = lengths_to_run_ids(list(map(len, sets)))[order]
    is_start = is_run_start(shingles[order])
    on_both_sides = (set_ids[is_start] < len(left)) & (
        set_ids[np.roll(is_start, -1)] >= len(left)
    )
    is_shared = on_both_sides[np.cumsum(is_start) - 1]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_start[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    column_count = on_both_sides.sum()
    for start in range(0, column_count, _PRODUCT_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_PRODUCT_COLUMNS, column_count - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
