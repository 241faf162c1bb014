"""Substring deduplication that keeps each passage's first occurrence, with a count-min prefilter.

Grouping all word windows would shuffle a digest and a position for every word in the corpus.
Instead, the first pass only counts them in a sketch (see `count_min`). The sketch never
underestimates, so the second pass can group just the flagged windows without missing a duplicate.

The second pass compares windows by a 96-bit hash and partitions them by another 32 bits. Each block
is deduplicated locally first, so even the most frequent window's hash is shuffled once per block.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit
from pyspark.sql.types import StructType

from tickledger.llm.arrays import (
    is_run_start,
    pack_runs,
    packed_lengths,
    find_run_offsets,
    unpack_runs,
)
from tickledger.llm.count_min import BLOCK_BYTES, DocumentBlock, Blocks
from tickledger.llm.frames import CARRIED, restore_carried_columns
from tickledger.llm.words import WordIndex, window_hashes

WINDOW_WORDS = 20

# A window's first occurrence in a block. `start` is a word index into the whole block.
_OCCURRENCE_DTYPES = {
    "digest": np.uint64,
    "check": np.uint32,
    "doc_id": np.int64,
    "start": np.uint32,
}
_CANDIDATES_SCHEMA = "group long, block long, settled binary, " + ", ".join(
    f"{name} binary" for name in _OCCURRENCE_DTYPES
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_RESULT_SCHEMA = (
    "text binary, n_words long, removed array<struct<start: long, length: long>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by word position. Windows are matched against the
    original input. Remaining text keeps its whitespace, and texts without duplicates are unchanged.
    Adds `n_words` (before removal), `n_removed`, and the `removed` spans as 0-based word ranges.

    All rows and columns are preserved; columns named like an output column are overwritten. Null,
    empty and short texts have no windows and are unchanged. Rows with the same id are ordered by
    text hash, so one of two identical rows keeps its words. Null ids sort last. Texts are never
    truncated, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    blocks = Blocks.of(documents, block_bytes)
    candidates = blocks.with_levels(
        partial(_hash_block_windows, width=window_words),
        partial(_find_duplicate_candidates, width=window_words, groups=blocks.count),
        _CANDIDATES_SCHEMA,
    )
    repeats = candidates.groupBy("group").applyInArrow(
        _find_repeated_windows, "block long, start binary"
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(blocks.rows.schema[CARRIED])
    deduplicated = blocks.with_messages(
        repeats, partial(_deduplicate_block, width=window_words), schema
    )
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.length
    )
    results = {"text": col("text").cast("string"), "n_words": col("n_words")}
    return restore_carried_columns(
        deduplicated, {**results, "n_removed": n_removed, "removed": col("removed")}
    )


def _hash_block_windows(block: DocumentBlock, width: int) -> np.ndarray:
    words = WordIndex(block.texts)
    return window_hashes(words.hashes(), width)[words.window_starts(width)]


def _find_duplicate_candidates(
    block: DocumentBlock, levels: Callable, width: int, groups: int
) -> pa.Table:
    """Return each candidate window's first occurrence in the block, plus in-block duplicates."""
    words = WordIndex(block.texts)
    word_hashes = words.hashes()
    starts = words.window_starts(width)
    digests = window_hashes(word_hashes, width)
    starts = starts[levels(digests[starts]) > 0]
    check_hashes = window_hashes(word_hashes, width, seed=1)
    is_first = _is_first_occurrence(
        {"digest": digests[starts], "check": check_hashes[starts], "start": starts}
    )
    first_starts = starts[is_first]
    duplicate_starts = starts[~is_first]

    group_ids = (check_hashes[first_starts] >> 32).view(np.int64) % groups
    order = np.argsort(group_ids, kind="stable")
    first_starts = first_starts[order]
    group_ids = group_ids[order]
    doc_ids = block.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    doc_indices = np.searchsorted(words.bounds, first_starts, side="right") - 1
    offsets = find_run_offsets(group_ids)
    columns = {
        "group": group_ids[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block.number),
    }
    for name, values in zip(
        _OCCURRENCE_DTYPES,
        (
            digests[first_starts],
            check_hashes[first_starts],
            doc_ids[doc_indices],
            first_starts,
        ),
    ):
        columns[name] = pack_runs(values.astype(_OCCURRENCE_DTYPES[name]), offsets)
    duplicates_row = {
        "group": block.number,
        "block": block.number,
        **dict.fromkeys(_OCCURRENCE_DTYPES, b""),
    }
    duplicates_row["settled"] = duplicate_starts.astype(np.uint32).tobytes()
    return pa.concat_tables(
        [pa.table(columns), pa.Table.from_pylist([duplicates_row])],
        promote_options="default",
    )


def _is_first_occurrence(occurrences: dict[str, np.ndarray]) -> np.ndarray:
    """Return a mask of the first row per (`digest`, `check`), ordered by the remaining columns."""
    sort_keys = [(name, "ascending") for name in occurrences]
    order = pc.sort_indices(pa.table(occurrences), sort_keys).to_numpy()
    is_first = np.empty(len(order), bool)
    is_first[order] = is_run_start(occurrences["digest"][order]) | is_run_start(
        occurrences["check"][order]
    )
    return is_first


def _find_repeated_windows(suspects: pa.Table) -> pa.Table:
    """Return the start positions of one hash group's duplicate windows, by block."""
    occurrences = {
        name: unpack_runs(suspects[name], dtype)
        for name, dtype in _OCCURRENCE_DTYPES.items()
    }
    starts = occurrences.pop("start")
    block_ids = np.repeat(
        suspects["block"].to_numpy(), packed_lengths(suspects["start"], np.uint32)
    )
    is_duplicate = ~_is_first_occurrence({**occurrences, "block": block_ids})
    offsets = find_run_offsets(block_ids[is_duplicate])
    cross_block = pa.table(
        {
            "block": block_ids[is_duplicate][offsets[:-1]],
            "start": pack_runs(starts[is_duplicate], offsets),
        }
    )
    in_block = (
        suspects.select(["block", "settled"])
        .drop_null()
        .rename_columns(cross_block.column_names)
    )
    return pa.concat_tables([cross_block, in_block.cast(cross_block.schema)])


def _deduplicate_block(block: DocumentBlock, repeats: pa.Table, width: int) -> pa.Table:
    words = WordIndex(block.texts)
    starts = np.sort(unpack_runs(repeats["start"], np.uint32)).astype(np.int64)
    offsets = np.searchsorted(starts, words.bounds)
    texts = list(block.texts)
    removed = [[] for _ in block.texts]
    for row in np.flatnonzero(np.diff(offsets)):
        word_range = slice(words.bounds[row], words.bounds[row + 1])
        removed[row] = _merge_spans(
            starts[offsets[row] : offsets[row + 1]] - word_range.start, width
        )
        texts[row] = _remove_spans(
            texts[row], words.starts[word_range] - words.text_starts[row], removed[row]
        )
    is_null = block.rows["zipped"].is_null().to_numpy()
    return pa.table(
        {
            "text": pa.array(texts, pa.binary(), mask=is_null),
            "n_words": words.counts,
            "removed": pa.array(removed, _SPANS_TYPE),
            CARRIED: block.rows[CARRIED],
        }
    )


def _merge_spans(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into (start, length) word spans."""
    gaps = np.flatnonzero(np.diff(starts) > width)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    return list(
        zip(first_starts.tolist(), (last_starts + width - first_starts).tolist())
    )


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove word spans and their trailing whitespace, right-trimming if a span ends the text."""
    segments, cursor = [], 0
    for start, length in spans:
        segments.append(text[cursor : word_starts[start]])
        if start + length == len(word_starts):
            return b"".join(segments).rstrip()
        cursor = word_starts[start + length]
    return b"".join([*segments, text[cursor:]])
