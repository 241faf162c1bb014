"""Vectorised word splitting and hashing for batches of texts.

A word is a maximal run of bytes other than ASCII whitespace (space, and tab to carriage return).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from tickledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    positions_in_runs,
    batch_texts,
    mix64,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


class WordIndex:
    """Word offsets for a batch of UTF-8 texts, with words indexed across the whole batch.

    `data` holds the texts with a newline on either side. Word i is `data[starts[i]:ends[i]]`,
    and text t contains the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b"\n".join([b"", *texts, b" " * 8]), np.uint8)
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * (positions_in_runs(n_extra_chunks) + 1)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        extra_chunks = chunks[self.starts[word_indices] + offsets] & mask
        np.add.at(
            hashes, word_indices, mix64(extra_chunks + mix64(offsets.view(np.uint64)))
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that lies within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.bounds[:-1], window_counts) + positions_in_runs(
            window_counts
        )


def window_hashes(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `width` words by repeatedly doubling shorter windows."""
    hashes = mix64(word_hashes, seed)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:], seed)
        current_width += step
    return hashes


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([WordIndex(batch).counts for batch in batch_texts(texts)])
        )

    return count_words(text.cast("string").cast("binary"))


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate `text` after its first `max_words` words."""
    spaced_words = regexp_extract_all(
        text, lit(rf"\G[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++"), 0
    )
    return array_join(F.slice(spaced_words, 1, max_words.cast("int")), "")


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    irregular_whitespace = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), irregular_whitespace, " "))
