"""A distributed count-min sketch over a whole corpus, never held in full on one machine.

The method is from Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005). A
fixed-size sketch would saturate, so the width scales with the corpus size:

1. Documents are hash-partitioned into evenly sized blocks. Each block builds a sparse sketch
   containing only its non-zero counters.
2. The sketches are sharded into ranges of consecutive counters and summed, one shard per task
   (see `counters`). An item in a third of all documents still costs only one entry per block.
3. Each block receives the merged values of the counters that it incremented.

A counter is returned as its *level*, ceil(log2(value)), and an item's level is the minimum over
its counters. Level 0 therefore guarantees that an item occurs only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickledger.llm.arrays import is_run_start, mix64
from tickledger.llm.counters import Tier, unpack_levels
from tickledger.llm.frames import CARRIED, stored, text_bytes

BLOCK_BYTES = 8 * 2**20

# Per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 64
_DEPTH = 2
# At six bytes per word, a sketch row is 1/8 full and 1.4% of unique items appear to be repeated.
_COUNTERS_PER_BYTE = 4 / 3


class DocumentBlock:
    """One block's documents within a task, sorted by ID with nulls last."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "draw", "zipped")]
        )
        self.number = rows["block"][0].as_py()
        decompress = zstandard.ZstdDecompressor().decompress
        self.texts = [
            decompress(text) if text else b""
            for text in self.rows["zipped"].to_pylist()
        ]


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into blocks. All passes in a plan reuse one shuffle of the texts."""

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition documents by ID and text, passing other columns through in `carried`.

        If a row's duplicates would overflow a block (a hot key), one copy stays in that block.
        The rest are spread over overflow blocks, numbered after the regular ones.
        """
        keyed = documents.select(
            struct("*").withField("text", lit("")).alias(CARRIED),
            col("doc_id").cast("long"),
            text_bytes().alias("text"),
        ).withColumn("key", xxhash64("doc_id", "text"))
        sizes = stored(_get_hot_key_sizes(keyed, block_bytes))
        total_bytes, hot_key_bytes = sizes.agg(
            *(zeroifnull(F.sum(c)) for c in ("bytes", "load"))
        ).first()
        num_blocks = max(
            -(-total_bytes // block_bytes),
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        num_overflow = -(-hot_key_bytes // block_bytes)

        hash_prefix = shiftrightunsigned("key", 32)
        # Block numbers increase with the hash, so ID tie-breaking is independent of block count.
        partitioned = keyed.withColumns(
            {"draw": hash_prefix, "block": shiftright(hash_prefix * num_blocks, 32)}
        )
        if num_overflow:
            partitioned = _redistribute_hot_keys(
                partitioned,
                sizes.select("key"),
                range(num_blocks, num_blocks + num_overflow),
            )
        compressed = arrow_udf(_compress_texts, "binary")("text").alias("zipped")
        rows = partitioned.select("block", "doc_id", "draw", compressed, CARRIED)
        return cls(rows, num_blocks + num_overflow, total_bytes)

    def with_messages(
        self,
        messages: DataFrame,
        process_block: Callable[[DocumentBlock, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup the documents and `messages` by `block` and run `process_block` on each group."""
        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, block_messages: process_block(
                DocumentBlock(rows), block_messages
            ),
            schema,
        )

    def with_levels(
        self,
        extract_items: Callable[[DocumentBlock], np.ndarray],
        process_block: Callable[
            [DocumentBlock, Callable[[np.ndarray], np.ndarray]], pa.Table
        ],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit items extracted from all blocks, then run `process_block` on each block.

        The second argument to `process_block` is a function that maps items to their levels. It
        must be called with all of the block's items.
        """
        width = max(int(self.text_bytes * _COUNTERS_PER_BYTE), 1)
        tier = Tier.first(width)

        def build_sketch(rows):
            block = DocumentBlock(rows)
            return _build_sparse_sketch(block.number, extract_items(block), width, tier)

        def process_with_levels(block, merged):
            return process_block(
                block,
                lambda block_items: _estimate_levels(block_items, merged, width, tier),
            )

        sketches = self.rows.groupBy("block").applyInArrow(build_sketch, tier.schema)
        merged = tier.answers(sketches).withColumnRenamed("sender", "block")
        return self.with_messages(merged, process_with_levels, schema)


def _get_hot_key_sizes(keyed: DataFrame, block_bytes: int) -> DataFrame:
    """Return text `bytes` and `load` per hot key, grouping all other keys under a null key."""
    key_stats = keyed.groupBy("key").agg(
        F.count("*").alias("copies"), zeroifnull(F.sum(length("text"))).alias("bytes")
    )
    load = col("bytes") + col("copies") * _ROW_BYTES
    is_hot_key = (col("copies") > 1) & (load > block_bytes)
    return key_stats.groupBy(when(is_hot_key, col("key")).alias("key")).agg(
        F.sum("bytes").alias("bytes"), F.sum(when(is_hot_key, load)).alias("load")
    )


def _redistribute_hot_keys(
    partitioned: DataFrame, hot_keys: DataFrame, overflow_blocks: range
) -> DataFrame:
    """Spread all but one row of each hot key over `overflow_blocks`.

    The generated row IDs are materialized so that they stay consistent across retries.
    """
    hot_rows = partitioned.join(hot_keys, "key", "left_semi")
    numbered = stored(hot_rows.withColumn("copy", monotonically_increasing_id()))
    first_copies = (
        numbered.groupBy("key").agg(F.min("copy").alias("first")).select("first")
    )
    salted_block = overflow_blocks.start + pmod(
        xxhash64("copy"), lit(len(overflow_blocks))
    )
    redistributed = numbered.join(
        first_copies, col("copy") == col("first"), "left"
    ).withColumn("block", when(isnull("first"), salted_block).otherwise(col("block")))
    return partitioned.join(hot_keys, "key", "left_anti").unionByName(
        redistributed.select(*partitioned.columns)
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd, which halves their size. Shuffle compression saves little on prose."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [text and compress(text) for text in texts.to_pylist()], pa.binary()
    )


def _counter_indices(items: np.ndarray, width: int, row: int, tier: Tier) -> np.ndarray:
    """Return each item's counter index in one sketch row. Rows are aligned to shard boundaries."""
    row_offset = row * ((width >> tier.bits) + 1) << tier.bits
    return (mix64(items, seed=row) % width + row_offset).view(np.int64)


def _build_sparse_sketch(
    block_id: int, items: np.ndarray, width: int, tier: Tier
) -> pa.Table:
    def build_sparse_row(row: int) -> pa.Table:
        return tier.rows(
            block_id,
            *np.unique(_counter_indices(items, width, row, tier), return_counts=True)
        )

    return pa.concat_tables(map(build_sparse_row, range(_DEPTH)))


def _estimate_levels(
    items: np.ndarray, merged: pa.Table, width: int, tier: Tier
) -> np.ndarray:
    counter_levels = unpack_levels(merged)
    levels = np.empty((_DEPTH, len(items)), np.uint8)
    for row in range(_DEPTH):
        indices = _counter_indices(items, width, row, tier)
        order = np.argsort(indices)
        is_new_counter = is_run_start(indices[order])
        levels[row, order] = counter_levels[
            np.cumsum(is_new_counter, dtype=np.int32) - 1
        ]
        counter_levels = counter_levels[np.count_nonzero(is_new_counter) :]
    return levels.min(axis=0)
