"""Tests for word splitting, hashing, the count-min sketch and training data sampling."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import TEXT_SCHEMA, table, text, collect_tuples
from tickledger.llm import count_min
from tickledger.llm.counters import Tier
from tickledger.llm.frames import scratch_tables, sample_training_rows
from tickledger.llm.words import (
    WordIndex,
    truncate_to_words,
    normalise_whitespace,
    window_hashes,
    word_count,
)
from tickledger.sources.files import Location

PARTS = st.sampled_from(
    [b"a", b"\0", b"\xff", b"abcdefgh", b" ", b"\n", b"\x0b", b"\x1c"]
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(PARTS, max_size=30).map(b"".join), max_size=6), st.integers(1, 5)
)
def test_window_hashes_match_iff_words_match(texts, width):
    word_index = WordIndex(texts)
    words_by_text = [content.split() for content in texts]
    assert word_index.counts.tolist() == list(map(len, words_by_text))
    windows = [
        tuple(words[i : i + width])
        for words in words_by_text
        for i in range(len(words) - width + 1)
    ]
    hashes = window_hashes(word_index.hashes(), width)[
        word_index.window_starts(width)
    ].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_splits_words_on_ascii_whitespace_only(spark):
    df = table(spark, TEXT_SCHEMA, [(1, " a\u00a0b\t\tc\x0bd \n"), (2, None), (3, " ")])
    text_col = col("text")
    actual = collect_tuples(
        df,
        word_count(text_col),
        truncate_to_words(text_col, lit(2)),
        normalise_whitespace(text_col),
    )
    assert set(actual) == {
        (3, " a\u00a0b\t\tc", "a\u00a0b c d"),
        (0, None, ""),
        (0, "", ""),
    }


def test_merged_sketch_never_underestimates_and_rarely_overestimates(spread):
    def hash_bigrams(block):
        word_index = WordIndex(block.texts)
        return window_hashes(word_index.hashes(), 2)[word_index.window_starts(2)]

    def build_level_table(block, estimate_levels):
        hashes = hash_bigrams(block)
        return pa.table(
            {
                "item": hashes.view(np.int64),
                "level": estimate_levels(hashes).astype(np.int64),
            }
        )

    df = table(spread, TEXT_SCHEMA, [(i, text(i % 40, 200)) for i in range(50)])
    blocks = count_min.Blocks.of(df, block_bytes=3000)
    actual = collect_tuples(
        blocks.with_levels(hash_bigrams, build_level_table, "item long, level long"),
        "item",
        "level",
    )
    counts = Counter(item for item, _ in actual)
    assert blocks.count > 15 and len(actual) == 50 * 199
    assert all(2**level >= counts[item] for item, level in actual)
    assert np.mean([level > 0 for item, level in actual if counts[item] == 1]) < 0.03


def test_multi_slab_sketch_routes_merged_counters_to_each_block():
    width = 2**27
    items_by_block = [
        np.arange(40, dtype=np.uint64),
        np.array([3, 3, 7, 99], np.uint64),
    ]
    tier = Tier.first(width)
    sketches = pa.concat_tables(
        count_min._build_sparse_sketch(block_id, items, width, tier)
        for block_id, items in enumerate(items_by_block)
    )
    slab_ids = sketches["slab"].to_numpy()
    merged = pa.concat_tables(
        tier._summed(sketches.filter(slab_ids == slab_id)) for slab_id in set(slab_ids)
    )
    second_block_counters = merged.filter(merged["sender"].to_numpy() == 1)
    assert len(set(slab_ids)) > 10
    assert count_min._estimate_levels(
        items_by_block[1], second_block_counters, width, tier
    ).tolist() == [2, 2, 1, 0]


def test_training_sample_is_capped_per_stratum_and_ignores_duplicates_and_partitioning(
    spark,
):
    df = spark.range(9000).selectExpr("least(id, 3000) AS value", "id < 5 AS rare")
    samples = [
        sorted(
            collect_tuples(
                sample_training_rows(df.repartition(num_partitions), 50, ["rare"]),
                "rare",
                "value",
            )
        )
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert Counter(rare for rare, _ in set(samples[0])) == {True: 5, False: 50}


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        file = Location(spark, store(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()
