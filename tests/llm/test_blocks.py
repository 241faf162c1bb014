"""Test that heavily duplicated rows are distributed across blocks without affecting results."""

from collections import Counter

from pyspark.sql.functions import count

from tests.llm.corpus import TEXT_SCHEMA, table, text, collect_tuples, with_clashes
from tickledger.llm.count_min import Blocks
from tickledger.llm.jaccard import jaccard_components
from tickledger.llm.substrings import remove_repeated_passages

REPEATED_TEXT = text(0, 60)
ROWS = [
    *[(7, REPEATED_TEXT)] * 300,
    *[(None, None)] * 500,
    *[(7, f"{REPEATED_TEXT} {text(i, 2)}") for i in range(4)],
    *[(i, text(i, 60)) for i in range(10, 40)],
]
SMALL_BLOCK_BYTES = 10_000


def test_duplicate_rows_do_not_skew_blocks(spread):
    blocks = Blocks.of(
        with_clashes(table(spread, TEXT_SCHEMA, ROWS), "key", "copy"), SMALL_BLOCK_BYTES
    )
    counts_df = blocks.rows.groupBy("block").agg(count("*").alias("rows"))
    block_sizes = dict(collect_tuples(counts_df, "block", "rows"))
    assert sum(block_sizes.values()) == len(ROWS)
    assert max(block_sizes.values()) < 100 and max(block_sizes) < blocks.count


def test_substring_dedup_is_independent_of_block_size(spark):
    def deduplicate(**options):
        deduped_df = remove_repeated_passages(
            table(spark, TEXT_SCHEMA, ROWS), **options
        )
        return Counter(collect_tuples(deduped_df, "doc_id", "text", "n_removed"))

    actual = deduplicate(block_bytes=SMALL_BLOCK_BYTES)
    assert actual == deduplicate()
    assert actual[7, "", 60] >= 299 and actual[None, None, 0] == 500


def test_links_duplicates_across_blocks(spark):
    components_df = jaccard_components(
        table(spark, TEXT_SCHEMA, ROWS), block_bytes=SMALL_BLOCK_BYTES
    )
    actual = Counter(collect_tuples(components_df, "component_id", "n_links"))
    assert actual == {(7, 303): 304, (None, 0): 500} | {
        (i, 0): 1 for i in range(10, 40)
    }
