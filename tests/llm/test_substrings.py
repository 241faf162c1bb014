"""Tests for substring deduplication against a brute-force sliding-window scan."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_records
from tests.llm.corpus import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    table,
    text,
    collect_tuples,
    with_clashes,
    split_words,
)
from tickledger.llm.substrings import remove_repeated_passages


def brute_force_substring_dedup(rows, width):
    seen, results = set(), []
    for doc_id, content in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_words(content), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


@pytest.mark.parametrize("width", [2, 20])
def test_removes_only_repeat_occurrences_of_each_window(spread, width):
    passage = text(0, 55)
    rows = [(i, f"{text(i, 30)}\n{passage} {text(-i - 1000, i)}") for i in range(1, 40)]
    rows += [(100 + i, text(500, 25)) for i in range(30)]
    rows += [
        (-5, passage.upper()),
        (200, text(0, 19)),
        (201, text(0, 20)),
        (202, "la " * 70),
    ]
    rows += [
        (203, None),
        (204, ""),
        (205, " \n"),
        (None, passage),
        (206, text(77, 150_000)),
    ]
    rows += [(207, text(88, 40))] * 2
    actual = collect_tuples(
        remove_repeated_passages(
            table(spread, TEXT_SCHEMA, rows), width, block_bytes=60_000
        ),
        *("doc_id", "n_words", "n_removed", "text"),
    )
    normalised = [(*row[:3], " ".join(split_words(row[3]))) for row in actual]
    assert Counter(normalised) == Counter(brute_force_substring_dedup(rows, width))


def test_preserves_whitespace_and_passthrough_columns(spark):
    rows = [
        (1, " a b  c\n"),
        (2, "x\ty a\nb c  z\n"),
        (3, "q a b c\n"),
        (4, "a b c"),
        (5, None),
    ]
    docs_df = with_clashes(table(spark, TEXT_SCHEMA, rows), "n_words", "REMOVED")
    actual = collect_records(remove_repeated_passages(docs_df, 3).orderBy("doc_id"))
    assert [row["text"] for row in actual] == [" a b  c\n", "x\ty z\n", "q", "", None]
    assert actual[1]["removed"] == [{"start": 2, "length": 3}]
    assert [row["n_words"] for row in actual] == [3, 6, 4, 3, 0]
    assert preserves_conflicting_columns(actual)


def test_compares_invalid_utf8_bytewise(spark):
    # Synthetic test data with deliberately invalid UTF-8.
    df = table(
        spark,
        "doc_id long, text binary",
        [(1, b"\xff a"), (2, b"\xfe a"), (3, b"\xff a")],
    )
    deduped_df = remove_repeated_passages(
        df.withColumn("text", col("text").cast("string")), 2
    )
    assert sorted(collect_tuples(deduped_df, "doc_id", "n_removed")) == [
        (1, 0),
        (2, 0),
        (3, 2),
    ]


def test_all_three_passes_reuse_one_text_shuffle(spark, sample_dir):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, TEXT_SCHEMA)).count() == 0
