"""Tests for source mixing: hand-computed targets and exact word budgets."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import collect_records
from tests.llm.corpus import (
    preserves_conflicting_columns,
    table,
    text,
    collect_tuples,
    with_clashes,
    split_words,
)
from tickledger.llm.mixing import (
    allocate_by_weight,
    assign_cyclic_weights,
    expand_allocations,
)
from tickledger.llm.words import word_count

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_null_last(spread):
    sources_df = table(
        spread,
        "source string",
        [(name,) for name in ["b", None, "😀", "B", "\uffee", "b"]],
    )
    weights = dict(
        collect_tuples(assign_cyclic_weights(sources_df, (5, 2, 1)), "source", "weight")
    )
    assert weights == {"B": 5, "b": 2, "\uffee": 1, "😀": 5, None: 2}


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, spread):
    # Source a gets 500 of 1,000 words, capped at 30. That raises b from 200 to 388, capped at 210.
    rows = [
        (1, "a", 10),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 30),
        (5, "b", 40),
        (6, "e", 20),
    ]
    rows += [(100 + i, "c", 7) for i in range(100)] + [(None, None, 25)] * 8
    weights = [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 2.0), ("unused", 9.0)]

    def collect_allocations(session, input_rows):
        docs_df = with_clashes(
            table(session, DOC_SIZE_SCHEMA, input_rows), "taken", "target"
        )
        return collect_records(
            allocate_by_weight(docs_df, table(session, WEIGHT_SCHEMA, weights))
        )

    actual = collect_allocations(spread, rows)
    targets = {"a": 30, "b": 210, "c": 760 / 3, None: 1520 / 3, "e": 0}
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    taken_by_source = {
        name: Counter(r["taken"] for r in actual if r["source"] == name)
        for name in targets
    }
    assert taken_by_source == {
        "a": {30: 1, 0: 2},
        "b": {90: 1, 120: 1},
        "c": {7: 36, 1: 1, 0: 63},
        None: {75: 4, 57: 1, 50: 3},
        "e": {0: 1},
    }
    assert preserves_conflicting_columns(actual)
    assert Counter(map(str, actual)) == Counter(
        map(str, collect_allocations(spark, rows[::-1]))
    )


def test_duplicate_rows_at_budget_cutoff_span_multiple_partitions(spread):
    df = table(spread, DOC_SIZE_SCHEMA, [(None, "a", 10)] * 3000)
    allocated_df = allocate_by_weight(
        df, table(spread, WEIGHT_SCHEMA, [("a", 1.0)]), share=0.5001
    )
    actual = collect_tuples(
        allocated_df.withColumn("task", spark_partition_id()), "taken", "task"
    )
    assert Counter(taken for taken, _ in actual) == {10: 1500, 3: 1, 0: 1499}
    assert max(Counter(partition_id for _, partition_id in actual).values()) <= 2000


def test_budget_above_all_caps_allocates_max_epochs(spark):
    df = table(spark, DOC_SIZE_SCHEMA, [(1, "a", 4), (2, "b", 6), (3, "c", 0)])
    allocated_df = allocate_by_weight(
        df, assign_cyclic_weights(df, (1,)), share=9, max_epochs=2
    )
    assert sorted(collect_tuples(allocated_df, "doc_id", "taken")) == [
        (1, 8),
        (2, 12),
        (3, 0),
    ]


def test_mix_contains_exactly_the_allocated_words(spark):
    rows = [
        (1, "a", "one\ttwo  three four "),
        (2, "a", None),
        (3, "a", ""),
        (4, "b", text(0, 99_996)),
    ]
    docs_df = table(spark, "doc_id long, source string, text string", rows)
    sized_df = docs_df.withColumn("size", word_count(col("text")))
    weights_df = table(spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", 9999.0)])
    mixed_df = expand_allocations(allocate_by_weight(sized_df, weights_df))
    *short_rows, long_row = sorted(collect_tuples(mixed_df, "doc_id", "epoch", "text"))
    assert short_rows == [(1, 0, rows[0][2]), (1, 1, rows[0][2]), (1, 2, "one\ttwo")]
    assert split_words(long_row[2]) == split_words(rows[3][2])[:99_990]


def test_empty_input_returns_no_rows(spark):
    df = table(spark, DOC_SIZE_SCHEMA)
    assert allocate_by_weight(df, assign_cyclic_weights(df, (5, 2, 1))).count() == 0
