"""Test the skew-handling operators against plain window functions and brute-force results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    greatest,
    lead,
    lit,
    spark_partition_id,
    when,
)

from tests.comparing import assert_same_rows, values
from tests.rows import make_df
from tickledger.operators.as_of import join_as_of
from tickledger.operators.changes import diff_by_key, build_range_filter
from tickledger.operators.components import with_connected_components
from tickledger.operators.history import SLICE, PartitionedHistory
from tickledger.operators.ranking import with_descending_rank
from tickledger.operators.series import (
    SERIES,
    join_and_explode_series,
    collect_series_per_key,
)

COLUMNS = "key string, time bigint, value bigint"


@pytest.fixture(scope="module")
def skewed(spread):
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["a", "z", "", None]
    rows = [(rng.choice(keys), time, rng.randint(-50, 50)) for time in range(400)]
    return make_df(spread, COLUMNS, rng.sample(rows, len(rows)))


def assert_history_equals_window(df):
    value = col("value")
    key_window = Window.partitionBy("key").orderBy("time")
    history = (
        PartitionedHistory.of(df, ["key"], ["time"])
        .running_sum("total", value)
        .running_max("peak", value)
        .previous("before", value)
        .following("after", value)
        .moving_sum("recent", value, 7)
    )
    expected = {
        "total": F.sum(value).over(key_window),
        "peak": F.max(value).over(key_window),
        "before": F.lag(value).over(key_window),
        "after": lead(value).over(key_window),
        "recent": F.sum(value).over(key_window.rowsBetween(-6, 0)),
    }
    columns = ("time", *expected)
    assert values(history.rows, *columns) == values(df.withColumns(expected), *columns)


def test_partitioned_history_matches_per_key_window(skewed):
    assert_history_equals_window(skewed)


def test_window_frame_can_span_multiple_slices(spread):
    rows = [("hot", time, time * time) for time in range(9)]
    assert_history_equals_window(make_df(spread, COLUMNS, rows))


def test_lag_handles_slices_emptied_by_filter(skewed):
    condition = ~col("time").between(20, 380)
    history = (
        PartitionedHistory.of(skewed, ["key"], ["time"])
        .where(condition)
        .previous("before", col("time"))
    )
    lag = F.lag("time").over(Window.partitionBy("key").orderBy("time"))
    assert_same_rows(
        history.rows.drop(SLICE), skewed.where(condition).withColumn("before", lag)
    )


def test_duplicate_rows_are_distributed_across_partitions(spread):
    duplicates_df = spread.range(800, numPartitions=8).select(
        lit("hot").alias("key"), lit(1)
    )
    history = PartitionedHistory.of(
        duplicates_df.toDF("key", "time"), ["key"], ["time"]
    )
    numbered_df = history.running_sum("number", lit(1)).rows
    assert values(numbered_df, "number") == list(range(1, 801))
    assert (
        max(values(numbered_df.groupBy(spark_partition_id()).count(), "count")) <= 300
    )


def test_distributed_rank_matches_window_rank_with_ties_and_nulls(skewed):
    df = skewed.withColumn("value", when(col("value") < 40, greatest("value", lit(0))))
    rank = F.rank().over(Window.orderBy(desc_nulls_last("value"))).cast("bigint")
    assert_same_rows(
        with_descending_rank(df, "value", "rank"), df.withColumn("rank", rank)
    )


def test_as_of_join_returns_latest_reading_at_or_before_event(spread):
    rng = random.Random(2)
    events = [(rng.choice("hhhhab"), rng.randrange(60), i) for i in range(200)]
    readings = [(rng.choice("hhhac"), rng.randrange(10, 30), i) for i in range(60)]
    joined_df = join_as_of(
        make_df(spread, COLUMNS, [*events, ("h", None, 200)]),
        make_df(spread, "key string, read_at bigint, reading bigint", readings),
        "key",
        "time",
        ["read_at", "reading"],
        "known",
    )

    def get_latest_reading(key, time):
        candidates = [
            (ts, i) for row_key, ts, i in readings if row_key == key and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    expected = [(i, get_latest_reading(key, time)) for key, time, i in events]
    assert values(joined_df, "value", "known.reading") == [*expected, (200, None)]


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(10, 60)),
        (7, 7),
        (10, 99),
    ]
    expected = {
        7: (7, 1),
        8: (8, 1),
        **dict.fromkeys([*range(10, 60), 99], (10, 51)),
        **dict.fromkeys(chain, (100, 40)),
    }
    nodes_df = make_df(spark, "node bigint", [(node,) for node in expected])
    result_df = with_connected_components(
        nodes_df, make_df(spark, "a bigint, b bigint", edges), "group"
    )
    actual = values(result_df, "node", "group", "group_size")
    assert actual == sorted((node, *component) for node, component in expected.items())


def test_diff_by_key_is_null_safe(spark):
    def make_table(*rows):
        return make_df(spark, "key string, value bigint", rows)

    before_df = make_table((None, None), ("gone", 1), ("nulled", 2))
    after_df = make_table((None, None), ("new", 3), ("nulled", None))
    assert values(
        diff_by_key(before_df, after_df, ["key"]), "key", "value", "merge_action"
    ) == [
        (None, None, "kept"),
        ("gone", 1, "deleted"),
        ("new", 3, "inserted"),
        ("nulled", None, "updated"),
    ]


def test_range_filter_excludes_gap_between_distant_ids(spark):
    keys_df = spark.createDataFrame([(7,), (None,), (90_000,), (90_001,)], "id bigint")
    target_df = spark.range(100_000).union(keys_df.where("id IS NULL"))
    matched_rows = target_df.where(build_range_filter(keys_df, ["id"])).collect()
    assert {row.id for row in matched_rows} == {7, None, 90_000, 90_001}


@pytest.mark.parametrize(
    "ids",
    [[], [None], [5], [-(2**63), -1, 0, 2**63 - 1], [i**3 for i in range(-3000, 3000)]],
)
def test_range_filter_matches_all_source_keys(spark, ids):
    keys_df = spark.createDataFrame([(key,) for key in ids], "id bigint")
    assert keys_df.where(build_range_filter(keys_df, ["id"])).count() == len(ids)


def test_join_and_explode_series_emits_selected_entries_per_row(spread):
    closes = [("a", 2, 20), ("a", 1, 10), ("a", 3, None), ("b", 1, 5), (None, 1, 0)]
    closes_df = spread.createDataFrame(closes, "key string, day int, close int")
    holdings = [(1, "a", 2), (2, "a", 9), (2, "b", 0), (3, "c", 1), (4, None, 1)]
    df = spread.createDataFrame(holdings, "owner int, key string, days int")
    first_days = F.slice(SERIES, 1, col("days"))
    exploded_df = join_and_explode_series(
        df, collect_series_per_key(closes_df, "key"), "owner", first_days
    )
    assert sorted(
        map(tuple, exploded_df.select("owner", "day", "close").collect())
    ) == [(1, 1, 10), (1, 2, 20), (2, 1, 10), (2, 2, 20), (2, 3, None)]
