"""Helpers to diff, union and filter DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

MERGE_ACTION = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

# Number of buckets used to search an ID range for gaps, and the maximum number of gaps to exclude.
_RANGE_CELLS, _MAX_GAPS = 4096, 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def semi_join(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in `wanted`, using null-safe equality."""
    return df.join(
        _select_aliased_keys(wanted, keys), _null_safe_join_condition(keys), "left_semi"
    )


def anti_join(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in `excluded`, using null-safe equality."""
    return df.join(
        _select_aliased_keys(excluded, keys),
        _null_safe_join_condition(keys),
        "left_anti",
    )


def build_range_filter(df: DataFrame, col_names: Sequence[str]) -> Column:
    """Build a min/max range predicate on `col_names` that matches every row of `df`.

    Bounds are collected eagerly because file skipping only works with literals. String columns
    do not increase over time, so they are left unbounded. Timestamps are collected as epoch
    microseconds, since Python datetimes have a narrower range and depend on the local time zone.
    The widest gaps between bigint IDs are excluded, so one old ID among recent ones does not
    force a scan of everything in between.
    """
    dtypes = dict(df.dtypes)
    range_exprs = {
        name: unix_micros(name) if dtypes[name] == "timestamp" else col(name)
        for name in col_names
        if dtypes[name] != "string"
    }
    condition = lit(True)
    if range_exprs:
        min_max = df.agg(
            *(struct(F.min(expr), F.max(expr)) for expr in range_exprs.values())
        )
        for name, bounds in zip(range_exprs, min_max.first()):
            if dtypes[name] == "timestamp":
                bounds = [timestamp_micros(lit(bound)) for bound in bounds]
            column, gaps = col(name), []
            if dtypes[name] == "bigint" and bounds[0] != bounds[1]:
                gaps = _find_widest_gaps(df, name, *bounds)
            gap_filters = [
                (column <= lower) | (column >= upper) for lower, upper in gaps
            ]
            condition &= (
                reduce(and_, gap_filters, column.between(*bounds)) | column.isNull()
            )
    return condition


def _find_widest_gaps(
    df: DataFrame, col_name: str, least: int, greatest: int
) -> list[tuple[int, int]]:
    """Return the bounds of the widest gaps in a column's values. Collects one row per bucket."""
    bucket = shiftright(col_name, ((greatest - least) // _RANGE_CELLS).bit_length())
    buckets = sorted(
        df.dropna(subset=col_name)
        .groupBy(bucket)
        .agg(F.min(col_name), F.max(col_name))
        .collect()
    )
    gaps = [
        (lower, upper)
        for (_, _, lower), (_, upper, _) in pairwise(buckets)
        if upper - lower > 1
    ]
    return sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_GAPS]


def _select_aliased_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*(col(key).alias(f"_other_{key}") for key in keys))


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).eqNullSafe(col(f"_other_{key}")) for key in keys))


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either DataFrame, with its change type in `merge_action`.

    Keys must be unique within each input. Deleted rows carry their old values, and all other
    rows carry their new values. Key and value comparisons are null-safe.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            struct(*keys).alias("key"), struct(*after.columns).alias(alias)
        )

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old.eqNullSafe(new), KEPT)
        .otherwise(UPDATED)
    )
    joined = to_keyed_struct(before, "old").join(
        to_keyed_struct(after, "new"), "key", "full"
    )
    return joined.select(
        coalesce(new, old).alias("row"), action.alias(MERGE_ACTION)
    ).select("row.*", MERGE_ACTION)
