"""Add expensive columns without evaluating them repeatedly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_parsed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each once per row even if downstream filters use it.

    Predicate pushdown inlines a projected expression into the filter, so after `withColumns`
    a string is parsed for every predicate and again for the result. A single-row generator
    blocks that pushdown. Predicate pushdown and column pruning still apply to the other
    columns.
    """
    parsed_struct = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(parsed_struct)))
