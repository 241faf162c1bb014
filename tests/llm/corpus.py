"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"

SYLLABLES = {
    "aa": "ka lo mi na tu re si po wa he".split(),
    "bb": "sch ung keit ver ß ö ich ten zu ge".split(),
    "cc": "до ми на ку ре жи ло ст ва ян".split(),
}
# The operators' internal column names, plus two names that require escaping.
CONFLICTING_COLUMNS = (
    "carried block draw zipped id fingerprint content origin row_no place found member a.b Odd`Name"
).split()


def generate_words(seed: int, count: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def text(seed: int, count: int, lang: str = "aa") -> str:
    """Return the output of `generate_words` joined by spaces."""
    return " ".join(generate_words(seed, count, lang))


def split_words(content: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def table(spark: SparkSession, schema: str, rows: Sequence[tuple] = ()) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_clashes(rows: DataFrame, *results: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    return rows.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *results)}
    )


def preserves_conflicting_columns(records: Sequence[dict]) -> bool:
    """Return whether the `CONFLICTING_COLUMNS` values are unchanged in every record."""
    return all(row[name] == "extra" for row in records for name in CONFLICTING_COLUMNS)


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's (component id, link count) by checking every pair of row indices."""
    indices = [i for i, row_id in enumerate(ids) if row_id is not None]
    edges = [pair for pair in combinations(indices, 2) if is_linked(*pair)]
    roots = {row_id: row_id for row_id in ids}
    while any(roots[ids[a]] != roots[ids[b]] for a, b in edges):
        for a, b in edges:
            roots[ids[a]] = roots[ids[b]] = min(roots[ids[a]], roots[ids[b]])
    return [
        (roots[row_id], sum(i in edge for edge in edges))
        for i, row_id in enumerate(ids)
    ]


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a list of tuples."""
    return [tuple(row.values()) for row in rows.select(*columns).toArrow().to_pylist()]
