"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    forall,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickledger.operators.top_rows import top_per_key
from tickledger.session import default_settings
from tickledger.sources.files import get_filesystem_and_path
from tickledger.workspace import new_temp_path

# Struct column that passes the caller's columns through an operator without name collisions.
CARRIED = "carried"

# Upstream shuffle files are no longer needed once a table has been written.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def carried() -> Column:
    """Pack all columns into a single pass-through struct."""
    return struct("*").alias(CARRIED)


def restore_carried_columns(
    rows: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Unpack the `carried` struct and append `results`, replacing columns with the same name."""
    names = rows.schema[CARRIED].dataType.names
    columns = {name.lower(): col(CARRIED)[name].alias(name) for name in names}
    columns |= {name: result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def text_bytes() -> Column:
    """Cast the `text` column to UTF-8 bytes so that tasks can handle malformed text."""
    return col("text").cast("string").cast("binary")


def is_finite_vector(vector: Column) -> Column:
    """Check that an array of doubles is non-null and has no null, NaN or infinite elements."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & all_finite


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and clean up their shuffle files."""
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "corpus")
    with default_settings(spark, _DROP_SHUFFLE_FILES):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of `stored` that writes to a new temporary directory, deleted on exit."""
    temp_dir = new_temp_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: stored(rows, f"{temp_dir}/{next(table_ids)}")
    finally:
        file_system, temp_path = get_filesystem_and_path(spark, temp_dir)
        file_system.delete(temp_path, True)


def sample_training_rows(
    rows: DataFrame, size: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample at most `size` distinct rows per stratum, with a 1-based rank in `place`.

    Selects the rows with the smallest hashes, so the sample is independent of partitioning.
    A pre-filter on the hash reduces each stratum to about twice `size` before rows are shuffled.
    """
    unit_hash = shiftrightunsigned(xxhash64(*rows.columns), 1) / float(2**63)
    hashed = rows.select(
        carried(), unit_hash.alias("draw"), xxhash64(lit(0), *strata).alias("stratum")
    )
    fraction = (2 * size + 100) / approx_count_distinct("draw")
    fractions = stored(hashed.groupBy("stratum").agg(fraction.alias("reach")))
    candidates = hashed.join(fractions, "stratum").where(col("draw") <= col("reach"))
    sample = top_per_key(
        candidates.dropDuplicates(["stratum", "draw"]), ["stratum"], ["draw"], size
    )
    return restore_carried_columns(sample, {"place": col("place")})
