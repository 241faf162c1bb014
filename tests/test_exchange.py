"""Tests that reads stay consistent when swapping in rewritten files is interrupted at any step."""

from datetime import date
from itertools import count

import pytest
from pyspark.sql.types import DateType

from tickledger.sources.append_table import AppendTable
from tickledger.sources.exchange import Exchange
from tickledger.sources.files import Location
from tickledger.sources.rewriting import commit_verified_rewrites, rewrite_partitions
from tickledger.sources.schemas import BIGINT, struct_of

SCHEMA = struct_of(id=BIGINT, ingested_day=DateType())
DAYS = [date(2025, 3, day) for day in (3, 4, 5)]


@pytest.mark.parametrize("partition_by", [["ingested_day"], []])
def test_reads_are_consistent_after_each_file_move(
    spark, tmp_path, monkeypatch, partition_by
):
    table = AppendTable(spark, str(tmp_path / "rows"), SCHEMA, partition_by)
    rows = list(enumerate(DAYS * 3))
    for start in (0, 3, 6):
        table.append(spark.createDataFrame(rows[start : start + 3], SCHEMA), str(start))
    original_move = Location.move_to
    call_counter = count()

    def fail_every_other_move(source, target):
        if next(call_counter) % 2 == 0:
            raise OSError("stopped by the test")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", fail_every_other_move)
    with pytest.raises(OSError):
        rewrite_partitions(
            table, DAYS[:2] if partition_by else [None], lambda df: df.coalesce(1)
        )
    assert sorted(table.read().collect()) == rows
    for _ in range(3):
        with pytest.raises(OSError):
            commit_verified_rewrites(table)
        assert sorted(table.read().collect()) == rows

    commit_verified_rewrites(table)
    assert Exchange.unfinished(table.location) is None
    assert sorted(table.read().collect()) == rows
    assert len(table.read().inputFiles()) == (5 if partition_by else 1)
