"""Tests for the CLI jobs, chained as a scheduler would run them."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import values
from tests.rows import (
    account,
    envelope,
    position,
    quote_bar,
    to_message,
    snapshot,
    trade,
    write_extract,
)
from tickledger.cli.arguments import build_parser
from tickledger.models.warehouse import Warehouse
from tickledger.streaming.valuation import PortfolioValue


@pytest.fixture
def passes(spark):
    """Return a function that runs a CLI command in the test SparkSession and reports success."""

    def run(*argv):
        args = build_parser().parse_args(map(str, argv))
        return args.command(spark, args)

    return run


@pytest.fixture
def extract(tmp_path):
    return write_extract(
        tmp_path / "extract",
        bronze_trades=[trade(1)],
        bronze_positions=[position(1)],
        bronze_accounts=[account(1)],
        bronze_market_prices=[snapshot("6")],
        topic_messages=[to_message(trade(2))],
        change_envelopes=[envelope("c", trade(3))],
        quote_frames=[quote_bar(1, 1)],
        watchlist=[{"ticker": "AAA"}],
    )


def test_pipeline_builds_registered_gold_tables_from_history_and_envelopes(
    spark, passes, extract, tmp_path, capsys
):
    bronze_args = ("--bronze", tmp_path / "bronze")
    flat_dir = tmp_path / "flat"
    models_dir = tmp_path / "models"
    (tmp_path / "bronze").mkdir()
    assert not passes("check", *bronze_args)
    assert passes("set-up", "--extract", extract, *bronze_args)
    assert passes("unwrap", "--extract", extract, "--output", flat_dir)
    assert passes("ingest", "--extract", extract, *bronze_args)
    assert passes(
        "ingest",
        "--extract",
        flat_dir,
        *bronze_args,
        "--progress",
        tmp_path / "flat progress",
    )
    assert passes(
        "repair", *bronze_args, "--repairs", f"{extract}/message_repairs.parquet"
    )
    assert passes("purge", *bronze_args)
    assert passes("compact", *bronze_args, "--before", "9999-01-01")
    assert passes("validate", *bronze_args)
    assert passes("appends", *bronze_args)
    assert passes(
        "quarantine", *bronze_args, "--output", tmp_path / "quarantine", "--strict"
    )

    refresh_args = (
        *bronze_args,
        "--watchlist",
        f"{extract}/watchlist.parquet",
        "--output",
        models_dir,
    )
    assert passes("refresh", *refresh_args)
    assert passes("run", *refresh_args, "--register")
    performance_df = spark.table("gold.gold_account_performance")
    assert values(performance_df, "lifetime_trades", "portfolio_return_pct") == [
        (3, 20)
    ]

    capsys.readouterr()
    assert passes("superseded", "--output", models_dir)
    assert len(capsys.readouterr().out.splitlines()) == 8


def test_catch_up_ingest_compact_and_refresh_share_one_directory(
    spark, passes, extract, tmp_path
):
    lake_dir = tmp_path / "lake"
    increment_dir = write_extract(
        tmp_path / "more", topic_messages=[to_message(snapshot("7"))]
    )
    bronze_args = ("--bronze", lake_dir / "bronze")
    watchlist_path = f"{extract}/watchlist.parquet"
    assert passes("catch-up", "--extract", extract, "--output", lake_dir)
    assert passes(
        "ingest",
        "--extract",
        increment_dir,
        *bronze_args,
        "--record",
        "--progress",
        tmp_path / "own",
    )
    assert passes("compact", *bronze_args, "--before", "9999-01-01")
    assert passes(
        "refresh", *bronze_args, "--watchlist", watchlist_path, "--output", lake_dir
    )
    assert values(
        Warehouse(spark, lake_dir).table("silver_market_prices").read(), "close_price"
    ) == [6, 7]


def test_missing_bronze_directory_fails_before_writing_models(
    passes, extract, tmp_path
):
    path_args = ("--bronze", tmp_path / "mistyped", "--output", tmp_path / "models")
    with pytest.raises(FileNotFoundError, match="no bronze layer"):
        passes("refresh", *path_args, "--watchlist", f"{extract}/watchlist.parquet")
    assert not (tmp_path / "models").exists()


def test_strict_quarantine_fails_the_job(passes, awkward_dir, tmp_path):
    assert not passes(
        "quarantine", "--extract", awkward_dir, "--output", tmp_path, "--strict"
    )


def test_publish_is_idempotent(spark, passes, extract, tmp_path):
    for _ in range(2):
        assert passes("publish", "--extract", extract, "--output", tmp_path / "out")
    assert values(spark.read.parquet(f"{tmp_path}/out/price_events"), "msg_key") == [
        "AAA",
        "BBB",
    ]


def test_stream_writes_table_to_output_directory(spark, passes, extract, tmp_path):
    assert passes(
        "stream", "account-values", "--extract", extract, "--output", tmp_path / "out"
    )
    assert passes("fold", "account-values", "--output", tmp_path / "out")
    result_df = PortfolioValue(spark, tmp_path / "out", accounts=None).result()
    assert values(result_df, "total_market_value") == [60]


def test_merge_writes_table_to_output_directory(spark, passes, extract, tmp_path):
    assert passes("merge", "trades", "--extract", extract, "--output", tmp_path / "out")
    table = Warehouse(spark, tmp_path / "out").table("silver_trades")
    assert values(table.read(), "trade_id") == [1, 2]


def test_query_writes_result_to_parquet(passes, extract, tmp_path):
    assert passes(
        "query", "latest_prices", "--extract", extract, "--output", tmp_path / "out"
    )
    assert pq.read_table(tmp_path / "out")["current_price"].to_pylist() == [6]


def test_only_point_in_time_queries_accept_as_of(passes, extract, capsys):
    query_args = ("--extract", extract, "--as-of", "2025-03-03T15:02")
    assert passes("query", "bronze_freshness", *query_args)
    assert capsys.readouterr().out.count("120.0") == 4
    with pytest.raises(SystemExit, match="does not take --as-of"):
        passes("query", "latest_prices", *query_args)


def test_failed_check_exits_with_1_and_cleans_up_intermediate_tables(
    empty_dir, tmp_path
):
    session_args = [
        "--master",
        "local[2]",
        "--conf",
        f"spark.checkpoint.dir={tmp_path}",
    ]
    process = subprocess.run(
        [
            sys.executable,
            "-m",
            "tickledger",
            *session_args,
            "check",
            "--extract",
            empty_dir,
        ],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1 and "No rows in bronze_accounts" in process.stderr
    assert "bronze_trades" in process.stdout
    assert not list(tmp_path.rglob("*.parquet"))
