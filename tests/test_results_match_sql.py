"""Compare registered queries with their reference SQL on sample, edge-case and empty extracts."""

import importlib

import pytest

from tests.ahead import precompute_cases
from tests.comparing import assert_same_table, run_sql
from tickledger.registry import QUERIES

# Approximations, numerical solvers, ML models and file counts are tested separately.
WITHOUT_SQL = {
    "account_segments",
    "approx_active_accounts",
    "approx_heavy_traders",
    "approx_ingest_lag",
    "approx_trade_value_quantiles",
    "bronze_append_history",
    "money_weighted_return",
    "next_day_direction",
    "unusual_trades",
    "volume_forecast",
}


def get_reference_sql(name: str) -> str:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(importlib.import_module(f"{package}.sql"), name.upper())


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def result(request, spark, spread, folders):
    def run_query(name, extract):
        return QUERIES[name](
            spread if extract == "awkward" else spark, folders[extract]
        ).toArrow()

    yield from precompute_cases(request, run_query)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_SQL))
@pytest.mark.parametrize("extract", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(result, folders, name, extract):
    expected = run_sql(get_reference_sql(name), folders[extract])
    assert_same_table(result(name=name, extract=extract), expected)


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
@pytest.mark.parametrize("extract", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    result, name, extract
):
    assert result(name=name, extract=extract).num_rows == 0
