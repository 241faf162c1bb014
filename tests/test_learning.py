"""Test the ML models against reference solvers, held-out data and injected anomalies."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from tests.comparing import assert_same_rows, collect_records, values
from tests.rows import at, epoch, snapshot, trade, make_df, write_extract
from tickledger.learning import forecasts, queries, segments
from tickledger.models.views import Models

DAYS = [date(2025, 2, 1) + timedelta(days=i) for i in range(70)]
FEATURE_COLUMNS = ", ".join(f"{name} double" for name in segments.FEATURES)


def make_daily_returns(spark, series):
    rows = [
        (str(i), *day) for i, returns in enumerate(series) for day in zip(DAYS, returns)
    ]
    return make_df(spark, "ticker string, price_date date, daily_return double", rows)


def make_daily_volumes(spark, series):
    rows = [
        (str(i), *day, 2)
        for i, volumes in enumerate(series)
        for day in zip(DAYS, volumes)
    ]
    schema = "ticker string, price_date date, day_volume bigint, snapshot_count bigint"
    return make_df(spark, schema, rows)


def generate_autocorrelated_series(seed):
    """Generate ten daily AR(1) series with a coefficient of 0.8."""
    series = np.random.default_rng(seed).normal(size=(10, len(DAYS)))
    for day in range(1, len(DAYS)):
        series[:, day] += 0.8 * series[:, day - 1]
    return series


def with_intercept(pdf, *feature_cols):
    return np.column_stack([np.ones(len(pdf)), pdf[list(feature_cols)]])


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_direction_model_matches_newtons_method_and_generalizes(spark):
    bars = make_daily_returns(spark, generate_autocorrelated_series(1) / 100)
    scored_df = forecasts.next_day_direction(bars)
    pdf = scored_df.toPandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    assert train.price_date.max() == forecasts.HOLD_OUT_FROM - timedelta(days=2)

    features = with_intercept(train, "daily_return", "previous_return")
    weights = np.zeros(3)
    for _ in range(25):
        ref_prob = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * ref_prob * (1 - ref_prob)) @ features
        weights += np.linalg.solve(
            hessian, features.T @ (train.went_up.to_numpy() - ref_prob)
        )
    assert (
        log_loss(train.up_probability, train.went_up)
        <= log_loss(ref_prob, train.went_up) + 1e-6
    )
    assert ((test.up_probability > 0.5) == test.went_up).mean() > 0.7

    is_test = col("price_date") >= lit(forecasts.HOLD_OUT_FROM)
    perturbed = bars.withColumn(
        "daily_return", when(is_test, -1.0).otherwise(bars.daily_return)
    )
    is_train = col("data_split") == "train"
    assert_same_rows(
        forecasts.next_day_direction(perturbed).where(is_train),
        scored_df.where(is_train),
    )


def test_direction_model_requires_both_classes_and_never_saturates(spark):
    one_class_df = forecasts.next_day_direction(
        make_daily_returns(spark, [[None, 0.1, 0.2, 0.3, 0.1]])
    )
    assert values(one_class_df, "up_probability") == [None, None]
    separable_df = forecasts.next_day_direction(
        make_daily_returns(spark, [[0.1, -0.1] * 24 + [9e9, 0]])
    )
    pdf = separable_df.toPandas()
    train = pdf[pdf.data_split == "train"]
    assert pdf.up_probability.between(0, 1, inclusive="neither").all()
    assert log_loss(train.up_probability, train.went_up) < 0.005


def test_volume_forecast_matches_least_squares_and_generalizes(spark):
    volumes = np.exp(10 + generate_autocorrelated_series(2)).astype(int).tolist()
    volumes[0][5:7] = [0, None]
    pdf = forecasts.forecast_next_day_volume(
        make_daily_volumes(spark, volumes)
    ).toPandas()
    train = pdf[pdf.data_split == "train"]
    test = pdf[pdf.data_split == "test"]
    assert len(pdf) == 10 * (len(DAYS) - 1) - 2

    feature_cols = ("log_volume", "recent_log_volume")
    weights, *_ = np.linalg.lstsq(
        with_intercept(train, *feature_cols), train.next_log_volume
    )
    assert np.allclose(pdf.forecast, with_intercept(pdf, *feature_cols) @ weights)
    assert (
        (test.forecast - test.next_log_volume) ** 2
    ).mean() < 0.6 * test.next_log_volume.var()


@pytest.mark.parametrize(
    "volumes", [[[8] * 9], [[2, 8], [4, 32], [8, 128]]], ids=["flat", "twins"]
)
def test_volume_forecast_handles_constant_or_collinear_features(spark, volumes):
    pdf = forecasts.forecast_next_day_volume(
        make_daily_volumes(spark, volumes)
    ).toPandas()
    assert np.allclose(pdf.forecast, pdf.next_log_volume, atol=1e-3)


def test_segmentation_assigns_nearest_centroid_and_is_deterministic(spark, sample_dir):
    segmented_df = queries.account_segments(spark, sample_dir)
    pdf = segmented_df.toPandas()
    points = pdf[list(segments.FEATURES)] / pdf[list(segments.FEATURES)].std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert_same_rows(queries.account_segments(spark, sample_dir), segmented_df)


def test_four_distinct_feature_vectors_yield_four_segments_despite_duplicates(spread):
    rows = [(0.0, 1.0, 0.0, 0.5)] * 500 + [
        (trades, 1.0, 0.0, 0.5) for trades in (0.01, 0.02, 9.0)
    ]
    segmented_df = segments.with_segments(make_df(spread, FEATURE_COLUMNS, rows))
    assert values(segmented_df, "segment") == [0] * 500 + [1, 2, 3]


@pytest.mark.parametrize("quoted", [("AAA", "BBB"), ()], ids=["quoted", "never quoted"])
def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path, quoted):
    rng = random.Random(3)
    account_profiles = {1: ("AAA", 10, 0), 2: ("BBB", 5000, 12)}
    trades = [
        trade(
            1000 * account_id + i,
            account_id=account_id,
            ticker=ticker,
            quantity=round(size * rng.uniform(0.8, 1.2)),
            price=f"{rng.uniform(4.99, 5.01):.4f}",
            traded_at=epoch(days=i, hours=hour),
        )
        for account_id, (ticker, size, hour) in account_profiles.items()
        for i in range(300)
    ]
    # Except for the price outlier, each anomalous value would be normal for the other account.
    anomalies = {
        "size": trade(1, quantity=5000),
        "price": trade(2, price="50"),
        "ticker": trade(3, ticker="BBB"),
        "timing": trade(4, traded_at=epoch(hours=12)),
    }
    extract_dir = write_extract(
        tmp_path,
        bronze_trades=[*trades, *anomalies.values()],
        bronze_market_prices=[
            snapshot("5", at(days=-1), ticker=symbol) for symbol in quoted
        ],
    )
    top_df = (
        queries.unusual_trades(spark, extract_dir)
        .orderBy(desc("unusual_score"))
        .limit(4)
    )
    assert values(top_df, "trade_id", "main_reason") == list(
        enumerate(anomalies, start=1)
    )


def test_anomaly_scores_are_finite_even_for_incomplete_trades(spread, awkward_dir):
    scored_rows = collect_records(queries.unusual_trades(spread, awkward_dir))
    trades_df = Models.of_extract(spread, awkward_dir).silver_trades
    assert sorted(row["trade_id"] for row in scored_rows) == values(
        trades_df, "trade_id"
    )
    assert all(0 <= row["unusual_score"] < float("inf") for row in scored_rows)
    assert all(row["needs_review"] for row in scored_rows if row["price"] is None)
