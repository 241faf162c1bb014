"""Next-day forecasts from a single model for all tickers, with a time-based train/test split."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    when,
)

from tickledger.models.gold import ticker_date_window, moving_average_window
from tickledger.workspace import materialize

HOLD_OUT_FROM = date(2025, 3, 17)
TRAIN, TEST = "train", "test"

# Floating-point sums depend on task completion order; rounding the weights hides that noise.
_WEIGHT_DIGITS = 8
# Clip the log-odds so that probabilities do not round to exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


def next_day_direction(
    true_bars: DataFrame, holdout_start: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability of a higher next-day close from each ticker's last two returns."""
    daily_return = col("daily_return")
    window = ticker_date_window()
    examples = materialize(
        true_bars.select(
            "ticker",
            "price_date",
            daily_return,
            lag(daily_return).over(window).alias("previous_return"),
            (lead(daily_return).over(window) > 0).alias("went_up"),
            _data_split(holdout_start),
        ).dropna()
    )
    feature_columns = ("daily_return", "previous_return")
    training_set = _build_training_set(examples, feature_columns, "went_up")
    probability = lit(None).cast("double")
    if training_set.select("label").distinct().count() == 2:
        log_odds = _linear_predictor(
            LogisticRegression().fit(training_set), feature_columns
        )
        limit = lit(_MAX_LOG_ODDS)
        probability = 1 / (1 + exp(-greatest(least(log_odds, limit), -limit)))
    return examples.withColumn("up_probability", probability)


def forecast_next_day_volume(
    daily_bars: DataFrame, holdout_start: date = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast next-day log volume per snapshot from its current value and moving average."""
    log_volume = log(col("day_volume") / col("snapshot_count"))
    traded_bars = daily_bars.where(col("day_volume") > 0)
    examples = materialize(
        traded_bars.select(
            "ticker",
            "price_date",
            log_volume.alias("log_volume"),
            avg(log_volume).over(moving_average_window()).alias("recent_log_volume"),
            lead(log_volume).over(ticker_date_window()).alias("next_log_volume"),
            _data_split(holdout_start),
        ).dropna()
    )
    feature_columns = ("log_volume", "recent_log_volume")
    training_set = _build_training_set(examples, feature_columns, "next_log_volume")
    forecast = lit(None).cast("double")
    if not training_set.isEmpty():
        # A small ridge penalty keeps the coefficients finite when the features are collinear.
        forecast = _linear_predictor(
            LinearRegression(solver="normal", regParam=1e-9).fit(training_set),
            feature_columns,
        )
    return examples.withColumn("forecast", forecast)


def _data_split(holdout_start: date) -> Column:
    """Assign rows to train or test by the date of their label (the next row) to avoid leakage."""
    is_train = lead("price_date").over(ticker_date_window()) < lit(holdout_start)
    return when(is_train, TRAIN).otherwise(TEST).alias("data_split")


def _build_training_set(
    examples: DataFrame, feature_columns: Sequence[str], label_column: str
) -> DataFrame:
    return examples.where(col("data_split") == TRAIN).select(
        array_to_vector(array(*feature_columns)).alias("features"),
        col(label_column).cast("double").alias("label"),
    )


def _linear_predictor(model: Model, feature_columns: Sequence[str]) -> Column:
    def round_weight(weight: float) -> float:
        return float(f"{weight:.{_WEIGHT_DIGITS}g}")

    weights = map(round_weight, model.coefficients.toArray())
    terms = (weight * col(name) for weight, name in zip(weights, feature_columns))
    return sum(terms, lit(round_weight(model.intercept)))
