"""Segments of accounts by how often, how large, how widely and on which side they trade."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)

from tickledger.models.silver import BUY
from tickledger.workspace import checkpoint, materialize

NUM_SEGMENTS = 4
FEATURES = ("log_trades", "log_quantity", "log_tickers", "buy_share")

_SEEDS = range(1, 11)
_POINTS_PER_TASK = 100_000


def build_trading_features(valid_trades: DataFrame) -> DataFrame:
    """The four features of every account that has traded."""
    return valid_trades.groupBy("account_id").agg(
        log(F.count("*")).alias("log_trades"),
        log(avg("quantity")).alias("log_quantity"),
        log(count_distinct("ticker")).alias("log_tickers"),
        (count_if(col("trade_type") == BUY) / F.count("*")).alias("buy_share"),
    )


def with_segments(features: DataFrame, count: int = NUM_SEGMENTS) -> DataFrame:
    """Add each account's k-means segment, numbered from the least to the most active.

    Features count in units of their standard deviation. Accounts with equal features are
    one weighted point. The points are laid out by their values and their number alone, so a
    rerun starts from the same centres on any cluster.
    """
    features = materialize(features)
    scaled = _scale_features(features)
    if not scaled:
        return features.withColumn("segment", lit(0).cast("bigint"))
    weighted = features.groupBy(array(*scaled).alias("point")).count()
    tasks = math.ceil(features.count() / _POINTS_PER_TASK)
    points = checkpoint(
        weighted.repartition(tasks, "point").sortWithinPartitions("point")
    )
    distances = array(
        *(_squared_distance(scaled, centre) for centre in _fit_centroids(points, count))
    )
    return features.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )


def _fit_centroids(points: DataFrame, count: int) -> list[list[float]]:
    """K-means can leave a centre without points; it is then started again from the next seed."""
    vectors = points.withColumn("features", array_to_vector("point"))
    learner = KMeans(k=count, weightCol="count", initSteps=4, maxIter=100, tol=1e-3)
    fillable = min(count, points.count())
    for seed in _SEEDS:
        model = learner.setSeed(seed).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == fillable:
            return sorted(centre.tolist() for centre in model.clusterCenters())
    raise RuntimeError(f"No seed filled all {fillable} segments")


def _squared_distance(point: list[Column], centre: list[float]) -> Column:
    return sum(
        (value - middle) * (value - middle) for value, middle in zip(point, centre)
    )


def _scale_features(features: DataFrame) -> list[Column]:
    """The features that vary at all, each divided by its standard deviation."""
    spreads = features.agg(
        *(
            when(F.min(name) < F.max(name), stddev_pop(name).cast("float"))
            for name in FEATURES
        )
    ).first()
    return [col(name) / spread for name, spread in zip(FEATURES, spreads) if spread]
