"""Timeliness checks: CDC capture lag and price feed outages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_millis,
    when,
)

from tickledger.functions.utc import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_index,
    period_start,
    seconds_between,
)
from tickledger.ingest import envelopes
from tickledger.ingest.messages import is_usable
from tickledger.models import silver
from tickledger.operators.history import PartitionedHistory
from tickledger.sources.schemas import SNAPSHOT
from tickledger.workspace import materialize

LATE_CAPTURE_MS = 60_000
# Two fetch intervals.
MAX_FETCH_GAP = timedelta(seconds=120)


def compute_capture_lag(change_envelopes: DataFrame) -> DataFrame:
    """Compute commit-to-capture lag statistics per topic and commit hour.

    Snapshot records are excluded. Percentiles are exact: they come from a lag histogram whose
    running sum is computed in slices, so a high-volume hour is not sorted in a single task.
    """
    group_keys = ["topic", "commit_hour"]
    lag = col("lag")
    changes = envelopes.parse_envelopes(change_envelopes).where(
        is_usable() & (col("op") != SNAPSHOT)
    )
    histogram = materialize(
        changes.groupBy(
            "topic",
            period_start("committed_at", HOUR).alias("commit_hour"),
            (unix_millis("captured_at") - unix_millis("committed_at")).alias("lag"),
        ).agg(count("*").alias("changes"), F.max("committed_at").alias("committed_at"))
    ).withColumn("timed", when(lag.isNotNull(), col("changes")).otherwise(0))

    totals = histogram.groupBy(struct(*group_keys).alias("hour")).agg(
        F.sum("timed").alias("total")
    )
    cumulative = (
        PartitionedHistory.of(histogram, group_keys, ["lag"])
        .running_sum("reached", col("timed"))
        .rows
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("reached") >= percent * col("total")
        return F.min(when(reaches_percentile, lag)).alias(f"p{percent}_lag_ms")

    return (
        cumulative.join(materialize(totals), struct(*group_keys) == col("hour"))
        .groupBy(*group_keys)
        .agg(
            F.sum("changes").alias("change_count"),
            F.sum("timed").alias("timed_count"),
            F.sum(when(lag > LATE_CAPTURE_MS, col("changes")).otherwise(0)).alias(
                "late_count"
            ),
            F.max("committed_at").alias("last_committed_at"),
            percentile(50),
            percentile(99),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def find_feed_outages(
    bronze_prices: DataFrame,
    calendar: DataFrame,
    as_of: datetime | None = None,
    max_gap: timedelta = MAX_FETCH_GAP,
) -> DataFrame:
    """Find gaps longer than `max_gap` within a market session in which no ticker was fetched.

    Sessions are monitored from the earliest fetch until `as_of` (default: latest ingest time).
    Fetches are grouped into time buckets of length `max_gap`. An outage cannot fit inside a
    bucket, so only the first and last fetch of each bucket are kept.
    """
    fetch_buckets = silver.market_prices(bronze_prices).groupBy(
        period_index("fetched_at", DAY).alias("day"),
        period_index("fetched_at", max_gap).alias("period"),
    )
    bucket_bounds = materialize(
        fetch_buckets.agg(
            F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
        )
    )
    first_fetch = bucket_bounds.agg(F.min("first")).scalar()
    cutoff = lit(as_of) if as_of else bronze_prices.agg(F.max("_ingested_at")).scalar()
    sessions = (
        calendar.where((col("opens_at") < col("closes_at")) & first_fetch.isNotNull())
        .withColumns(
            {
                "since": greatest("opens_at", first_fetch),
                "until": least("closes_at", cutoff),
            }
        )
        .where(col("since") < col("until"))
    )

    days = explode(sequence(period_index("since", DAY), period_index("until", DAY)))
    overlaps = (col("last") >= col("since")) & (col("first") <= col("until"))
    session_buckets = (
        sessions.withColumn("day", days).join(bucket_bounds, "day").where(overlaps)
    )
    session_ends = sessions.withColumns({"first": col("until"), "last": col("until")})
    previous_fetch = F.lag("last").over(
        Window.partitionBy("market_date").orderBy("first")
    )
    gaps = session_ends.unionByName(
        session_buckets.select(*session_ends.columns)
    ).withColumns(
        {"silent_from": coalesce(previous_fetch, "since"), "silent_until": col("first")}
    )
    gap_bounds = ("silent_from", "silent_until")
    is_whole_session = (col(gap_bounds[0]) == col("opens_at")) & (
        col(gap_bounds[1]) == col("closes_at")
    )
    return gaps.where(micros_between(*gap_bounds) > to_micros(max_gap)).select(
        "market_date",
        *gap_bounds,
        seconds_between(*gap_bounds).alias("silent_seconds"),
        is_whole_session.alias("whole_session"),
    )
