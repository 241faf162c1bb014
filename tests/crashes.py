"""Fault injection helpers for crashing a job at a chosen point."""

from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tickledger.streaming.job import StreamJob

BEFORE, AFTER = "before", "after"
CRASH_MESSAGE = "a crash made up for the test"


def inject_crashes(action: Callable, crash_points: Iterable[str | None]) -> Callable:
    """Wrap `action` so successive calls fail before it runs, after it runs, or (None) not at all."""
    crash_points = iter(crash_points)

    def wrapper(*args, **kwargs):
        crash_point = next(crash_points, None)
        if crash_point == BEFORE:
            raise RuntimeError(CRASH_MESSAGE)
        result = action(*args, **kwargs)
        if crash_point == AFTER:
            raise RuntimeError(CRASH_MESSAGE)
        return result

    return wrapper


def drain_with_restarts(job: StreamJob, *streams: DataFrame) -> int:
    """Drain a job, restarting after each injected crash, and return the number of crashes."""
    try:
        job.drain(*streams)
    except StreamingQueryException as exc:
        if CRASH_MESSAGE not in str(exc):
            raise
        return 1 + drain_with_restarts(job, *streams)
    return 0
