"""Fault injection helpers that simulate shuffle file loss caused by a worker failure."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def run_with_shuffle_loss(spark: SparkSession, action: Callable[[], T]) -> T:
    """Run `action` under shuffle loss and return the result of a run with a stage retry.

    A failure may be injected when there are no shuffle files to lose, so the action is rerun
    with more frequent failures if no stage was retried.
    """
    for every in (3, 2, 1, 1, 1):
        finished = Event()
        with ThreadPoolExecutor(1) as pool:
            injection_future = pool.submit(_inject_worker_loss, spark, every, finished)
            try:
                result = action()
            finally:
                finished.set()
        if _has_stage_retry(spark, injection_future.result()):
            return result
    raise AssertionError("No loss made Spark run a stage again.")


def _inject_worker_loss(spark: SparkSession, every: int, finished: Event) -> list[int]:
    """Report the only worker as lost in about one in `every` jobs, at most once per job."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_job_ids = []
    while not finished.wait(0.01):
        active_job_ids = sorted(tracker.getActiveJobsIds())
        if active_job_ids and (
            not affected_job_ids or active_job_ids[0] >= affected_job_ids[-1] + every
        ):
            context.dagScheduler().workerRemoved("worker", host, "lost in a test")
            affected_job_ids += active_job_ids
    return affected_job_ids


def _has_stage_retry(spark: SparkSession, job_ids: list[int]) -> bool:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, job_ids))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return any(stage and stage.currentAttemptId for stage in stages)
