"""Fault injection helpers that simulate executor loss in local mode."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_POLL_SECONDS = 0.005


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that results match a baseline run when all shuffle output is lost as each Spark job starts."""
    expected = _collect_row_counts(job())
    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        retry_count_future = pool.submit(_inject_shuffle_loss, spark, stop_event)
        try:
            actual = _collect_row_counts(job())
        finally:
            stop_event.set()
    assert (
        retry_count_future.result()
    ), "no stage had to run again, so nothing was tested"
    assert actual == expected


def _collect_row_counts(df: DataFrame) -> Counter[str]:
    return Counter(map(repr, df.collect()))


def _inject_shuffle_loss(spark: SparkSession, stop_event: threading.Event) -> int:
    """Drop shuffle output whenever a job starts, until stopped, and return the number of retried stages."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status = spark.sparkContext.statusTracker()
    seen_job_ids: set[int] = set()
    while not stop_event.wait(_POLL_SECONDS):
        if new_job_ids := set(status.getActiveJobsIds()) - seen_job_ids:
            map_output_tracker.removeOutputsOnExecutor("driver")
            seen_job_ids |= new_job_ids
    stage_ids = {
        stage_id
        for job in filter(None, map(status.getJobInfo, seen_job_ids))
        for stage_id in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in filter(None, map(status.getStageInfo, stage_ids))
    )
