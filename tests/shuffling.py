"""Read shuffle write metrics from Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return the total shuffle records and bytes written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )
