"""Measure the resource usage of Spark jobs in a code block using task metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Measure total shuffle writes and peak task memory in bytes, populated when the block exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    usage = ResourceUsage()
    sc.addJobTag(tag)
    try:
        yield usage
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if not (
            tracker.getStageInfo(stage_id)
            and (tasks := store.taskList(stage_id, 0, 1000)).size()
        ):
            continue
        usage.shuffled_rows += store.lastStageAttempt(stage_id).shuffleWriteRecords()
        usage.shuffled_bytes += store.lastStageAttempt(stage_id).shuffleWriteBytes()
        task_metrics = [
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ]
        peaks = [
            metrics.get().peakExecutionMemory()
            for metrics in task_metrics
            if metrics.isDefined()
        ]
        usage.task_memory = max([usage.task_memory, *peaks])
